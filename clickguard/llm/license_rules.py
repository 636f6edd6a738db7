"""Signature rules for licence names, links and notices.

A rule is a phrase of lower-case words that must follow each other, punctuation
aside. ``(word)`` may be missing, ``a/b`` allows either. Families with versions are
written once and spelled out for each version.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """``keyword`` is a word of every match; of two rules that match alike, the earlier one wins."""

    label: str
    keyword: str
    pattern: str


#: Label, versions, phrases with # for the version.
VERSIONED = [
    ("agpl", "3.0", ["gnu affero general public license (version/v) #", "agpl (version/v) #", "agplv#", "gnu org licenses agpl #"]),
    ("lgpl", "2.0 2.1 3.0", ["gnu lesser/library general public license (version/v) #", "lgpl (version/v) #", "lgplv#", "gnu org licenses lgpl #"]),
    ("gpl", "1.0 2.0 3.0", ["gnu general public license (version/v) #", "gpl (version/v) #", "gplv#", "gnu org licenses gpl #"]),
    ("gfdl", "1.1 1.2 1.3", ["gnu free documentation license (version) #", "gfdl (version) #", "gnu org licenses fdl #"]),
    ("apache", "1.0 1.1 2.0", ["apache (software) license (version/v) #", "apache #", "apache org licenses license #"]),
    ("mpl", "1.0 1.1 2.0", ["mozilla public license (version/v) #", "mpl #", "mozilla org mpl #"]),
    ("epl", "1.0 2.0", ["eclipse public license (version/v) #", "epl #", "eclipse org legal epl #"]),
    ("cddl", "1.0 1.1", ["common development and distribution license (version) #", "cddl #"]),
    ("eupl", "1.0 1.1 1.2", ["european union public licence/license (version/v) #", "eupl #"]),
    ("artistic", "1.0 2.0", ["artistic license (version) #", "artistic #"]),
    ("ofl", "1.0 1.1", ["sil open font license (version) #", "ofl #"]),
    ("afl", "1.1 1.2 2.0 2.1 3.0", ["academic free license (version/v) #", "afl #"]),
    ("osl", "1.0 1.1 2.0 2.1 3.0", ["open software license (version/v) #", "osl #"]),
    ("lppl", "1.0 1.1 1.2 1.3", ["latex project public license (version) #", "lppl #"]),
    ("php", "3.0 3.01", ["php license (version) #"]),
    ("ogl-uk", "1.0 2.0 3.0", ["open government licence/license (version/v) #", "nationalarchives gov uk doc open government licence version #"]),
    ("elastic", "2.0", ["elastic license (version) #"]),
    ("busl", "1.1", ["business source license (version) #", "busl #"]),
    ("odbl", "1.0", ["open database license (version/v) #", "odbl #", "opendatacommons org licenses odbl #"]),
    ("zpl", "1.1 2.0 2.1", ["zope public license (version) #", "zpl #"]),
]

#: Creative Commons: label part, name, short form.
CREATIVE_COMMONS = [
    ("by-nc-sa", "noncommercial/non (commercial) sharealike/share (alike)", "nc sa"),
    ("by-nc-nd", "noncommercial/non (commercial) noderivs/noderivatives/no (derivatives)", "nc nd"),
    ("by-sa", "sharealike/share (alike)", "sa"),
    ("by-nc", "noncommercial/non (commercial)", "nc"),
    ("by-nd", "noderivs/noderivatives/no (derivatives)", "nd"),
    ("by", "", ""),
]
CREATIVE_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

#: Phrases without a version.
PLAIN = [
    ("agpl", "gnu affero general public license"),
    ("lgpl", "gnu lesser/library general public license"),
    ("gpl", "gnu general public license"),
    ("cc0", "creative commons zero"),
    ("cc0", "cc0 (1) (0)"),
    ("cc0", "creativecommons org publicdomain zero"),
    ("public-domain", "dedicated to the public domain"),
    ("public-domain", "released into the public domain"),
    ("public-domain", "this work is in the public domain"),
    ("mit", "mit license"),
    ("mit", "released/licensed/available under (the) mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "isc license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd-2-clause", "2/two clause bsd"),
    ("bsd-3-clause", "3/three clause bsd"),
    ("bsd-4-clause", "4/four clause bsd"),
    ("bsd-2-clause", "simplified bsd license"),
    ("bsd-3-clause", "new/modified/revised bsd license"),
    ("bsd", "bsd license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("apache", "apache (software) license"),
    ("apache", "licensed under the apache"),
    ("mpl", "mozilla public license"),
    ("zlib", "zlib license"),
    ("boost", "boost software license"),
    ("unlicense", "this is free and unencumbered software"),
    ("unlicense", "unlicense org"),
    ("wtfpl", "do what the fuck you want to public license"),
    ("postgresql", "postgresql license"),
    ("python", "python software foundation license"),
    ("openssl", "openssl license"),
    ("ncsa", "university of illinois ncsa open source license"),
    ("ms-pl", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal license"),
    ("sspl", "server side public license"),
    ("pddl", "public domain dedication and license"),
    ("odc-by", "open data commons attribution license"),
    ("cc", "creative commons license/licence"),
    ("proprietary", "confidential and proprietary"),
    ("proprietary", "may not be reproduced without (prior) (written) permission"),
    ("copyright", "copyright c"),
    ("copyright", "copyright by"),
]


#: Words that many texts without a notice hold: keywords only of phrases that have no other.
EVERYDAY = frozenset("under by to the public european business open free source software this".split())


def _pattern(phrase: str) -> str:
    """Regular expression over words that each have a space on both sides."""
    out = ""
    for word in phrase.split():
        optional = word.startswith("(")
        choices = [re.escape(w) for w in word.strip("()").split("/")]
        part = f" {choices[0]} " if len(choices) == 1 else f" (?:{'|'.join(choices)}) "
        out += f"(?:{part})?" if optional else part
    return out


def _rule(label: str, phrase: str) -> Rule:
    fixed = [w for w in phrase.split() if not re.search(r"[(/]", w)]
    return Rule(label, max(fixed, key=lambda w: (w not in EVERYDAY, len(w))), _pattern(phrase))


def _version_words(version: str) -> str:
    """Words of a version: a final .0 may be missing."""
    major, minor = version.split(".")
    return f"{major} ({minor})" if minor == "0" else f"{major} {minor}"


def license_rules() -> list[Rule]:
    """All rules, the more specific ones first."""
    rules = []
    for label, versions, phrases in VERSIONED:
        for version in versions.split():
            rules += [_rule(f"{label}-{version}", p.replace("#", _version_words(version))) for p in phrases]
    for part, name, short in CREATIVE_COMMONS:
        for version in CREATIVE_COMMONS_VERSIONS.split():
            words = version.replace(".", " ")
            rules += [_rule(f"cc-{part}-{version}", phrase) for phrase in (
                f"creative commons attribution {name} {words}", f"cc by {short} {words}",
                f"creativecommons org licenses by {short} {words}")]
        rules += [_rule(f"cc-{part}", phrase) for phrase in (
            f"creative commons attribution {name}", f"cc by {short}", f"creativecommons org licenses by {short}")]
    return rules + [_rule(label, phrase) for label, phrase in PLAIN]
