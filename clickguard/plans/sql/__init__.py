"""Reference SQL for the named jobs, one ``<job>.sql`` file per job.

Each file states, in portable SQL over the tables registered under their own
names, what its job returns. The tests run the files on an independent
engine and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a reference query."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
