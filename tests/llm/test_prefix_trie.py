"""The tree of first turns against one built turn by turn. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from clickguard.llm import prefix_trie
from clickguard.llm.prefix_trie import build_prefix_trie, id_digests


def by_hand(conversations):
    """Rows (conv_id, depth, parent's, members, children, leaves, saved, ids that end there)."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        sums = [below(c) for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        return sum(s[0] for s in sums) or 1, own + sum(s[1] for s in sums)

    return sorted((m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), *below(n),
                   hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(n)).encode()).hexdigest())
                  for n, m in members.items())


def rows_of(trie):
    nodes = trie.nodes.join(id_digests(trie.ends), "node", "left").collect()
    empty = hashlib.sha256(b"").hexdigest()
    return sorted((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.sha256 or empty) for r in nodes)


@pytest.mark.parametrize("sizes", [(1024, 1 << 20), (2, 40)], ids=["one piece", "many pieces"])
def test_tree_matches_the_one_built_by_hand(spark, monkeypatch, sizes):
    monkeypatch.setattr(prefix_trie, "TURNS", sizes[0])
    monkeypatch.setattr(prefix_trie.rank_list, "__defaults__", (sizes[1],))
    rng = random.Random(11)
    texts = ["hello there", "", "one two\tthree", "é\u00a0b c"]
    conversations = {i: [(rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.randint(1, 7))] for i in range(3, 90)}
    conversations[200] = [("user", "hello there")] * 60
    conversations[201] = [("user", "hello there")] * 60
    rows = [(c, t, r, x, "other") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    conversations[500] = conversations[1] = []
    rng.shuffle(rows)
    trie = build_prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string"),
                             spark.createDataFrame([(500,), (1,), (None,)], "conv_id long"))
    assert rows_of(trie) == by_hand(conversations)
    nested = {r.node: r for r in trie.nodes.collect()}
    assert all(nested[r.parent].enter < r.enter < r.leave < nested[r.parent].leave for r in nested.values() if r.depth)


def test_nulls_and_empty_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(1, 0, "user", "b"), (1, None, None, None), (2, 5, "", ""), (None, 1, "user", "x")], schema)
    assert rows_of(build_prefix_trie(turns)) == by_hand({1: [("", ""), ("user", "b")], 2: [("", "")]})
    assert rows_of(build_prefix_trie(turns.limit(0))) == []
