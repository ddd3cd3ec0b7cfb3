"""The trie of conversations against a plain one, on turns made up for these tests."""

import hashlib

import numpy as np
import pytest

from cohortlens.llm import prefix_trie

COLUMNS = "conv_id long, turn int, role string, text string, path string, n long"


def plain_nodes(paths):
    """paths maps a conv_id to its (role, text) turns."""
    members = {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    rows, below = set(), {node: [0, 0, 0] for node in members}
    for node in sorted(members, key=len, reverse=True):
        children, leaves, saved = below[node]
        leaves = leaves or 1
        saved += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            above = below[node[:-1]]
            above[:] = above[0] + 1, above[1] + leaves, above[2] + saved
        ends = ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), children, leaves, saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("paths_per_shard", [1, 5, 50_000])
def test_nodes_match_a_plain_trie_however_they_are_dealt(spark, monkeypatch, paths_per_shard):
    monkeypatch.setattr(prefix_trie, "PATHS_PER_SHARD", paths_per_shard)
    monkeypatch.setattr(prefix_trie, "IDS_PER_CHUNK", 4)
    rng = np.random.default_rng(0)
    paths = {c: tuple(("user", "word " * int(n)) for n in rng.integers(0, 3, rng.integers(0, 6))) for c in range(60)}
    paths |= {c: (("user", "very common"),) * 4 for c in range(100, 130)}
    paths[200] = tuple(("a", str(i)) for i in range(300))
    rows = [(c, i, role, text, "x", 1) for c, path in paths.items() for i, (role, text) in enumerate(path)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "belongs nowhere", None, None)], COLUMNS)
    found = prefix_trie.prefix_nodes(turns, spark.createDataFrame([(c,) for c in paths], "conv_id long")).collect()
    assert len(found) == len(plain_nodes(paths)) and set(map(tuple, found)) == plain_nodes(paths)


def test_nulls_ties_and_no_turns(spark):
    turns = spark.createDataFrame([(1, 2, "b", "late"), (1, None, None, None), (2, 0, "", ""), (2, 5, "b", "late"), (3, 1, "x", "p"), (3, 1, "x", "q"),
                                   (4, 1, "x", "q"), (4, 1, "x", "p")], "conv_id long, turn int, role string, text string")
    nodes = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie.prefix_nodes(turns).collect()}
    assert nodes == {(1, 0): 4, (1, 1): 2, (1, 2): 2, (3, 1): 2, (3, 2): 2}
    assert prefix_trie.prefix_nodes(turns.limit(0)).count() == 0
