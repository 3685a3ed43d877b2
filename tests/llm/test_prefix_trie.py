"""Nodes of the conversation trie against a plain dictionary of prefixes."""

import hashlib
import random
import re

import numpy as np

from millrace.llm.prefix_trie import DoubleArray, prefix_nodes


def plain(convs):
    """``convs``: id to its (role, text) turns."""
    members = {}
    for c, path in convs.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    out = []
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in members)]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        ends = ",".join(str(c) for c in sorted(c for c in own if len(convs[c]) == len(node)))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                    sum(len(m) == len(node) + 1 for m in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_nodes_match_a_dictionary_of_prefixes(spark):
    # Made-up chat turns.
    rng = random.Random(4)
    said = [("user", "hello there"), ("user", "one two  three"), ("assistant", ""), ("assistant", "yes"), ("", "no role"), ("system", "be kind now\n")]
    convs = {-5: [], 9999: []}
    for c in range(300):
        convs[c * 37 - 900] = [said[0]] * (c % 3 > 0) + [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 12]))]
    for c in range(9000, 9200):
        convs[c] = said[:3]
    rows = [(c, t if t else None, r or None, x or None, 1, "n") for c, path in convs.items() for t, (r, x) in enumerate(path)]
    rows += [(None, 1, "user", "nobody's", 1, "n")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n int, name string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert sorted((tuple(r) for r in prefix_nodes(turns, ids).collect()), key=str) == plain(convs)
    assert prefix_nodes(turns.limit(0)).count() == 0
    assert [r[:6] for r in prefix_nodes(turns.limit(0), ids.limit(0).union(ids.where("conv_id = -5"))).collect()] == [(-5, 0, None, 1, 0, 1)]


def test_double_array_keeps_every_child():
    rng = np.random.default_rng(1)
    trie, want = DoubleArray(), {}
    nodes = [0]
    for _ in range(400):
        node = nodes.pop(rng.integers(len(nodes)))
        turns = np.sort(rng.choice(3000, rng.choice([1, 1, 2, 40]), replace=False))
        trie.add(node, turns)
        found = trie.child(np.full(len(turns), node), turns)
        want.update({(node, int(t)): int(s) for t, s in zip(turns, found)})
        nodes += found.tolist()
    assert len(set(want.values())) == len(want)
    assert all(trie.base[node] + turn == slot and trie.check[slot] == node for (node, turn), slot in want.items())
