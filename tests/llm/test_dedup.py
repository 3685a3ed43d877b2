"""Exact and near duplicates against brute force over small rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from millrace.llm import near_dedup
from millrace.llm.exact_dedup import copies, drop_copies
from millrace.llm.near_dedup import drop_similar, similar_groups

SCHEMA = "doc_id long, text string, mark string, item int"  # two names that the operators use too


def corpus():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One TWO"), (6, "one two three"), (None, "one two"),
            (7, "École"), (8, "école"), (9, "x " * 3000), (9, "x " * 3000), (9, "other text of nine words that has no twin")]
    for g in range(30):
        base = rng.choices(words, k=rng.choice([5, 8, 20, 60, 300]))
        for _ in range(rng.choice([1, 2, 12])):
            t = list(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                t[rng.randrange(len(t))] = rng.choice(words)
            rows.append((100 + len(rows), " ".join(t)))
    rows += [(1000 + i, "Hot copy of a text with more than five words") for i in range(200)]
    return [(k, t, "m", 1) for k, t in rows]


def low(t):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")


def shingles(t, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", low(t))
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def test_copies_match_grouping_by_text(spark):
    rows = corpus()
    got = copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    groups = {}
    for k, t, *_ in rows:
        groups.setdefault(hashlib.sha256(low(t).encode()).hexdigest(), []).append(k)
    assert sorted((str(r.doc_id), r.text_sha256) for r in got) == sorted((str(k), s) for s, ks in groups.items() for k in ks)
    for r in got:
        ks = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((k for k in ks if k is not None), default=None), len(ks))
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in got) == len(groups)


def test_one_row_of_each_text_stays_whole(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(low(r.text) for r in kept.collect()) == sorted({low(r[1]) for r in corpus()})


@pytest.mark.parametrize("width,percent,block", [(4, 85, 2048), (5, 80, 4)])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)  # families of 12 then span blocks
    rows = corpus()
    sets = [shingles(t, width) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                a, b = group[i], group[j]
                group = [a if g == b else g for g in group]
    first = {}
    for (k, *_), g in zip(rows, group):
        first[g] = min(first.get(g, 10**9), 10**9 if k is None else k)
    want = sorted((str(k), len(s), first[g] if s or k is not None else None) for (k, *_), s, g in zip(rows, sets, group))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = similar_groups(docs, width, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == want
    assert drop_similar(docs, width, percent).count() == len(set(group))


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert copies(none).count() == similar_groups(none).count() == drop_copies(none).count() == drop_similar(none).count() == 0


def test_signatures_meet_for_links_and_hardly_otherwise():
    rng = np.random.default_rng(3)
    sets, linked = [], []
    for n in [*range(2, 60), *rng.integers(60, 700, 1500)]:
        a = rng.integers(0, 2**63, n, np.uint64)
        # A twin with as many shingles dropped and added as a link allows.
        differ = 20 * 2 * n // 180
        drop = int(rng.integers(0, differ // 2 + 1))
        b = np.concatenate([a[drop:], rng.integers(0, 2**63, drop, np.uint64)])
        linked.append(drop > 0 and 100 * (n - drop) >= 80 * (n + drop))
        sets += [np.sort(a), np.sort(b)]
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    sig, owner = near_dedup.signatures(np.concatenate(sets), at, 80)
    held = {}
    for s, o in zip(sig.tolist(), owner.tolist()):
        held.setdefault(s, set()).add(o)
    met = {(min(x, y), max(x, y)) for group in held.values() if len(group) > 1 for x in group for y in group if x != y}
    assert all((2 * i, 2 * i + 1) in met for i, link in enumerate(linked) if link)
    unrelated = {p for p in met if p[0] // 2 != p[1] // 2}
    assert len(unrelated) < len(sets) / 20
