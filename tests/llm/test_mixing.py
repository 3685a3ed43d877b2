"""The mix keeps its targets, its limits and the words it takes."""

import random

import numpy as np

from millrace.llm import mixing

SCHEMA = "doc_id long, text string, source string, size long"


def corpus():
    rng = random.Random(2)
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(rng.choice([1, 30, 200, 1500]))), rng.choice(["a", "b", "b", "b", "é", None]), 5) for i in range(300)]
    return rows + [(500, None, "a", 5), (501, " \n", "empty", 5), (None, "no key here", "a", 5), (7, "twice the same", "b", 5), (7, "twice the same", "b", 5)]


def test_targets_share_all_and_stop_at_the_limit():
    assert mixing.targets([100, 100, 100]) == [50.0, 100.0, 150.0]
    assert mixing.targets([1000, 10, 0, 90]) == [1100 - 30 - 0 - 270, 30.0, 0.0, 270.0]
    assert mixing.targets([]) == []


def test_a_permutation_reaches_every_index_once():
    for n in (1, 2, 3, 17, 1000):
        got = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 12, np.uint64))
        assert sorted(got) == list(range(n))


def test_sources_meet_their_targets_and_reruns_agree(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    rows = mixing.plan(docs.repartition(6)).collect()
    assert len(rows) == len(corpus()) and all(r.taken <= 3 * r.size for r in rows)
    by = {}
    for r in rows:
        by.setdefault((r.source_size, r.target), []).append(r.taken)
    assert all(abs(sum(t) - target) <= mixing.BLOCK_WORDS * 3 for (_, target), t in by.items())
    again = mixing.plan(docs.repartition(3)).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))


def test_mixed_texts_hold_the_words_taken(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    taken = {}
    for r in mixing.plan(docs).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.taken
    docs = docs.selectExpr("*", "'kept' AS _mark", "'kept' AS _runs", "'kept' AS id")
    out = mixing.mixed(docs)
    assert out.where("_mark = 'kept' AND _runs = 'kept' AND id = 'kept'").count() == out.count() > 0
    texts = {r[0]: r[1] for r in corpus()}
    found = {}
    for r in out.collect():
        found[r.doc_id] = found.get(r.doc_id, 0) + len(r.text.split())
        assert r.doc_id == 7 or set(r.text.split()) <= set(texts[r.doc_id].split())
    assert out.columns == docs.columns
    assert found == {k: n for k, n in taken.items() if n}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.plan(none).count() == mixing.mixed(none).count() == 0
