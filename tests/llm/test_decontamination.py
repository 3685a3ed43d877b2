"""Benchmark passages against a plain search for every window at every place."""

import random
import re

from millrace.llm import decontamination
from millrace.llm.decontamination import benchmark_passages


def words(t):
    low = re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(docs, items, width):
    out = []
    for key, text in docs:
        w, hit, ids = words(text), set(), set()
        for item, passage in items:
            v = words(passage)
            for s in range(max(len(v) - width + 1, 1)) if v else ():
                part = v[s:s + width]
                for p in range(len(w) - len(part) + 1):
                    if w[p:p + len(part)] == part:
                        hit.update(range(p, p + len(part)))
                        ids |= {str(item)} - {"None"}
        out.append((str(key), len(w), sorted(hit), sorted(ids)))
    return sorted(out)


def test_passages_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK", 40)  # several broadcasts
    rng = random.Random(3)
    vocabulary = ["the", "a", "É", "é", "x9", "Of", "in"] + [f"w{i}" for i in range(30)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 3, 9, 10, 11, 30])))) for i in range(25)]
    items += [(3, "the the the the the the the the the the the the"), (None, "nameless item of just eleven words that nobody can list anyway"), (90, None), (91, "..."), (2, items[2][1])]
    docs = [(None, "the " * 40), (None, None), (1, ""), (2, "- - -"), (3, "The, THE. the; the-the the the the the THE the")]
    for i in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 2, 12])))]
        for _ in range(rng.choice([0, 1, 2])):
            parts += [rng.choice(items)[1] or "", rng.choice(["\n", " it's ", ", "])]
        docs.append((i, rng.choice([" ", ". ", ""]).join(parts).upper() if i % 7 == 0 else " ".join(parts)))
    docs += docs[5:9] + [(5, "same key, other text"), (77, "nameless ITEM of just eleven words that nobody can list anyway" * 2)]
    for width in (10, 2):
        got = benchmark_passages(
            spark.createDataFrame([(*d, 1, "g") for d in docs], "doc_id long, text string, start int, window string").repartition(3),
            spark.createDataFrame([(*i, 5) for i in items], "item_id long, text string, mark int"), width).collect()
        assert sorted((str(r.doc_id), r.n_words, [p for s in r.spans for p in range(s.start, s.end)], r.items) for r in got) == plain(docs, items, width)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_passages(docs, none).collect()] == [(1, 3, [], [])]
    assert benchmark_passages(docs.limit(0), spark.createDataFrame([(1, "a b")], none.schema)).count() == 0
