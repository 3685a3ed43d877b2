"""Removed bytes against looking up every string of the full length."""

import hashlib
import random
from collections import Counter

import pytest

from millrace.llm import repeated_spans
from millrace.llm.repeated_spans import LARGEST, LENGTH, without_repeats


@pytest.mark.parametrize("largest", [LARGEST, 3000, 0])
def test_removed_bytes_match_a_lookup_of_all_strings(spark, monkeypatch, largest):
    monkeypatch.setattr(repeated_spans, "LARGEST", largest)
    rng = random.Random(6)
    def prose(n):
        return "".join(rng.choice("abcdé fgh") for _ in range(n))
    shared = [prose(n) for n in (395, 410, 700, 1500)]
    texts = [None, "", "short", "a" * 1000, "ab" * 500, prose(399), prose(400), shared[3]]
    for _ in range(30):
        s = rng.choice(shared)
        cut = rng.randrange(len(s) // 3)
        texts.append(prose(rng.choice([0, 50, 900])) + s[cut:] + prose(rng.choice([0, 300])) + rng.choice(["", s[:500]]))
    texts += [texts[9]] * 3
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    want = []
    for k, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = [True] * LENGTH
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((k // 2, len(d), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    docs = spark.createDataFrame([(k // 2, t, "m") for k, t in enumerate(texts)], "doc_id long, text string, mark string")
    got = without_repeats(docs.repartition(4)).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    assert without_repeats(docs.where("false")).count() == 0
