"""The stages in a row, over documents that the test makes."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, mark int, stays boolean"


UPPER = {c: c - 32 for c in range(ord("a"), ord("z") + 1)}


def made_up(labelled):
    rng = random.Random(2)
    words = {"en": ["the", "house", "is", "with", "thing", "shore"], "de": ["das", "über", "schön", "nicht", "zwei", "weiß"]}
    rows = [(0, None), (1, ""), (2, "123 ... 456")]
    for i in range(60):
        lang = rng.choice(list(words))
        text = " ".join(rng.choice(words[lang]) + rng.choice(["", str(rng.randrange(50))]) for _ in range(80))
        rows += [(10 * i + 10, text), (10 * i + 11, text.translate(UPPER) if i % 5 == 0 else text + " more" if i % 3 == 0 else f"{i} {i}")]
    return [(k, t, ("de" if t and "i" in t and "ß" in t else "en") if labelled and k % 3 else None, "ab"[k % 2], len(t or ""), "r", k, True) for k, t in rows]


def test_unlabelled_documents_stay(spark):
    for labelled in (False, True):
        docs = spark.createDataFrame(made_up(labelled), SCHEMA)
        kept = corpus_pipeline.known_language(spark, docs, "")
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert {r.doc_id for r in rows} == {d[0] for d in made_up(labelled) if any(c.isalpha() for c in d[1] or "")}
        assert all((r.lang is not None) == labelled for r in rows)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no tokenizers")
def test_each_stage_works_on_what_the_last_one_kept(spark, tmp_path):
    rows = made_up(True)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
        seen.append({r.doc_id for r in docs.select("doc_id").collect()})
        if stage is not corpus_pipeline.packed:
            assert set(docs.columns) >= {"doc_id", "text", "lang", "source", "n_chars"}
    letters, once, apart, mixed, packed = seen
    assert letters - once == {k for k, *_ in rows if k % 50 == 10}  # upper-case copies have the larger id
    near = {k for k, t, *_ in rows if t and t.endswith(" more")}
    assert once - apart == near and mixed <= apart and packed == mixed and mixed
    assert docs.where("length > 2048 OR offset + length > 2048").count() == 0


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
