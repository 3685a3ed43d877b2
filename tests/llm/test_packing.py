"""Packed pieces give back every document's ids, in full sequences."""

import os
import zlib

import numpy as np
import pytest

from millrace.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [None, "", " ", "It's 2024!!\n\tDON'T  stop", "École École naïve wide space \x1c ́x", "a<|endoftext|>b", "<|startoftext|> hi",
         "word " * 5000, "\U0001f600\U0001f600 漢字", "tail\r\n"]


def test_patterns_serve_the_demand_with_little_room_left():
    rng = np.random.default_rng(4)
    demand = rng.integers(0, 4000, 64)
    found = packing.patterns(demand)
    assert (sum(p * t for p, t in found) == demand).all()
    assert all(p @ np.arange(1, 65) <= 64 for p, _ in found)
    # The linear program's dual, solved to optimality, proves that no packing takes fewer than 69,687.
    assert 69_687 <= sum(t for _, t in found) <= 1.001 * 69_687
    assert packing.patterns(np.zeros(8, int)) == []


@pytest.mark.skipif(not os.path.exists(PATH), reason="no tokenizer file")
def test_forms_of_a_word_are_encoded_once(monkeypatch):
    words, sent = packing._Words(PATH), []
    monkeypatch.setattr(words, "_runs", lambda some: sent.extend(some) or words._each(some))
    for text in ("Word, word. Word word", "H\u0331a, \u0130. \u0958. It's, a.. b,, <|ENDOFTEXT|>, 漢. É. É, , ."):
        want = np.array(words.encoder.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert words.ids(text) == want
    assert sent.count("word") == 1 and not {"Word", "word,", "word.", "Word,"} & {*sent}


@pytest.mark.skipif(not os.path.exists(PATH), reason="no tokenizer file")
def test_every_id_lies_in_one_piece(spark):
    from tokenizers import Tokenizer
    rows = [(i, TEXTS[i % len(TEXTS)] if i < 40 else "some words " * (i % 97), "x") for i in range(400)]
    out = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, class string").repartition(5), PATH).collect()
    ids = Tokenizer.from_file(PATH)
    by = {}
    for r in out:
        by.setdefault(r.doc_id, []).append(r)
    for i, t, _ in rows:
        want = np.array([*ids.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        at = 0
        for r in sorted(by[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(want) // 4
            assert r.ids_crc32 == zlib.crc32(want[4 * at:4 * (at + r.length)])
            at += r.length
        assert 4 * at == len(want)
    sequences = {}
    for r in out:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [o for o, _ in sorted(pieces)] == list(ends[:-1]) and ends[-1] <= 2048
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
