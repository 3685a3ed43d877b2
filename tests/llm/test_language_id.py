"""Gradients against finite differences, and accuracy on texts held out of training."""

import random

import numpy as np

from millrace.llm import language_id as li
from millrace.llm.words import utf8


def test_reading_agrees_with_training_and_windows_do_not_mix():
    import pyarrow as pa
    net = li._init(np.random.default_rng(0), 3)
    texts = ["abc", "", "ééé xyz", "q" * 300]
    p = li.pooled(net, *utf8(pa.array(texts)))
    for t, got in zip(texts, p):
        want = np.zeros(3)
        b = np.frombuffer(t.encode(), np.uint8)
        for k in range(0, len(b), li.SPAN):
            d = b[k:k + li.SPAN, None]
            if len(d) < li.SPAN:  # a short window is followed by spaces
                d = np.concatenate([d, np.full((li.SPAN - len(d), 1), 32, np.uint8)])
            hf = np.stack([s[0] for s in li._forward(net["xf"], net["uf"], d)[1:]])[:, 0]
            hb = np.stack([s[0] for s in li._forward(net["xb"], net["ub"], d[::-1])[1:]])[::-1, 0]
            q = np.exp(hf @ net["of"] + hb @ net["ob"] + net["o"])
            want += (q / q.sum(axis=1, keepdims=True))[:len(b) - k].sum(axis=0)
        assert np.allclose(got, want / max(len(b), 1), atol=1e-4)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(3)
    x, u = rng.normal(size=(256, 3 * li.UNITS)), rng.normal(size=(li.UNITS, 3 * li.UNITS)) * 0.3
    data, w = rng.integers(0, 5, (6, 4)), rng.normal(size=(6, 4, li.UNITS))

    def loss():
        return (np.stack([s[0] for s in li._forward(x, u, data)[1:]]) * w).sum()

    dx, du = li._backward(u, data, li._forward(x, u, data), w)
    for m, d, i in ((x, dx, (2, 3)), (x, dx, (1, 20)), (x, dx, (4, 9)), (u, du, (0, 1)), (u, du, (3, 11)), (u, du, (2, 19))):
        held, m[i] = m[i], m[i] + 1e-5
        up, m[i] = loss(), held - 1e-5
        down, m[i] = loss(), held
        assert abs((up - down) / 2e-5 - d[i]) < 1e-5


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "ver", "ung", "lich"], "cc": ["é", "eau", "oi", "tion"]}
    # Invented languages: words put together from a few syllables each.
    def text(lang, n):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(i, text(g, rng.choice([3, 40, 900])), g, 1) for i, g in enumerate(rng.choices(list(parts), k=150))]
    docs = spark.createDataFrame(rows + [(900, None, "aa", 1), (901, "12 %% 3", "bb", 1), (902, "", None, 1), (903, "x", None, 1)], "doc_id long, text string, lang string, lang_pred int")
    label = li.fit(docs.where("doc_id % 2 = 0"))
    got = {r.doc_id: r.p for r in docs.select("doc_id", label(docs.text).alias("p")).collect()}
    assert sum(got[i].lang_pred == g for i, _, g, _ in rows if i % 2) >= 74
    assert all(0 <= p.score <= 1 for p in got.values())
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[903].lang_pred in parts
    nothing = li.fit(docs.where("doc_id < 0"))
    assert {r.p.lang_pred for r in docs.select(nothing(docs.text).alias("p")).collect()} == {"und"}
