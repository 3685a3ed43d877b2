"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained here, in numpy, by backpropagation through time on short
windows of labelled texts. It labels every byte position of a text from the bytes
before and after it; a document's language is the one with the highest mean
probability over all its positions. Texts are read whole, in windows that run side
by side, so the cost per byte doesn't depend on a text's length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from millrace.llm.words import utf8

#: Training windows taken for each language, chosen by hash, and their characters.
WINDOWS = 600
WINDOW_CHARS = 64
#: Units in each direction.
UNITS = 8
#: Bytes that one pass of the network reads in sequence, and windows side by side.
SPAN = 128
SIDE = 2048


def _init(rng: np.random.Generator, classes: int) -> dict[str, np.ndarray]:
    net = {}
    for d in "fb":
        net[f"x{d}"] = rng.normal(0, 0.3, (256, 3 * UNITS))
        net[f"u{d}"] = rng.normal(0, UNITS**-0.5, (UNITS, 3 * UNITS))
        net[f"o{d}"] = rng.normal(0, 0.3, (UNITS, classes))
    return net | {"o": np.zeros(classes)}


def _forward(x: np.ndarray, u: np.ndarray, data: np.ndarray) -> list[tuple]:
    """States of one direction over ``data`` (positions by windows)."""
    h, steps = np.zeros((data.shape[1], UNITS)), []
    for row in data:
        a, g = x[row], h @ u
        z, r = np.split(1 / (1 + np.exp(-(a + g)[:, :2 * UNITS])), 2, axis=1)
        c = np.tanh(a[:, 2 * UNITS:] + r * g[:, 2 * UNITS:])
        steps.append((h, z, r, c, g[:, 2 * UNITS:]))
        h = z * h + (1 - z) * c
    return [*steps, (h,)]


def _backward(u: np.ndarray, data: np.ndarray, steps: list[tuple], dout: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the recurrent weights."""
    du, dh, da = np.zeros_like(u), np.zeros_like(steps[0][0]), np.zeros((*data.shape, 3 * UNITS))
    for t in range(len(data) - 1, -1, -1):
        h, z, r, c, g = steps[t]
        dh = dh + dout[t]
        dc = dh * (1 - z) * (1 - c * c)
        gates = np.concatenate([dh * (h - c) * z * (1 - z), dc * g * r * (1 - r)], axis=1)
        da[t] = np.concatenate([gates, dc], axis=1)
        back = np.concatenate([gates, dc * r], axis=1)
        du += h.T @ back
        dh = dh * z + back @ u.T
    flat, da = data.ravel(), da.reshape(-1, 3 * UNITS)
    return np.stack([np.bincount(flat, da[:, k], 256) for k in range(da.shape[1])], axis=1), du


def train(windows: np.ndarray, labels: np.ndarray, classes: int, steps: int = 300, batch: int = 128, seed: int = 1) -> dict[str, np.ndarray]:
    """Weights fitted to byte windows (rows) and their classes, by Adam on the
    cross entropy of every position's label."""
    rng = np.random.default_rng(seed)
    net = _init(rng, classes)
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), batch)
        data, want = windows[pick].T, np.eye(classes)[labels[pick]]
        ahead, back = _forward(net["xf"], net["uf"], data), _forward(net["xb"], net["ub"], data[::-1])
        hf = np.stack([s[0] for s in ahead[1:]])
        hb = np.stack([s[0] for s in back[1:]])[::-1]
        p = hf @ net["of"] + hb @ net["ob"] + net["o"]
        p = np.exp(p - p.max(axis=2, keepdims=True))
        d = (p / p.sum(axis=2, keepdims=True) - want) / (len(data) * batch)
        grad = {"o": d.sum((0, 1)), "of": np.tensordot(hf, d, ((0, 1), (0, 1))), "ob": np.tensordot(hb, d, ((0, 1), (0, 1)))}
        grad["xf"], grad["uf"] = _backward(net["uf"], data, ahead, d @ net["of"].T)
        grad["xb"], grad["ub"] = _backward(net["ub"], data[::-1], back, (d @ net["ob"].T)[::-1])
        for k, g in grad.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            net[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return net


def _states(x: np.ndarray, u: np.ndarray, data: np.ndarray, out: np.ndarray) -> None:
    """As ``_forward``, for reading: units by windows, in single precision. A
    logistic gate is a tangent of half its argument, which numpy computes faster."""
    h = np.zeros((UNITS, data.shape[1]), np.float32)
    for t in range(len(data)):
        a, g = np.take(x, data[t], axis=1), u @ h
        gates = np.tanh(a[:2 * UNITS] + g[:2 * UNITS])
        gates += 1
        gates *= 0.5
        c = g[2 * UNITS:]
        c *= gates[UNITS:]
        c += a[2 * UNITS:]
        np.tanh(c, out=c)
        h = c + gates[:UNITS] * (h - c)
        out[t] = h


def pooled(net: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean probabilities of the classes over each text's bytes (one row per text)."""
    half = np.repeat([0.5, 0.5, 1], UNITS)
    x = {d: np.ascontiguousarray((net[f"x{d}"] * half).T, np.float32) for d in "fb"}
    u = {d: np.ascontiguousarray((net[f"u{d}"] * half).T, np.float32) for d in "fb"}
    o = {d: net[f"o{d}"].T.astype(np.float32) for d in "fb"}
    n = np.diff(starts)
    pieces = -(-n // SPAN)
    text_of = np.repeat(np.arange(len(n)), pieces)
    begin = starts[:-1][text_of] + (np.arange(len(text_of)) - (np.cumsum(pieces) - pieces)[text_of]) * SPAN
    size = np.minimum(starts[1:][text_of] - begin, SPAN)
    sums = np.zeros((len(text_of), len(net["o"])))
    for k in range(0, len(text_of), SIDE):
        at = begin[k:k + SIDE] + np.arange(SPAN)[:, None]
        inside = np.arange(SPAN)[:, None] < size[k:k + SIDE]
        window = np.where(inside, data[np.minimum(at, len(data) - 1)], 32)
        hf, hb = (np.empty((SPAN, UNITS, window.shape[1]), np.float32) for _ in "fb")
        _states(x["f"], u["f"], window, hf)
        _states(x["b"], u["b"], window[::-1], hb[::-1])
        p = o["f"] @ hf + o["b"] @ hb + net["o"].astype(np.float32)[:, None]
        np.exp(p - p.max(axis=1, keepdims=True), out=p)
        p *= (inside / p.sum(axis=1))[:, None]
        sums[k:k + SIDE] = p.sum(axis=0).T
    totals = np.stack([np.bincount(text_of, sums[:, c], len(n)) for c in range(sums.shape[1])], axis=1)
    return totals / np.maximum(n, 1)[:, None]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Callable[[Column], Column]:
    """A function of a text column that gives ``struct(lang_pred, score)``.

    Learns from at most ``WINDOWS`` windows of each non-null label. ``und`` with
    score 0 is the answer for a text that is null or has no letter, and for all
    texts where there was nothing to learn from.
    """
    part = F.substring(F.col(text), F.pmod(F.xxhash64(text), F.greatest(F.length(text) - WINDOW_CHARS, F.lit(1))).cast("int") + 1, F.lit(WINDOW_CHARS))
    rows = (
        labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
        .select(F.col(lang).cast("string").alias("lang"), part.alias("part")).distinct()
        .withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY xxhash64(part), part)"))
        .where(F.col("rank") <= WINDOWS).select("lang", "part").orderBy("lang", "part").collect()
    )
    langs = sorted({r.lang for r in rows})
    if rows:
        cut = [r.part.encode()[:WINDOW_CHARS].ljust(WINDOW_CHARS) for r in rows]
        net = train(np.frombuffer(b"".join(cut), np.uint8).reshape(len(rows), -1), np.array([langs.index(r.lang) for r in rows]), len(langs))

    @F.arrow_udf(StructType().add("lang_pred", StringType()).add("score", DoubleType()))
    def predict(texts: pa.Array, letters: pa.Array) -> pa.Array:
        best, score = [], []
        for k in range(0, len(texts), 500):
            p = pooled(net, *utf8(texts.slice(k, 500)))
            best += [langs[i] for i in p.argmax(axis=1)]
            score.append(p.max(axis=1))
        known = letters.to_numpy(zero_copy_only=False)
        score = np.round(np.where(known, np.clip(np.concatenate([np.zeros(0), *score]), 0, 1), 0), 6)
        return pa.StructArray.from_arrays([pa.array([b if k else "und" for b, k in zip(best, known)], pa.string()), pa.array(score)], ["lang_pred", "score"])

    if not rows:
        return lambda column: F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return lambda column: predict(column, F.coalesce(column.rlike(r"\p{L}"), F.lit(False)))
