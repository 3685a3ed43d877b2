"""Words and word shingles of whole Arrow batches of text, as 64-bit hashes.

A word is a maximal run of bytes other than space and the controls 9 to 13, so
words never depend on Unicode tables. A-Z are lower-cased first. Hashing runs
over the whole batch's bytes at once: no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at once.
PORTION = 1 << 19
_ODD = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    h = h.copy()
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``n`` (at least)."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        held[0] = 1
        held = np.multiply.accumulate(held)
        _powers[base] = held
    return held


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts (one more
    entry than texts); a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    starts = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def portions(*texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and number of neighbouring rows whose texts come to about ``PORTION`` bytes, at
    least one row each, so that what is made of them at once stays small."""
    size = sum(pc.fill_null(pc.binary_length(t), 0).to_numpy(zero_copy_only=False).astype(np.int64) for t in texts)
    cuts = np.flatnonzero(np.diff(np.cumsum(size) // PORTION)) + 1
    edges = [0, *cuts.tolist(), len(size)]
    yield from ((a, b - a) for a, b in zip(edges, edges[1:]) if b > a)
    pa.default_memory_pool().release_unused()  # idle workers would keep it


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and each text's first word (one more
    entry than texts). Words never cross texts."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    inverse = pow(_ODD, -1, 2**64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_ODD, len(data))[:len(data)], out=sums[1:])
    h = (sums[end] - sums[begin]) * powers(inverse, len(data))[begin]
    return mix(h + (end - begin).astype(np.uint64)), np.searchsorted(begin, starts)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of ``width`` words of every text, as hashes,
    and where each text's set starts. A text of fewer words has its whole
    sequence as its one shingle; a text without words has none."""
    words, at = word_hashes(*utf8(texts))
    n = np.diff(at)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    h = np.zeros(len(words), np.uint64)
    for i in range(width):
        h = mix(h * np.uint64(3) + padded[i:i + len(words)] + np.uint64(i + 1))
    keep = np.ones(len(words), bool)
    text_of = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(words)) - at[:-1][text_of]
    keep[place > np.maximum(n[text_of] - width, 0)] = False
    for i in np.flatnonzero((n > 0) & (n < width)):  # short texts: only their own words count
        g = np.uint64(n[i])
        for w in words[at[i]:at[i + 1]]:
            g = mix(np.array([g * np.uint64(5) + w]))[0]
        h[at[i]] = g
    h, text_of = h[keep], text_of[keep]
    at = np.searchsorted(text_of, np.arange(len(n) + 1))
    for i in np.flatnonzero(np.diff(at) > 1):  # sorts in place, text by text
        h[at[i]:at[i + 1]].sort()
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text_of[1:] != text_of[:-1])
    return h[new], np.concatenate([[0], np.cumsum(new)])[at]
