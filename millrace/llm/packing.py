"""Packing documents into fixed-length sequences as a cutting-stock problem.

A document longer than a sequence is cut into full sequences and a rest. The
lengths of all pieces, as a histogram of narrow classes, are the demand; a pattern
says how many pieces of each class fill one sequence. A linear program over
patterns finds how often to use each; new patterns are priced by a knapsack dynamic
program until none helps. Its size depends on the number of classes, not of
documents. Pieces are then ranked within their class, and the rank alone says which
sequence a piece goes to.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.llm.work import running_totals, saved

LENGTH = 2048
#: Lengths in one class; pieces are packed as if as long as the longest of their class.
STEP = 16
END = 1
#: Encoded words that a Python worker keeps at most.
HELD = 200_000


class _Words(dict):
    """Ids of words between plain spaces, as bytes. The tokenizer never joins across
    white space, so a text's ids are those of its words in a row."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.encoder = Tokenizer.from_file(path)
        case, pieces = self.encoder.normalizer, self.encoder.pre_tokenizer
        self.caseless = bool(case) and case.normalize_str("W") == "w"
        # Marks after a word that are encoded apart from it.
        self.marks = "".join(m for m in ",." if pieces and len(pieces.pre_tokenize_str("w" + m)) == 2)

    def _each(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.encoder.encode_batch_fast(words, add_special_tokens=False)]

    def _runs(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters only, encoded as one text, which is faster."""
        found = self.encoder.encode(" ".join(words), add_special_tokens=False)
        of = np.array(found.word_ids, np.int64)
        ids, at = np.array(found.ids, "<u4").tobytes(), np.searchsorted(of, np.arange(len(words) + 1)) * 4
        if len(of) and of[-1] == len(words) - 1:
            return [ids[a:b] for a, b in zip(at.tolist(), at[1:].tolist())]
        return self._each(words)

    def ids(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = [w for w in set(words) if w not in self]
        if not new:
            return b"".join(map(self.__getitem__, words))
        # Words that differ in a first capital or a mark at the end are encoded once.
        parts = {}
        for w in new:
            stem, mark = (w[:-1], w[-1]) if w and w[-1] in self.marks else (w, "")
            if stem.isalpha() and (stem.isascii() or normalize("NFC", stem.lower()).isalpha()):  # a letter can become one and a sign, which joins the mark
                if self.caseless and "A" <= stem[0] <= "Z":
                    stem = stem[0].lower() + stem[1:]
                parts[w] = (stem, mark) if mark else (stem,)
            else:
                parts[w] = (w,)
        need = {p for pair in parts.values() for p in pair if p not in self}
        letters = [p for p in need if p.isalpha()]
        other = [p for p in need if not p.isalpha()]
        found = dict(zip(letters + other, self._runs(letters) + self._each(other)))
        for w, pair in parts.items():
            if w not in found:
                found[w] = b"".join([found[p] if p in found else self[p] for p in pair])
        if len(self) < HELD:  # common words come early and stay
            self.update(found)
        return b"".join([found[w] if w in found else self[w] for w in words])


@functools.cache
def _words(path: str) -> _Words:
    return _Words(path)


def _cut(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(path)
        for b in batches:
            out = []
            for key, text in zip(b.column(0), b.column(1)):
                ids = words.ids(text.as_py() or "") + END.to_bytes(4, "little")
                n = len(ids) // 4
                out += [(key.as_py(), at, min(LENGTH, n - at), zlib.crc32(ids[4 * at:4 * (at + LENGTH)]), n) for at in range(0, n, LENGTH)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 5, names=names)
    return run


def patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each class in one sequence) and how often to use them, so
    that all of ``demand`` is served and few sequences are used. Class i takes i + 1 of
    ``len(demand)`` units."""
    room = len(demand)
    classes = np.flatnonzero(demand)
    size = classes + 1
    want = demand[classes] + np.random.default_rng(0).random(len(classes)) * 0.5  # distinct ratios, or pivots stall
    if not len(classes):
        return []
    basis = np.diag(room // size).astype(float)
    inverse = np.diag(1 / (room // size))
    use = inverse @ want
    for _ in range(20 * len(classes)):
        value = inverse.sum(axis=0)  # what one more piece of a class costs now
        best, last = np.zeros(room + 1), np.full(room + 1, -1)
        for r in range(int(size[0]), room + 1):  # the most valuable filling of r units
            n = np.searchsorted(size, r, "right")
            gain = best[r - size[:n]] + value[:n]
            k = gain.argmax()
            best[r], last[r] = (gain[k], k) if gain[k] > best[r - 1] + 1e-12 else (best[r - 1], -1)
        if best[room] <= 1.001:  # the program's optimum is then at most 0.1% better
            break
        new, r = np.zeros(len(classes)), room
        while r > 0:
            if last[r] < 0:
                r -= 1
            else:
                new[last[r]] += 1
                r -= size[last[r]]
        move = inverse @ new
        ratio = np.where(move > 1e-9, use / np.where(move > 1e-9, move, 1), np.inf)
        out = int(ratio.argmin())
        use = np.maximum(use - ratio[out] * move, 0)
        use[out] = ratio[out]
        basis[:, out] = new
        row = inverse[out] / move[out]
        inverse -= np.outer(move, row)
        inverse[out] = row
    left, found = demand[classes].astype(np.int64), []
    for k in np.argsort(-use, kind="stable"):
        # Rounded down, and never more than is left to serve.
        times = int(min(use[k] + 1e-6, np.min(left[basis[:, k] > 0] // basis[:, k][basis[:, k] > 0])))
        if times:
            found.append((basis[:, k].astype(np.int64), times))
            left -= found[-1][0] * times
    while left.any():  # what rounding left: the longest pieces that still fit
        new, r = np.zeros(len(classes), np.int64), room
        for k in range(len(classes) - 1, -1, -1):
            new[k] = min(left[k], r // size[k])
            r -= new[k] * size[k]
        times = int(np.min(left[new > 0] // new[new > 0]))
        found.append((new, times))
        left -= new * times
    full = []
    for new, times in found:
        whole = np.zeros(room, np.int64)
        whole[classes] = new
        full.append((whole, times))
    return full


def pack(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens``, and its place,
    ``sequence_id`` and ``offset``.

    ``tokenizer`` is the path of a tokenizers file on every machine. A document's ids are
    those of its text, then the end id; a null or empty text has only that. Repeated rows
    are packed each. Other columns are ignored.
    """
    pieces = saved(
        docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .mapInArrow(_cut(tokenizer), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
        .withColumns({"class": F.expr(f"(length - 1) div {STEP}"), "one": F.lit(1).cast("long")}), "pieces")
    demand = np.zeros(LENGTH // STEP, np.int64)
    for r in pieces.groupBy("class").count().collect():
        demand[r["class"]] = r["count"]
    # For each class: the first rank that a pattern takes, its pieces of the class, its first sequence.
    rules: dict[int, list[tuple[int, int, int]]] = {}
    sequence, taken = 0, np.zeros(len(demand), np.int64)
    for pattern, times in patterns(demand):
        for c in np.flatnonzero(pattern):
            rules.setdefault(int(c), []).append((int(taken[c]), int(pattern[c]), sequence))
        taken += pattern * times
        sequence += times
    table = {c: np.array(r, np.int64).T for c, r in rules.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kind, rank = b.column("class").to_numpy(), b.column("rank").to_numpy()
            found = np.zeros(len(kind), np.int64)
            for c in np.unique(kind):
                first, per, start = table[int(c)]
                own = rank[kind == c]
                k = np.searchsorted(first, own, "right") - 1
                found[kind == c] = start[k] + (own - first[k]) // per[k]
            yield b.append_column("sequence_id", pa.array(found))

    ranked = running_totals(pieces, "class", ["doc_id", "start", "ids_crc32"], "one", "rank")
    placed = ranked.mapInArrow(place, StructType([*ranked.schema.fields]).add("sequence_id", "long"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
