"""Removing long passages that occur more than once, by distributed prefix doubling.

Every byte position is named after the string that starts there. Names of strings of
one length, paired with those that follow at that offset, are sorted and ranked anew
as names of twice the length. A position whose name is unique drops out, since its
longer strings are unique too. After the last round the positions left start a string
of the full length that also starts elsewhere.

Few positions enter: a string that repeats also repeats its least 100-byte piece by
hash, and only strings whose least piece is not unique are followed. Equal strings have
the same least piece, so pieces are dealt to groups and each group is doubled by itself,
from the bytes around its pieces. Those are far smaller than a row for each position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import _ODD, mix, powers
from millrace.llm.work import bucketed, saved

#: Length of the strings named first; the full length is four times as much.
FIRST = 100
LENGTH = 4 * FIRST
#: Bytes of strings compared in one group of one task, on average, and the most that
#: share a piece there. Commoner pieces are followed position by position instead.
GROUP = 2 << 20
LARGEST = 6 << 20
_CODE = mix(np.arange(1, 257, dtype=np.uint64))  # each byte value on its own, whatever its case


def _names(data: np.ndarray) -> np.ndarray:
    """A hash of the ``FIRST`` bytes from each position on."""
    n = len(data) - FIRST + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODE[data] * powers(_ODD, len(data))[:len(data)])])
    return mix((sums[FIRST:] - sums[:n]) * powers(pow(_ODD, -1, 2**64), n)[:n])


def _slide(x: np.ndarray, width: int, least: bool) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours."""
    pick, have = (np.minimum if least else np.maximum), 1
    while have < width:
        step = min(have, width - have)
        x = pick(x[:len(x) - step], x[step:])
        have += step
    return x


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), np.uint8)


def _runs(g: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least piece of every string of the full length, as runs of neighbouring
    strings that have the same one: where each run starts and ends, and the piece."""
    least = _slide(g, LENGTH - FIRST + 1, True)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return first, np.append(first[1:], len(least)), least[first]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least pieces of a text's strings: how many places each has, and the bytes of
    the strings that hold it."""
    for b in batches:
        for mark, text, copies in zip(b.column("mark").to_pylist(), b.column("text"), b.column("copies").to_pylist()):
            g = _names(_bytes(text))
            width = LENGTH - FIRST + 1
            if len(g) < width:
                continue
            edge = np.zeros(width - 1, np.uint64)
            used = _slide(np.concatenate([edge, _slide(g, width, True), edge]), width, False) == g
            piece, n = np.unique(g[used], return_counts=True)
            first, end, own = _runs(g)
            size = np.bincount(np.searchsorted(piece, own), end - first + LENGTH, len(piece)).astype(np.int64)
            yield pa.record_batch([pa.array(np.full(len(n), mark)), pa.array(piece.view(np.int64)), pa.array(n * copies), pa.array(size)], names=["mark", "piece", "n", "size"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of neighbouring strings with the same least piece, where that repeats."""
    for b in batches:
        for mark, text, pieces in zip(*(b.column(c) for c in ("mark", "text", "pieces"))):
            data = _bytes(text)
            first, end, own = _runs(_names(data))
            some = np.flatnonzero(np.isin(own, np.array(pieces.as_py(), np.int64).view(np.uint64)))
            cut = [data[first[i]:end[i] + LENGTH - 1].tobytes() for i in some]
            yield pa.record_batch([pa.array(np.full(len(some), mark.as_py())), pa.array(own[some].view(np.int64)), pa.array(first[some]), pa.array(cut, pa.binary())],
                                  names=["mark", "piece", "at", "bytes"])


def _double(table: pa.Table) -> pa.Table:
    """Prefix doubling over the stretches of one group: the places whose string of the
    full length is there twice, as ranges ``first`` to ``last``."""
    cut = table.column("bytes").to_pylist()
    names = _names(np.frombuffer(b"".join(cut), np.uint8))
    size = np.array([len(c) for c in cut])
    starts, n = np.cumsum(size) - size, size - LENGTH + 1
    row = np.repeat(np.arange(len(cut)), n)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    step = FIRST
    while step < LENGTH:
        names = mix(names[:-step] + mix(names[step:] ^ np.uint64(step)))
        _, rank, times = np.unique(names[starts[row] + inside], return_inverse=True, return_counts=True)
        again = times[rank] > 1
        row, inside = row[again], inside[again]
        step *= 2
    new = np.ones(len(row) + 1, bool)
    new[1:-1] = (row[1:] != row[:-1]) | (inside[1:] != inside[:-1] + 1)
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    mark, at = (table.column(c).to_numpy()[row[first]] for c in ("mark", "at"))
    return pa.table({"mark": mark, "first": at + inside[first], "last": at + inside[last]})


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions to follow, with their first names: those of strings whose least piece
    repeats, and those that the next rounds look up from there."""
    for b in batches:
        for mark, text, copies, pieces in zip(*(b.column(c) for c in ("mark", "text", "copies", "pieces"))):
            g = _names(_bytes(text))
            least = _slide(g, LENGTH - FIRST + 1, True)
            at = np.flatnonzero(np.isin(least, np.array(pieces.as_py(), np.int64).view(np.uint64)))
            reach = np.zeros(len(g) + 1, np.int64)
            np.add.at(reach, at, 1)
            np.add.at(reach, at + LENGTH - FIRST + 1, -1)
            at = np.flatnonzero(np.cumsum(reach[:-1]))
            fixed = [pa.array(np.full(len(at), v.as_py())) for v in (mark, copies)]
            yield pa.record_batch([fixed[0], pa.array(at), fixed[1], pa.array(g[at].view(np.int64))], names=["mark", "at", "copies", "name"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        out = []
        for mark, text, copies, starts in zip(*(b.column(c) for c in ("mark", "text", "copies", "starts"))):
            data = _bytes(text)
            cover = np.zeros(len(data) + 1, np.int64)
            found = starts.as_py() or []
            if copies.as_py() > 1 and len(data) >= LENGTH:
                found = [{"first": 0, "last": len(data) - LENGTH}]
            np.add.at(cover, np.array([r["first"] for r in found], np.int64), 1)
            np.add.at(cover, np.array([r["last"] + LENGTH for r in found], np.int64), -1)
            gone = np.cumsum(cover)[:-1] > 0
            kept = data[~gone].tobytes()
            runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0
            out.append((mark.as_py(), len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)] if out else [pa.array([], k) for k in kinds],
                              names=["mark", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _spread(texts: DataFrame) -> DataFrame:
    """Prefix doubling with a row for each position, so that no group is too large:
    ``mark, at`` of the strings of the full length that are there twice."""
    ranks = saved(texts.mapInArrow(_enter, "mark long, at long, copies long, name long"), "ranks")
    size = FIRST
    while size < LENGTH:
        after = ranks.select("mark", (F.col("at") - size).alias("at"), F.col("name").alias("next"))
        pairs = ranks.join(after, ["mark", "at"])
        again = pairs.groupBy("name", "next").agg(F.sum("copies").alias("n"), F.min(F.xxhash64("mark", "at")).alias("rank")).where("n > 1")
        ranks = saved(pairs.join(again, ["name", "next"]).select("mark", "at", "copies", F.col("rank").alias("name")), "ranks")
        size *= 2
    return ranks


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` and ``kept``, its UTF-8 bytes without each one covered by a string of
    ``LENGTH`` bytes that starts anywhere else too, in the same text included.

    ``kept`` may end inside a character, so it is binary. A null text is empty. Equal
    texts are followed once. Other columns are ignored.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    named = docs.select(F.col(key).alias("doc_id"), F.xxhash64(own).alias("mark"), own.alias("text"))
    texts = bucketed(named.groupBy("mark").agg(F.first("text").alias("text"), F.count("*").alias("copies")), "mark", "texts")
    pieces = saved(texts.mapInArrow(_pieces, "mark long, piece long, n long, size long"), "pieces")
    twice = saved(pieces.groupBy("piece").agg(F.sum("n").alias("all"), F.sum("size").alias("bytes")).where("all > 1")
                  .select("piece", "bytes", (F.col("bytes") > LARGEST).alias("large")), "twice")
    held = {r.large: r.bytes for r in twice.groupBy("large").agg(F.sum("bytes").alias("bytes")).collect()}

    def entering(large: bool) -> DataFrame:
        own = pieces.join(twice.where(F.col("large") == large), "piece")
        return texts.join(own.groupBy("mark").agg(F.collect_set("piece").alias("pieces")), "mark")

    groups = held.get(False, 0) // GROUP + 1
    found = (
        entering(False).mapInArrow(_stretches, "mark long, piece long, at long, bytes binary")
        .groupBy(F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("group")).applyInArrow(_double, "mark long, first long, last long")
    )
    if True in held:
        found = found.union(_spread(entering(True)).select("mark", "at", "at"))
    starts = found.groupBy("mark").agg(F.collect_list(F.struct("first", "last")).alias("starts"))
    clean = texts.join(starts, "mark", "left").mapInArrow(
        _remove, "mark long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return named.select("doc_id", "mark").join(clean, "mark").drop("mark")
