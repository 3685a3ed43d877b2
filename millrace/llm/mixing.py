"""Mixing sources to target weights.

The words of each source are laid end to end and cut into blocks of fixed length.
The mix is a row of slots, each for one block, written in shards. Every shard draws
how many slots each source gets from a multinomial distribution; what the draws of
all shards give a source too much goes to those that got too little. A source's
slots then walk through its blocks in pseudorandom order, all of them before any
comes again, and blocks are joined to slots by index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from millrace.llm.words import _SPACE, mix, utf8
from millrace.llm.work import running_totals, saved

BLOCK_WORDS = 64
SHARD_SLOTS = 8192


def _word_starts(data: np.ndarray) -> np.ndarray:
    inside = ~_SPACE[data]
    inside[1:] &= _SPACE[data[:-1]]
    return np.flatnonzero(inside)


def _counts(texts: pa.Array) -> np.ndarray:
    data, starts = utf8(texts)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    first[edges] = inside[edges]
    sums = np.concatenate([[0], np.cumsum(first)])
    return sums[starts[1:]] - sums[starts[:-1]]


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Runs of characters other than space and the controls 9 to 13; 0 for null."""
    return pa.array(np.concatenate([np.zeros(0, np.int64), *(_counts(texts.slice(k, 500)) for k in range(0, len(texts), 500))]))


def targets(sizes: list[int], weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> list[float]:
    """Words wanted of each source: all sizes together, shared by weight (the weights
    repeat), with no source above ``most`` times its size; others share the excess."""
    found, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    share = [weights[i % len(weights)] for i in range(len(sizes))]
    while open_:
        unit = left / sum(share[i] for i in open_)
        full = {i for i in open_ if share[i] * unit > most * sizes[i]}
        for i in full or open_:
            found[i] = float(most * sizes[i]) if full else share[i] * unit
        left -= sum(found[i] for i in full)
        open_ = open_ - full if full else set()
    return found


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of ``range(size)`` applied to ``index``, one for each
    seed: a Feistel network over the next power of four, walked until inside."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for r in range(4):
            left, right = right, left ^ (mix(right + seed[todo].astype(np.uint64) * np.uint64(8) + np.uint64(r)) & mask[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def plan(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: its key, ``mark`` (a hash of its text), ``size`` and
    ``taken`` (words there and in the mix), its source's ``source_size`` and ``target``,
    and ``runs``, how often the mix takes each stretch of its words: structs ``start,
    length, times``.

    Sources are ranked by code point, null last. They are a short list, with a weight
    each: one row of each comes to the driver. Rows without words take no part. The
    same rows give the same mix, in whatever order or partitions they come. Other
    columns are ignored.
    """
    rows = saved(docs.select(
        F.col(key).alias("doc_id"), F.xxhash64(text).alias("mark"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size")), "sizes")
    found = {r.source: r.n for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = np.array([found[s] for s in names], np.int64)
    wanted = targets(sizes.tolist())
    blocks = -(-sizes // BLOCK_WORDS)
    slots = np.rint(blocks * np.array(wanted) / np.maximum(sizes, 1)).astype(np.int64)
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(s, i, int(n), float(t)) for i, (s, n, t) in enumerate(zip(names, sizes, wanted))], "name string, s long, source_size long, target double")
    rows = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    if not slots.sum():
        return rows.select("doc_id", "mark", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"),
                           F.expr("cast(array() AS array<struct<start: long, length: long, times: long>>)").alias("runs"))

    total, share = int(slots.sum()), slots / slots.sum()

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for shard in b.column(0).to_pylist():
                n = np.random.default_rng([seed, shard]).multinomial(min(SHARD_SLOTS, total - shard * SHARD_SLOTS), share)
                yield pa.record_batch([pa.array(np.full(len(n), shard)), pa.array(np.arange(len(n))), pa.array(n)], names=["shard", "s", "n"])

    shards = spark.range(-(-total // SHARD_SLOTS)).mapInArrow(draw, "shard long, s long, n long")
    shards = running_totals(shards, "s", ["shard"], "n", "before")
    drawn = np.zeros(len(names), np.int64)
    for r in shards.groupBy("s").agg(F.sum("n").alias("n")).collect():
        drawn[r.s] = r.n
    over = np.concatenate([[0], np.cumsum(np.maximum(drawn - slots, 0))])
    under = np.concatenate([[0], np.cumsum(np.maximum(slots - drawn, 0))])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for s, n, before in zip(*(b.column(c).to_pylist() for c in ("s", "n", "before"))):
                at, of = np.arange(before, before + n), np.full(n, s)
                spare = at >= slots[s]
                rank = at[spare] - slots[s] + over[s]
                of[spare] = np.searchsorted(under, rank, "right") - 1
                at[spare] = drawn[of[spare]] + rank - under[of[spare]]
                size = blocks[of]
                block = permuted(at % size, size, mix((of * 1_000_003 + at // size * 7919 + seed).astype(np.uint64)) >> np.uint64(8))
                yield pa.record_batch([pa.array(of), pa.array(block)], names=["s", "block"])

    times = shards.mapInArrow(fill, "s long, block long").groupBy("s", "block").agg(F.count("*").alias("times"))
    placed = saved(running_totals(rows.where("size > 0"), "s", ["doc_id", "mark"], "size", "at"), "placed")
    cut = placed.select("s", "at", "size", F.explode(F.expr(f"sequence(at div {BLOCK_WORDS}, (at + size - 1) div {BLOCK_WORDS})")).alias("block"))
    start = F.greatest(F.col("block") * BLOCK_WORDS - F.col("at"), F.lit(0))
    end = F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("at"), "size")
    runs = (
        cut.join(times, ["s", "block"]).select("s", "at", start.alias("start"), (end - start).alias("length"), "times")
        .groupBy("s", "at").agg(F.sum(F.expr("length * times")).alias("taken"), F.array_sort(F.collect_list(F.struct("start", "length", "times"))).alias("runs"))
    )
    columns = ["doc_id", "mark", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "runs"]
    empty = rows.where("size = 0").withColumns({"taken": F.lit(0).cast("long"), "runs": F.lit(None).cast(runs.schema["runs"].dataType)})
    return placed.join(runs, ["s", "at"], "left").select(columns).union(empty.select(columns))


@F.arrow_udf(StringType())
def taken_text(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The stretches of each text that the mix takes: those taken at all, in order, then
    those taken twice, and so on. Neighbouring stretches keep the white space between them."""
    out = []
    for text, own in zip(texts.to_pylist(), runs.to_pylist()):
        raw = (text or "").encode()
        starts = np.append(_word_starts(np.frombuffer(raw, np.uint8)), len(raw))
        parts: list[list[int]] = []
        for again in range(max((r["times"] for r in own), default=0)):
            for r in own:
                if r["times"] > again:
                    if parts and r["start"] and parts[-1][1] == r["start"]:
                        parts[-1][1] += r["length"]
                    else:
                        parts.append([r["start"], r["start"] + r["length"]])
        out.append("\n".join((raw if (a, b) == (0, len(starts) - 1) else raw[starts[a]:starts[b]].rstrip()).decode() for a, b in parts))
    return pa.array(out, pa.string())


def mixed(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """The mix as documents: every row of which words are taken, with those words as its
    text, repeated as often as the mix repeats them; other columns stay as they are. Rows
    equal in key and text count as one row that holds the words taken of each."""
    runs = plan(docs, text, key, source).where("taken > 0").groupBy(F.col("doc_id").alias("of"), F.col("mark").alias("of_mark")).agg(
        F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"))
    # Each row is kept whole in one column, so its own columns may have any names.
    once = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.xxhash64(text).alias("mark")).dropDuplicates(["id", "mark"])
    found = once.join(runs, F.col("id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("of_mark")))
    return found.select(F.col("row").withField(text, taken_text(F.col("row")[text], F.col("runs"))).alias("row")).select("row.*")
