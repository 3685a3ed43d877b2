"""Benchmark passages in documents, found by a prefix-filtered set join.

A window is a run of consecutive words of a benchmark item; a document holds it when
the same words follow each other there. Seen as the set of its shingles, a window that
occurs whole must have every one of them in the document, so a join on one is enough:
the rarest, counted over all documents. Its place in the window says where in the
document the window would start. What would not fit there is ruled out, and the words
of the rest are compared. All of it runs as SQL expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.work import saved

#: Words in a shingle; a window of fewer words is one shingle.
SHINGLE = 3
#: Windows (about 150 bytes each, whatever their words) that are broadcast at once.
BLOCK = 100_000


def words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    low = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(low, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _digest(some_words: Column) -> Column:
    return F.sha2(F.array_join(some_words, " "), 256)


def _windows(benchmark: DataFrame, text: str, item: str, width: int) -> DataFrame:
    """``window, size, grams, item``: the windows of all items and their shingles' hashes."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("w")).where("size(w) > 0")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1))))
    cut = items.select("item", "w", starts.alias("start")).select("item", F.slice("w", F.col("start"), width).alias("w"))
    places = F.sequence(F.lit(0), F.greatest(F.size("w") - SHINGLE, F.lit(0)))
    grams = F.transform(places, lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(SHINGLE)]))
    return cut.select(_digest(F.col("w")).alias("window"), F.size("w").alias("size"), grams.alias("grams"), "item")


def _places(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Every word's place in every document, with the hash of the shingle that starts there."""
    rows = docs.select("doc_id", "mark", "w", F.posexplode("w").alias("at", "word"))
    grams = [F.xxhash64(*[F.get("w", F.col("at") + k) for k in range(n)]) for n in lengths]
    return rows.select("doc_id", "mark", "w", "at", (F.explode(F.array(*grams)) if len(grams) > 1 else grams[0]).alias("gram"))


def _in_blocks(table: DataFrame, key: str) -> list[DataFrame]:
    """``table`` in parts of about ``BLOCK`` rows, each small enough to broadcast."""
    n = table.count() // BLOCK + 1
    return [F.broadcast(table.where(F.pmod(F.xxhash64(key, F.lit(n)), F.lit(n)) == i)) for i in range(n)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, text: str = "text",
                       key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_words``, ``spans`` (start and end of each
    run of words covered by windows of the benchmark, counted in words, end exclusive)
    and ``items`` (ids, as sorted strings, of the items with such windows).

    A window is ``width`` consecutive words of an item, or a shorter item's whole text.
    Null and empty texts have no words, on either side. An item without an id covers
    words but isn't listed; items with equal ids are one. Repeated documents each get
    their row. Other columns are ignored.
    """
    named = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("mark"))
    # Cut once: both joins below read the words, the last step only their number.
    cut = saved(named.select("doc_id", "mark", words(F.col("text")).alias("w")).withColumn("n_words", F.size("w").cast("long")), "words")
    windows = saved(_windows(benchmark, text, item, width), "windows")
    lengths = [r[0] for r in windows.select(F.least("size", F.lit(SHINGLE))).distinct().collect()] or [SHINGLE]

    grams = saved(windows.select(F.explode("grams").alias("gram")).distinct(), "grams")
    places = _places(cut, lengths)
    counts = _union([places.join(b, "gram").groupBy("gram").count() for b in _in_blocks(grams, "gram")])
    counts = saved(counts, "counts")
    # A shingle that no document holds rules its windows out.
    one_each = windows.groupBy("window").agg(F.first("size").alias("size"), F.first("grams").alias("grams"))
    rarest = saved(
        one_each.select("window", "size", F.posexplode("grams").alias("offset", "gram")).join(counts, "gram", "left")
        .groupBy("window", "size").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "gram", "offset")).alias("least"))
        .where("least.n > 0").select("window", "size", "least.gram", "least.offset"), "rarest")

    start = F.col("at") - F.col("offset")
    found = saved(_union([
        places.join(b, "gram")
        .where((start >= 0) & (start + F.col("size") <= F.size("w")))
        .where(_digest(F.slice("w", F.when(start >= 0, start + 1).otherwise(1), F.col("size"))) == F.col("window"))
        .select("doc_id", "mark", start.alias("start"), (start + F.col("size")).alias("end"), "window")
        for b in _in_blocks(rarest, "window")
    ]), "found")

    order = Window.partitionBy("doc_id", "mark").orderBy("start")
    runs = (
        found.groupBy("doc_id", "mark", "start").agg(F.max("end").alias("end"))
        .withColumn("before", F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("run", F.count_if(F.col("before").isNull() | (F.col("before") < F.col("start"))).over(order))
        .groupBy("doc_id", "mark", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id", "mark").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    items = (
        found.select("doc_id", "mark", "window").distinct().join(windows.select("window", "item").distinct(), "window")
        .groupBy("doc_id", "mark").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    same = [F.col("h.doc_id").eqNullSafe(F.col("i.doc_id")), F.col("h.mark") == F.col("i.mark")]
    hits = runs.alias("h").join(items.alias("i"), same).select(F.col("h.doc_id").alias("of"), F.col("h.mark").alias("of_mark"), "spans", "items")
    hits = saved(hits, "hits")
    return (
        cut.join(hits, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("of_mark")), "left")
        .select("doc_id", "n_words", F.coalesce("spans", F.expr("cast(array() AS array<struct<start: int, end: int>>)")).alias("spans"),
                F.coalesce("items", F.expr("cast(array() AS array<string>)")).alias("items"))
    )
