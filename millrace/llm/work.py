"""Work tables and the connected components of links kept in them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.session import new_work_dir, saved


def bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """As ``saved``, but bucketed by ``key``: joins on it don't shuffle these rows again."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(parts, key).option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (longs ``a``, ``b``): the
    smallest node that it reaches.

    Alternates two rewirings until nothing changes: every node's larger
    neighbours are tied to its smallest neighbour, then its smaller ones are.
    The number of links never grows and the rounds grow with the logarithm of
    the largest component. A node with very many links costs one partial row per
    task in the aggregations; the joins are ones that Spark can split.
    """
    links = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = saved(
            links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least).distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.union(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))


def keep_rows(docs: DataFrame, key: str, mark: Column, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``found`` (``doc_id, mark, kept``, a row for each) keeps.

    ``mark`` tells texts with the same key apart. Rows equal in both are
    interchangeable: one of them stays if any is kept.
    """
    special = saved(
        found.groupBy("doc_id", "mark").agg(F.max("kept").alias("stays"), F.count("*").alias("same"))
        .where("NOT stays OR same > 1").select(F.col("doc_id").alias("of"), F.col("mark").alias("of_mark"), "stays"),
        "dropped",
    )
    # Each row is kept whole in one column, so its own columns may have any names.
    tagged = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), mark.alias("mark")).join(
        special, F.col("id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("of_mark")), "left")
    single = tagged.where("of_mark IS NULL").select("row.*")
    return single.unionByName(tagged.where("stays").dropDuplicates(["of", "of_mark"]).select("row.*"))


def running_totals(df: DataFrame, group: str, order: list[str], amount: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over the rows of the same ``group``
    that come before, by ``order``; ties come in any order, but in a fixed one.

    Rows are range-partitioned by group and order and written with the totals of
    their own slice, so a huge group spans many tasks. The slices' sums, a row for
    each slice and group, then give every slice its offset.
    """
    def add(batches):
        before, part = 0, TaskContext.get().partitionId()
        for rows in batches:
            sums = np.cumsum(rows.column(amount).to_numpy(zero_copy_only=False))
            yield rows.append_column("_before", pa.array(before + np.concatenate([[0], sums[:-1]]).astype(np.int64)[:len(sums)])) \
                .append_column("_slice", pa.array(np.full(len(sums), part, np.int64)))
            before += int(sums[-1]) if len(sums) else 0

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
    placed = saved(ranged.mapInArrow(add, StructType([*df.schema.fields]).add("_before", "long").add("_slice", "long")), "placed")
    slices = placed.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_of")).agg(F.min("_before").alias("_first"), F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)) - F.col("_first")).drop("_sum", "_first")
    found = placed.join(slices, (F.col("_slice") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
    return found.select(*df.columns, (F.col("_before") + F.col("_offset")).alias(name))


def joined_digests(df: DataFrame, group: str, order: str, piece: str, between: str) -> DataFrame:
    """``group, sha256`` (lower-case hex): the digest of each group's strings ``piece`` by
    ``order``, with ``between`` in between. Strings are hashed as they stream past, so a
    group of any size takes no memory; no group may be null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for b in batches:
            names, found = [], []
            for name, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if name != last:
                    if digest:
                        names.append(last)
                        found.append(digest.hexdigest())
                    last, digest = name, hashlib.sha256()
                else:
                    text = between + text
                digest.update(text.encode())
            yield pa.record_batch([pa.array(names, b.schema.field(0).type), pa.array(found, pa.string())], names=[group, "sha256"])
            kind = b.schema.field(0).type
        if digest:
            yield pa.record_batch([pa.array([last], kind), pa.array([digest.hexdigest()])], names=[group, "sha256"])

    sorted_ = df.repartition(group).sortWithinPartitions(group, order).select(group, piece)
    return sorted_.mapInArrow(run, StructType([df.schema[group]]).add("sha256", "string"))
