"""Row numbers within groups that stay correct and parallel when one group is huge.

``row_number()`` over a window partitioned by the group puts every row of a
group in one task, so a folder holding a third of all files would be numbered
by one core. Here the rows are range-partitioned by (group, order) instead, so
a hot group spans many partitions, and written to the shared working folder with
their place. The written slices, at most one row per slice and group, then give
every row its offset. Both steps read the same written rows: partitioning twice
would sample the boundaries twice, and the slices would not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir


def row_number_within(df: DataFrame, keys: list[str], order: list[str], name: str,
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: the 1-based rank of each row within its ``keys`` group by
    ``order`` ascending (ties broken arbitrarily, as ``row_number`` does)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    path = new_work_dir(spark, "ranked")
    placed.write.parquet(path)
    # The upper bits of a place are its slice.
    placed = spark.read.schema(placed.schema).parquet(path).withColumn("_slice", F.shiftright("_place", 33))
    group = [F.col(k).alias(f"_group_{k}") for k in keys]
    slices = placed.groupBy(*group, F.col("_slice").alias("_of")).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(*[f"_group_{k}" for k in keys]).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).drop("_rows", "_first")
    same = F.col("_slice") == F.col("_of")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_group_{k}"))
    return placed.join(slices, same).select(*df.columns, (F.col("_place") + F.col("_offset") + 1).alias(name))
