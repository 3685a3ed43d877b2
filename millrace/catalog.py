"""Table names, stored schemas and the Parquet store.

A store is a folder of append-only Parquet tables. It may sit on top of a
read-only base folder holding ``<name>.parquet`` snapshots, as a data set
delivered by another team does: reads see the base rows plus every part
appended since, and writes only ever add new files under the store folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

# Store layer: what loads leave behind.
STORE_TABLES = ("doc_registry", "run_log", "inspection_facts", "ncr_facts", "maintenance_facts")

STR = T.StringType()
LONG = T.LongType()
NTZ = T.TimestampNTZType()
DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "doc_registry": _schema(
        ("id", STR), ("source", STR), ("filename", STR), ("file_path", STR),
        ("checksum", STR), ("file_size_bytes", LONG), ("received_at", NTZ), ("metadata", STR),
    ),
    "run_log": _schema(
        ("run_id", LONG), ("document_id", STR), ("stage", STR), ("status", STR),
        ("error_message", STR), ("rows_attempted", LONG), ("rows_succeeded", LONG),
        ("rows_failed", LONG), ("started_at", NTZ), ("finished_at", NTZ), ("metadata", STR),
    ),
    "inspection_facts": _schema(
        ("inspection_id", STR), ("document_id", STR), ("site", STR), ("production_line", STR),
        ("supplier", STR), ("part_number", STR), ("part_description", STR),
        ("inspection_date", DATE), ("inspector", STR), ("result", STR),
        ("measurement_value", T.DecimalType(10, 4)), ("measurement_unit", STR),
        ("spec_min", T.DecimalType(10, 4)), ("spec_max", T.DecimalType(10, 4)), ("notes", STR),
        ("created_at", NTZ), ("updated_at", NTZ),
    ),
    "ncr_facts": _schema(
        ("ncr_id", STR), ("document_id", STR), ("linked_inspection_id", STR), ("site", STR),
        ("supplier", STR), ("part_number", STR), ("part_description", STR), ("severity", STR),
        ("status", STR), ("description", STR), ("root_cause", STR), ("corrective_action", STR),
        ("opened_at", NTZ), ("reviewed_at", NTZ), ("closed_at", NTZ),
        ("created_at", NTZ), ("updated_at", NTZ),
    ),
    "maintenance_facts": _schema(
        ("event_id", STR), ("document_id", STR), ("site", STR), ("machine_id", STR),
        ("machine_description", STR), ("event_type", STR), ("event_date", DATE),
        ("downtime_hours", T.DecimalType(6, 2)), ("technician", STR), ("description", STR),
        ("parts_replaced", STR), ("notes", STR), ("created_at", NTZ), ("updated_at", NTZ),
    ),
    # What was decided about each file when it was first seen, so that a rerun decides the same.
    "file_decisions": _schema(
        ("batch_id", STR), ("file_path", STR), ("checksum", STR), ("outcome", STR), ("document_id", STR),
    ),
    # Errors as data: one row per rejected input row.
    "rejects": _schema(
        ("batch_id", STR), ("document_id", STR), ("file_path", STR), ("kind", STR),
        ("row_num", LONG), ("error", STR), ("raw", STR),
    ),
    # One receipt per file handed to an ingestion job.
    "receipts": _schema(
        ("batch_id", STR), ("file_path", STR), ("success", T.BooleanType()), ("document_id", STR),
        ("document_type", STR), ("status", STR), ("rows_attempted", LONG), ("rows_succeeded", LONG),
        ("rows_failed", LONG), ("error", STR), ("message", STR),
    ),
    # One receipt per path handed to a mixed ingestion (CSV and documents).
    "path_receipts": _schema(
        ("batch_id", STR), ("file_path", STR), ("success", T.BooleanType()), ("document_id", STR),
        ("document_type", STR), ("rows_attempted", LONG), ("rows_succeeded", LONG),
        ("rows_failed", LONG), ("errors", T.ArrayType(STR)), ("message", STR),
    ),
}

# Primary key of each stored table.
KEYS = {
    "doc_registry": "id",
    "run_log": "run_id",
    "inspection_facts": "inspection_id",
    "ncr_facts": "ncr_id",
    "maintenance_facts": "event_id",
}

# Audit tables keep a folder for each batch, so a batch never reads what others wrote.
BATCH_TABLES = ("run_log", "file_decisions", "rejects", "receipts", "path_receipts")

# Fact table of each record kind.
FACT_TABLE = {"inspection": "inspection_facts", "ncr": "ncr_facts", "maintenance": "maintenance_facts"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One ``<name>.parquet`` table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores.

    A table stored as a few large row groups is read as a few splits, and
    every projection after the scan - the row cleaning of a load - would run
    on that few cores. Such an input is repartitioned round-robin (Spark sorts
    before a round-robin repartition, so a retried task gets the same rows).
    An input already read as many splits is returned as it is: large tables
    pay no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: same names, order and types; absent columns NULL."""
    have = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


class Store:
    """Append-only Parquet tables under ``root``, optionally layered over ``base``.

    ``base`` holds ``<name>.parquet`` snapshots that are never written. Every
    append goes to ``<root>/<name>/`` as new files, so a reader created after an
    append sees it and a reader created before does not.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _appended(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        except AnalysisException:
            return None

    def _base(self, name: str) -> DataFrame | None:
        if not self.base:
            return None
        try:
            return read_table(self.spark, self.base, name)
        except AnalysisException:
            return None

    def table(self, name: str) -> DataFrame:
        """All rows of a table, revised ones in their latest state."""
        rows, revised = self._first_written(name), self._revisions(name)
        if revised is None:
            return rows
        key = KEYS[name]
        latest = revised.groupBy(F.col(key).alias("_key")).agg(F.max("revision").alias("_last"))
        latest = revised.join(latest, (F.col(key) == F.col("_key")) & (F.col("revision") == F.col("_last")))
        kept = rows.join(revised.select(F.col(key).alias("_key")), F.col(key) == F.col("_key"), "left_anti")
        return kept.unionByName(conform(latest, SCHEMAS[name]))

    def _revisions(self, name: str) -> DataFrame | None:
        try:
            schema = T.StructType([*SCHEMAS[name].fields, T.StructField("revision", LONG)])
            return self.spark.read.schema(schema).parquet(f"{self.path(name)}_revisions")
        except AnalysisException:
            return None

    def revise(self, name: str, df: DataFrame) -> None:
        """Replace the rows of ``df`` by their key. Nothing stored is touched: the new rows are
        written beside it with a number one higher than the last revision's."""
        stored = self._revisions(name)
        last = stored.agg(F.max("revision")).first()[0] if stored is not None else None
        path = f"{self.path(name)}_revisions/revision={(last or 0) + 1}"
        conform(df, SCHEMAS[name]).write.mode("append").parquet(path)

    def _first_written(self, name: str) -> DataFrame:
        parts = [p for p in (self._base(name), self._appended(name)) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], SCHEMAS[name])
        if len(parts) == 1:
            return conform(parts[0], SCHEMAS[name]) if name in SCHEMAS else parts[0]
        base, extra = parts
        return conform(base, SCHEMAS[name]).unionByName(conform(extra, SCHEMAS[name]))

    def append(self, name: str, df: DataFrame) -> None:
        if name in BATCH_TABLES:
            raise ValueError(f"{name} is written batch by batch")
        conform(df, SCHEMAS[name]).write.mode("append").parquet(self.path(name))

    def _batch_path(self, name: str, batch_id: str) -> str:
        if not re.fullmatch(r"[\w.-]+", batch_id):
            raise ValueError(f"a batch id may hold letters, digits, '_', '.' and '-' only, got {batch_id!r}")
        return f"{self.path(name)}/batch_id={batch_id}"

    def batch(self, name: str, batch_id: str) -> DataFrame:
        """The rows of an audit table that one batch wrote; no other batch's files are read."""
        stored = T.StructType([f for f in SCHEMAS[name].fields if f.name != "batch_id"])
        try:
            rows = self.spark.read.schema(stored).parquet(self._batch_path(name, batch_id))
        except AnalysisException:
            rows = self.spark.createDataFrame([], stored)
        return conform(rows.withColumn("batch_id", F.lit(batch_id)), SCHEMAS[name])

    def append_batch(self, name: str, df: DataFrame, batch_id: str, keys: tuple[str, ...]) -> None:
        """Append the rows of ``df`` to an audit table under ``batch_id``, but for those whose
        ``keys`` the same batch wrote before, so that running a batch again adds nothing."""
        stored = self.batch(name, batch_id).select(*[F.col(k).alias(f"_s_{k}") for k in keys])
        same = [df[k].eqNullSafe(stored[f"_s_{k}"]) for k in keys]
        new = conform(df.join(stored, same, "left_anti"), SCHEMAS[name])
        new.drop("batch_id").write.mode("append").parquet(self._batch_path(name, batch_id))


def layered_store(spark: SparkSession, data_dir: str, root: str) -> Store:
    """A writable store at ``root`` that starts from the tables of ``data_dir``."""
    return Store(spark, root, base=data_dir)
