"""Text of PDF files, extracted on the executors.

Spark has no PDF reader, so this is the one place where Python runs per
file: ``binaryFile`` reads each file into one cell, and ``mapInPandas`` hands
Arrow batches of files to an extractor that returns the text of each page.
A file whose extraction fails becomes a row with NULL text and the reason in
``extract_error``; it never fails the job. The content column is dropped in
the same task, so file bytes are never shuffled.

The extractor is a function ``bytes -> list[str]`` (one string per page).
By default the ``pypdf`` package is used when it is installed on the
executors; otherwise pass one in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PageExtractor = Callable[[bytes], list[str]]

DOC_TEXT_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("file_size_bytes", T.LongType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
    T.StructField("extract_error", T.StringType()),
])
META = ("file_path", "filename", "file_size_bytes", "checksum", "arrived_at")


def pypdf_pages(content: bytes) -> list[str]:
    """Page texts by ``pypdf``, imported on the executor that runs it."""
    import io

    from pypdf import PdfReader

    return [page.extract_text() or "" for page in PdfReader(io.BytesIO(content)).pages]


def join_pages(pages: list[str]) -> str:
    """The document text: every non-empty page followed by a newline."""
    return "".join(f"{p}\n" for p in pages if p)


def _extract(extractor: PageExtractor) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts, errors = [], []
            for content in b["content"]:
                try:
                    texts.append(join_pages(extractor(bytes(content))))
                    errors.append(None)
                except Exception as e:  # one bad file is a row with its reason, not a failed job
                    texts.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            out = b[list(META)].copy()
            out["text"] = texts
            out["extract_error"] = errors
            yield out

    return run


def pdf_text(spark: SparkSession, paths: list[str], extractor: PageExtractor | None = None,
             glob: str = "*.[pP][dD][fF]") -> DataFrame:
    """One row per PDF under ``paths``: file_path, filename, file_size_bytes,
    checksum (hex SHA-256 of the bytes), arrived_at (modification time), text
    and extract_error."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(paths)
    # Digest and metadata are computed JVM-side in the same scan; only the
    # extractor runs in Python, and content goes no further than that task.
    return files.select(
        F.col("path").alias("file_path"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("filename"),
        F.col("length").alias("file_size_bytes"),
        F.sha2(F.col("content"), 256).alias("checksum"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        F.col("content"),
    ).mapInPandas(_extract(extractor or pypdf_pages), DOC_TEXT_SCHEMA)
