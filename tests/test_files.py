"""File sources over real files the tests write: listing, digests and PDF text."""

import hashlib
import os
import tempfile

from millrace.sources import pdf


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def fake_pages(content: bytes) -> list[str]:
    """A stand-in extractor for the test: pages are split by form feeds;
    bytes that do not start with the made-up marker are a broken file."""
    if not content.startswith(b"FAKEPDF\n"):
        raise ValueError("not a document")
    return content[len(b"FAKEPDF\n"):].decode().split("\f")


def test_pdf_text_joins_pages_and_keeps_bad_files_as_rows(spark):
    folder = tempfile.mkdtemp(prefix="pdf-test-")
    # Made-up documents for the test.
    good = b"FAKEPDF\nNCR reference: NCR-1\fStatus: OPEN\f\fSite: Plant 1"
    _write(folder, "NCR-1.pdf", good)
    _write(folder, "broken.PDF", b"%%junk")
    _write(folder, "notes.txt", b"FAKEPDF\nnot a pdf by name")
    rows = {r.filename: r for r in pdf.pdf_text(spark, [folder], fake_pages).collect()}
    assert set(rows) == {"NCR-1.pdf", "broken.PDF"}
    ok = rows["NCR-1.pdf"]
    assert ok.text == "NCR reference: NCR-1\nStatus: OPEN\nSite: Plant 1\n"
    assert ok.extract_error is None
    assert ok.checksum == hashlib.sha256(good).hexdigest()
    assert ok.file_size_bytes == len(good)
    bad = rows["broken.PDF"]
    assert bad.text is None and "not a document" in bad.extract_error


def test_ranking_within_a_hot_group_matches_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from millrace.operators.ranking import row_number_within

    # One folder holds most rows; the others are small, and one is NULL.
    rows = [("hot", f"p{i:05d}") for i in range(3000)] + [("a", f"q{i}") for i in range(7)] + [(None, "z")]
    df = spark.createDataFrame(rows, "folder string, file_path string")
    got = {(r.folder, r.file_path): r.position
           for r in row_number_within(df, ["folder"], ["file_path"], "position", partitions=16).collect()}
    w = Window.partitionBy("folder").orderBy("file_path")
    want = {(r.folder, r.file_path): r.position
            for r in df.select("*", F.row_number().over(w).alias("position")).collect()}
    assert got == want
