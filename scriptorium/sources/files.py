"""Readers for corpora, request logs and case files stored as plain files.

Each reader returns the same columns as the matching table form, so every
operator runs on either. A missing path raises. Hidden files (names starting
with ``_`` or ``.``) are skipped, but for case folders, which include them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.functions.xmltext import decoded_xml


def decoded_file_name(meta_name: Column) -> Column:
    """The base name of a file as written; Spark's metadata name is URL-encoded."""
    return F.url_decode(F.replace(meta_name, F.lit("+"), F.lit("%2B")))


def _statuses(spark: SparkSession, pattern: str) -> list:
    """Files and folders that a pattern matches, hidden ones included, without checksum files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [status for status in found if not status.getPath().getName().endswith(".crc")]


def _with_hidden_folders(spark: SparkSession, path: str) -> list[str]:
    """``path`` and the folders at any depth below it whose names hide them from Spark's listing."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folders, level = [path], path.rstrip("/")
    while hadoop.Path(f"{level}/*").getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hadoop.Path(f"{level}/*")):
        folders += [s.getPath().toString() for s in _statuses(spark, f"{level}/[_.]*") if s.isDirectory()]
        level += "/*"
    return folders


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """``doc, line`` for every line of every text file under ``path``.

    Uses the line reader, which splits large files across tasks; a line ends
    at LF, CR or CRLF. The document is the file's base name. Files whose own
    name is hidden are skipped; the names of their folders play no part.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(_with_hidden_folders(spark, path))
    return lines.select(decoded_file_name(F.col("_metadata.file_name")).alias("doc"), F.col("value").alias("line"))


def read_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_id, path, file_name, body, n_bytes, added_at``: one row per text file."""
    files = spark.read.option("recursiveFileLookup", "true").option("wholetext", "true").text(path)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_path").alias("path"),
        decoded_file_name(F.col("_metadata.file_name")).alias("file_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_size").alias("n_bytes"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("added_at"),
    )


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """``log_file, line_no, line`` for a headerless request log (never the CSV reader).

    ``line_no`` is NULL: the line reader splits files across tasks and does not
    number lines.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("log_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def _hidden_files(spark: SparkSession, path: str) -> DataFrame | None:
    """The hidden files directly in ``path``, read inside tasks; None if there are none.

    Only their names pass through Spark's driver. Spark's own reader skips such
    files, so the tasks open them through Arrow's file systems (local, HDFS, S3,
    Google and Azure storage).
    """
    hidden = [
        (s.getPath().toString(), dt.datetime.fromtimestamp(s.getModificationTime() / 1000), s.getLen(), s.getPath().toUri().toASCIIString())
        for s in _statuses(spark, f"{path.rstrip('/')}/[_.]*")
        if s.isFile()
    ]
    if not hidden:
        return None

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, uri in enumerate(batch.column("uri").to_pylist()):
                system, name = fs.FileSystem.from_uri(uri)
                with system.open_input_file(name) as file:
                    content = pa.array([file.read()], pa.binary())
                columns = batch.slice(at, 1).columns[:3]
                yield pa.RecordBatch.from_arrays([*columns, content], names=["path", "modificationTime", "length", "content"])

    listed = spark.createDataFrame(hidden, "path string, modificationTime timestamp, length long, uri string")
    return listed.repartition(min(len(hidden), spark.sparkContext.defaultParallelism)).mapInArrow(opened, BINARY_FILE)


def read_case_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_id, path, file_name, modified_at, xml, n_bytes``: one row per file.

    Every regular file directly in ``path`` is read whatever its name; the
    folder is not searched recursively. ``xml`` is decoded as the file
    declares, and NULL when its bytes don't fit that encoding.
    """
    files = spark.read.format("binaryFile").load(path)
    hidden = _hidden_files(spark, path)
    if hidden is not None:
        files = files.unionByName(hidden)
    files = files.withColumn("file_name", F.substring_index("path", "/", -1))
    return files.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        "file_name",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        decoded_xml("content").alias("xml"),
        F.col("length").alias("n_bytes"),
    )


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line``: the lines of written text, in the order of its part files, numbered from 1.

    Each task numbers the lines of the file blocks it reads. The lengths of the
    blocks before complete the number, so nothing is sorted.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    blocks = lines.groupBy("block").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select(F.col("block").alias("of"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    # One small row for each block of up to 128 MB, so a broadcast is bounded.
    found = lines.join(F.broadcast(starts), F.col("block") == F.col("of"))
    return found.select((F.col("place") + F.col("shift") + 1).alias("line_no"), "line")
