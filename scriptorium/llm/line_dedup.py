"""Removal of lines that many documents repeat.

Lines are compared by a 128-bit hash of their key: the line without white
space at both ends, A-Z in lower case. Hashes are range-partitioned together
with the document, sorted, and streamed once. A key held by a third of all
documents spreads over many partitions; the few keys that cross a partition
border are completed from one small summary row per border. The result is a
compressed bitmap of kept lines for each document that loses any, so texts
never travel with the comparison.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.session import checkpoint_root, written

WHITE = b" \t\n\x0b\x0c\r"
OCCURRENCE = "hi long, lo long, doc_id long, pos int"


def line_occurrences(min_length: int):
    """Function for ``mapInArrow``: one row per line whose key has ``min_length`` code points or more."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, ids, places = [], [], []
            texts = batch.column("text").cast(pa.binary())
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts.to_pylist(), strict=True):
                if doc_id is None or text is None or len(text) < min_length:
                    continue
                for pos, line in enumerate(text.split(b"\n")):
                    if len(line) >= min_length:
                        key = line.strip(WHITE)
                        if len(key) >= min_length and (key.isascii() or len(key.decode()) >= min_length):
                            hashes.append(xxhash.xxh3_128_digest(key.lower()))
                            ids.append(doc_id)
                            places.append(pos)
            pair = np.frombuffer(b"".join(hashes), ">i8").reshape(-1, 2).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(ids, pa.int64()), pa.array(places, pa.int32())],
                names=["hi", "lo", "doc_id", "pos"],
            )

    return lines


def _runs(hi: np.ndarray, lo: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each run of equal keys, and its number of documents, in sorted rows."""
    new_key = np.r_[True, (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])]
    new_doc = new_key | np.r_[True, doc[1:] != doc[:-1]]
    starts = np.flatnonzero(new_key)
    return starts, np.add.reduceat(new_doc, starts, dtype=np.int64)


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Sorted rows in pieces that never cut a run of equal keys."""
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("hi", "lo", "doc_id", "pos")]
        if held is not None:
            rows = [np.concatenate(pair) for pair in zip(held, rows, strict=True)]
        last = _runs(*rows[:3])[0][-1]
        if last:
            yield [c[:last] for c in rows]
        held = [c[last:] for c in rows]
    if held is not None:
        yield held


def _border_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last key of a partition with their documents."""
    first = last = None
    for hi, lo, doc, _ in _whole_runs(batches):
        starts, n_docs = _runs(hi, lo, doc)
        ends = [(int(hi[s]), int(lo[s]), int(n), int(doc[s])) for s, n in ((starts[0], n_docs[0]), (starts[-1], n_docs[-1]))]
        first, last = first or ends[0], ends[1]
    found = [] if first is None else [first] if first[:2] == last[:2] else [first, last]
    columns = list(zip(*found, strict=True)) or [()] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["hi", "lo", "n_docs", "top"])


def dropped_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id, pos`` of every line that its document loses.

    A key of ``min_length`` code points or more that ``min_docs`` documents
    hold stays only in the largest ``doc_id`` that holds it.
    """
    spark = docs.sparkSession
    order = [F.col("hi"), F.col("lo"), F.col("doc_id").desc()]
    # Finding the ranges reads a sample first, so the hashes are written before.
    lines = written(docs.select("doc_id", "text").mapInArrow(line_occurrences(min_length), OCCURRENCE), "line-hashes")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointing keeps the partitions as they were sorted, so borders found
    # in one pass hold in the next. Nothing is cached.
    checkpoint_root(spark)
    ranged = lines.repartitionByRange(parts, *order).sortWithinPartitions(*order, "pos").checkpoint()

    # Two rows per partition at most reach Spark's driver.
    totals: dict[tuple[int, int], tuple[int, int]] = {}
    for row in ranged.mapInArrow(_border_runs, "hi long, lo long, n_docs long, top long").collect():
        n, top = totals.get((row.hi, row.lo), (0, row.top))
        totals[row.hi, row.lo] = (n + row.n_docs, max(top, row.top))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hi, lo, doc, pos in _whole_runs(batches):
            starts, n_docs = _runs(hi, lo, doc)
            top = doc[starts].copy()
            for k in {0, len(starts) - 1}:
                whole = totals.get((int(hi[starts[k]]), int(lo[starts[k]])))
                if whole:
                    n_docs[k], top[k] = whole
            sizes = np.diff(np.r_[starts, len(hi)])
            lost = np.repeat(n_docs >= min_docs, sizes) & (doc != np.repeat(top, sizes))
            yield pa.RecordBatch.from_arrays([pa.array(doc[lost]), pa.array(pos[lost])], names=["doc_id", "pos"])

    return ranged.mapInArrow(decide, "doc_id long, pos int")


def pack_lines(positions: np.ndarray) -> bytes:
    """Compressed keep bitmap: a 0 bit for each dropped line; lines past its end are kept."""
    bits = np.ones((int(positions.max()) // 8 + 1) * 8, np.uint8)
    bits[positions] = 0
    return zlib.compress(np.packbits(bits).tobytes(), 6)


def unpack_lines(bitmap: bytes | None, n_lines: int) -> np.ndarray:
    """Keep flags of a document's lines from its bitmap; without one, all are kept."""
    keep = np.ones(n_lines, bool)
    if bitmap:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:n_lines]
        keep[: len(bits)] = bits == 1
    return keep


def keep_bitmaps(docs: DataFrame, min_length: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id, keep`` for every document that loses lines; ``keep`` is a compressed bitmap.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text is one empty line and loses nothing. Rows with a null ``doc_id`` are
    not compared. Rows that repeat a ``doc_id`` count as one document and are
    expected to hold the same text. An empty table gives no rows.
    """

    @F.pandas_udf("binary")
    def packed(positions):
        return positions.map(lambda p: pack_lines(np.asarray(p)))

    dropped = dropped_lines(docs, min_length, min_docs)
    return dropped.groupBy("doc_id").agg(F.collect_list("pos").alias("lines")).select("doc_id", packed("lines").alias("keep"))


def kept_text(text: str | None, bitmap: bytes | None) -> tuple[str, int, int]:
    """A text without its dropped lines, its number of lines before, and how many went."""
    text = text or ""
    n_lines = text.count("\n") + 1
    if not bitmap:
        return text, n_lines, 0
    keep = unpack_lines(bitmap, n_lines)
    lines = text.split("\n")
    return "\n".join([lines[i] for i in np.flatnonzero(keep)]), n_lines, int(n_lines - keep.sum())


def drop_repeated_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with repeated lines removed, plus ``n_lines`` and ``n_dropped``.

    The columns come as ``doc`` (a struct of all of ``docs``'s columns, which
    keeps any extra names apart), ``kept`` (the text), ``n_lines`` (before
    dropping) and ``n_dropped``.
    """
    bitmaps = keep_bitmaps(docs, min_length, min_docs)

    @F.pandas_udf("kept string, n_lines long, n_dropped long")
    def apply(text, keep):
        import pandas as pd

        rows = [kept_text(t, k) for t, k in zip(text, keep, strict=True)]
        return pd.DataFrame(rows, columns=["kept", "n_lines", "n_dropped"])

    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), F.col("text").alias("body"))
    joined = rows.join(bitmaps.withColumnRenamed("doc_id", "key"), F.col("id") == F.col("key"), "left")
    return joined.select("doc", apply("body", "keep").alias("r")).select("doc", "r.*")
