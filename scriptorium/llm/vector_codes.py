"""Short codes for vectors: the nearest codebook entry for each part of a vector.

Components become integers, and all work on them is exact. Parts and entries
are padded with zeros and go through an integer Walsh-Hadamard transform, which
keeps distances up to a known factor and gathers most of a part in its first
coefficients. Squared differences are summed coefficient by coefficient, from
the fewest sign changes to the most, and an entry is dropped as soon as its
sum exceeds the distance of an entry already measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.tables import written

SCALE = 256
ROWS = 4_096  # vectors compared with a codebook at a time
SALTS = 32  # shares of a label that holds many vectors


def walsh(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1), kind="stable")]


def transformed(parts: np.ndarray) -> np.ndarray:
    """Coefficients of each row, padded with zeros to a power of two."""
    width = parts.shape[1]
    return parts @ walsh(1 << (width - 1).bit_length())[:, :width].T


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of the ``entries`` to each part, ties to the lower one, and its squared distance."""
    rows, marks = transformed(parts), transformed(entries)
    size = rows.shape[1]
    sums = (rows[:, :1] - marks[:, 0]) ** 2
    first = sums.argmin(axis=1)
    bound = ((rows - marks[first]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for c in range(1, size):
        sums = sums + (rows[row, c] - marks[entry, c]) ** 2
        left = sums <= bound[row]
        row, entry, sums = row[left], entry[left], sums[left]
    # Rows and entries are still in order, and no row has lost its first entry.
    starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else row
    least = np.minimum.reduceat(sums, starts) if len(row) else sums
    best = np.flatnonzero(sums == least[row])
    best = best[np.unique(row[best], return_index=True)[1]]
    return entry[best], least // size


def _integers(vectors: pa.Array, parts: int) -> Iterator[np.ndarray]:
    """Blocks of (vector, part, component) in integers."""
    for at in range(0, len(vectors), ROWS):
        block = vectors.slice(at, ROWS)
        flat = block.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield np.floor(SCALE * flat).astype(np.int64).reshape(len(block), parts, -1)


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them; unused entries stay.

    Each task sums its own parts, and the driver gets one number for each
    component of a codebook.
    """
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for block in _integers(batch.column("vector"), parts):
                for p in range(parts):
                    slot = p * entries + nearest(block[:, p], books[p])[0]
                    np.add.at(sums, slot, block[:, p])
                    counts += np.bincount(slot, minlength=len(counts))
        used = np.flatnonzero(counts)
        place = (used[:, None] * width + np.arange(width)).ravel()
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))], names=["place", "total", "n"]
        )

    summed = vectors.select("vector").mapInArrow(run, "place long, total long, n long").groupBy("place")
    new = books.copy().ravel()
    for row in summed.agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n")).collect():
        new[row.place] = int(row.total) // row.n
    return new.reshape(books.shape)


def coded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: two hex digits for each part's entry, and the sum of the squared distances."""
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], []
            for block in _integers(batch.column("vector"), parts):
                found = [nearest(block[:, p], books[p]) for p in range(parts)]
                text = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                codes += [text[at : at + 2 * parts] for at in range(0, len(text), 2 * parts)]
                errors.append(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(np.concatenate(errors or [np.zeros(0, np.int64)]))],
                names=["vec_id", "label", "code", "error"],
            )

    types = {field.name: field.dataType.simpleString() for field in vectors.schema}
    return vectors.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def whole_vectors(embeddings: DataFrame, parts: int) -> DataFrame:
    """``vec_id, label, vector`` of the vectors that can be coded.

    Vectors that are null, empty, or hold null or non-finite components take
    no part, nor do vectors of another length than most. The same goes for
    components of 2**17 or more in size, whose distances may not fit 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2**17))
    rows = embeddings.where((F.size("embedding") > 0) & finite).select("vec_id", "label", F.col("embedding").alias("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length and length.n % parts:
        raise ValueError(f"vectors of {length.n} components can't be cut into {parts} equal parts")
    return rows.where(F.size("vector") == (length.n if length else 0))


def compress(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for every vector that can be coded.

    Each part has a codebook of up to ``entries`` (at most 256) entries. They
    start as the parts of the vectors with the smallest ids and are refined in
    ``rounds``. ``error`` is a vector's squared distance from what its code
    stands for, and ``label_error`` the total over all vectors with its label.
    The digest names the codebooks that the codes belong to.

    ``whole_vectors`` says which vectors take no part. Null labels count as
    one label. Repeated rows are coded each; a null ``vec_id`` comes last in
    the order of ids. Other columns are ignored, an empty table gives no rows.
    """
    vectors = whole_vectors(embeddings, parts)
    start = [row.vector for row in vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()]
    books = np.floor(SCALE * np.array(start, np.float64)).astype(np.int64).reshape(len(start), parts, -1 if start else 1).transpose(1, 0, 2)
    for _ in range(rounds if start else 0):
        books = refined(vectors, books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    codes = written(coded(vectors, books), "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    totals = totals.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<bigint>")))
    salted = codes.withColumn("share", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)))
    joined = salted.join(totals, F.col("label").eqNullSafe(F.col("of")) & (F.col("share") == F.col("salt")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
