"""Search of a query set against all vectors, in blocks.

Vectors are dealt over blocks of bounded size, and so are the queries. Each
pair of a vector block and a query block is one cell, searched by one task
with the index it builds. The best of all cells are merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.llm.tables import whole_runs, written

# A search takes queries, their ids, vectors, their ids and k; it returns rows (query position, vector position, score).
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` of whole finite vectors, once per id, in double precision.

    Vectors that are null, empty, or hold null or non-finite components take
    no part, nor do vectors of another length than most.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).dropDuplicates(["vec_id"])
    rows = written(rows, "vectors")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def best_of_rows(row: np.ndarray, column: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best entries of each row, ties to the smaller id."""
    order = np.lexsort((ids[column], -score, row))
    ranked = row[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(ranked)])
    return order[np.arange(len(ranked)) - np.repeat(starts, sizes) < k]


def search_blocks(
    vectors: DataFrame, search: Search, k: int, score_type: str, every: int = 20, block: int = 8_192, queries: int = 4_096
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of all other vectors for each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``.
    """
    total = vectors.count()
    n_blocks, n_asked = math.ceil(total / block) or 1, math.ceil(total / every / queries) or 1
    dealt = F.xxhash64("vec_id")
    own_block, own_ask = F.pmod(dealt, F.lit(n_blocks)).alias("b"), F.pmod(dealt, F.lit(n_asked)).alias("a")
    every_block, every_ask = (F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>")) for n in (n_blocks, n_asked))
    data = vectors.select("vec_id", "vector", own_block, every_ask.alias("a"), F.lit(False).alias("query"))
    asked = vectors.where(F.col("vec_id") % every == 0)
    asked = asked.select("vec_id", "vector", every_block.alias("b"), own_ask, F.lit(True).alias("query"))
    cells = data.unionByName(asked).select((F.col("b") * n_asked + F.col("a")).alias("cell"), "query", "vec_id", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in whole_runs(batches, "cell"):
            cell = piece.column("cell").to_numpy()
            ids, query = piece.column("vec_id").to_numpy(), piece.column("query").to_numpy()
            flat = np.concatenate([c.flatten().to_numpy() for c in piece.column("vector").chunks])
            rows = flat.reshape(len(ids), -1)
            for one in np.unique(cell):
                asked, data = (cell == one) & query, (cell == one) & ~query
                if asked.any() and data.any():
                    q, v, score = search(rows[asked], ids[asked], rows[data], ids[data], k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[asked][q]), pa.array(ids[data][v]), pa.array(score)], names=["query_id", "vec_id", "score"]
                    )

    ordered = cells.repartitionByRange(n_blocks * n_asked, "cell").sortWithinPartitions("cell", "query", "vec_id")
    found = ordered.mapInArrow(run, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
