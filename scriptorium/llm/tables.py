"""Work tables and row samples shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.session import written as written


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with its rows numbered from 1 in ``order``, as column ``name``, without a sort in one task.

    Rows are sorted in ranges and written with their range and their place in
    it. The sizes of the ranges before complete the number.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order).select(F.struct(*df.columns).alias("row"), F.spark_partition_id().alias("part"), place.alias("place"))
    ranges = written(sorted_rows, "numbered")
    sizes = ranges.groupBy("part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each range, so a broadcast is bounded.
    starts = sizes.select(F.col("part").alias("range"), before.alias("before"))
    found = ranges.join(F.broadcast(starts), F.col("part") == F.col("range"))
    return found.select("row.*", (F.col("before") + F.col("place") + 1).alias(name))


def in_training_fold(doc_id: str) -> Column:
    """Condition for rows whose labels may be learned from; the others are held out."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 != 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id, text, label`` of up to ``per_class`` labelled training documents of each class.

    Rows are picked by a hash of their id, so the choice doesn't depend on
    partitioning. Only rows of the training fold are used.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("y")).where(
        F.col("y").isin(0, 1) & in_training_fold("id")
    )
    order = [F.xxhash64("id"), F.col("id")]
    picked = known.where("y = 1").orderBy(*order).limit(per_class).union(
        known.where("y = 0").orderBy(*order).limit(per_class)
    )
    # At most 2 * per_class rows of two numbers, so a broadcast is bounded.
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id")).select(
        "doc_id", "text", F.col("y").alias("label")
    )


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in pieces that never cut a run of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        border = int(np.searchsorted(keys, keys[-1]))
        if border or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, border)])
            held = []
        held.append(batch.slice(border))
    if held:
        yield pa.Table.from_batches(held)
