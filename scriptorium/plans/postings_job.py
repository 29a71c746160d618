"""Stored postings that take in batches of new and changed cases.

Each run adds one segment: the postings of its records, and the ids they
belong to. Nothing stored before is read or written again, so a run costs work
in proportion to its own records. A reader leaves out the postings of ids that
a later segment holds, so terms of replaced records stop matching. Running a
segment again replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators.search import build_postings
from scriptorium.streaming.batches import BATCH_COL, read_batches, write_batch


def add_postings(records: DataFrame, path: str, run: int) -> None:
    """Store the postings of ``records`` as segment ``run`` at ``path``; they replace those of earlier segments with the same ids.

    ``records`` is read twice, so it should be a stored table. The ids are
    written last: until then, readers see the segments before.
    """
    write_batch(build_postings(records), f"{path}/terms", run)
    write_batch(records.select("id"), f"{path}/ids", run)


def current_postings(spark: SparkSession, path: str) -> DataFrame:
    """``field, term, id, tf`` of the newest stored record of every id."""
    newest = read_batches(spark, f"{path}/ids").groupBy("id").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return read_batches(spark, f"{path}/terms").join(newest, ["id", BATCH_COL]).select("field", "term", "id", "tf")


def compact_postings(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the current postings as the only segment at ``new_path``, once replaced ones take up much of the old."""
    ids = read_batches(spark, f"{path}/ids").select("id").distinct()
    write_batch(current_postings(spark, path), f"{new_path}/terms", 0)
    write_batch(ids, f"{new_path}/ids", 0)
