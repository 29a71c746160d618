"""Keep the case record table current as case files arrive.

Each micro-batch parses its files, quarantines the malformed ones, picks the
winning version of every case id within the batch, tags it and publishes the
resulting records, with the winner's ``modified_at, file_name, file_id``, as
the batch's partition of a record-versions table. The current record of an id
is its version with the greatest winner key over all published batches, so a
later batch replaces a record exactly when its file would win, a replayed batch
rewrites the same partition, and a reader never sees a half-applied batch.
Each batch costs work in proportion to its own files; the table of versions is
folded into one record per id only when it is read or compacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scriptorium.operators import cases
from scriptorium.plans import case_job
from scriptorium.streaming.batches import read_batches, run_until_caught_up, write_batch

WINNER_KEY = ("modified_at", "file_name", "file_id")


def run_case_index(
    files: DataFrame,
    versions: str,
    quarantine: str,
    checkpoint: str,
    *,
    annotations: DataFrame | None = None,
    gazetteer: DataFrame | None = None,
    label_map: dict[str, str] | None = None,
) -> StreamingQuery:
    """Apply the case files available now to the record versions at ``versions`` and stop.

    Entities come from stored tagger replies (``annotations``) or from a
    dictionary (``gazetteer``); exactly one is given. Run again after a stop to
    resume: finished files are skipped by the checkpoint.
    """
    if (annotations is None) == (gazetteer is None):
        raise ValueError("give exactly one of annotations and gazetteer")

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = cases.parse_case_files(batch).persist()
        try:
            write_batch(
                parsed.where(~F.col("well_formed")).select("file_id", "path", "file_name"),
                quarantine,
                batch_id,
            )
            winners = cases.winning_cases(parsed)
            found = case_job.case_entities(
                winners, annotations=annotations, gazetteer=gazetteer, label_map=label_map
            )
            write_batch(cases.case_records(winners, found, WINNER_KEY), versions, batch_id)
        finally:
            parsed.unpersist()

    return run_until_caught_up(files, checkpoint, apply)


def current_records(spark: SparkSession, versions: str) -> DataFrame:
    """One record per id: the published version whose file wins."""
    rows = read_batches(spark, versions)
    best = rows.groupBy("id").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in cases.RECORD_FIELDS]),
            F.struct(*[F.col(c) for c in WINNER_KEY]),
        ).alias("r")
    )
    return best.select("r.*")


def compact_records(spark: SparkSession, versions: str, snapshot: str) -> DataFrame:
    """Write the current records as a new snapshot table and return it as read back."""
    return case_job.write_records(current_records(spark, versions), snapshot)
