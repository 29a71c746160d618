"""Running n-gram counts over corpus files that arrive as a stream.

Each micro-batch publishes the counts of its own files as its partition of the
output table, and readers add them up. So a batch costs work in proportion to
its files, however many n-grams came before, and the current counts are there
after every batch. The checkpoint records which files are done, and a replayed
batch rewrites its own partition, so each file is counted exactly once across
stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scriptorium.operators import ngrams
from scriptorium.streaming.batches import read_batches, run_until_caught_up, write_batch


def run_ngram_counts(files: DataFrame, output: str, checkpoint: str, n: int = 2) -> StreamingQuery:
    """Count the files available now into ``output`` and stop; rerun to resume."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(ngrams.ngram_counts(ngrams.corpus_lines(batch), n), output, batch_id)

    return run_until_caught_up(files, checkpoint, publish)


def current_ngram_counts(spark: SparkSession, output: str) -> DataFrame:
    """``ngram, count``: the count of every n-gram over all published batches."""
    return read_batches(spark, output).groupBy("ngram").agg(F.sum("count").alias("count"))
