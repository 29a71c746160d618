"""Payload statistics over request-log lines that arrive as a stream.

Two incremental forms:

- ``run_payload_stats``: exact running sums per base URL. Each micro-batch
  folds its lines into partial sums, merges them with the state published by
  the previous batch and publishes the merged state as its own partition, so a
  replayed batch rewrites the same result. Invalid lines are quarantined per
  batch. State is one row per base URL, so merging it costs little.
- ``run_hourly_payload_stats``: exact sums per base URL and hour of request
  time. Each micro-batch publishes the sums of its own lines and readers add
  them up, so lines count however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scriptorium.functions.stats import finish_stats, merge_stat_aggs
from scriptorium.operators import logs
from scriptorium.streaming.batches import (
    BATCH_COL,
    batch_ids,
    read_batches,
    run_until_caught_up,
    write_batch,
)


def run_payload_stats(
    log: DataFrame, state: str, quarantine: str, checkpoint: str
) -> StreamingQuery:
    """Fold the log lines available now into the running sums at ``state`` and stop."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        # Both passes read the few columns they need, which costs less than keeping whole rows.
        spark = batch.sparkSession
        write_batch(logs.invalid_log_lines(batch), quarantine, batch_id)
        partial = logs.partial_stats(logs.parsed_sizes(batch), "base_url")
        earlier = [b for b in batch_ids(spark, state) if b < batch_id]
        if earlier:
            previous = spark.read.parquet(state).where(F.col(BATCH_COL) == earlier[-1]).drop(BATCH_COL)
            partial = partial.unionByName(previous).groupBy("base_url").agg(*merge_stat_aggs())
        write_batch(partial, state, batch_id)

    return run_until_caught_up(log, checkpoint, fold)


def current_payload_stats(spark: SparkSession, state: str) -> DataFrame:
    """``base_url, min_bytes, max_bytes, mean_bytes, variance`` from the latest published state."""
    ids = batch_ids(spark, state)
    if not ids:
        schema = "base_url string, min_bytes bigint, max_bytes bigint, mean_bytes bigint, variance decimal(38,0)"
        return spark.createDataFrame([], schema)
    latest = spark.read.parquet(state).where(F.col(BATCH_COL) == ids[-1])
    return latest.select(
        "base_url", "min_bytes", "max_bytes", *finish_stats()
    )


def run_hourly_payload_stats(log: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Add the log lines available now to the sums per base URL and request hour, and stop.

    Each batch publishes the partial sums of its own lines. Readers add them
    up, so a line counts in its hour however late it arrives.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", F.col("logged_at")).cast("timestamp_ntz").alias("window_start")
        sizes = logs.parsed_sizes(batch.where(F.col("logged_at").isNotNull()), "logged_at")
        write_batch(logs.partial_stats(sizes, "base_url", hour), output, batch_id)

    return run_until_caught_up(log, checkpoint, publish)


def current_hourly_payload_stats(spark: SparkSession, output: str) -> DataFrame:
    """``base_url, window_start, requests, min_bytes, max_bytes, mean_bytes, variance``."""
    merged = read_batches(spark, output).groupBy("base_url", "window_start").agg(*merge_stat_aggs())
    return merged.select(
        "base_url",
        "window_start",
        F.col("n").cast("bigint").alias("requests"),
        "min_bytes",
        "max_bytes",
        *finish_stats(),
    )
