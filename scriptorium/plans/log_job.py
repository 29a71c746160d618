"""The log statistics job: raw lines in, one text file of statistics out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scriptorium.operators import logs
from scriptorium.sources.files import read_log_lines


def run_payload_stats(
    spark: SparkSession,
    log: str | DataFrame,
    output_path: str | None,
    *,
    quarantine_path: str | None = None,
    on_error: str = "drop",
    table_path: str | None = None,
) -> DataFrame:
    """Compute payload statistics per base URL and write them as text.

    ``log`` is a folder of headerless log files or a table with a ``line``
    column. Invalid lines are written to ``quarantine_path`` with their reason;
    with ``on_error='fail'`` any invalid line stops the job instead. The
    statistics go to one text file of ``<url>,<min>B,<max>B,<mean>B,<variance>B``
    lines in no set order. The aggregation keeps its parallelism: only the
    small result is gathered into one partition for writing. With
    ``table_path`` the statistics are also kept there as a Parquet table,
    from which the text is written and which is returned.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    frame = log if isinstance(log, DataFrame) else read_log_lines(spark, log)
    if "log_id" not in frame.columns:
        frame = frame.withColumn("log_id", frame["line_no"])
    if on_error == "fail":
        bad = logs.invalid_log_lines(frame).limit(1).collect()
        if bad:
            raise ValueError(f"invalid log line: {bad[0]['line']!r} ({bad[0]['reason']})")
    if quarantine_path is not None:
        logs.invalid_log_lines(frame).write.mode("errorifexists").parquet(quarantine_path)
    stats = logs.payload_stats(frame)
    if table_path is not None:
        stats.write.mode("errorifexists").parquet(table_path)
        stats = spark.read.parquet(table_path)
    if output_path is not None:
        logs.format_payload_stats(stats).repartition(1).write.mode("errorifexists").text(output_path)
    return stats
