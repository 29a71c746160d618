"""Payload-size statistics over raw request-log lines.

A *log* DataFrame has a ``line`` column holding ``base_url,endpoint,method,size``
and, for the table form, ``log_id, log_file, line_no, logged_at,
received_at``. Statistics are exact: counts and decimal sums merge by addition,
so every aggregation is partial on the map side and a base URL that carries a
third of all lines still costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.logline import ends_in_plain_size, first_field, last_field, log_fields, size_to_bytes
from scriptorium.functions.stats import EXACT, finish_stats, floor_mean, partial_stat_aggs, upper_limit

STATS_COLUMNS = ["min_bytes", "max_bytes", "mean_bytes", "variance"]


def parse_log(log: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields, base_url, size_text, bytes`` and the invalid ``reason``.

    ``reason`` is ``blank`` for a line with no non-empty field, ``bad_size``
    when the last field is not a valid size, else NULL.
    """
    fields = log_fields(F.col(line_col))
    parsed = log.withColumn("fields", fields)
    parsed = parsed.withColumns(
        {
            "base_url": first_field(F.col("fields")),
            "size_text": last_field(F.col("fields")),
        }
    )
    parsed = parsed.withColumn("bytes", size_to_bytes(F.col("size_text")))
    return parsed.withColumn(
        "reason",
        F.when(F.col("fields").isNull(), F.lit("blank")).when(
            F.col("bytes").isNull(), F.lit("bad_size")
        ),
    )


def log_records(log: DataFrame) -> DataFrame:
    """One parsed row per log row: ``log_id, log_file, line_no, base_url, size_text, bytes``."""
    return parse_log(log).select("log_id", "log_file", "line_no", "base_url", "size_text", "bytes")


def invalid_log_lines(log: DataFrame) -> DataFrame:
    """Quarantine: ``log_id, log_file, line_no, line, reason`` for unusable rows.

    Most lines end in a plain size. One look tells them apart, so that only the
    others are parsed.
    """
    return (
        parse_log(log.where(~ends_in_plain_size(F.col("line"))))
        .where(F.col("reason").isNotNull())
        .select("log_id", "log_file", "line_no", "line", "reason")
    )


def valid_sizes(log: DataFrame, *keep: str) -> DataFrame:
    """``base_url, bytes`` (plus ``keep``) for the lines the statistics use."""
    return parse_log(log).where(F.col("bytes").isNotNull()).select("base_url", "bytes", *keep)


def partial_stats(sizes: DataFrame, *keys: Column | str) -> DataFrame:
    """Mergeable sums of ``bytes`` per ``keys`` that have a valid size; see ``partial_stat_aggs``."""
    return sizes.groupBy(*keys).agg(*partial_stat_aggs(F.col("bytes"))).where(F.col("n") > 0)


def size_stats(sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Exact ``n, min, max, mean, variance`` of ``bytes`` per ``keys``.

    Rows whose ``bytes`` is NULL are ignored by every aggregate, and keys left
    with no valid row are dropped after the aggregation, so the size parsing
    runs once, after any repartitioning of the raw lines, instead of also in
    a filter pushed down to the scan.
    """
    return partial_stats(sizes, *keys).select(
        *keys,
        F.col("n").alias("requests"),
        "min_bytes",
        "max_bytes",
        *finish_stats(),
    )


def parsed_sizes(log: DataFrame, *keep: str) -> DataFrame:
    """``base_url, bytes`` (plus ``keep``) for every line; ``bytes`` is NULL when invalid."""
    return parse_log(log).select("base_url", "bytes", *keep)


def payload_stats(log: DataFrame) -> DataFrame:
    """``base_url, min_bytes, max_bytes, mean_bytes, variance`` per base URL.

    Mean is floor(S/n) and variance floor((n*Q - S*S)/(n*n)), both exact.
    """
    return size_stats(parsed_sizes(log), ["base_url"]).select("base_url", *STATS_COLUMNS)


def format_payload_stats(stats: DataFrame) -> DataFrame:
    """``line``: ``<url>,<min>B,<max>B,<mean>B,<variance>B`` in plain decimal."""
    return stats.select(
        F.concat_ws(
            ",",
            F.col("base_url"),
            *[F.concat(F.col(c).cast("string"), F.lit("B")) for c in STATS_COLUMNS],
        ).alias("line")
    )


def payload_summary(log: DataFrame) -> DataFrame:
    """``base_url, requests, total_bytes, min_bytes, max_bytes`` per base URL."""
    return (
        parsed_sizes(log)
        .groupBy("base_url")
        .agg(
            F.count("bytes").alias("requests"),
            F.sum(F.col("bytes").cast(EXACT)).cast(EXACT).alias("total_bytes"),
            F.min("bytes").alias("min_bytes"),
            F.max("bytes").alias("max_bytes"),
        )
        .where(F.col("requests") > 0)
    )


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per ``log_id``; rows sharing an id are identical copies.

    Deduplication is a partial aggregate: copies that land in the same task
    collapse before the shuffle.
    """
    return log.dropDuplicates(["log_id"])


def payload_stats_dedup(log: DataFrame) -> DataFrame:
    """``payload_stats`` counting each delivered line once."""
    return payload_stats(dedup_log(log))


def endpoint_payload_stats(log: DataFrame) -> DataFrame:
    """Statistics per ``base_url, endpoint, method`` for lines of four or more fields.

    The method is the second-to-last field and the endpoint everything between
    the base URL and the method, rejoined with commas.
    """
    parsed = parse_log(log)
    wide = F.size("fields") >= 4
    keyed = parsed.select(
        "base_url",
        F.when(wide, F.array_join(F.slice("fields", 2, F.size("fields") - 3), ",")).alias("endpoint"),
        F.when(wide, F.element_at("fields", -2)).alias("method"),
        F.when(wide, F.col("bytes")).alias("bytes"),
    )
    return size_stats(keyed, ["base_url", "endpoint", "method"])


def payload_quantiles(log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``base_url, p50, p90, p99``: approximate percentiles of payload size.

    Each value is an observed size whose rank is within ``n / accuracy`` of
    the exact rank; the sketch is a fixed-size partial aggregate.
    """
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        parsed_sizes(log)
        .groupBy("base_url")
        .agg(q.alias("p"))
        .where(F.col("p").isNotNull())
        .select(
            "base_url",
            F.col("p")[0].alias("p50"),
            F.col("p")[1].alias("p90"),
            F.col("p")[2].alias("p99"),
        )
    )


def top_base_urls(log: DataFrame, k: int = 20) -> DataFrame:
    """``rank, base_url, requests, total_bytes`` for the ``k`` busiest base URLs."""
    top = (
        payload_summary(log)
        .orderBy(F.col("requests").desc(), F.col("base_url").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("requests").desc(), F.col("base_url").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "base_url", "requests", "total_bytes"
    )


def log_validation_summary(log: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Per log file: rows, blank, bad_size, repeated, late and missing_time counts.

    Copies share a log_id, so rows are first folded per (file, log_id); the
    second aggregation per file then counts ids and copies without a
    distinct aggregate.
    """
    parsed = parse_log(log)
    per_id = parsed.groupBy("log_file", "log_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason") == "blank").alias("blank"),
        F.count_if(F.col("reason") == "bad_size").alias("bad_size"),
        F.count_if(
            F.col("logged_at").isNotNull()
            & (F.col("received_at") > F.col("logged_at") + F.expr(f"INTERVAL {late_after}"))
        ).alias("late"),
        F.count_if(F.col("logged_at").isNull()).alias("missing_time"),
    )
    return per_id.groupBy("log_file").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("blank").cast("bigint").alias("blank"),
        F.sum("bad_size").cast("bigint").alias("bad_size"),
        F.sum(F.col("rows") - 1).cast("bigint").alias("repeated"),
        F.sum("late").cast("bigint").alias("late"),
        F.sum("missing_time").cast("bigint").alias("missing_time"),
    )


def payload_outliers(log: DataFrame, deviations: int = 3, shares: int = 64) -> DataFrame:
    """``log_id, log_file, line_no, base_url, bytes, mean_bytes`` of requests far larger than their base URL's others.

    A request is an outlier if its size lies more than ``deviations``
    population standard deviations above the mean of its base URL, compared
    exactly. The comparison becomes one limit for each base URL, which joins
    back to the requests. A hot base URL is split into ``shares`` of its rows,
    so no task gets all of them. Repeated rows count and appear each.
    """
    stats = parsed_sizes(log).groupBy("base_url").agg(*partial_stat_aggs(F.col("bytes"))).where(F.col("n") > 0)
    limits = stats.select(
        F.col("base_url").alias("url"),
        floor_mean(F.col("n"), F.col("s")).alias("mean_bytes"),
        upper_limit(deviations, F.col("n"), F.col("s"), F.col("q_high"), F.col("q_low")).alias("limit"),
        "max_bytes",
    )
    exceeded = limits.where(F.col("max_bytes") > F.col("limit"))
    spread = exceeded.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)).cast("array<bigint>")))
    rows = parsed_sizes(log, "log_id", "log_file", "line_no").withColumn("own", F.pmod(F.xxhash64("log_id", "line_no"), F.lit(shares)))
    met = rows.join(spread, (F.col("base_url") == F.col("url")) & (F.col("own") == F.col("share")) & (F.col("bytes") > F.col("limit")))
    return met.select("log_id", "log_file", "line_no", "base_url", "bytes", "mean_bytes")
