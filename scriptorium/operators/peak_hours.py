"""The busiest sixty minutes of each base URL, beginning at any request.

Every request opens a span of one hour. Comparing all of them would sort all
requests of a hot base URL in one task, so minutes are summed first. Their sums
bound what a span beginning in a minute can hold. Only minutes that can reach the
best lower bound are looked at request by request. A span from there holds the
rest of its first minute, 59 whole ones and the start of its last, so a
task needs the requests of two minutes at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scriptorium.functions.stats import EXACT
from scriptorium.operators.logs import dedup_log, parsed_sizes
from scriptorium.session import written

SPAN = 60


def _sum(value: Column | str, window: WindowSpec | None = None) -> Column:
    """The exact sum over a group or window; 0 if that is empty."""
    total = F.sum(value) if window is None else F.sum(value).over(window)
    return F.coalesce(total.cast(EXACT), F.lit(0).cast(EXACT))


def _minute(time: Column) -> Column:
    """Whole minutes since 1970 on the clock that ``time`` shows."""
    return F.unix_date(time.cast("date")).cast("bigint") * 1440 + F.hour(time) * 60 + F.minute(time)


def peak_hour_traffic(log: DataFrame) -> DataFrame:
    """``base_url, span_start, requests, total_bytes``: the hour in which each base URL sent the most bytes.

    Each log line counts once, however often it was delivered, if its size is
    valid and its time known. Ties go to the earliest span.
    """
    sizes = dedup_log(parsed_sizes(log, "log_id", "logged_at")).where("bytes is not null and logged_at is not null")
    timed = sizes.select(
        "base_url",
        "logged_at",
        F.col("bytes").cast(EXACT).alias("size"),
        _minute(F.col("logged_at")).alias("minute"),
        (F.expr("extract(second from logged_at)") * 1_000_000).cast("bigint").alias("micros"),
    )
    requests = written(timed, "timed-requests")

    zero = F.lit(0).cast(EXACT)
    minutes = requests.groupBy("base_url", "minute").agg(
        F.count("*").alias("n"),
        _sum("size").alias("sent"),
        _sum(F.greatest("size", zero)).alias("most"),
        _sum(F.least("size", zero)).alias("least"),
    )
    by_minute = Window.partitionBy("base_url").orderBy("minute")
    whole, last = by_minute.rangeBetween(1, SPAN - 1), by_minute.rangeBetween(SPAN, SPAN)
    bounded = minutes.select(
        "base_url",
        "minute",
        (F.col("n") + F.coalesce(F.sum("n").over(whole), F.lit(0))).alias("n"),
        (F.col("sent") + _sum("sent", whole)).cast(EXACT).alias("sent"),
        (F.col("most") + _sum("sent", whole) + _sum("most", last)).cast(EXACT).alias("ceiling"),
        (F.col("sent") + _sum("sent", whole) + _sum("least", last)).cast(EXACT).alias("floor"),
    )
    reached = F.max("floor").over(Window.partitionBy("base_url"))
    hopeful = bounded.withColumn("reached", reached).where("ceiling >= reached").select("base_url", "minute", "n", "sent")

    # In its own minute a request leaves the spans that begin after it; sixty minutes later it enters them.
    own = F.struct(F.col("minute").alias("minute"), F.lit(-1).alias("sign"))
    ahead = F.struct((F.col("minute") - SPAN).alias("minute"), F.lit(1).alias("sign"))
    moves = requests.select("base_url", "logged_at", "micros", "size", F.inline(F.array(own, ahead)))
    earlier = Window.partitionBy("base_url", "minute").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    change = _sum((F.col("size") * F.col("sign")).cast(EXACT), earlier)
    spans = moves.join(hopeful, ["base_url", "minute"]).select(
        "base_url",
        "logged_at",
        "sign",
        (F.col("n") + F.coalesce(F.sum("sign").over(earlier), F.lit(0))).alias("requests"),
        (F.col("sent") + change).cast(EXACT).alias("total_bytes"),
    )
    order = F.struct((-F.col("total_bytes")).alias("below"), "logged_at", "requests", "total_bytes")
    best = spans.where("sign = -1").groupBy("base_url").agg(F.min(order).alias("b"))
    return best.select("base_url", F.col("b.logged_at").alias("span_start"), "b.requests", "b.total_bytes")
