"""Exact size statistics from mergeable partial sums.

Mean and variance are computed from the count ``n``, the sum ``s`` and the sum
of squares. Squares of 64-bit sizes fill 38 digits, so each is cut at the 19th
digit and the two parts are summed apart, as ``q_high`` and ``q_low``. Partial
aggregates can be merged in any order (map-side combine, streaming batches,
snapshots), the result never depends on partitioning, and no sum overflows
below 10^18 rows.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT = "decimal(38,0)"
COUNT_TYPE = "decimal(20,0)"
CUT = 10**19


def _cut() -> Column:
    return F.lit(str(CUT)).cast(COUNT_TYPE)


def _floor_divided(value: Column, by: Column) -> tuple[Column, Column]:
    """Quotient, rounded toward minus infinity, and remainder; the quotient has at most 32 digits."""
    rest = F.pmod(value, by).cast(EXACT)
    return ((value - rest) / by).cast(EXACT), rest


def partial_stat_aggs(bytes_col: Column) -> list[Column]:
    """Aggregates whose values merge by addition (n, s, q_high, q_low) or by min/max."""
    wide = bytes_col.cast(EXACT)
    high, low = _floor_divided((wide * wide).cast(EXACT), _cut())
    return [
        F.count(bytes_col).alias("n"),
        F.sum(wide).alias("s"),
        F.sum(high).alias("q_high"),
        F.sum(low).alias("q_low"),
        F.min(bytes_col).alias("min_bytes"),
        F.max(bytes_col).alias("max_bytes"),
    ]


def merge_stat_aggs() -> list[Column]:
    """Aggregates that merge rows already holding partial sums."""
    return [
        F.sum("n").alias("n"),
        *[F.sum(part).cast(EXACT).alias(part) for part in ("s", "q_high", "q_low")],
        F.min("min_bytes").alias("min_bytes"),
        F.max("max_bytes").alias("max_bytes"),
    ]


def floor_mean(n: Column, s: Column) -> Column:
    """floor(s / n), rounding toward minus infinity, as BIGINT."""
    return _floor_divided(s, n.cast(COUNT_TYPE))[0].cast("bigint")


def floor_variance(n: Column, s: Column, q_high: Column, q_low: Column) -> Column:
    """floor((n*Q - s*s) / (n*n)) exactly, as DECIMAL(38,0), for the sum of squares Q.

    With s = n*m + r (0 <= r < n) and the squares taken around m, their sum is
    M = Q - n*m*m - 2*r*m and the numerator is n*M - r*r. So the result is
    floor(M / n), less one when M mod n times n is below r*r. M is held in two
    parts like Q and divided part by part.
    """
    count = n.cast(COUNT_TYPE)
    m, r = _floor_divided(s, count)
    m_high, m_low = _floor_divided((m * m).cast(EXACT), _cut())
    high, carried = _floor_divided((q_high - count * m_high).cast(EXACT), count)
    low, rest = _floor_divided((carried * _cut() + q_low - count * m_low - r * m * 2).cast(EXACT), count)
    return (high * _cut() + low - F.when(rest * count < r * r, 1).otherwise(0)).cast(EXACT)


def finish_stats() -> list[Column]:
    """``mean_bytes`` and ``variance`` columns from merged partial sums."""
    n, s = F.col("n"), F.col("s")
    return [
        floor_mean(n, s).alias("mean_bytes"),
        floor_variance(n, s, F.col("q_high"), F.col("q_low")).alias("variance"),
    ]


@F.arrow_udf(DecimalType(38, 0))
def _limit(deviations: pa.Array, n: pa.Array, s: pa.Array, q_high: pa.Array, q_low: pa.Array) -> pa.Array:
    limits = []
    for k, count, total, high, low in zip(*(c.to_pylist() for c in (deviations, n, s, q_high, q_low)), strict=True):
        total, squares = int(total or 0), int(high or 0) * CUT + int(low or 0)
        spread = math.isqrt(k * k * (count * squares - total * total))
        limits.append((total + spread) // count if count else None)
    return pa.array(limits, pa.decimal128(38, 0))


def upper_limit(deviations: int, n: Column, s: Column, q_high: Column, q_low: Column) -> Column:
    """The largest whole number that is no more than ``deviations`` standard deviations above the mean, exactly.

    A value v lies above s/n + k*sqrt(n*Q - s*s)/n exactly if n*v - s exceeds
    the whole part of k*sqrt(n*Q - s*s). That product has up to 80 digits, so
    Python's integers hold it. It is one call for each row of statistics, not
    for each value.
    """
    return _limit(F.lit(deviations), n, s, q_high, q_low)
