"""Log parsing and exact statistics on small logs built by the tests."""

from __future__ import annotations

import os
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scriptorium.operators import logs
from scriptorium.plans import log_job
from tests.conftest import assert_same_rows, plain_rows, spark_rows, tables_root


def log(spark, lines):
    rows = [(i, "node/access.log", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "log_id bigint, log_file string, line_no bigint, line string")


def stats(spark, sizes, partitions=1):
    frame = log(spark, [f"h,/a,GET,{s}" for s in sizes]).repartition(partitions)
    (row,) = logs.payload_stats(frame).collect()
    return row["min_bytes"], row["max_bytes"], row["mean_bytes"], int(row["variance"])


@pytest.mark.parametrize(
    "sizes, expected",
    [
        (["3B", "238B"], (3, 238, 120, 13806)),
        (["231KB", "21KB"], (21504, 236544, 129024, 11560550400)),
        (["431MB", "29MB", "32MB"], (30408704, 451936256, 171966464, 39193191483703296)),
        (["7KB"], (7168, 7168, 7168, 0)),
        (["-3B", "-4B"], (-4, -3, -4, 0)),
        (["2048MB", "2048MB"], (2147483648, 2147483648, 2147483648, 0)),
        (["7B", "2000000001B", "1234567891B"], (7, 2000000001, 1078189299, 678893794580365510)),
        (["10B", "17000000000001B", "5B"], (5, 17000000000001, 5666666666672, 64222222222173111111111124)),
    ],
)
def test_exact_statistics(spark, sizes, expected):
    assert stats(spark, sizes) == expected


@pytest.mark.parametrize("partitions", [1, 2, 4])
def test_variance_does_not_depend_on_partitioning(spark, partitions):
    assert stats(spark, ["1B", "2B", "3B", "4B"], partitions) == (1, 4, 2, 1)


def test_parsing_rules(spark):
    lines = ["h,/a?x=1,2,GET,9B", "h,/a,GET,2KB,,", "", ",,,", "h,/a,GET,123", "h,/a,GET,5GB",
             "h,/a,GET,5kb", "h,/a,GET,1.5KB", "h,/a,GET, 12B", "h,/a,GET,12B ", "lonely",
             "h,/a,GET,99999999999999999999B", "h,/a,GET,+5B"]
    rows = {r["line"]: r["reason"] for r in logs.invalid_log_lines(log(spark, lines)).collect()}
    assert rows == {
        "": "blank", ",,,": "blank", "h,/a,GET,123": "bad_size", "h,/a,GET,5GB": "bad_size",
        "h,/a,GET,5kb": "bad_size", "h,/a,GET,1.5KB": "bad_size", "h,/a,GET, 12B": "bad_size",
        "h,/a,GET,12B ": "bad_size", "lonely": "bad_size", "h,/a,GET,99999999999999999999B": "bad_size",
    }
    parsed = {r["log_id"]: r["bytes"] for r in logs.log_records(log(spark, lines)).collect()}
    assert parsed[0] == 9 and parsed[1] == 2048 and parsed[12] == 5


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-10**12, 10**12), min_size=1, max_size=30))
def test_statistics_match_fractions(spark, values):
    n = len(values)
    mean = Fraction(sum(values), n)
    variance = sum((Fraction(v) - mean) ** 2 for v in values) / n
    import math

    expected = (min(values), max(values), math.floor(mean), math.floor(variance))
    assert stats(spark, [f"{v}B" for v in values], 3) == expected


def test_job_writes_one_text_file_and_quarantine(spark, scratch):
    frame = log(spark, ["h,/a,GET,3B", "h,/b,GET,238B", "bad", "k,/c,GET,-1B"])
    out = os.path.join(scratch, "stats")
    bad = os.path.join(scratch, "bad")
    log_job.run_payload_stats(spark, frame, out, quarantine_path=bad)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert sorted(fh.read().split("\n")[:-1]) == ["h,3B,238B,120B,13806B", "k,-1B,-1B,-1B,0B"]
    assert [r["line"] for r in spark.read.parquet(bad).collect()] == ["bad"]
    with pytest.raises(ValueError):
        log_job.run_payload_stats(spark, frame, None, on_error="fail")


def test_reading_log_files_as_text(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8") as fh:
        fh.write("h,/a,GET,3B\nh,/b,GET,238B\n")
    stats_rows = log_job.run_payload_stats(spark, folder, None).collect()
    assert [(r["base_url"], r["mean_bytes"]) for r in stats_rows] == [("h", 120)]


def test_statistics_are_exact_for_every_64_bit_size(spark):
    most, least = 2**63 - 1, -(2**63)
    sizes = {"a": [1, 99999999999999999], "b": [most, most], "c": [most, least], "d": [-5, 2, 2], "e": [least] * 3 + [0]}
    log = spark.createDataFrame([(f"{url},x,GET,{size}B",) for url, all_ in sizes.items() for size in all_], "line string")
    for row in logs.payload_stats(log).collect():
        values = sizes[row["base_url"]]
        n, s = len(values), sum(values)
        assert row["mean_bytes"] == s // n
        assert int(row["variance"]) == (n * sum(v * v for v in values) - s * s) // (n * n)


def outliers(sizes):
    """Row numbers whose size lies more than three deviations above the mean, in whole numbers."""
    n, total = len(sizes), sum(sizes)
    spread = n * sum(x * x for x in sizes) - total * total
    return [i for i, x in enumerate(sizes) if n * x > total and (n * x - total) ** 2 > 9 * spread]


@pytest.mark.parametrize(
    "sizes",
    [
        [7] * 50,
        [1] * 9 + [2**40],  # ten rows can't hold an outlier
        [1] * 10 + [2**40],
        [0] * 8 + [9, 1, 3, 10, 30],
        [-(2**63)] * 20 + [2**63 - 1],
        [2**63 - 1] * 30 + [-(2**63)],
        [2**63 - 2] * 300 + [2**63 - 1],
    ],
)
def test_outliers_are_exact_for_every_64_bit_size(spark, sizes):
    rows = spark.createDataFrame([(i, "f", i, f"http://a,/x,GET,{x}B") for i, x in enumerate(sizes)], "log_id long, log_file string, line_no long, line string")
    found = logs.payload_outliers(rows).collect()
    assert sorted(r.log_id for r in found) == outliers(sizes)
    assert {r.mean_bytes for r in found} <= {sum(sizes) // len(sizes)}


def test_outliers_of_a_whole_log(spark):
    folder = tables_root() / "odd"
    table = spark.read.parquet(str(folder / "request_log.parquet"))
    by_url = {}
    for row in logs.log_records(table).where("bytes is not null").collect():
        by_url.setdefault(row.base_url, []).append(row)
    expected = [
        (rows[i].log_id, rows[i].log_file, rows[i].line_no, url, rows[i].bytes, sum(r.bytes for r in rows) // len(rows))
        for url, rows in by_url.items()
        for i in outliers([r.bytes for r in rows])
    ]
    assert_same_rows(spark_rows(logs.payload_outliers(table)), plain_rows(expected))
