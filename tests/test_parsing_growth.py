"""Log lines are parsed once each."""

from __future__ import annotations

from pyspark.sql import functions as F

from scriptorium.functions.logline import ends_in_plain_size
from scriptorium.operators import logs

# Made up for the test: sizes at the edges of what is valid.
LINES = [
    "a.org,/x,GET,12KB", "a.org,/x,GET,12KB,,", "7B", "-5MB", "+999999999999MB", "9999999999999999999B", "9223372036854775807B",
    "a.org,/x,GET,12kb", "a.org,/x,GET, 12KB", "a.org,12KB\n", "x12KB", "", ",,,", "a,9999999999999MB", None,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lines_with_a_plain_size_are_valid(spark):
    log = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(LINES)], "log_id int, log_file string, line_no int, line string")
    parsed = logs.parse_log(log).withColumn("plain", ends_in_plain_size(F.col("line")))
    assert parsed.where("plain").count() == 5
    assert parsed.where("plain and reason is not null").count() == 0
    bad = {r.log_id for r in parsed.where("reason is not null").collect()}
    found = logs.invalid_log_lines(log)
    assert {r.log_id for r in found.collect()} == bad
    assert "[0-9]{1,12}" in _plan(found)


def test_sizes_are_summed_without_parsing_lines_in_a_filter(spark):
    log = spark.createDataFrame([("a,1B",), ("a,2KB",), ("b,x",)], "line string")
    sums = logs.partial_stats(logs.parsed_sizes(log), "base_url")
    assert {(r.base_url, r.n, int(r.s)) for r in sums.collect()} == {("a", 2, 2049)}
    assert not [step for step in _plan(sums).splitlines() if "Filter" in step and "regexp" in step]


def test_a_size_is_read_with_one_pattern(spark):
    sizes = {
        "12KB": 12288, "7B": 7, "-5MB": -5242880, "+5B": 5, "0008B": 8, "9223372036854775807B": 2**63 - 1, "9223372036854775807KB": None,
        "9223372036854775808B": None, "12KMB": None, "12BB": None, "B": None, "12": None, " 12B": None, "12B ": None, "12kb": None, "": None,
    }
    log = spark.createDataFrame([(i, f"a.org,/x,GET,{size},,") for i, size in enumerate(sizes)] + [(99, None), (100, ",,")], "id int, line string")
    parsed = logs.parse_log(log)
    assert {r.id: r.bytes for r in parsed.collect()} == dict(enumerate(sizes.values())) | {99: None, 100: None}
    assert _plan(parsed.select("bytes")).count("RLIKE") == 1
    assert "regexp_" not in _plan(parsed)
