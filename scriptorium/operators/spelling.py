"""Spelling suggestions for search words that no case contains.

Two terms within two edits of each other leave a common rest when up to two
letters are removed from each. So terms meet on such rests, and only those that
meet are compared. Long terms have too many rests. They meet on a third of the
indexed term instead: two edits leave one of three parts as it is, moved by two
places at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.operators.search import request_terms

EDITS = 2
LONG = 20  # letters from which on terms meet on their parts


def _shorter(term: Column) -> Column:
    """The term without one of its letters, for each letter but the first."""
    rest = F.transform(F.sequence(F.lit(2), F.length(term)), lambda i: F.concat(F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, F.length(term))))
    return F.when(F.length(term) > 1, rest).otherwise(F.array().cast("array<string>"))


def _rests(term: Column) -> Column:
    once = _shorter(term)
    return F.array_distinct(F.concat(F.array(term), once, F.flatten(F.transform(once, _shorter))))


def _part(term: Column, length: Column, third: int, moved: int = 0) -> Column:
    """One third of an indexed term of ``length`` letters, as it would stand in ``term``."""
    start, end = F.floor(length * third / 3), F.floor(length * (third + 1) / 3)
    found = F.substring(term, (start + 1 + moved).cast("int"), (end - start).cast("int"))
    return F.when((start + moved >= 0) & (length >= LONG), F.concat_ws(" ", length.cast("string"), F.lit(third).cast("string"), found))


def _index_keys(term: Column) -> Column:
    parts = F.array(*[_part(term, F.length(term), third) for third in range(3)])
    return F.when(F.length(term) < LONG, _rests(term)).otherwise(parts)


def _query_keys(term: Column) -> Column:
    lengths = [F.length(term) + more for more in range(-EDITS, EDITS + 1)]
    moves = range(-EDITS, EDITS + 1)
    parts = F.array_compact(F.array(*[_part(term, n, third, moved) for n in lengths for third in range(3) for moved in moves]))
    rests = F.when(F.length(term) < LONG + EDITS, _rests(term)).otherwise(F.array().cast("array<string>"))
    return F.when(F.length(term) < LONG - EDITS, rests).otherwise(F.array_distinct(F.concat(rests, parts)))


def missing_terms(requests: DataFrame, indexed: DataFrame, least: int = 4) -> DataFrame:
    """``term``: distinct search terms of ``least`` characters or more, with a letter, that no case contains."""
    asked = request_terms(requests).select(F.explode("terms").alias("term")).distinct()
    words = asked.where((F.length("term") >= least) & F.col("term").rlike(r"\p{L}"))
    return words.join(indexed.select("term"), "term", "left_anti")


def suggest_spellings(requests: DataFrame, postings: DataFrame, top: int = 5) -> DataFrame:
    """``term, rank, suggestion, distance, cases``: indexed terms one or two edits from each missing search term.

    Suggestions begin with the same character. They are ranked by distance,
    then by the number of cases that contain them, then by text.
    """
    indexed = postings.select("term", "id").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("cases"))
    asked = missing_terms(requests, indexed).select("term", F.explode(_query_keys(F.col("term"))).alias("key"))
    known = indexed.select(F.col("term").alias("suggestion"), "cases", F.explode(_index_keys(F.col("term"))).alias("key"))
    met = asked.join(known, "key").select("term", "suggestion", "cases").distinct()
    near = met.withColumn("distance", F.levenshtein("term", "suggestion", EDITS))
    near = near.where((F.col("distance") > 0) & (F.substring("term", 1, 1) == F.substring("suggestion", 1, 1)))
    order = Window.partitionBy("term").orderBy("distance", F.desc("cases"), "suggestion")
    ranked = near.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)
    return ranked.select("term", "rank", "suggestion", "distance", "cases")
