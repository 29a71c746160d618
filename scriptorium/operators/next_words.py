"""The words most likely to follow each word, learned from a corpus.

The chance of ``w`` after ``v`` follows interpolated Kneser-Ney smoothing:
each pair seen gives up a small discount, and what is given up goes to all
words, in proportion to how many different words they follow. So a word
may be predicted after another that it never followed.

Only a few words can win without having been seen. Whatever ``v`` is, a word
is no better a guess than one that follows as many different words and comes
first in spelling. Words with ``top`` such rivals never win. The others are the
leaders: at most ``top`` for each distinct number of words followed, so fewer
than ``top * sqrt(2 * pairs)``, and a few dozen in ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.session import written

# Chances are ranked after rounding to this many decimals.
DECIMALS = 6


def _leaders(words: DataFrame, top: int) -> DataFrame:
    """The rows of ``word, before`` with fewer than ``top`` rivals: ``before`` no lower and ``word`` smaller."""

    def unbeaten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smallest: list[str] = []
        for batch in batches:
            kept = []
            for place, word in enumerate(batch["word"].to_pylist()):
                if len(smallest) < top or word < smallest[-1]:
                    smallest = sorted([*smallest, word])[:top]
                    kept.append(place)
            yield batch.take(pa.array(kept, pa.int64()))

    def of_each_task(rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(F.desc("before"), "word").mapInArrow(unbeaten, rows.schema)

    # A leader of all words leads its own task's, so the last task gets only leaders.
    return of_each_task(of_each_task(words).repartition(1))


def _best(rows: DataFrame, top: int) -> DataFrame:
    """``rows`` with ``rank``, up to ``top`` for each word, by rounded chance and then spelling."""
    order = Window.partitionBy("word").orderBy(F.round("chance", DECIMALS).desc(), "next_word")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def next_words(pairs: DataFrame, top: int = 3) -> DataFrame:
    """``word, rank, next_word, chance``: the ``top`` likeliest words after each word.

    ``pairs`` holds ``first, second, count``, one row for each distinct pair of
    neighbours. Ties in the rounded chance go to the smaller word by code
    point, and words whose chance rounds to 0 are left out.
    """
    pairs = written(pairs, "next-word-pairs")
    kinds, once, twice = pairs.agg(F.count("*"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first()
    discount = once / (once + 2 * twice) if once else 0.0

    def chance(count: Column, before: Column) -> Column:
        shared = F.lit(discount) * F.col("after") * before / F.lit(float(kinds or 1))
        return (F.greatest(count - F.lit(discount), F.lit(0.0)) + shared) / F.col("total")

    firsts = pairs.groupBy(F.col("first").alias("word")).agg(F.sum("count").alias("total"), F.count("*").alias("after"))
    firsts = written(firsts, "next-word-totals")
    seconds = written(pairs.groupBy(F.col("second").alias("word")).agg(F.count("*").alias("before")), "next-word-followers")

    followed = pairs.withColumnsRenamed({"first": "word", "second": "next_word"})
    followed = followed.join(seconds.withColumnRenamed("word", "next_word"), "next_word").join(firsts, "word")
    seen = _best(followed.select("word", "next_word", chance(F.col("count"), F.col("before")).alias("chance")), top)

    leaders = _leaders(seconds, top).agg(F.collect_list(F.struct("word", "before"))).scalar()
    guesses = F.transform(
        "leaders",
        lambda w: F.struct(
            (-F.round(chance(F.lit(0.0), w["before"]), DECIMALS)).alias("below"),
            w["word"].alias("next_word"),
            chance(F.lit(0.0), w["before"]).alias("chance"),
        ),
    )
    # Words with equal totals get the same guesses, so these are ranked once for all of them.
    alike = firsts.select("total", "after").distinct().withColumn("leaders", leaders)
    guessed = alike.select("total", "after", F.slice(F.sort_array(guesses), 1, top).alias("guesses"))
    unseen = firsts.join(guessed, ["total", "after"]).select("word", F.inline("guesses")).select("word", "next_word", "chance")

    # A seen word may be guessed too. Its chance as a seen word is the higher and the right one.
    both = seen.select("word", "next_word", "chance").unionByName(unseen)
    merged = both.groupBy("word", "next_word").agg(F.max("chance").alias("chance"))
    ranked = _best(merged.where(F.round("chance", DECIMALS) > 0), top)
    return ranked.select("word", F.col("rank").cast("int").alias("rank"), "next_word", "chance")
