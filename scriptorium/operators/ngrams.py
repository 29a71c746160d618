"""Word n-gram operators over a corpus of text lines.

A *lines* DataFrame has at least ``doc`` (the document name) and ``line``
columns; ``file_id`` and ``line_no`` are carried when present. Tokens are the
pieces between single spaces (``space_tokens``) and an n-gram is ``n``
adjacent tokens of one line joined by one space, so n-grams never cross a
line. Nothing is normalized.

All aggregations are partial + final hash aggregates: counts are combined on
the map side before the shuffle, so a very frequent n-gram costs one partial
row per task, not one row per occurrence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.text import ngram_array, space_tokens, split_lines
from scriptorium.session import written


def _check_n(n: int) -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a whole number of at least 1, got {n!r}")


def is_hidden_name(file_name: Column) -> Column:
    """Names starting with ``_`` or ``.`` are hidden and never read."""
    return file_name.startswith("_") | file_name.startswith(".")


def corpus_lines(
    files: DataFrame,
    *,
    id_col: str = "file_id",
    name_col: str = "file_name",
    body_col: str = "body",
) -> DataFrame:
    """One row per line of every readable file: ``file_id, doc, line_no, line``.

    ``files`` holds one row per file with its whole text. Hidden files are
    skipped; the document of a line is its file's base name.
    """
    readable = files.where(~is_hidden_name(F.col(name_col)))
    return readable.select(
        F.col(id_col).alias("file_id"),
        F.col(name_col).alias("doc"),
        F.posexplode(split_lines(F.col(body_col))).alias("pos", "line"),
    ).select(
        "file_id",
        "doc",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def line_tokens(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, tokens``: every line split at single spaces."""
    return lines.select("file_id", "line_no", space_tokens(F.col("line")).alias("tokens"))


def ngram_occurrences(lines: DataFrame, n: int = 2) -> DataFrame:
    """Every n-gram occurrence: ``file_id, line_no, pos, doc, ngram``.

    ``pos`` is the 1-based index of the first token. A line of ``t`` tokens
    gives ``max(0, t - n + 1)`` rows.
    """
    _check_n(n)
    return _tokenized(lines, "file_id", "line_no", "doc").select(
        "file_id",
        "line_no",
        "doc",
        F.posexplode(ngram_array(F.col("tokens"), n)).alias("p", "ngram"),
    ).select(
        "file_id",
        "line_no",
        (F.col("p") + 1).cast("int").alias("pos"),
        "doc",
        "ngram",
    )


def _tokenized(lines: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``tokens``. As a column of their own, tokens are split once per line, not once per n-gram."""
    return lines.select(*keep, space_tokens(F.col("line")).alias("tokens"))


def _grams(lines: DataFrame, n: int, *keep: str) -> DataFrame:
    """``keep`` and ``ngram``, one row per occurrence, joined row by row rather than in an array."""
    _check_n(n)
    tokens = _tokenized(lines, *keep)
    if n == 1:
        return tokens.select(*keep, F.explode("tokens").alias("ngram"))
    starts = F.greatest(F.size("tokens") - n + 1, F.lit(0))
    words = [f"_word_{i}" for i in range(1, n + 1)]
    runs = F.arrays_zip(*[F.slice("tokens", i, starts).alias(word) for i, word in enumerate(words, 1)])
    return tokens.select(*keep, F.inline(runs).alias(*words)).select(*keep, F.concat_ws(" ", *words).alias("ngram"))


def ngram_counts(lines: DataFrame, n: int = 2) -> DataFrame:
    """``ngram, count``: total occurrences of every n-gram, no threshold."""
    return _grams(lines, n).groupBy("ngram").agg(F.count(F.lit(1)).alias("count"))


def word_counts(lines: DataFrame) -> DataFrame:
    """``word, count``: total occurrences of every token."""
    return ngram_counts(lines, 1).withColumnRenamed("ngram", "word")


def doc_ngram_counts(lines: DataFrame, n: int = 2) -> DataFrame:
    """``doc, ngram, count``: occurrences of every n-gram within each document."""
    return _grams(lines, n, "doc").groupBy("doc", "ngram").agg(F.count(F.lit(1)).alias("count"))


def ngram_docs(lines: DataFrame, n: int = 2) -> DataFrame:
    """``ngram, docs``: the distinct documents holding each n-gram, ascending."""
    return (
        doc_ngram_counts(lines, n)
        .groupBy("ngram")
        .agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    )


def ngram_doc_frequency(lines: DataFrame, n: int = 2) -> DataFrame:
    """``ngram, doc_count``: how many distinct documents hold each n-gram."""
    pairs = _grams(lines, n, "doc").select("ngram", "doc").distinct()
    return pairs.groupBy("ngram").agg(F.count(F.lit(1)).alias("doc_count"))


def ngram_index(lines: DataFrame, n: int = 2, min_count: int = 1) -> DataFrame:
    """``ngram, count, docs`` for every n-gram occurring at least ``min_count`` times.

    One aggregation with one shuffle: the count and the distinct document set
    are both built partially on the map side, so repeats of an n-gram within
    a task collapse before the exchange. The threshold applies to total
    occurrences and is inclusive, so it is applied after the final merge.
    """
    _check_n(n)
    index = _grams(lines, n, "doc").groupBy("ngram").agg(
        F.count(F.lit(1)).alias("count"),
        F.array_sort(F.collect_set("doc")).alias("docs"),
    )
    return keep_frequent(index, min_count)


def keep_frequent(index: DataFrame, min_count: int) -> DataFrame:
    """Rows whose ``count`` reaches ``min_count`` (inclusive)."""
    return index.where(F.col("count") >= F.lit(min_count))


def format_ngram_index(index: DataFrame) -> DataFrame:
    """``ngram, line``: n-gram, TAB, count, two spaces, space-joined documents."""
    return index.select(
        "ngram",
        F.concat(
            F.col("ngram"),
            F.lit("\t"),
            F.col("count").cast("string"),
            F.lit("  "),
            F.array_join("docs", " "),
        ).alias("line"),
    )


def top_ngrams(lines: DataFrame, n: int = 2, k: int = 100) -> DataFrame:
    """``rank, ngram, count``: the ``k`` most frequent n-grams.

    Ties are broken by the n-gram text, so exactly ``min(k, distinct)`` rows
    come back. Spark plans the limit as a per-task top-k, never a full sort.
    """
    top = ngram_counts(lines, n).orderBy(F.col("count").desc(), F.col("ngram").asc()).limit(k)
    order = Window.orderBy(F.col("count").desc(), F.col("ngram").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "ngram", "count")


def approx_ngram_doc_count(lines: DataFrame, n: int = 2) -> DataFrame:
    """``ngram, approx_docs``: distinct documents per n-gram, by document hash.

    Documents are replaced by a 64-bit hash before the distinct step, so no
    document names travel through the shuffle and no list is ever held. Two
    documents only merge on a 64-bit hash collision.
    """
    pairs = _grams(lines, n, "doc").select("ngram", F.xxhash64("doc").alias("doc_hash")).distinct()
    return pairs.groupBy("ngram").agg(F.count(F.lit(1)).alias("approx_docs"))


def approx_top_ngrams(
    lines: DataFrame, n: int = 2, k: int = 100, support: float = 0.001
) -> DataFrame:
    """``ngram, est_count``: heavy n-grams found with bounded memory.

    A one-pass frequent-items summary (``DataFrame.freqItems``) keeps at most
    ``1/support`` counters per task and returns every n-gram whose share of
    all occurrences exceeds ``support``. Only those candidates, a set of
    proven size, are broadcast and counted exactly in a second pass; the
    ``k`` largest are returned.
    """
    grams = _grams(lines, n)
    candidates = grams.freqItems(["ngram"], support).select(
        F.explode(F.col("ngram_freqItems")).alias("ngram")
    )
    counted = (
        grams.join(F.broadcast(candidates), "ngram", "left_semi")
        .groupBy("ngram")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    return counted.orderBy(F.col("est_count").desc(), F.col("ngram").asc()).limit(k)


def word_pairs(lines: DataFrame) -> DataFrame:
    """``first, second, count``: occurrences of each pair of neighbouring words; empty tokens are no words."""
    following = F.greatest(F.size("tokens") - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice("tokens", 1, following),
        F.slice("tokens", 2, following),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")),
    )
    found = _tokenized(lines).select(F.explode(pairs).alias("p")).select("p.*").where("first != '' and second != ''")
    return found.groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))


def word_collocations(lines: DataFrame, min_count: int = 3, min_score: float = 10.83) -> DataFrame:
    """``first, second, count, score`` of pairs that stand together more often than chance explains.

    ``score`` is the log-likelihood ratio of the pair's contingency table:
    both words, the first without the second, the second without the first,
    and neither. 10.83 leaves a chance of 0.1 %. The corpus is read once; all
    totals come from the stored pair counts, which hold one row for each
    distinct pair.
    """
    pairs = written(word_pairs(lines), "word-pairs")
    total = pairs.agg(F.sum("count")).first()[0] or 0
    n = F.lit(float(total))
    firsts = pairs.groupBy("first").agg(F.sum("count").cast("double").alias("with_first"))
    seconds = pairs.groupBy("second").agg(F.sum("count").cast("double").alias("with_second"))
    counted = pairs.where(F.col("count") >= min_count).join(firsts, "first").join(seconds, "second")

    def part(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen == 0, 0.0).otherwise(seen * F.log(seen * n / (row * column)))

    a, row, column = F.col("count").cast("double"), F.col("with_first"), F.col("with_second")
    score = 2 * (
        part(a, row, column)
        + part(row - a, row, n - column)
        + part(column - a, n - row, column)
        + part(n - row - column + a, n - row, n - column)
    )
    scored = counted.where(a * n > row * column).select("first", "second", "count", score.alias("score"))
    return scored.where(F.col("score") >= min_score)


def frequent_phrases(lines: DataFrame, min_count: int = 10) -> DataFrame:
    """``ngram, n, count`` for every n-gram of any length occurring ``min_count`` times.

    Level-wise (apriori) growth: an (n+1)-gram can only be frequent when both
    its first and last n tokens are frequent n-grams. Lines are split once and
    stored. Bigrams come from them, kept when both words are frequent. From
    there on a line is one row with the places of its frequent n-grams, and
    neighbouring places make the candidates of level n+1. So growing needs no
    join, and the work of a level shrinks with the number of frequent
    occurrences left. Frequent n-grams are stored too, so Spark knows when they
    are few enough to send to every task. The search stops at the first level
    with no frequent n-gram.
    """
    if min_count < 1:
        raise ValueError("min_count must be at least 1")

    def frequent(occurrences: DataFrame) -> DataFrame:
        counts = occurrences.groupBy("ngram").agg(F.count(F.lit(1)).alias("count"))
        return written(keep_frequent(counts, min_count), "frequent-ngrams")

    split = _tokenized(lines).select(F.monotonically_increasing_id().alias("line"), "tokens")
    tokens = written(split, "phrase-lines")
    words = frequent(tokens.select(F.explode("tokens").alias("ngram")))
    levels = [words]

    following = F.greatest(F.size("tokens") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("tokens", 1, following).alias("a"), F.slice("tokens", 2, following).alias("b"))
    occurrences = (
        tokens.select("line", F.posexplode(pairs).alias("start", "p"))
        .select("line", "start", "p.a", "p.b")
        .join(words.select(F.col("ngram").alias("a")), "a", "left_semi")
        .join(words.select(F.col("ngram").alias("b")), "b", "left_semi")
        .select("line", "start", F.concat("a", F.lit(" "), "b").alias("ngram"))
    )
    while not (grams := frequent(occurrences)).isEmpty():
        levels.append(grams)
        kept = occurrences.join(grams.select("ngram"), "ngram", "left_semi")
        places = kept.groupBy("line").agg(F.sort_array(F.collect_list(F.struct("start", "ngram"))).alias("places"))
        places = written(places.where(F.size("places") > 1), "phrase-places")
        others = F.size("places") - 1
        neighbours = F.arrays_zip(F.slice("places", 1, others).alias("a"), F.slice("places", 2, others).alias("b"))
        occurrences = (
            places.select("line", F.inline(neighbours))
            .where(F.col("b.start") == F.col("a.start") + 1)
            .select("line", "a.start", F.concat("a.ngram", F.lit(" "), F.substring_index("b.ngram", " ", -1)).alias("ngram"))
        )
    numbered = [grams.select("ngram", F.lit(n).alias("n"), "count") for n, grams in enumerate(levels, 1)]
    return reduce(DataFrame.unionByName, numbered)
