"""Chat logs as training texts, without the snapshots that longer logs contain.

A chat service often logs a conversation after each turn, so one talk appears
as many logs, each a beginning of the next. A rolling hash of the turns gives
every beginning of every conversation a fingerprint. A conversation whose
whole fingerprint is a shorter beginning of another one is dropped. Of equal
conversations the smallest id stays. Only the ones that remain are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.llm.tables import written


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, n, hash_a, hash_b`` for the first ``n`` turns of each conversation, for every ``n``.

    Each turn is hashed together with its place, and the hashes of a
    beginning are combined by exclusive or, which a running window adds up
    without holding the conversation.
    """
    parts = [F.col("role"), F.col("role").isNull(), F.col("text"), F.col("text").isNull()]
    hashed = turns.where("conv_id is not null").select("conv_id", "turn", F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    before = F.lag(F.struct("turn", "a", "b")).over(in_order)
    once = hashed.withColumn("again", F.coalesce(before.eqNullSafe(F.struct("turn", "a", "b")), F.lit(False)))
    placed = once.where("not again").withColumn("n", F.row_number().over(in_order))
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "conv_id",
        "n",
        F.bit_xor(F.xxhash64("n", "a", "b")).over(running).alias("hash_a"),
        F.bit_xor(F.xxhash64(F.lit(1), "n", "a", "b")).over(running).alias("hash_b"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_equal`` of conversations that are no beginning of another one.

    ``n_equal`` counts the logged conversations with exactly these turns.
    """
    beginnings = written(prefix_hashes(turns), "chat-prefixes")
    key = ["hash_a", "hash_b", "n"]
    whole = beginnings.groupBy("conv_id").agg(F.max_by(F.struct(*key), "n").alias("whole")).select("conv_id", "whole.*")
    equal = whole.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
    longer = (
        beginnings.join(whole.select("conv_id", F.col("n").alias("last")), "conv_id").where("n < last").select(*key).distinct()
    )
    return equal.join(longer, key, "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_equal")


def render(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_equal, chat`` for every maximal conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns come in order of ``turn``; a turn logged twice counts once.
    Each turn is written as ``<|role|>``, a line break, the text and a line
    break. A null role is ``unknown`` and a null text is empty. Turns with a
    null ``conv_id`` belong to no conversation and are left out. An empty
    table gives no rows.
    """
    kept = maximal_conversations(turns).select(F.col("conv_id").alias("kept_id"), "n_turns", "n_equal")
    line = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    known = F.struct(F.col("role").isNull().alias("r"), F.col("text").isNull().alias("t"))
    lines = turns.join(kept, F.col("conv_id") == F.col("kept_id")).select("conv_id", "n_turns", "n_equal", line.alias("line"), known.alias("known"))
    logged = lines.groupBy("conv_id", "n_turns", "n_equal").agg(F.sort_array(F.collect_set(F.struct("line", "known"))).alias("lines"))
    text = F.transform("lines", lambda x: F.concat(F.lit("<|"), x.line.role, F.lit("|>\n"), x.line.text, F.lit("\n")))
    return logged.select("conv_id", F.col("n_turns").cast("long"), "n_equal", F.array_join(text, "").alias("chat"))
