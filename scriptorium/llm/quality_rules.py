"""Quality rules kept as a ledger of failure bits.

Each text is measured once, and each rule is evaluated once on the
measurements. The ledger stores both: a bit for every failed rule, and the
measurements behind it. A policy is a version and the set of rules it enforces,
so a new policy, or the question what a policy would keep without one of its
rules, is a bitwise operation on the ledger. No text is read again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WINDOW = 8  # words of a passage that counts as repeated
# From the first letter of a word to its end.
LETTERS = re.compile(r"[^\W\d_][^ ]*")

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words", "n_capital_words"]


@dataclass(frozen=True)
class Rule:
    """A named condition, in SQL over the measurements, under which a text fails."""

    name: str
    fails: str


# A rule's place is its bit in the ledger: add new rules at the end, and never reuse a place.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 4 * n_lines"),
    Rule("word_length", "word_chars < 3 * n_words or word_chars > 10 * n_words"),
    Rule("few_letters", "10 * n_letter_words < 7 * n_words"),
    Rule("capitals", "10 * n_capital_words > 4 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """The rules, by name, that a version of the corpus enforces."""

    version: int
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        """The bits of the policy's rules."""
        places = {rule.name: place for place, rule in enumerate(rules)}
        return sum(1 << places[name] for name in set(self.rules))


BASE = Policy(1, ("few_words", "repeated_passages"))
FULL = Policy(2, tuple(rule.name for rule in RULES))


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Number of words in runs of ``width`` words that the text holds twice or more, the first one included.

    Runs get equal numbers exactly if their words are equal: the numbers of
    two shorter runs make that of the longer one they cover.
    """
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    distinct, size = len(numbers), 1
    while distinct < len(runs):
        if size == width:
            twice = np.bincount(runs)[runs] > 1
            held = np.zeros(len(words), bool)
            for k in range(width):
                held[k : k + len(twice)] |= twice
            return int(held.sum())
        step = min(size, width - size)
        found, runs = np.unique(runs[:-step] * len(words) + runs[step:], return_inverse=True)
        distinct, size = len(found), size + step
    return 0


def measure(text: bytes | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a text. Words are split at ASCII white space; lines count if they hold a word."""
    text = text or b""
    words = text.split()
    plain = b" ".join(words).decode("utf-8", "replace")
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(plain) - max(len(words) - 1, 0),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(LETTERS.findall(plain)),
        sum(map(str.isupper, plain.split(" "))),
    )


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(at, 1_000) for at in range(0, batch.num_rows, 1_000)):
            rows = [measure(text) for text in part.column("text").cast(pa.binary()).to_pylist()]
            measured = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, measured)], names=["doc_id", *MEASURES])


def ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id``, the ``MEASURES`` and ``failed``, the bits of all rules that each text fails.

    A null text measures like an empty one, which has no words. Repeated rows
    and rows with a null ``doc_id`` get an entry each; other columns are
    ignored, and an empty table gives no rows. The rules suit scripts that put
    spaces between words.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", "text").mapInArrow(_measured, f"doc_id {key}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << place)).otherwise(F.lit(0)) for place, rule in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long"))


def breaks(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """The bits of a ledger entry that count under a policy; 0 where it keeps the document."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask(rules)).cast("long"))


def ablations(entries: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``rule, failed, kept_without, words_without`` for each rule of a policy.

    ``failed`` documents break the rule. Without it, ``kept_without`` more
    documents would stay, with ``words_without`` words. Documents are first
    counted by their failure bits, which are few however many documents there
    are; each rule then reads only those counts.
    """
    patterns = entries.groupBy(breaks(policy, rules).alias("bits")).agg(F.count("*").alias("n"), F.sum("n_words").alias("words"))
    asked = [(name, 1 << place) for place, name in enumerate(r.name for r in rules) if name in policy.rules]
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("long").alias("bit")) for name, bit in asked]))
    counted = patterns.select("bits", "n", "words", each.alias("r")).select("bits", "n", "words", "r.*")
    alone = F.col("bits") == F.col("bit")
    return counted.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("kept_without"),
        F.sum(F.when(alone, F.col("words")).otherwise(0)).alias("words_without"),
    )
