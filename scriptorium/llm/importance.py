"""Sampling of documents whose words are distributed like those of a target corpus.

Word runs are counted in hashed buckets, over all documents and over the
target texts. A document weighs as much as the target prefers its buckets, and
documents are drawn without replacement by weight plus random noise.

The distinct words of a stretch of documents form an Aho-Corasick dictionary.
Each word stands between delimiters and carries its CRC-32 and its length. One
scan of a text emits them in order, and the CRC-32 of a longer run is composed
from those of its words, without hashing the run itself.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.tables import numbered, written

SPACE_CRC = zlib.crc32(b" ")


def _letter(byte: int) -> int:
    kept = byte >= 0x80 or chr(byte).isalnum()
    return ord(chr(byte).lower()) if kept and byte < 0x80 else byte if kept else 0x20


# A-Z in lower case, and a space for every other ASCII character that is no letter or digit.
LETTERS = bytes(map(_letter, range(256)))


def dictionary(words: set[bytes]) -> ahocorasick.Automaton:
    """Automaton over delimited words; a match gives the length of a word in the upper half and its CRC-32 in the lower."""
    automaton = ahocorasick.Automaton()
    for word in words:
        automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    automaton.make_automaton()
    return automaton


@cache
def _zeros_appended(power: int) -> np.ndarray:
    """Tables, one for each byte of a CRC-32, for what 2**power zero bytes after a text do to it."""
    if power == 0:
        place = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            place = np.where(place & 1, place >> 1 ^ np.uint32(0xEDB88320), place >> 1).astype(np.uint32)
        return np.stack([place, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * (k - 1)) for k in (1, 2, 3))])
    half = _zeros_appended(power - 1)
    return np.stack([_shifted(column, half) for column in half])


def _shifted(crc: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce([tables[k][crc >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)])


def composed(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings put together, from those of both and the length of the second."""
    first = first.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        asked = length >> power & 1 == 1
        first[asked] = _shifted(first[asked], _zeros_appended(power))
    return first ^ second


def features(payloads: np.ndarray, longest: int) -> np.ndarray:
    """CRC-32 of all runs of 1 to ``longest`` neighbouring words, joined by one space."""
    crc, length = (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32
    spaced = composed(np.full(len(crc), SPACE_CRC, np.uint32), crc, length)
    run, found = crc, [crc]
    for n in range(1, min(longest, len(crc))):
        run = composed(run[:-1], spaced[n:], length[n:] + 1)
        found.append(run)
    return np.concatenate(found)


def _stretches(texts: list[bytes | None], size: int) -> Iterator[list[bytes]]:
    """Texts with plain delimiters, in lists of about ``size`` bytes."""
    held, total = [], 0
    for text in texts:
        held.append((text or b"").translate(LETTERS))
        total += len(held[-1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def word_buckets(texts: DataFrame, key: str, longest: int = 1, buckets: int = 10_000, stretch: int = 4_000_000) -> DataFrame:
    """``key, n_words, buckets``: the buckets of all word runs of each whole text, as unsigned 32-bit integers.

    ``stretch`` bounds the bytes whose distinct words share a dictionary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in _stretches(batch.column("text").cast(pa.binary()).to_pylist(), stretch):
                words = set().union(*(text.split() for text in part))
                automaton, sizes, coded = dictionary(words), [], []
                for text in part:
                    found = map(itemgetter(1), automaton.iter(f" {text.decode('latin-1')} ")) if words else ()
                    payloads = np.fromiter(found, np.int64)
                    sizes.append(len(payloads))
                    coded.append((features(payloads, longest) % np.uint32(buckets)).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(start, len(part)), pa.array(sizes, pa.int64()), pa.array(coded, pa.binary())],
                    names=[key, "n_words", "buckets"],
                )
                start += len(part)

    schema = f"{key} {texts.schema[key].dataType.simpleString()}, n_words long, buckets binary"
    return texts.select(key, "text").mapInArrow(run, schema)


def _codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4")


def bucket_counts(coded: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket over all rows. Each task counts its own; the driver gets one number per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_codes(batch.column("buckets")), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in coded.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    in_source, in_target, buckets = int(source.sum()), int(target.sum()), len(source)
    ratios = [(t + 1) * (in_source + buckets) / ((s + 1) * (in_target + buckets)) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(coded: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each coded document; ``weight`` is the sum of its features' gains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("buckets").to_pylist()
            ends = np.cumsum([0, *(len(codes) // 4 for codes in held)])
            sums = np.r_[0, np.cumsum(gains[np.frombuffer(b"".join(held), "<u4")])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(ends)), pa.array(np.diff(sums[ends]))],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return coded.mapInArrow(run, f"doc_id {coded.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, *, percent: int, longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 0
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document; ``rank`` is null for those not drawn.

    Of the documents with ``least_words`` words or more, ``percent`` hundredths
    (rounded down) are drawn: those with the highest scores, ties to the
    smaller ``doc_id``. A score is the weight plus Gumbel noise from a hash of
    ``seed`` and ``doc_id``, so the draw is random but repeatable.

    ``target`` has a ``text`` column. Null and empty texts have no features
    and weigh nothing. A document with a null ``doc_id`` has no score and isn't
    drawn. Repeated rows are scored each and take a rank each. Other columns
    are ignored; an empty table gives no rows.
    """
    coded = written(word_buckets(docs, "doc_id", longest, buckets), "word-buckets")
    wanted = word_buckets(target.select("text", F.lit(0).alias("item")), "item", longest, buckets)
    scored = weigh(coded, bucket_gains(bucket_counts(coded, buckets), bucket_counts(wanted, buckets)))

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 2**32)))
    scored = written(scored.withColumn("score", F.col("weight") + noise), "scores")

    eligible = scored.where((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    quota = percent * eligible.count() // 100
    ranked = numbered(eligible.select("doc_id", "n_features", "weight", "score"), [F.desc("score"), F.asc("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))
    others = scored.where((F.col("n_words") < least_words) | F.col("doc_id").isNull())
    return ranked.unionByName(others.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank")))
