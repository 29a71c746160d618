"""Prepares the documents of a language-model corpus in five stages.

Toxic documents go, then lines that many documents repeat, then all but one of
each group of near-duplicates. The rest is mixed to a low share of junk text
and encoded as tokens. Each stage reads what the one before wrote.

Null and empty texts pass every stage and have no tokens. Rows without a
``doc_id`` are kept and compared with nothing. Rows that repeat a ``doc_id``
count as one document and are all kept. Columns beyond those named here are
carried along, whatever their names, up to the last stage. Empty tables give no
rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import bpe, line_dedup, mixing, near_dup, toxicity
from scriptorium.llm.queries import digests, word_bpe_path
from scriptorium.llm.tables import written
from scriptorium.session import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Shares of tokens after mixing. Clean text stays as it is; junk is thinned out to fit.
SHARES = {"clean": 0.98, "junk": 0.02}


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.reject(docs, model, 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them repeat."""
    kept = line_dedup.drop_repeated_lines(docs)
    text = F.when(F.col("doc.text").isNotNull(), F.col("kept"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*[changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    copies = near_dup.near_duplicates(docs).where("not kept").select("doc_id")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id")
    return rows.join(copies, "doc_id", "left_anti").select("doc.*")


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of clean text and junk holds them."""
    quality = read_table(spark, tables_dir, "labels").where("quality is not null")
    labelled = quality.select("doc_id", F.when(F.col("quality") == 1, "clean").otherwise("junk").alias("domain"))
    return mixing.apply_copies(docs, mixing.mix(docs, labelled, SHARES, anchor="clean"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text they decode to."""
    return digests(bpe.encode(docs, word_bpe_path(), decoded=True), "ids")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_domains),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; each is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
