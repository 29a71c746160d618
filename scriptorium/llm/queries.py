"""The operators applied to a folder of Parquet tables, one function per query.

Each takes (spark, tables_dir), reads whole tables, and returns one row per
document, page, conversation or search result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import bpe, chat, hash_search, importance, line_dedup, mixing, near_dup
from scriptorium.llm import quality, quality_rules, toxicity, tree_search, url_filter, vector_codes
from scriptorium.llm.tables import in_training_fold, written
from scriptorium.session import read_table

URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]
# Shares of tokens in the mixed corpus, by domain.
MIX = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.13, "junk": 0.02}


def word_bpe_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a crawl may use each page, by host and path rules or by the look of its URL."""
    return url_filter.judge(read_table(spark, tables_dir, "pages"), URL_RULES)


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation as one training text, without snapshots of longer ones."""
    return chat.render(read_table(spark, tables_dir, "conversations"))


def domain_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a corpus mixed to target shares of languages and little junk."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    domain = F.when(F.col("quality") == 0, "junk").otherwise(F.col("lang"))
    return mixing.mix(docs, docs.join(labels, "doc_id").select("doc_id", domain.alias("domain")), MIX)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens and digests of ids and round-trip text of every document."""
    return digests(bpe.encode(read_table(spark, tables_dir, "documents"), word_bpe_path(), decoded=True))


def digests(decoded: DataFrame, *more: str) -> DataFrame:
    """Number of tokens and digests of ids and text for decoded documents, and the columns ``more``."""
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        *more,
    )


def line_dedup_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and after removal of those that many documents repeat, and a digest of the kept text."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def _judged(scores: DataFrame, least: float) -> DataFrame:
    held_out = ~in_training_fold("doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return _judged(quality.score(docs, quality.fit(docs, labels)), 0.3)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return _judged(toxicity.score(docs, toxicity.fit(docs, labels)), 0.5)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, by four-word shingles."""
    return near_dup.near_duplicates(read_table(spark, tables_dir, "documents"), width=4, percent=80)


def neighbours_by_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return hash_search.nearest_neighbours(read_table(spark, tables_dir, "embeddings"))


def exact_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty highest integer products of every twentieth vector."""
    return tree_search.top_products(read_table(spark, tables_dir, "embeddings"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the current quality policy keeps, with the measurements and failure bits behind it."""
    entries = written(quality_rules.ledger(read_table(spark, tables_dir, "documents")), "quality-ledger")
    return entries.select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        (quality_rules.breaks(quality_rules.BASE) != 0).alias("base_failed"),
        (quality_rules.breaks(quality_rules.FULL) == 0).alias("kept"),
        "failed",
    )


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents, drawn at random by weight, whose words are most like those of the benchmark texts."""
    docs, target = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return importance.resample(docs, target, percent=10, longest=1, seed=2024)


def vector_codes_by_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of sixteen bytes for every vector, with what it loses."""
    return vector_codes.compress(read_table(spark, tables_dir, "embeddings"))
