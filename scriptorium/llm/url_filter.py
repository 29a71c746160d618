"""Allow and block verdicts for URLs, by rule first and by a learned classifier otherwise.

A rule names a host and the beginning of a path; it fits the host and all its
subdomains. URLs that a rule decides are the labelled examples from which
gradient-boosted trees learn lexical signs of blocked URLs. The trees judge
every URL that no rule fits. Rules say little about the rest of the web, so such
a URL is blocked only if it scores above nearly all URLs that rules allow.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Verdict for the URLs of a host whose path begins with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query or fragment; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def fitting_rule(rules: list[Rule], host: Column, path: Column, value=lambda rule: rule.text) -> Column:
    """``value`` of the longest rule that fits, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r.text), r.text))
    fits = [
        F.when(F.concat(F.lit("."), host).endswith("." + r.host) & path.startswith(r.path), F.lit(value(r))) for r in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical_features(url: str) -> list[float]:
    """Length, depth, digit ratio, entropy of letters, parameters, hyphens and labels of a URL.

    The host's last label is left out of length, ratio and entropy, which would give away the suffix.
    """
    rest = url.partition("://")[2]
    address, _, query = rest.partition("?")
    host, _, path = address.partition("/")
    seen = url[: len(url) - len(rest)] + host.rpartition(".")[0] + rest[len(host) :]
    size = max(1, len(seen))
    shares = np.array(list(Counter(seen).values())) / size
    return [
        float(len(seen)),
        float(len([p for p in path.split("/") if p])),
        len(re.findall(r"\d", seen)) / size,
        float(-(shares * np.log2(shares)).sum()) if seen else 0.0,
        float(len([p for p in re.split("[&;]", query) if p])),
        float(host.count("-")),
        float(host.count(".")),
    ]


def _suffixes(host: Column) -> list[Column]:
    """The last label of a host, and its last two."""
    return [F.substring_index(host, ".", -1), F.substring_index(host, ".", -2)]


def judge(pages: DataFrame, rules: list[Rule], sample: int = 20_000, trees: int = 20) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every page.

    Takes ``page_id`` and ``url``; other columns are ignored. ``rule`` is the
    longest rule that fits, or null. ``verdict`` is ``allow`` or ``block``.
    ``block_score`` is the trees' probability of a block, were both verdicts as
    common. The trees learn from up to ``sample`` pages of each verdict that rules
    decide, picked by a hash of ``page_id``. Suffix statistics count all of them. A null URL or one without
    ``://`` has an empty host and path. When rules decide no URL, or all alike,
    the trees can't learn: other URLs are then allowed, with a score of one
    half. Repeated rows are judged each.
    """

    @F.pandas_udf("array<double>")
    def lexical(values):
        return values.fillna("").map(lexical_features)

    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", fitting_rule(rules, F.col("host"), F.col("path")))
    urls = urls.withColumn("ruled", fitting_rule(rules, F.col("host"), F.col("path"), lambda r: r.verdict))
    blocked = F.col("ruled") == "block"
    labelled = urls.where("ruled is not null")

    # One row per public suffix in the rules' reach; map-side sums make a hot host one row per task.
    # Where all ruled URLs of a suffix have one verdict, it tells what the rules are for, not what the others are like.
    shares = urls.select("page_id", "url", "host", "path", "rule", "ruled")
    n_blocked = F.sum(blocked.cast("int"))
    for i, suffix in enumerate(_suffixes(F.col("host"))):
        stats = labelled.groupBy(suffix.alias(f"suffix{i}")).agg(
            F.when((n_blocked > 0) & (n_blocked < F.count("*")), (n_blocked + 1) / (F.count("*") + 2)).alias(f"share{i}")
        )
        shares = shares.withColumn(f"suffix{i}", suffix).join(stats, f"suffix{i}", "left")
    unknown = F.array(F.lit(0.5), F.lit(0.5))
    known = F.array(F.coalesce("share0", F.lit(0.5)), F.coalesce("share1", "share0", F.lit(0.5)))
    data = shares.withColumn("look", lexical("url")).withColumn("known", known)
    features = array_to_vector(F.concat("look", "known")).alias("features")

    # Picked by page, so that copies of one URL can't fill the sample, and each verdict by itself.
    order = [F.xxhash64("page_id"), F.col("page_id"), F.col("url")]
    picked = [data.where(F.col("ruled").isNotNull() & kind).orderBy(*order).limit(sample) for kind in (blocked, ~blocked)]
    examples = (
        picked[0]
        .union(picked[1])
        # Each example also stands without its suffix, so that an unknown suffix speaks for neither verdict.
        .select(
            "look",
            F.explode(F.array_distinct(F.array("known", unknown))).alias("known"),
            blocked.cast("double").alias("label"),
            (F.crc32(F.coalesce(F.col("page_id").cast("string"), F.lit(""))) % 5 == 0).alias("held_out"),
        )
        .select(features, "label", "held_out", (F.col("known") == unknown).alias("bare"))
    ).cache()
    counts = {(r.bare, r.label): r["count"] for r in examples.where("not held_out").groupBy("bare", "label").count().collect()}
    if len({label for _, label in counts}) == 2:
        weight = F.coalesce(*[F.when((F.col("bare") == b) & (F.col("label") == y), 1000.0 / n) for (b, y), n in counts.items()])
        trained = examples.where("not held_out").withColumn("weight", weight)
        model = GBTClassifier(maxIter=trees, maxDepth=3, seed=1, weightCol="weight").fit(trained)
        probability = vector_to_array("probability")[1]
        allowed = model.transform(examples.where("held_out and label = 0")).select(F.percentile(probability, F.lit(0.99)))
        highest = allowed.first()[0]
        limit = 1.0 if highest is None else max(0.5, highest)
        scored = model.transform(data.select("*", features)).withColumn("block_score", probability)
    else:
        limit = 0.5
        scored = data.withColumn("block_score", F.lit(0.5))
    examples.unpersist()
    learned = F.when(F.col("block_score") > limit, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "block_score")
