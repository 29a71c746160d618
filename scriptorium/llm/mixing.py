"""Document rates that mix a corpus to target shares of tokens per domain.

A document belongs to each domain with some probability. A naive Bayes
classifier, whose tables are counted from labelled documents, predicts these
posteriors from native column expressions. Rates are then fitted by projected
gradient descent on the squared gap between expected domain tokens and their
targets: each step sums the corpus once in Spark, moves one weight per domain,
and projects the rates that follow from them to zero or more. Documents with equal posteriors have equal rates, so the sums run over
distinct posteriors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.tables import written

BINS = 12

# Short frequent words that tell languages apart, and marks of text that isn't prose.
MARKERS = {
    "english": [" the ", " of ", " and "],
    "german": [" der ", " die ", " und "],
    "french": [" les ", " des ", " est "],
    "spanish": [" el ", " los ", " las "],
    "symbols": ["*** ", "%%% ", "### ", "!! ", " | "],
    "marks": ["!", "|", "#", "*", "%", "="],
}


def _count(text: Column, part: str) -> Column:
    """How often ``part`` occurs in a text."""
    return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)


def text_features(text: Column) -> list[Column]:
    """Bin numbers from 0 to ``BINS - 1`` that describe a text, each a frequency on a log scale."""
    body = F.coalesce(text, F.lit(""))
    words = F.greatest(_count(body, " ") + 1, F.lit(1.0))
    rates = [sum((_count(body, m) for m in markers), F.lit(0.0)) / words for markers in MARKERS.values()]
    rates.append(F.regexp_count(body, F.lit("[A-Z]{3,}")) / words)
    rates.append(F.regexp_count(body, F.lit(r"(?<!\S)(\S{1,40}) \1(?!\S)")) / words)
    bins = [F.least(F.floor(F.log2(1 + 1000 * r)), F.lit(BINS - 1)) for r in rates]
    bins.append(F.least(F.floor(F.length(body) / words), F.lit(BINS - 1)))
    return [b.cast("int") for b in bins]


def with_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``doc_id, size, tokens, posterior`` for every document; ``posterior`` follows ``domains``.

    ``labelled`` has ``doc_id`` and ``domain``. All its rows are counted.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = F.when(F.trim(text) == "", 0).otherwise(_count(text, " ") + _count(text, "\n") + 1)
    described = written(
        docs.select("doc_id", F.length(text).alias("size"), tokens.cast("long").alias("tokens"), F.array(*text_features(F.col("text"))).alias("bins")),
        "mixing-features",
    )
    known = labelled.where(F.col("domain").isin(domains)).select(F.col("doc_id").alias("key"), "domain")
    seen = described.join(known, F.col("doc_id") == F.col("key")).select("domain", F.posexplode("bins").alias("feature", "bin"))
    # At most domains x features x bins rows reach Spark's driver.
    counts = {(r.domain, r.feature, r.bin): r["count"] for r in seen.groupBy("domain", "feature", "bin").count().collect()}
    total = {d: sum(n for (e, f, _), n in counts.items() if e == d and f == 0) for d in domains}
    everything = sum(total.values())
    n_features = len(MARKERS) + 3
    scores = []
    for d in domains:
        score = F.lit(math.log((total[d] + 1) / (everything + len(domains))))
        for f in range(n_features):
            logs = [math.log((counts.get((d, f, b), 0) + 0.5) / (total[d] + 0.5 * BINS)) for b in range(BINS)]
            score = score + F.element_at(F.array(*map(F.lit, logs)), F.col("bins")[f] + 1)
        scores.append(score)
    scored = described.select("doc_id", "size", "tokens", F.array(*scores).alias("scores"))
    shifted = scored.withColumn("odds", F.transform("scores", lambda s: F.exp(s - F.array_max("scores"))))
    summed = shifted.withColumn("whole", F.aggregate("odds", F.lit(0.0), lambda a, x: a + x))
    return summed.select("doc_id", "size", "tokens", F.transform("odds", lambda x: F.round(x / F.col("whole"), 4)).alias("posterior"))


def fit_rates(
    members: DataFrame, targets: list[float], budget: float | None = None, anchor: int | None = None, steps: int = 30
) -> Column:
    """Rate of a document as an expression over its ``posterior``.

    ``members`` has ``tokens`` and ``posterior``. ``targets`` are shares that
    are scaled to sum to 1. The mix holds ``budget`` expected tokens; without
    one it holds as many as the corpus, or, with ``anchor``, as many as keep
    the tokens of that domain as they are. Documents that more likely than not
    belong to the anchor domain have a rate of 1; the others make up the mix.
    """
    k = len(targets)
    p = [F.col("posterior")[d] for d in range(k)]

    def allowed(rate: Column) -> Column:
        rate = F.greatest(rate, F.lit(0.0))
        return rate if anchor is None else F.when(p[anchor] > 0.5, 1.0).otherwise(rate)

    groups = written(members.groupBy("posterior").agg(F.sum("tokens").cast("double").alias("tokens")), "mixing-groups")

    def sums(columns: list[Column]) -> list[float]:
        return [x or 0.0 for x in groups.select(*[F.sum(c * F.col("tokens")) for c in columns]).first()]

    start = sums([*p, *[x * x for x in p]])
    masses, curvature = start[:k], start[k:]
    if not sum(masses):
        return F.lit(1.0)
    if budget is None:
        budget = sum(masses) if anchor is None else masses[anchor] * sum(targets) / targets[anchor]
    wanted = [budget * t / sum(targets) for t in targets]
    # Starting from the plain ratio of target to mass leaves the steps only what soft membership shifts.
    weights = [w / m if m else 0.0 for w, m in zip(wanted, masses, strict=True)]

    def rate() -> Column:
        return allowed(sum((x * w for x, w in zip(p, weights, strict=True)), F.lit(0.0)))

    for _ in range(steps):
        gaps = [s - w for s, w in zip(sums([rate() * x for x in p]), wanted, strict=True)]
        if max(map(abs, gaps)) <= 1e-6 * budget:
            break
        weights = [w - 0.7 * g / c if c else w for w, g, c in zip(weights, gaps, curvature, strict=True)]
    return rate()


def mix(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    budget: float | None = None,
    anchor: str | None = None,
) -> DataFrame:
    """``doc_id, tokens, posterior, rate, copies`` for every document.

    ``targets`` maps each domain to its share of the tokens. ``posterior``
    maps domains to probabilities. ``rate`` is the expected number of times
    the mix holds the document; ``copies`` rounds it up or down by a hash of
    the id, so that the mix meets the targets on average and every run agrees.
    ``anchor`` names a domain whose likely members all stay, once each.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text has no tokens. Repeated rows count each. Without labelled documents
    all domains are equally likely. An empty table gives no rows.
    """
    domains = list(targets)
    members = written(with_posteriors(docs, labelled, domains), "mixing-posteriors")
    rate = fit_rates(members, list(targets.values()), budget, None if anchor is None else domains.index(anchor))
    chance = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1_000_003)) / 1_000_003
    rated = members.withColumn("rate", F.round(rate, 6))
    drawn = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")
    return rated.select(
        "doc_id",
        "tokens",
        F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("posterior")).alias("posterior"),
        "rate",
        drawn.cast("int").alias("copies"),
    )


def apply_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as many times as ``copies`` says; rows without a ``doc_id`` stay once."""
    times = mixed.where("copies != 1").select(F.col("doc_id").alias("mixed_id"), F.col("copies").alias("times")).distinct()
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("own_id"))
    joined = whole.join(times.dropDuplicates(["mixed_id"]), F.col("own_id") == F.col("mixed_id"), "left")
    repeats = F.array_repeat(F.lit(1), F.coalesce("times", F.lit(1)))
    return joined.select("doc", F.explode(repeats).alias("copy")).select("doc.*")
