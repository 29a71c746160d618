"""Quality scores learned from trusted good documents and unlabelled text.

Only good examples are trusted. Everything else in the sample counts as
unlabelled web text, a mix of good and bad whose share of good documents (the
class prior) is estimated first. The classifier then minimises the
non-negative unbiased risk: the loss on unlabelled text taken as bad, less the
part that the good documents in it explain, never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.tables import labelled_sample

# Kinds of bytes whose shares describe how a text is written.
KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b" ",
    b"\n",
    b".",
    b",",
    b"!?",
    b"'\"-:;()",
    b"|/\\_<>=[]{}~^`",
    b"#$%&*+@",
    bytes(range(128, 256)),
]
KIND_OF = np.full(256, len(KINDS))
for _kind, _members in enumerate(KINDS):
    KIND_OF[list(_members)] = _kind


def features(text: str | None) -> np.ndarray:
    """How a whole text is written: shares of kinds of bytes, repetition, and word and text length."""
    raw = (text or "").encode()
    size = max(1, len(raw))
    shares = np.bincount(KIND_OF, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), len(KINDS) + 1) / size
    words = raw.split()
    n = max(1, len(words))
    distinct = len(set(words))
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False)) / n
    return np.r_[
        np.sqrt(shares), repeated, distinct / n, np.log1p(distinct) / np.log1p(n), size / n / 10, np.log1p(n) / 10, n < 5
    ]


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row of features is a good document."""
        return 1 / (1 + np.exp(-np.clip(_forward(self.standard(x), self.hidden, self.out)[1], -30, 30)))

    def standard(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((np.atleast_2d(x) - self.mean) / self.scale, -8, 8)
        return np.c_[z, np.ones(len(z))]


def _forward(z: np.ndarray, hidden: np.ndarray, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = np.c_[np.tanh(z @ hidden), np.ones(len(z))]
    return h, h @ out


def _train(z: np.ndarray, good: np.ndarray, prior: float, steps: int, units: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Minimises the non-negative risk with Adam; the loss is the sigmoid's, which bounds each document's pull."""
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 1 / np.sqrt(z.shape[1]), (z.shape[1], units)), rng.normal(0, 0.1, units + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    p, u = good == 1, good == 0
    for step in range(1, steps + 1):
        h, f = _forward(z, *weights)
        s = 1 / (1 + np.exp(-np.clip(f, -30, 30)))
        # Logistic losses: -log(s) for good, -log(1 - s) for bad.
        bad_risk = -np.log1p(-np.minimum(s, 1 - 1e-9))
        rest = bad_risk[u].mean() - prior * bad_risk[p].mean()
        slope = np.zeros(len(z))
        if rest >= 0:
            slope[p] = prior * (s[p] - 1) / p.sum() - prior * s[p] / p.sum()
            slope[u] = s[u] / u.sum()
        else:  # the estimate fell below what a risk can be: step back out of the overfit
            slope[p] = prior * s[p] / p.sum()
            slope[u] = -s[u] / u.sum()
        back = np.outer(slope, weights[1][:-1]) * (1 - h[:, :-1] ** 2)
        gradients = [z.T @ back + 1e-4 * weights[0], h.T @ slope + 1e-4 * weights[1]]
        for w, g, (m, v) in zip(weights, gradients, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return weights[0], weights[1]


def estimate_prior(good_scores: np.ndarray, other_scores: np.ndarray) -> float:
    """Share of good documents in unlabelled text.

    Where the good score high, the unlabelled hold no more documents than
    their own good ones explain. The smallest ratio of the two shares over
    all high regions with enough rows is the estimate.
    """
    cuts = np.quantile(good_scores, np.linspace(0.02, 0.3, 8))
    ratios = [(other_scores >= c).mean() / max(1e-9, (good_scores >= c).mean()) for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.98))


def fit_features(x: np.ndarray, good: np.ndarray, steps: int = 600) -> QualityModel:
    """Trains on features; ``good`` is 1 for trusted good rows and 0 for unlabelled ones."""
    mean, scale = x.mean(0), x.std(0) + 1e-3
    model = QualityModel(mean, scale, np.zeros((x.shape[1] + 1, 1)), np.zeros(2), 0.5)
    if len(set(good.tolist())) < 2:
        return model
    z = model.standard(x)
    # The prior comes from rows that its classifier hasn't seen.
    seen = np.arange(len(z)) % 2 == 0
    if len(set(good[seen].tolist())) == len(set(good[~seen].tolist())) == 2:
        first = _forward(z[~seen], *_train(z[seen], good[seen], 0.5, steps // 3))[1]
        model.prior = estimate_prior(first[good[~seen] == 1], first[good[~seen] == 0])
    model.hidden, model.out = _train(z, good, model.prior, steps)
    return model


def _features_of(docs: DataFrame) -> DataFrame:
    """``doc_id, label, x`` with the features of each labelled text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(x, pa.list_(pa.float64()))], names=["doc_id", "label", "x"]
            )

    return docs.select("doc_id", "text", "label").mapInArrow(run, "doc_id long, label int, x array<double>")


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 8_000, trusted: float = 0.5) -> QualityModel:
    """Learns from up to ``per_class`` labelled documents of each class, held-out ones aside.

    ``labels`` has ``doc_id`` and ``quality``. The share ``trusted`` of the
    good documents is trusted; the others and all bad ones form the
    unlabelled text, without their labels.
    """
    sample = _features_of(labelled_sample(docs, labels, "quality", per_class))
    trust = F.pmod(F.xxhash64("doc_id", F.lit("trusted")), F.lit(1000)) < int(1000 * trusted)
    rows = sample.select("doc_id", "x", ((F.col("label") == 1) & trust).cast("int").alias("good")).orderBy("doc_id").collect()
    if not rows:
        n = len(features(""))
        return fit_features(np.zeros((1, n)), np.ones(1))
    return fit_features(np.array([r.x for r in rows]), np.array([r.good for r in rows]))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every document; a higher score is likelier good.

    Whole texts are read; a null text counts as empty and gets a score too.
    Repeated rows are scored each, a null ``doc_id`` stays null, and other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            x = np.array([features(t) for t in texts]) if texts else np.zeros((0, len(features(""))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(x))], names=["doc_id", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
