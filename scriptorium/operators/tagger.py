"""A token entity tagger learned from stored tagger replies.

The model is a word lexicon backed by naive Bayes over context features, all
trained and applied with Spark aggregations and joins:

- A word seen in training takes the label it carried most often there.
- Any other word is scored by naive Bayes over its context: the two words
  before and after it (lower-cased), its letter shape and its last three
  letters, with additive smoothing. Scores of every occurrence of the same
  word within one case are added before the best label is taken, so all its
  occurrences pool their context and get one label.

Labels are folded to ``PERSON``, ``LOCATION`` (fine-grained place labels
included), ``ORGANIZATION`` and ``O``. Tokens are maximal runs of Unicode
letters and digits; reply tokens that are not exactly one such run are left
out of training.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.text import LETTER_DIGIT_RUN, letter_digit_tokens
from scriptorium.operators.entities import FINE_LOCATION_LABELS
from scriptorium.session import cut_lineage

LABELS = ["PERSON", "LOCATION", "ORGANIZATION", "O"]
ENTITY_CLASSES = ["PERSON", "LOCATION", "ORGANIZATION"]

# Words seen at most this often in training stand in for unseen words when
# the label prior of unseen words is estimated.
RARE_WORD_MAX = 3


@dataclass
class TaggerModel:
    """Trained tables: the word lexicon and per-feature label log-likelihoods."""

    lexicon: DataFrame  # word, lex_ner
    features: DataFrame  # feat, lp_PERSON, lp_LOCATION, lp_ORGANIZATION, lp_O
    priors: dict[str, float]


def fold_label(ner: Column) -> Column:
    """PERSON, LOCATION (fine place labels too), ORGANIZATION, else O."""
    return (
        F.when(ner.isin(FINE_LOCATION_LABELS), F.lit("LOCATION"))
        .when(ner.isin(ENTITY_CLASSES), ner)
        .otherwise(F.lit("O"))
    )


def _shape(word: Column) -> Column:
    upper = F.regexp_replace(word, "[A-Z]", "X")
    lower = F.regexp_replace(upper, "[a-z]+", "x")
    return F.regexp_replace(lower, "[0-9]+", "d")


def _features(word: Column, p: Column, pp: Column, n: Column, nn: Column, pl: Column, nl: Column) -> Column:
    """Context features of a token; ``pl``/``nl`` are the lexicon labels of its neighbours."""

    def ctx(c: Column, edge: str) -> Column:
        return F.coalesce(F.lower(c), F.lit(edge))

    return F.array(
        F.concat(F.lit("p:"), ctx(p, "^")),
        F.concat(F.lit("pp:"), ctx(pp, "^")),
        F.concat(F.lit("n:"), ctx(n, "$")),
        F.concat(F.lit("nn:"), ctx(nn, "$")),
        F.concat(F.lit("pl:"), F.coalesce(pl, F.when(p.isNull(), F.lit("^")).otherwise(F.lit("?")))),
        F.concat(F.lit("nl:"), F.coalesce(nl, F.when(n.isNull(), F.lit("$")).otherwise(F.lit("?")))),
        F.concat(F.lit("shape:"), _shape(word)),
        F.concat(F.lit("suf:"), F.lower(F.substring(word, -3, 3))),
    )


def _with_neighbour_labels(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``pl`` and ``nl``: the lexicon labels of the words before and after."""
    before = lexicon.select(F.col("word").alias("p"), F.col("lex_ner").alias("pl"))
    after = lexicon.select(F.col("word").alias("n"), F.col("lex_ner").alias("nl"))
    return tokens.join(before, "p", "left").join(after, "n", "left")


def training_tokens(reply_tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled training tokens with their ``feats``, and the word lexicon.

    Only tokens that are one letter-digit run are kept, and context is taken
    among the kept tokens of the same reply sentence.
    """
    kept = cut_lineage(
        reply_tokens.where(
            F.col("word").isNotNull() & F.col("word").rlike(rf"\A{LETTER_DIGIT_RUN}\z")
        ).select("annotation_id", "sent_pos", "token_pos", "word", fold_label(F.col("ner")).alias("ner"))
    )
    word_counts = kept.groupBy("word", "ner").agg(F.count(F.lit(1)).alias("c"))
    lexicon = cut_lineage(
        word_counts.groupBy("word").agg(
            F.max_by("ner", F.struct(F.col("c"), F.col("ner"))).alias("lex_ner"),
            (F.sum("c") <= RARE_WORD_MAX).alias("rare"),
        )
    )
    rare = lexicon.select("word", "rare")
    lexicon = lexicon.select("word", "lex_ner")
    sentence = Window.partitionBy("annotation_id", "sent_pos").orderBy("token_pos")
    context = kept.select(
        "word",
        "ner",
        F.lag("word", 1).over(sentence).alias("p"),
        F.lag("word", 2).over(sentence).alias("pp"),
        F.lead("word", 1).over(sentence).alias("n"),
        F.lead("word", 2).over(sentence).alias("nn"),
    )
    labelled = _with_neighbour_labels(context, lexicon).join(rare, "word")
    feats = labelled.select(
        "ner",
        "rare",
        _features(F.col("word"), F.col("p"), F.col("pp"), F.col("n"), F.col("nn"), F.col("pl"), F.col("nl")).alias(
            "feats"
        ),
    )
    return feats, lexicon


def train(reply_tokens: DataFrame, alpha: float = 0.1) -> TaggerModel:
    """Train on reply token rows (``annotation_id, sent_pos, token_pos, word, ner``).

    The label prior is that of rare training words, which resemble the words
    the lexicon will not know. Each feature value seen in training gets, per label, the smoothed log
    likelihood log((c + alpha) / (N_label + alpha * V_type)), where V_type is
    the number of distinct values of its feature type. Values never seen in
    training carry no evidence and are skipped when tagging.
    """
    feats, lexicon = training_tokens(reply_tokens)
    feats = cut_lineage(feats)
    exploded = feats.select("ner", F.explode("feats").alias("feat"))
    counts = exploded.groupBy("feat").agg(
        *[F.count_if(F.col("ner") == label).alias(f"c_{label}") for label in LABELS]
    )
    per_label = feats.groupBy("ner").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("rare")).alias("rare")
    ).collect()
    label_rows = {r["ner"]: r["n"] for r in per_label}
    rare_rows = {r["ner"]: r["rare"] for r in per_label}
    type_rows = {
        r["t"]: r["v"]
        for r in counts.groupBy(F.substring_index("feat", ":", 1).alias("t"))
        .agg(F.count(F.lit(1)).alias("v"))
        .collect()
    }
    rare_total = sum(rare_rows.values())
    priors = {
        label: math.log((rare_rows.get(label, 0) + alpha) / (rare_total + alpha * len(LABELS)))
        for label in LABELS
    }
    v_type = F.create_map(*[x for t, v in type_rows.items() for x in (F.lit(t), F.lit(float(v)))])
    vt = v_type[F.substring_index("feat", ":", 1)]
    features = counts.select(
        "feat",
        *[
            F.log(
                (F.col(f"c_{label}") + F.lit(alpha)) / (F.lit(float(label_rows.get(label, 0))) + F.lit(alpha) * vt)
            ).alias(f"lp_{label}")
            for label in LABELS
        ],
    )
    return TaggerModel(lexicon=lexicon, features=cut_lineage(features), priors=priors)


def sentence_tokens(sentences: DataFrame, text_col: str = "raw") -> DataFrame:
    """``id, pos, token_pos, word, p, pp, n, nn`` for every letter-digit token of every sentence."""
    arrays = sentences.select("id", "pos", letter_digit_tokens(F.col(text_col)).alias("t"))
    exploded = arrays.select("id", "pos", "t", F.posexplode("t").alias("token_pos", "word"))
    i = F.col("token_pos") + 1

    def at(offset: int) -> Column:
        idx = i + offset
        return F.when((idx >= 1) & (idx <= F.size("t")), F.element_at("t", idx))

    return exploded.select(
        "id",
        F.col("pos").cast("int").alias("pos"),
        F.col("token_pos").cast("int").alias("token_pos"),
        "word",
        at(-1).alias("p"),
        at(-2).alias("pp"),
        at(1).alias("n"),
        at(2).alias("nn"),
    )


def tag(
    model: TaggerModel, sentences: DataFrame, text_col: str = "raw", pool: str = "case"
) -> DataFrame:
    """``id, pos, token_pos, word, ner`` for every token of every sentence.

    ``pool`` is ``"case"`` to decide an unseen word once within each case, or
    ``"corpus"`` to give it one label from all its occurrences.
    """
    if pool not in ("corpus", "case"):
        raise ValueError("pool must be 'corpus' or 'case'")
    group = ["word"] if pool == "corpus" else ["id", "word"]
    tokens = sentence_tokens(sentences, text_col)
    looked_up = tokens.join(model.lexicon, "word", "left")
    known = looked_up.where(F.col("lex_ner").isNotNull()).select(
        "id", "pos", "token_pos", "word", F.col("lex_ner").alias("ner")
    )
    unknown = _with_neighbour_labels(looked_up.where(F.col("lex_ner").isNull()).drop("lex_ner"), model.lexicon)
    feats = unknown.select(
        *group,
        F.explode(
            _features(F.col("word"), F.col("p"), F.col("pp"), F.col("n"), F.col("nn"), F.col("pl"), F.col("nl"))
        ).alias("feat"),
    )
    matched = feats.join(model.features, "feat")
    evidence = matched.groupBy(*group).agg(*[F.sum(f"lp_{label}").alias(f"e_{label}") for label in LABELS])
    occurrences = unknown.groupBy(*group).agg(F.count(F.lit(1)).alias("k"))
    scored = occurrences.join(evidence, group, "left")
    best = scored.select(
        *group,
        F.greatest(
            *[
                F.struct(
                    (
                        F.col("k") * F.lit(model.priors[label]) + F.coalesce(F.col(f"e_{label}"), F.lit(0.0))
                    ).alias("score"),
                    F.lit(label).alias("ner"),
                )
                for label in LABELS
            ]
        )["ner"].alias("ner"),
    )
    guessed = unknown.join(best, group).select("id", "pos", "token_pos", "word", "ner")
    return known.unionByName(guessed)


def gold_tokens(reply_tokens: DataFrame, sentences: DataFrame, winners: DataFrame) -> DataFrame:
    """Reply labels aligned to case sentences: ``id, pos, word, k, gold``.

    Replies are matched to the winning file of each case and, by sentence id,
    to its sentence position; a sentence stored twice keeps its latest reply.
    ``k`` numbers the occurrences of a word within the sentence in order.
    """
    latest = reply_tokens.groupBy("file_id", "sentence_id").agg(
        F.max_by("annotation_id", F.struct("annotated_at", "annotation_id")).alias("annotation_id")
    )
    kept = reply_tokens.join(latest.select("annotation_id"), "annotation_id", "left_semi").where(
        F.col("word").isNotNull() & F.col("word").rlike(rf"\A{LETTER_DIGIT_RUN}\z")
    )
    placed = (
        kept.join(winners.select("id", "file_id"), "file_id")
        .join(sentences.select("id", "pos", "sentence_id"), ["id", "sentence_id"])
    )
    order = Window.partitionBy("id", "pos", "word").orderBy("sent_pos", "token_pos")
    return placed.select(
        "id", "pos", "word", F.row_number().over(order).alias("k"), fold_label(F.col("ner")).alias("gold")
    )


def label_scores(predicted: DataFrame, gold: DataFrame) -> DataFrame:
    """``label, tp, fp, fn, precision, recall, f1`` over gold tokens matched in order.

    Every entity label gets a row; its scores are NULL when there is nothing
    to score (no gold and no predicted tokens of that label).
    """
    order = Window.partitionBy("id", "pos", "word").orderBy("token_pos")
    numbered = predicted.select("id", "pos", "word", "ner", F.row_number().over(order).alias("k"))
    pairs = gold.join(numbered, ["id", "pos", "word", "k"])
    rows = [
        pairs.select(
            F.lit(label).alias("label"),
            ((F.col("gold") == label) & (F.col("ner") == label)).cast("int").alias("tp"),
            ((F.col("gold") != label) & (F.col("ner") == label)).cast("int").alias("fp"),
            ((F.col("gold") == label) & (F.col("ner") != label)).cast("int").alias("fn"),
        )
        for label in ENTITY_CLASSES
    ]
    zero = pairs.sparkSession.createDataFrame(
        [(label, 0, 0, 0) for label in ENTITY_CLASSES], "label string, tp int, fp int, fn int"
    )
    stacked = rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(zero)
    sums = stacked.groupBy("label").agg(
        F.sum("tp").cast("bigint").alias("tp"),
        F.sum("fp").cast("bigint").alias("fp"),
        F.sum("fn").cast("bigint").alias("fn"),
    )
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    with_pr = sums.select("*", precision.alias("precision"), recall.alias("recall"))
    return with_pr.withColumn(
        "f1",
        F.when(
            F.col("tp") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
        ).when(F.col("fp") + F.col("fn") > 0, F.lit(0.0)),
    )


def save(model: TaggerModel, path: str) -> None:
    """Write the model tables under ``path`` (lexicon, features, priors)."""
    spark = model.lexicon.sparkSession
    model.lexicon.write.mode("errorifexists").parquet(f"{path}/lexicon")
    model.features.write.mode("errorifexists").parquet(f"{path}/features")
    spark.createDataFrame(list(model.priors.items()), "ner string, prior double").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{path}/priors")


class SentencePredictor:
    """The saved model applied to one sentence at a time, for use inside a task.

    Known words take their lexicon label; an unseen word is scored from its
    own context only (no pooling across the case).
    """

    def __init__(self, path: str):
        import pyarrow.dataset as ds

        def table(name):
            return ds.dataset(f"{path}/{name}", format="parquet").to_table()

        lex = table("lexicon").to_pydict()
        self.lexicon = dict(zip(lex["word"], lex["lex_ner"]))
        feats = table("features").to_pydict()
        self.features = {
            f: [feats[f"lp_{label}"][i] for label in LABELS] for i, f in enumerate(feats["feat"])
        }
        pri = table("priors").to_pydict()
        priors = dict(zip(pri["ner"], pri["prior"]))
        self.priors = [priors[label] for label in LABELS]

    @staticmethod
    def _shape(word: str) -> str:
        import re

        out = re.sub("[A-Z]", "X", word)
        out = re.sub("[a-z]+", "x", out)
        return re.sub("[0-9]+", "d", out)

    def predict(self, tokens: list[str]) -> list[str]:
        labels = []
        for i, word in enumerate(tokens):
            known = self.lexicon.get(word)
            if known is not None:
                labels.append(known)
                continue

            def near(j):
                return tokens[j] if 0 <= j < len(tokens) else None

            p, pp, n, nn = near(i - 1), near(i - 2), near(i + 1), near(i + 2)
            pl = "^" if p is None else self.lexicon.get(p, "?")
            nl = "$" if n is None else self.lexicon.get(n, "?")
            feats = [
                "p:" + (p.lower() if p is not None else "^"),
                "pp:" + (pp.lower() if pp is not None else "^"),
                "n:" + (n.lower() if n is not None else "$"),
                "nn:" + (nn.lower() if nn is not None else "$"),
                "pl:" + pl,
                "nl:" + nl,
                "shape:" + self._shape(word),
                "suf:" + word[-3:].lower(),
            ]
            scores = list(self.priors)
            for f in feats:
                weights = self.features.get(f)
                if weights is not None:
                    scores = [s + w for s, w in zip(scores, weights)]
            best = max(range(len(LABELS)), key=lambda k: (scores[k], LABELS[k]))
            labels.append(LABELS[best])
        return labels
