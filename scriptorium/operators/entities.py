"""Named entities of legal cases: stored tagger replies and dictionary tagging.

Entity sets hold single tokens: a two-word name gives two entries. Sets are
case-sensitive, distinct and ascending by code point, and a token may sit in
several sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.text import letter_digit_tokens

# Entity classes kept in a case record, with the tagger label of each.
ENTITY_LABELS = {"person": "PERSON", "location": "LOCATION", "organization": "ORGANIZATION"}

# Fine-grained place labels that the tagger may emit instead of LOCATION.
FINE_LOCATION_LABELS = ["CITY", "COUNTRY", "STATE_OR_PROVINCE"]

# A reply is read as a field of an object that ends after it, so text behind the reply shows.
REPLY_SCHEMA = "reply STRUCT<sentences: ARRAY<STRUCT<tokens: ARRAY<STRUCT<word: STRING, ner: STRING>>>>>, whole BOOLEAN"
# Single quotes and NaN aren't JSON.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_replies(annotations: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Add ``parsed`` (the reply struct) and ``valid_reply`` (whether it is JSON) to stored replies."""
    framed = F.concat(F.lit('{"reply":'), F.col(reply_col), F.lit(',"whole":true}'))
    read = annotations.withColumn("_read", F.from_json(framed, REPLY_SCHEMA, _JSON_OPTIONS))
    # Text that adds fields of its own behind the reply isn't one JSON value.
    alone = F.json_object_keys(framed) == F.array(F.lit("reply"), F.lit("whole"))
    return read.withColumns(
        {"parsed": F.col("_read.reply"), "valid_reply": F.coalesce(F.col("_read.whole") & alone, F.lit(False))}
    ).drop("_read")


def invalid_replies(annotations: DataFrame) -> DataFrame:
    """Quarantine: ``annotation_id, file_id, reason`` for null or unparsable replies."""
    return (
        parse_replies(annotations)
        .where(~F.col("valid_reply"))
        .select(
            "annotation_id",
            "file_id",
            F.when(F.col("reply").isNull(), F.lit("null")).otherwise(F.lit("bad_json")).alias("reason"),
        )
    )


def annotation_tokens(annotations: DataFrame) -> DataFrame:
    """One row per reply token: ``annotation_id, file_id, sentence_id, sent_pos, token_pos, word, ner``.

    Invalid replies explode to no rows; they are not filtered first, since a
    filter would be pushed to the scan and parse every reply twice.
    """
    parsed = parse_replies(annotations)
    sentences = parsed.select(
        "annotation_id",
        "file_id",
        "sentence_id",
        F.posexplode(F.when(F.col("valid_reply"), F.col("parsed.sentences"))).alias("sent_pos", "s"),
    )
    tokens = sentences.select(
        "annotation_id",
        "file_id",
        "sentence_id",
        F.col("sent_pos").cast("int").alias("sent_pos"),
        F.posexplode("s.tokens").alias("token_pos", "t"),
    )
    return tokens.select(
        "annotation_id",
        "file_id",
        "sentence_id",
        "sent_pos",
        F.col("token_pos").cast("int").alias("token_pos"),
        F.col("t.word").alias("word"),
        F.col("t.ner").alias("ner"),
    )


def annotation_label_counts(tokens: DataFrame) -> DataFrame:
    """``label, tokens, files``: how many tokens and distinct files carry each label."""
    per_file = (
        tokens.where(F.col("ner").isNotNull())
        .groupBy("ner", "file_id")
        .agg(F.count(F.lit(1)).alias("tokens"))
    )
    return per_file.groupBy(F.col("ner").alias("label")).agg(
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("files"),
    )


def fold_labels(ner: Column, label_map: dict[str, str] | None) -> Column:
    """Map labels through ``label_map`` (for example CITY to LOCATION)."""
    if not label_map:
        return ner
    out = ner
    for source, target in label_map.items():
        out = F.when(ner == source, F.lit(target)).otherwise(out)
    return out


def location_label_map() -> dict[str, str]:
    """Fold the tagger's fine-grained place labels into LOCATION."""
    return {label: "LOCATION" for label in FINE_LOCATION_LABELS}


def _sorted_set(values: Column) -> Column:
    return F.array_sort(F.collect_set(values))


def entity_sets_by(tokens: DataFrame, key: str, label_map: dict[str, str] | None = None) -> DataFrame:
    """``key, person, location, organization`` from ``word, ner`` token rows.

    Only tokens with an entity label take part, and collect_set is partial, so
    each task ships one small set per key.
    """
    labelled = tokens.select(key, "word", fold_labels(F.col("ner"), label_map).alias("ner")).where(
        F.col("ner").isin(list(ENTITY_LABELS.values())) & F.col("word").isNotNull()
    )
    return labelled.groupBy(key).agg(
        *[
            _sorted_set(F.when(F.col("ner") == label, F.col("word"))).alias(field)
            for field, label in ENTITY_LABELS.items()
        ]
    )


def entity_sets_from_annotations(
    winners: DataFrame, tokens: DataFrame, label_map: dict[str, str] | None = None
) -> DataFrame:
    """Entity sets per case id from the replies stored for its winning file.

    Replies are folded into per-file sets before the join, so the join moves
    one row per file instead of one row per token. Replies of files that lost
    the version choice drop out at the join.
    """
    per_file = entity_sets_by(tokens, "file_id", label_map)
    sets = winners.select("id", "file_id").join(per_file, "file_id", "left")
    empty = F.array().cast("array<string>")
    return sets.select("id", *[F.coalesce(F.col(f), empty).alias(f) for f in ENTITY_LABELS])


def gazetteer_phrases(gazetteer: DataFrame) -> DataFrame:
    """``key, k, ner``: each dictionary phrase as its letter-digit tokens.

    ``key`` is the tokens joined by one space (tokens never hold a space) and
    ``k`` their number. Repeated entries collapse.
    """
    tokens = gazetteer.select(letter_digit_tokens(F.col("phrase")).alias("t"), "ner")
    return (
        tokens.where(F.size("t") > 0)
        .select(F.array_join("t", " ").alias("key"), F.size("t").alias("k"), "ner")
        .distinct()
    )


def reply_names(annotations: DataFrame) -> DataFrame:
    """``file_id, phrase, ner``: every full name in stored replies, as often as it stands there.

    A name is a longest run of neighbouring tokens with one entity label, its
    words joined by one space. Fine-grained place labels count as LOCATION.
    """
    sentences = parse_replies(annotations).select("file_id", F.explode(F.when(F.col("valid_reply"), F.col("parsed.sentences"))).alias("s"))

    def label(token: Column) -> Column:
        ner = fold_labels(token["ner"], location_label_map())
        return F.when(token["word"].isNotNull() & ner.isin(list(ENTITY_LABELS.values())), ner)

    tokens = sentences.select("file_id", F.col("s.tokens.word").alias("words"), F.transform("s.tokens", label).alias("labels"))
    places = F.when(F.size("labels") > 0, F.sequence(F.lit(0), F.size("labels") - 1))
    # Places where the label changes; a run lasts until the next one.
    starts = F.filter(places, lambda i: (i == 0) | ~F.get("labels", i).eqNullSafe(F.get("labels", i - 1)))
    marked = tokens.withColumn("starts", starts)
    runs = F.transform(
        "starts",
        lambda start, k: F.struct(
            F.array_join(F.slice("words", start + 1, F.coalesce(F.get("starts", k + 1), F.size("labels")) - start), " ").alias("phrase"),
            F.get("labels", start).alias("ner"),
        ),
    )
    return marked.select("file_id", F.inline(runs)).where("ner is not null")


def gazetteer_candidates(winners: DataFrame, annotations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``phrase, ner, cases``: names that replies mark in the winning files but no dictionary phrase equals.

    Names and phrases are equal if their letter-digit tokens are, whatever the
    label. Names without a letter or digit are left out. Repeated replies
    change nothing: each file counts once for a name.
    """
    named = reply_names(annotations).distinct().join(winners.select("file_id"), "file_id", "left_semi")
    counts = named.groupBy("phrase", "ner").agg(F.count("*").alias("cases"))
    keyed = counts.withColumn("key", F.array_join(letter_digit_tokens(F.col("phrase")), " ")).where("key != ''")
    return keyed.join(gazetteer_phrases(gazetteer).select("key"), "key", "left_anti").select("phrase", "ner", "cases")


def tag_with_gazetteer(
    sentences: DataFrame, gazetteer: DataFrame, *, text_col: str = "raw"
) -> DataFrame:
    """``id, pos, token_pos, word, ner`` for every sentence token a phrase covers.

    Sentence tokens are letter-digit runs numbered from 0. A match is a run of
    consecutive tokens equal to all tokens of a phrase. Each token is looked
    up once, among the first tokens of phrases; only where one begins there
    is the rest compared, so long phrases cost nothing elsewhere. A covered
    token takes the label of its longest covering match, then the earliest
    start, then the smallest label.
    """
    phrases = gazetteer_phrases(gazetteer).withColumn("word", F.substring_index("key", " ", 1))
    tokens = sentences.select("id", "pos", letter_digit_tokens(F.col(text_col)).alias("t"))
    begun = tokens.select("id", "pos", F.posexplode("t").alias("start", "word")).join(phrases, "word").drop("word")
    single = begun.where("k = 1")
    # Spark takes sentences for small, as it can't tell the length of arrays, and would send all of them to every task.
    longer = begun.where("k > 1").join(tokens.hint("merge"), ["id", "pos"])
    longer = longer.where(F.array_join(F.slice("t", F.col("start") + 1, F.col("k")), " ") == F.col("key")).drop("t")
    matches = single.unionByName(longer)
    covered = matches.select(
        "id",
        "pos",
        "ner",
        "k",
        "start",
        F.posexplode(F.split("key", " ")).alias("offset", "word"),
    ).select(
        "id",
        "pos",
        (F.col("start") + F.col("offset")).cast("int").alias("token_pos"),
        "word",
        F.struct((-F.col("k")).alias("neg_k"), "start", "ner").alias("rank"),
    )
    best = covered.groupBy("id", "pos", "token_pos").agg(
        F.min("rank").alias("rank"), F.first("word").alias("word")
    )
    return best.select(
        "id", F.col("pos").cast("int").alias("pos"), "token_pos", "word", F.col("rank.ner").alias("ner")
    )


def entity_frequency(records: DataFrame) -> DataFrame:
    """``class, word, cases``: in how many case records each entity appears."""
    per_class = [
        records.select(F.lit(field).alias("class"), F.explode(F.array_distinct(field)).alias("word"))
        for field in ENTITY_LABELS
    ]
    unioned = per_class[0].unionByName(per_class[1]).unionByName(per_class[2])
    return unioned.groupBy("class", "word").agg(F.count(F.lit(1)).alias("cases"))


def entity_cooccurrence(records: DataFrame, min_cases: int = 2) -> DataFrame:
    """``person, organization, cases`` for pairs named together in ``min_cases`` records.

    A pair can only reach ``min_cases`` when each of its words does, so each
    record's arrays are first cut to words that occur in at least that many
    records. Pairs are then formed within each record and counted with a
    partial aggregate.
    """
    people = records.select("id", F.explode(F.array_distinct("person")).alias("person"))
    orgs = records.select("id", F.explode(F.array_distinct("organization")).alias("organization"))
    common_people = people.groupBy("person").count().where(F.col("count") >= min_cases).select("person")
    common_orgs = (
        orgs.groupBy("organization").count().where(F.col("count") >= min_cases).select("organization")
    )
    people = people.join(common_people, "person", "left_semi")
    orgs = orgs.join(common_orgs, "organization", "left_semi")
    pairs = people.join(orgs, "id")
    return (
        pairs.groupBy("person", "organization")
        .agg(F.count(F.lit(1)).alias("cases"))
        .where(F.col("cases") >= min_cases)
    )


# A caller's model: built once per task by a zero-argument factory, then asked
# for one label per token of each sentence.
MODEL_OUTPUT_SCHEMA = "id string, pos int, token_pos int, word string, ner string"


def tag_with_model(sentences: DataFrame, load_model, *, text_col: str = "raw") -> DataFrame:
    """``id, pos, token_pos, word, ner`` from a caller-supplied statistical model.

    Sentences are cut into letter-digit tokens by Spark; ``load_model()`` is
    called once per task and must return an object whose ``predict(tokens)``
    takes one sentence's tokens and returns one label per token. Batches move
    between the JVM and Python as Arrow record batches.
    """
    tokens = sentences.select(
        "id", F.col("pos").cast("int").alias("pos"), letter_digit_tokens(F.col(text_col)).alias("tokens")
    )

    def run(batches):
        import pandas as pd

        model = load_model()
        for batch in batches:
            ids, poss, idx, words, labels = [], [], [], [], []
            for case_id, pos, toks in zip(batch["id"], batch["pos"], batch["tokens"]):
                toks = list(toks)
                predicted = model.predict(toks)
                if len(predicted) != len(toks):
                    raise ValueError("the model must return one label per token")
                for i, (word, label) in enumerate(zip(toks, predicted)):
                    ids.append(case_id)
                    poss.append(pos)
                    idx.append(i)
                    words.append(word)
                    labels.append(label)
            yield pd.DataFrame(
                {"id": ids, "pos": poss, "token_pos": idx, "word": words, "ner": labels}
            ).astype({"pos": "int32", "token_pos": "int32"})

    return tokens.mapInPandas(run, MODEL_OUTPUT_SCHEMA)
