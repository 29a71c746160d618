"""Legal-case files: parsing, version choice and the case record.

A *case files* DataFrame has ``file_id, path, file_name, modified_at, xml``.
The case id is the file name up to its first dot, so ``K.xml`` and
``K.1.xml`` are two versions of case ``K``. Among the well-formed versions the
one with the latest ``modified_at`` wins, ties to the greatest file name and
then the greatest file id. The choice is made before any tagging, so entities
of different versions never mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.text import strip_control, strip_control_all
from scriptorium.functions.xmltext import case_id, parse_case_xml
from scriptorium.session import written

RECORD_FIELDS = ["id", "name", "url", "catchphrase", "sentence", "person", "location", "organization"]
ENTITY_FIELDS = ["person", "location", "organization"]


def join_catchphrases(items: Column) -> Column:
    """Catchphrases in order, each followed by one space, concatenated."""
    return F.array_join(F.transform(items, lambda x: F.concat(x, F.lit(" "))), "")


def parse_case_files(files: DataFrame) -> DataFrame:
    """One row per file with the parsed parts of its XML.

    Adds ``id``, ``well_formed``, ``name``, ``url`` (element text with control
    characters deleted), ``catchphrases`` (raw element texts),
    ``sentences_raw`` (raw sentence texts, white space kept) and
    ``sentence_ids``. The four text parts are NULL for a malformed file.
    """
    parsed = files.withColumn("x", parse_case_xml("xml"))
    return parsed.select(
        "file_id",
        "path",
        "file_name",
        "modified_at",
        case_id(F.col("file_name")).alias("id"),
        F.col("x").isNotNull().alias("well_formed"),
        strip_control(F.col("x.name")).alias("name"),
        strip_control(F.col("x.url")).alias("url"),
        "x.catchphrases",
        F.col("x.sentences").alias("sentences_raw"),
        "x.sentence_ids",
    )


def read_cases(files: DataFrame) -> DataFrame:
    """Every file with ``id, well_formed`` and its extracted record fields."""
    parsed = parse_case_files(files)
    return parsed.select(
        "file_id",
        "file_name",
        "id",
        "well_formed",
        "name",
        "url",
        strip_control(join_catchphrases(F.col("catchphrases"))).alias("catchphrase"),
        strip_control_all(F.col("sentences_raw")).alias("sentence"),
    )


def invalid_case_files(files: DataFrame) -> DataFrame:
    """Quarantine list: ``file_id, path, file_name`` of files that do not parse."""
    return (
        parse_case_files(files)
        .where(~F.col("well_formed"))
        .select("file_id", "path", "file_name")
    )


def _winner_order_columns() -> list[Column]:
    """Latest ``modified_at``, then greatest ``file_name``, then greatest ``file_id``."""
    return [F.col("modified_at"), F.col("file_name"), F.col("file_id")]


def winning_cases(parsed: DataFrame, *columns: str) -> DataFrame:
    """The winning well-formed version of every case, with ``versions``.

    Only the ``columns`` named travel with it, or all if none are, so a caller
    that needs short columns moves no sentences.

    A grouped ``max_by`` over the winner key, which Spark aggregates partially
    on the map side: a case id holding a large share of all files still sends
    one candidate per task through the shuffle. Well-formed files sort first
    in the key instead of being filtered out before the aggregation, so no
    filter is pushed down to parse the XML a second time.
    """
    carried = columns or [c for c in parsed.columns if c != "id"]
    key = F.struct(F.col("well_formed"), *_winner_order_columns())
    best = parsed.groupBy("id").agg(
        F.max_by(F.struct(*carried), key).alias("w"),
        F.count_if(F.col("well_formed")).cast("int").alias("versions"),
    )
    return best.where(F.col("versions") > 0).select("id", "w.*", "versions")


def latest_case_files(files: DataFrame) -> DataFrame:
    """``id, file_id, file_name, versions``: the winning file of every case."""
    return winning_cases(parse_case_files(files), "file_id", "file_name")


def case_header(winners: DataFrame) -> DataFrame:
    """``id, name, url`` of every winning case."""
    return winners.select("id", "name", "url")


def case_catchphrase(winners: DataFrame) -> DataFrame:
    """``id, catchphrase``: catchphrases joined into one searchable string."""
    return winners.select(
        "id", strip_control(join_catchphrases(F.col("catchphrases"))).alias("catchphrase")
    )


def case_sentences(winners: DataFrame) -> DataFrame:
    """``id, pos, sentence_id, raw, sentence`` for every sentence of every case.

    ``raw`` keeps all white space; ``sentence`` has characters below U+0020
    deleted, so words on both sides of a bare line break are glued.
    """
    exploded = winners.select(
        "id",
        "sentence_ids",
        F.posexplode("sentences_raw").alias("pos", "raw"),
    )
    return exploded.select(
        "id",
        F.col("pos").cast("int").alias("pos"),
        F.element_at("sentence_ids", F.col("pos") + 1).alias("sentence_id"),
        "raw",
        strip_control(F.col("raw")).alias("sentence"),
    )


def case_texts(winners: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, name, url, catchphrase, sentence`` with control characters deleted."""
    return winners.select(
        *keep,
        "id",
        "name",
        "url",
        strip_control(join_catchphrases(F.col("catchphrases"))).alias("catchphrase"),
        strip_control_all(F.col("sentences_raw")).alias("sentence"),
    )


def case_records(
    winners: DataFrame, entities: DataFrame | None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The eight-field case record; cases without entities get empty arrays.

    Columns named in ``keep`` are carried from ``winners`` ahead of the record.
    """
    texts = case_texts(winners, keep)
    empty = F.array().cast("array<string>")
    if entities is None:
        return texts.select(*texts.columns, *[empty.alias(c) for c in ENTITY_FIELDS])
    joined = texts.join(entities, "id", "left")
    return joined.select(
        *keep,
        "id",
        "name",
        "url",
        "catchphrase",
        "sentence",
        *[F.coalesce(F.col(c), empty).alias(c) for c in ENTITY_FIELDS],
    )


def case_json(records: DataFrame) -> DataFrame:
    """``id, json``: each record as one JSON object, fields in record order."""
    return records.select(
        "id", F.to_json(F.struct(*[F.col(c) for c in RECORD_FIELDS])).alias("json")
    )


def catchphrase_frequency(winners: DataFrame) -> DataFrame:
    """``catchphrase, cases``: how many cases carry each catchphrase."""
    phrases = winners.select(
        "id",
        F.explode(F.array_distinct(strip_control_all(F.col("catchphrases")))).alias("catchphrase"),
    )
    return phrases.groupBy("catchphrase").agg(F.count(F.lit(1)).alias("cases"))


def sentence_lines(winners: DataFrame) -> DataFrame:
    """Case sentences as corpus lines: ``doc`` is the case id, one line per sentence."""
    return winners.select(
        F.col("id").alias("doc"), F.explode(strip_control_all(F.col("sentences_raw"))).alias("line")
    )



def case_revisions(files: DataFrame) -> DataFrame:
    """``id, version, file_id, part, text, change``: what each version of a case adds to or drops from the one before.

    The well-formed files of a case are its versions, in the order in which
    they win. ``change`` is how many more times a text occurs in its part
    (``name``, ``url``, ``catchphrase`` or ``sentence``). White space and the
    order of texts are no change. Every text counts for its own version and
    against the next, so one aggregation compares all versions, and cases
    with a single version drop out before it.
    """
    parsed = files.select(case_id(F.col("file_name")).alias("id"), "file_id", "file_name", "modified_at", parse_case_xml("xml").alias("x"))
    stored = written(parsed, "case-versions")
    order = Window.partitionBy("id").orderBy(*_winner_order_columns())
    usable = stored.where("x is not null").select("id", *_winner_order_columns())
    numbered = usable.select("id", "file_id", F.row_number().over(order).alias("version"), F.lead("file_id").over(order).alias("next_id"))
    versions = numbered.where("version > 1 or next_id is not null")

    parts = {"name": F.array("x.name"), "url": F.array("x.url"), "catchphrase": F.col("x.catchphrases"), "sentence": F.col("x.sentences")}
    texts = F.array(*[F.struct(F.lit(part).alias("part"), items.alias("texts")) for part, items in parts.items()])
    compared = stored.select("file_id", "x").join(versions, "file_id")
    by_part = compared.select("id", "version", "file_id", "next_id", F.inline(texts))
    plain = by_part.select("id", "version", "file_id", "next_id", "part", F.explode("texts").alias("text")).withColumn(
        "text", F.trim(F.regexp_replace("text", r"[ \t\r\n]+", " "))
    )
    own = F.struct(F.col("version").alias("version"), F.col("file_id").alias("file_id"), F.lit(1).alias("n"))
    following = F.struct((F.col("version") + 1).alias("version"), F.col("next_id").alias("file_id"), F.lit(-1).alias("n"))
    counted = plain.select("id", "part", "text", F.inline(F.array(own, following))).where("version > 1 and file_id is not null")
    changes = counted.groupBy("id", "version", "file_id", "part", "text").agg(F.sum("n").alias("change"))
    return changes.where("change != 0").select("id", "version", "file_id", "part", "text", "change")
