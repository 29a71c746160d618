"""The case index job: case files in, searchable records, JSON documents and postings out.

Outputs go to new folders under one output directory and are never written
over a table that is being read:

- ``parsed/``: every file with its parsed parts, written once so the XML is
  parsed a single time for all later steps;
- ``quarantine/``: files that are not well-formed XML (and ``bad_replies/``
  for stored replies that are not valid JSON);
- ``records/``: one eight-field record per case id;
- ``json/``: each record as one JSON document keyed by id;
- ``postings/``: term postings built from the written records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators import cases, entities, search
from scriptorium.sources.files import read_case_files


@dataclass
class CaseIndexOutput:
    records: DataFrame
    postings: DataFrame
    json: DataFrame
    quarantine: DataFrame


def _case_files(spark: SparkSession, case_files: str | DataFrame) -> DataFrame:
    if isinstance(case_files, DataFrame):
        return case_files
    return read_case_files(spark, case_files)


def case_entities(
    winners: DataFrame,
    *,
    annotations: DataFrame | None = None,
    gazetteer: DataFrame | None = None,
    label_map: dict[str, str] | None = None,
) -> DataFrame:
    """Entity sets per case id from stored replies or from a dictionary; exactly one is given."""
    if (annotations is None) == (gazetteer is None):
        raise ValueError("give exactly one of annotations and gazetteer")
    if annotations is not None:
        return entities.entity_sets_from_annotations(
            winners, entities.annotation_tokens(annotations), label_map
        )
    tags = entities.tag_with_gazetteer(cases.case_sentences(winners), gazetteer)
    return entities.entity_sets_by(tags, "id", label_map)


def build_case_records(
    parsed: DataFrame,
    *,
    annotations: DataFrame | None = None,
    gazetteer: DataFrame | None = None,
    label_map: dict[str, str] | None = None,
) -> DataFrame:
    """Records for the winning version of every case in ``parsed`` case files."""
    winners = cases.winning_cases(parsed)
    found = case_entities(winners, annotations=annotations, gazetteer=gazetteer, label_map=label_map)
    return cases.case_records(winners, found)


def write_records(records: DataFrame, path: str) -> DataFrame:
    """Write a record snapshot to a new folder and return it as read back."""
    records.select(*cases.RECORD_FIELDS).write.mode("errorifexists").parquet(path)
    return records.sparkSession.read.parquet(path)


def write_json_documents(records: DataFrame, path: str) -> None:
    """Write each record as one JSON document (one object per line)."""
    records.select(*cases.RECORD_FIELDS).write.mode("errorifexists").json(path)


def run_case_index(
    spark: SparkSession,
    case_files: str | DataFrame,
    output_dir: str,
    *,
    annotations: DataFrame | None = None,
    gazetteer: DataFrame | None = None,
    label_map: dict[str, str] | None = None,
) -> CaseIndexOutput:
    """Run the whole case job and return its written outputs.

    ``case_files`` is a folder (a missing folder raises) or a table with
    ``file_id, path, file_name, modified_at, xml``. Entities come from stored
    tagger replies (``annotations``) or a dictionary (``gazetteer``).
    """
    cases.parse_case_files(_case_files(spark, case_files)).write.mode("errorifexists").parquet(
        f"{output_dir}/parsed"
    )
    parsed = spark.read.parquet(f"{output_dir}/parsed")
    parsed.where(~F.col("well_formed")).select("file_id", "path", "file_name").write.mode(
        "errorifexists"
    ).parquet(f"{output_dir}/quarantine")
    if annotations is not None:
        entities.invalid_replies(annotations).write.mode("errorifexists").parquet(
            f"{output_dir}/bad_replies"
        )
    records = build_case_records(
        parsed, annotations=annotations, gazetteer=gazetteer, label_map=label_map
    )
    written = write_records(records, f"{output_dir}/records")
    write_json_documents(written, f"{output_dir}/json")
    search.build_postings(written).write.mode("errorifexists").parquet(f"{output_dir}/postings")
    return CaseIndexOutput(
        records=written,
        postings=spark.read.parquet(f"{output_dir}/postings"),
        json=spark.read.text(f"{output_dir}/json"),
        quarantine=spark.read.parquet(f"{output_dir}/quarantine"),
    )


def upsert_records(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Records of ``updates`` replace whole records with the same id; nothing is deleted."""
    kept = existing.join(updates.select("id"), "id", "left_anti")
    return kept.select(*cases.RECORD_FIELDS).unionByName(updates.select(*cases.RECORD_FIELDS))


def apply_case_updates(
    spark: SparkSession,
    snapshot_path: str,
    updates: DataFrame,
    new_snapshot_path: str,
    postings_path: str,
) -> DataFrame:
    """Upsert ``updates`` into the record snapshot, writing a new snapshot and its postings.

    The snapshot being read is never overwritten. Postings are rebuilt from
    the new snapshot, so terms of replaced records stop matching;
    ``postings_job`` updates them without a rebuild. ``updates`` is read twice,
    so it should be a stored table.
    """
    if new_snapshot_path.rstrip("/") == snapshot_path.rstrip("/"):
        raise ValueError("write the upserted records to a new snapshot path")
    merged = upsert_records(spark.read.parquet(snapshot_path), updates)
    written = write_records(merged, new_snapshot_path)
    search.build_postings(written).write.mode("errorifexists").parquet(postings_path)
    return written
