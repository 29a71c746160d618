"""Case parsing, entity and upsert rules on small cases built by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from scriptorium.functions.xmltext import decode_xml
from scriptorium.operators import cases, entities
from scriptorium.plans import case_job, postings_job
from scriptorium.sources.files import read_case_files

T0 = dt.datetime(2026, 1, 1)

FILE_SCHEMA = "file_id bigint, path string, file_name string, modified_at timestamp_ntz, xml string"


def case_xml(name="N", url="U", phrases=(), sentences=()):
    cps = "".join(f"<catchphrase>{p}</catchphrase>" for p in phrases)
    sents = "".join(f'<sentence id="s{i}">{s}</sentence>' for i, s in enumerate(sentences))
    return f"<case><name>{name}</name><AustLII>{url}</AustLII><catchphrases>{cps}</catchphrases><sentences>{sents}</sentences></case>"


def files(spark, *items):
    rows = [(i, f"/cases/{n}", n, T0 + dt.timedelta(days=d), x) for i, (n, d, x) in enumerate(items)]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def gazetteer(spark, *pairs):
    return spark.createDataFrame([(i, p, n) for i, (p, n) in enumerate(pairs)], "entry_id bigint, phrase string, ner string")


def records(spark, frame, **kw):
    return {r["id"]: r.asDict() for r in case_job.build_case_records(cases.parse_case_files(frame), **kw).collect()}


def test_later_version_wins_whole(spark):
    frame = files(
        spark,
        ("k.1.xml", 0, case_xml(name="old", sentences=["Ada spoke"])),
        ("k.2.xml", 1, case_xml(name="new", sentences=["Bo spoke"])),
        ("m", 0, case_xml(name="m")),
    )
    got = records(spark, frame, gazetteer=gazetteer(spark, ("Ada", "PERSON"), ("Bo", "PERSON")))
    assert got["k"]["name"] == "new"
    assert got["k"]["person"] == ["Bo"]
    assert set(got) == {"k", "m"}


def test_text_rules_and_json(spark):
    frame = files(
        spark,
        ("a.xml", 0, case_xml(name='A &amp; "B"', phrases=["p q", "r"], sentences=["\n \n1 a\nb "])),
        ("e.xml", 0, "<case><name>E</name></case>"),
    )
    got = records(spark, frame, gazetteer=gazetteer(spark, ("E", "PERSON")))
    assert got["a"]["name"] == 'A & "B"'
    assert got["a"]["catchphrase"] == "p q r "
    assert got["a"]["sentence"] == [" 1 ab "]
    assert got["e"] == {
        "id": "e", "name": "E", "url": "", "catchphrase": "", "sentence": [],
        "person": [], "location": [], "organization": [],
    }
    docs = cases.case_json(case_job.build_case_records(cases.parse_case_files(frame), gazetteer=gazetteer(spark, ("E", "PERSON"))))
    for row in docs.collect():
        assert list(json.loads(row["json"])) == cases.RECORD_FIELDS
    assert json.loads(docs.where("id = 'a'").first()["json"])["name"] == 'A & "B"'


def test_malformed_files_are_quarantined_not_indexed(spark):
    frame = files(spark, ("t.xml", 0, "<case><name>x</name>"), ("", 0, ""), ("r.xml", 0, "<other><name>r</name></other>"))
    bad = {r["file_name"] for r in cases.invalid_case_files(frame).collect()}
    assert bad == {"t.xml", ""}
    assert set(records(spark, frame, gazetteer=gazetteer(spark, ("x", "PERSON")))) == {"r"}


def test_gazetteer_longest_match_and_name_not_tagged(spark):
    frame = files(spark, ("c.xml", 0, case_xml(name="Oslo", sentences=["Ada Quill met Ada in New York City", "Quill"])))
    gaz = gazetteer(
        spark, ("Ada Quill", "PERSON"), ("Ada", "ORGANIZATION"), ("New York", "LOCATION"),
        ("York City", "ORGANIZATION"), ("Oslo", "LOCATION"), ("Quill ", "PERSON"), ("Ada Quill", "PERSON"),
    )
    got = records(spark, frame, gazetteer=gaz)["c"]
    assert got["person"] == ["Ada", "Quill"]
    assert got["organization"] == ["Ada", "City"]
    assert got["location"] == ["New", "York"]
    assert "Oslo" not in got["location"]


def test_annotations_and_label_map(spark):
    frame = files(spark, ("c.xml", 0, case_xml(sentences=["Ada Quill went to Oslo"])))
    reply = json.dumps({"sentences": [{"tokens": [
        {"word": "Ada", "ner": "PERSON"}, {"word": "Quill", "ner": "PERSON"},
        {"word": "Oslo", "ner": "CITY"}, {"word": "Ada", "ner": "ORGANIZATION"}]}]})
    ann = spark.createDataFrame(
        [(1, 0, "s0", T0, reply), (2, 0, "s0", T0, '{"sentences": [{"tokens": ['), (3, 0, "s1", T0, None)],
        "annotation_id bigint, file_id bigint, sentence_id string, annotated_at timestamp_ntz, reply string",
    )
    plain = records(spark, frame, annotations=ann)["c"]
    assert plain["person"] == ["Ada", "Quill"] and plain["location"] == [] and plain["organization"] == ["Ada"]
    folded = records(spark, frame, annotations=ann, label_map=entities.location_label_map())["c"]
    assert folded["location"] == ["Oslo"]
    assert {r["annotation_id"] for r in entities.invalid_replies(ann).collect()} == {2, 3}


def test_upsert_replaces_whole_records(spark, scratch):
    schema = "id string, name string, url string, catchphrase string, sentence array<string>, person array<string>, location array<string>, organization array<string>"
    old = spark.createDataFrame(
        [("a", "A", "", "", [], [], [], []), ("b", "B-old", "", "", [], ["Zed"], [], [])], schema
    )
    new = spark.createDataFrame([("b", "B-new", "", "", [], [], [], []), ("c", "C", "", "", [], [], [], [])], schema)
    first = os.path.join(scratch, "r1")
    old.write.parquet(first)
    result = case_job.apply_case_updates(spark, first, new, os.path.join(scratch, "r2"), os.path.join(scratch, "p2"))
    got = {r["id"]: (r["name"], r["person"]) for r in result.collect()}
    assert got == {"a": ("A", []), "b": ("B-new", []), "c": ("C", [])}
    again = case_job.upsert_records(result, new)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, result.collect()))
    postings = spark.read.parquet(os.path.join(scratch, "p2"))
    assert postings.where("term = 'zed'").count() == 0
    with pytest.raises(ValueError):
        case_job.apply_case_updates(spark, first, new, first, os.path.join(scratch, "p3"))


def test_reading_case_folder(spark, scratch):
    folder = os.path.join(scratch, "cases")
    os.makedirs(folder)
    for name, body in [("a.xml", case_xml(name="A")), ("b.TXT", case_xml(name="B")), ("c", "<case>")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    got = {r["file_name"]: r["well_formed"] for r in cases.parse_case_files(read_case_files(spark, folder)).collect()}
    assert got == {"a.xml": True, "b.TXT": True, "c": False}
    with pytest.raises(Exception):
        read_case_files(spark, os.path.join(scratch, "missing")).count()


def test_text_is_read_as_the_document_states_it(spark):
    frame = files(
        spark,
        ("cdata.xml", 0, "<case><name><![CDATA[a <b> c &lt; ]]><i> d</i><!-- no --></name></case>"),
        ("blocks.xml", 0, "<c><sentences><sentence>1</sentence></sentences><sentences><sentence id='x'>2</sentence></sentences></c>"),
        ("after.xml", 0, "<case/>junk"),
        ("second.xml", 0, "<case/><case/>"),
        ("comment.xml", 0, "<case/><!-- fine -->\n"),
    )
    got = {r["id"]: r for r in cases.read_cases(frame).collect()}
    assert got["cdata"]["name"] == "a <b> c &lt;  d"
    assert got["blocks"]["sentence"] == ["1", "2"]
    assert {i for i, r in got.items() if not r["well_formed"]} == {"after", "second"}


@pytest.mark.parametrize(
    ("content", "text"),
    [
        ("<?xml version='1.0' encoding='ISO-8859-1'?><c>é</c>".encode("latin-1"), "é"),
        ("<?xml version='1.0' encoding='UTF-8'?><c>é</c>".encode("utf-16"), "é"),
        ("<c>é</c>".encode("utf-8-sig"), "é"),
        ("<c>é</c>".encode("latin-1"), None),
        (b"<?xml version='1.0' encoding='no-such'?><c/>", None),
    ],
)
def test_files_are_decoded_as_they_declare(content, text):
    decoded = decode_xml(content)
    assert (decoded is None) if text is None else (text in decoded)


def test_only_whole_json_replies_count(spark):
    reply = '{"sentences":[{"tokens":[{"word":"Ada","ner":"PERSON"}]}]}'
    replies = [reply, f"{reply} x", f"{reply},{reply}", f"{reply}]", f"{reply}" + "}", reply[:-1], reply.replace('"', "'"), "", None]
    # Made-up replies that add fields to whatever they are put into.
    replies += [f'{reply},"x":1', f'{reply},"reply":{reply}', "5", "null"]
    frame = spark.createDataFrame([(i, i, 0, r) for i, r in enumerate(replies)], "annotation_id bigint, file_id bigint, sentence_id bigint, reply string")
    assert [r["annotation_id"] for r in entities.annotation_tokens(frame).collect()] == [0]
    assert {r["annotation_id"] for r in entities.invalid_replies(frame).collect()} == set(range(1, 11))


def test_folder_of_any_names_and_encodings(spark, scratch):
    contents = {
        "_a.xml": case_xml(name="hidden").encode(),
        ".b": case_xml(name="dotted").encode(),
        "c d+%.txt": b"<?xml version='1.0' encoding='ISO-8859-1'?><c><name>Caf\xe9</name></c>",
        "bad.xml": b"<c>\xe9</c>",
    }
    for name, content in contents.items():
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(content)
    got = {r["file_name"]: r["name"] for r in cases.read_cases(read_case_files(spark, scratch)).collect()}
    assert got == {"_a.xml": "hidden", ".b": "dotted", "c d+%.txt": "Café", "bad.xml": None}


def test_dictionary_tags_long_and_overlapping_phrases(spark):
    long_phrase = " ".join(f"w{i}" for i in range(300))
    sentences = spark.createDataFrame([("a", 0, f"New York, {long_phrase}"), ("a", 1, "new York City"), ("b", 0, "")], "id string, pos int, raw string")
    phrases = [("New York", "LOCATION"), ("York City", "ORGANIZATION"), (long_phrase, "PERSON"), ("w5", "LOCATION")]
    tags = entities.tag_with_gazetteer(sentences, spark.createDataFrame(phrases, "phrase string, ner string")).collect()
    found = {(r.id, r.pos, r.token_pos): (r.word, r.ner) for r in tags}
    assert len(found) == len(tags) == 304
    assert found["a", 0, 1] == ("York", "LOCATION") and found["a", 0, 7] == ("w5", "PERSON")
    assert found["a", 1, 1] == ("York", "ORGANIZATION")


def test_merged_postings_follow_the_newest_record(spark, scratch):
    schema = "id string, name string, url string, catchphrase string, sentence array<string>, person array<string>, location array<string>, organization array<string>"
    first = spark.createDataFrame([("a", "old words", "", "", ["kept"], [], [], []), ("b", "b", "", "", [], [], [], [])], schema)
    update = spark.createDataFrame([("a", "new words words", "", "", [], [], [], []), ("c", "!", "", "", [], [], [], [])], schema)

    def stored(path):
        return {(r.field, r.term, r.id, r.tf) for r in postings_job.current_postings(spark, path).collect() if r.field != "id"}

    path, compacted = os.path.join(scratch, "postings"), os.path.join(scratch, "compacted")
    postings_job.add_postings(first, path, 0)
    assert stored(path) == {("name", "old", "a", 1), ("name", "words", "a", 1), ("sentence", "kept", "a", 1), ("name", "b", "b", 1)}
    for run in (1, 1, 2):  # once more as a replay, then as another batch
        postings_job.add_postings(update, path, run)
        assert stored(path) == {("name", "new", "a", 1), ("name", "words", "a", 2), ("name", "b", "b", 1)}
    postings_job.compact_postings(spark, path, compacted)
    assert stored(compacted) == stored(path)
