"""Case, entity and search jobs against plain-Python versions of the same rules."""

from __future__ import annotations

from collections import Counter

import pytest

from scriptorium import catalog
from tests import oracle
from tests.conftest import assert_same_rows, plain_rows, spark_rows, tables_root

SCALES = ["odd", "sf0.1"]


def check(spark, query, expected, scale):
    folder = tables_root() / scale
    assert_same_rows(spark_rows(query(spark, str(folder))), plain_rows(expected(folder)))


@pytest.mark.parametrize("scale", SCALES)
def test_read_cases(spark, scale):
    check(spark, catalog.read_cases, oracle.read_cases, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_invalid_case_files(spark, scale):
    def expected(folder):
        return [
            (f["file_id"], f["path"], f["file_name"])
            for f in oracle.rows(folder, "case_files")
            if oracle.parse_case(f["xml"]) is None
        ]

    check(spark, catalog.invalid_case_files, expected, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_case_files(spark, scale):
    check(spark, catalog.latest_case_files, oracle.latest_case_files, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_case_sentences(spark, scale):
    check(spark, catalog.case_sentences, oracle.case_sentences, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_case_header_and_catchphrase(spark, scale):
    folder = tables_root() / scale
    won = oracle.winners(folder)
    header = [(c, oracle.strip(w["parsed"][0]), oracle.strip(w["parsed"][1])) for c, w in won.items()]
    phrase = [(c, oracle.strip("".join(p + " " for p in w["parsed"][2]))) for c, w in won.items()]
    assert_same_rows(spark_rows(catalog.case_header(spark, str(folder))), plain_rows(header))
    assert_same_rows(spark_rows(catalog.case_catchphrase(spark, str(folder))), plain_rows(phrase))


@pytest.mark.parametrize("scale", SCALES)
def test_catchphrase_frequency(spark, scale):
    check(spark, catalog.catchphrase_frequency, oracle.catchphrase_frequency, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_entity_sets(spark, scale):
    def expected(folder):
        return [(c, *s) for c, s in oracle.entity_sets(folder).items()]

    check(spark, catalog.entity_sets, expected, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_entity_sets_label_map(spark, scale):
    fine = {label: "LOCATION" for label in ("CITY", "COUNTRY", "STATE_OR_PROVINCE")}

    def expected(folder):
        return [(c, *s) for c, s in oracle.entity_sets(folder, fine).items()]

    check(spark, catalog.entity_sets_label_map, expected, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_case_index_from_annotations(spark, scale):
    check(spark, catalog.case_index_from_annotations, oracle.records_from_annotations, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_case_upsert_equals_full_index(spark, scale):
    check(spark, catalog.case_upsert, oracle.records_from_annotations, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_merged_postings_equal_a_rebuild(spark, scale):
    check(spark, catalog.case_postings_merge, lambda folder: oracle.postings(oracle.records_from_annotations(folder)), scale)


@pytest.mark.parametrize("scale", SCALES)
def test_gazetteer_tags(spark, scale):
    check(spark, catalog.gazetteer_tags, oracle.gazetteer_tags, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_case_index_with_gazetteer(spark, scale):
    check(spark, catalog.case_index, oracle.records_from_gazetteer, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_case_json_round_trips(spark, scale):
    import json

    folder = tables_root() / scale
    docs = catalog.case_json(spark, str(folder)).collect()
    parsed = []
    for row in docs:
        doc = json.loads(row["json"])
        assert list(doc) == oracle.FIELDS
        assert doc["id"] == row["id"]
        parsed.append(tuple(tuple(v) if isinstance(v, list) else v for v in doc.values()))
    assert_same_rows(plain_rows(parsed), plain_rows(oracle.records_from_annotations(folder)))


@pytest.mark.parametrize("scale", SCALES)
def test_postings_and_frequency(spark, scale):
    folder = tables_root() / scale
    expected = oracle.postings(oracle.records_from_annotations(folder))
    assert_same_rows(spark_rows(catalog.case_postings(spark, str(folder))), plain_rows(expected))
    per_term: dict = {}
    for field, term, _, tf in expected:
        cases, total = per_term.get((field, term), (0, 0))
        per_term[(field, term)] = (cases + 1, total + tf)
    freq = [(f, t, c, s) for (f, t), (c, s) in per_term.items()]
    assert_same_rows(spark_rows(catalog.term_document_frequency(spark, str(folder))), plain_rows(freq))


@pytest.mark.parametrize("scale", SCALES)
def test_search(spark, scale):
    folder = tables_root() / scale
    hits, counts = oracle.search(folder, oracle.records_from_annotations(folder))
    assert_same_rows(spark_rows(catalog.case_search(spark, str(folder))), plain_rows(hits))
    assert_same_rows(spark_rows(catalog.search_hit_counts(spark, str(folder))), plain_rows(counts))


@pytest.mark.parametrize("scale", SCALES)
def test_entity_frequency_and_cooccurrence(spark, scale):
    folder = tables_root() / scale
    records = oracle.records_from_annotations(folder)
    freq: Counter = Counter()
    pairs: Counter = Counter()
    for rec in records:
        person, location, organization = rec[5], rec[6], rec[7]
        for cls, words in (("person", person), ("location", location), ("organization", organization)):
            for word in words:
                freq[(cls, word)] += 1
        for p in person:
            for o in organization:
                pairs[(p, o)] += 1
    assert_same_rows(
        spark_rows(catalog.entity_frequency(spark, str(folder))),
        plain_rows([(c, w, n) for (c, w), n in freq.items()]),
    )
    assert_same_rows(
        spark_rows(catalog.entity_cooccurrence(spark, str(folder))),
        plain_rows([(p, o, n) for (p, o), n in pairs.items() if n >= 2]),
    )


@pytest.mark.parametrize("scale", SCALES)
def test_case_sentence_ngrams(spark, scale):
    folder = tables_root() / scale
    counts: Counter = Counter()
    docs: dict = {}
    for cid, _, _, _, sentence in oracle.case_sentences(folder):
        stripped = sentence.rstrip(" ")
        tokens = [""] if sentence == "" else ([] if stripped == "" else stripped.split(" "))
        for i in range(len(tokens) - 1):
            gram = tokens[i] + " " + tokens[i + 1]
            counts[gram] += 1
            docs.setdefault(gram, set()).add(cid)
    expected = [(g, c, tuple(sorted(docs[g]))) for g, c in counts.items() if c >= 5]
    assert_same_rows(spark_rows(catalog.case_sentence_ngrams(spark, str(folder))), plain_rows(expected))


def test_ranked_search_matches_bm25(spark):
    import math

    folder = tables_root() / "odd"
    posts = oracle.postings(oracle.records_from_annotations(folder))
    scopes: dict = {}
    for field, term, cid, tf in posts:
        for scope in (field, None):
            tfs = scopes.setdefault(scope, {})
            tfs[(term, cid)] = tfs.get((term, cid), 0) + tf
    stats = {}
    for scope, tfs in scopes.items():
        lengths: Counter = Counter()
        df: Counter = Counter()
        for (term, cid), tf in tfs.items():
            lengths[cid] += tf
            df[term] += 1
        stats[scope] = (tfs, lengths, df, len(lengths), sum(lengths.values()) / len(lengths))
    expected = {}
    for r in oracle.rows(folder, "search_requests"):
        wanted = set(oracle.terms(r["query"]))
        scope = r["field"]
        if not wanted or (scope is not None and scope not in oracle.FIELDS) or scope not in stats:
            continue
        tfs, lengths, df, docs, avg = stats[scope]
        scores: Counter = Counter()
        for (term, cid), tf in tfs.items():
            if term in wanted:
                idf = math.log(1 + (docs - df[term] + 0.5) / (df[term] + 0.5))
                scores[cid] += idf * tf * 2.2 / (tf + 1.2 * (1 - 0.75 + 0.75 * lengths[cid] / avg))
        ordered = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))
        for rank, (cid, score) in enumerate(ordered, 1):
            expected[(r["request_id"], cid)] = (round(score, 6), rank)
    got = {
        (row["request_id"], row["id"]): (round(row["score"], 6), row["rank"])
        for row in catalog.case_search_ranked(spark, str(folder)).collect()
    }
    assert got == expected
