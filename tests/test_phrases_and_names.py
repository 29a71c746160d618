"""Phrase search, next words, peak hours, new dictionary names and case revisions equal plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path

import pytest

from scriptorium import catalog
from scriptorium.operators import next_words, peak_hours
from tests import oracle
from tests.conftest import assert_same_rows, plain_rows, spark_rows, tables_root


def phrase_hits(requests, records):
    texts = [
        (record[0], field, oracle.terms(text))
        for record in records
        for field, value in zip(oracle.FIELDS, record)
        for text in (value if isinstance(value, (tuple, list)) else [value])
    ]
    holding = defaultdict(set)
    for n, (_, _, terms) in enumerate(texts):
        for term in terms:
            holding[term].add(n)
    hits = Counter()
    for request_id, field, query in requests:
        wanted = oracle.terms(query)
        for n in set.intersection(*[holding[term] for term in wanted]) if wanted else ():
            id_, held_by, terms = texts[n]
            found = sum(terms[i : i + len(wanted)] == wanted for i in range(len(terms)))
            if found and field in (None, held_by):
                hits[request_id, id_, held_by] += found
    return [(*key, n) for key, n in hits.items()]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_phrases_of_all_requests(spark, scale):
    folder = tables_root() / scale
    requests = [(r["request_id"], r["field"], r["query"]) for r in oracle.rows(folder, "search_requests")]
    expected = phrase_hits(requests, oracle.records_from_annotations(folder))
    assert_same_rows(spark_rows(catalog.case_phrase_search(spark, str(folder))), plain_rows(expected))



def predicted(pairs, top=3):
    total, after, before = Counter(), Counter(), Counter()
    for (v, w), n in pairs.items():
        total[v] += n
        after[v] += 1
        before[w] += 1
    once, twice = (sum(n == k for n in pairs.values()) for k in (1, 2))
    d = once / (once + 2 * twice) if once else 0.0
    rows = []
    for v in total:
        chances = [((max(pairs.get((v, w), 0) - d, 0) + d * after[v] * before[w] / len(pairs)) / total[v], w) for w in before]
        best = sorted((-round(c, 6), w, c) for c, w in chances if round(c, 6) > 0)[:top]
        rows += [(v, rank, w, c) for rank, (_, w, c) in enumerate(best, 1)]
    return rows


@pytest.mark.parametrize("words, size", [(5, 12), (40, 300), (300, 900), (300, 20_000)])
def test_next_words_equal_all_chances(spark, words, size):
    rng = random.Random(size)
    names = [f"{rng.choice('aZé𝒜')}{i}" for i in range(words)]
    pairs = Counter((names[int(rng.paretovariate(0.7)) % words], names[int(rng.paretovariate(0.6)) % words]) for _ in range(size))
    frame = spark.createDataFrame([(v, w, n) for (v, w), n in pairs.items()], "first string, second string, count long")
    assert_same_rows(spark_rows(next_words.next_words(frame)), plain_rows(predicted(pairs)))


def test_next_words_of_no_pairs(spark):
    assert next_words.next_words(spark.createDataFrame([], "first string, second string, count long")).count() == 0


def busiest(requests):
    by_url = defaultdict(list)
    for url, time, size in requests:
        by_url[url].append((time, size))
    rows = []
    for url, found in by_url.items():
        spans = []
        for start in {time for time, _ in found}:
            held = [size for time, size in found if start <= time < start + dt.timedelta(hours=1)]
            spans.append((-sum(held), start, len(held)))
        below, start, n = min(spans)
        rows.append((url, start, n, -below))
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_peak_hours(spark, seed):
    # Made-up requests near midnight, many exactly an hour apart; some sizes are negative.
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 31, 22)
    rows, valid = [], []
    for i in range(600):
        time = start + dt.timedelta(minutes=rng.randrange(240), seconds=rng.choice([0, 0, 59]), microseconds=rng.choice([0, 1, 999_999]))
        size, url = rng.choice([-5000, 1, 70, 900, 900]), f"u{int(rng.expovariate(0.8))}"
        known = rng.random() < 0.9
        rows += [(i, time if known else None, f"{url},/a,GET,{size}B")] * rng.choice([1, 1, 2])
        valid += [(url, time, size)] if known else []
    rows.append((600, start, "u0,/a,GET,5GB"))
    log = spark.createDataFrame(rows, "log_id long, logged_at timestamp_ntz, line string")
    assert_same_rows(spark_rows(peak_hours.peak_hour_traffic(log)), plain_rows(busiest(valid)))


def test_peak_hours_of_the_log(spark):
    folder = str(tables_root() / "odd")
    parsed = {r["log_id"]: (r["base_url"], r["bytes"]) for r in catalog.log_records(spark, folder).collect()}
    times = {r["log_id"]: r["logged_at"] for r in oracle.rows(tables_root() / "odd", "request_log")}
    valid = [(url, times[i], size) for i, (url, size) in parsed.items() if size is not None and times[i] is not None]
    assert_same_rows(spark_rows(catalog.peak_hour_traffic(spark, folder)), plain_rows(busiest(valid)))


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_names_missing_from_the_dictionary(spark, scale):
    folder = tables_root() / scale
    files = {w["file_id"] for w in oracle.winners(folder).values()}
    known = {tuple(oracle.RUN.findall(g["phrase"])) for g in oracle.rows(folder, "gazetteer")}
    holders = defaultdict(set)
    places = dict.fromkeys(["CITY", "COUNTRY", "STATE_OR_PROVINCE"], "LOCATION")
    for row in oracle.rows(folder, "ner_annotations"):
        try:
            reply = json.loads(row["reply"] or "")
        except json.JSONDecodeError:
            continue
        for sentence in reply.get("sentences") or []:
            labelled = [(places.get(t.get("ner"), t.get("ner")), t.get("word")) for t in sentence.get("tokens") or []]
            for (label, _), run in groupby(labelled, key=lambda t: (t[0], t[1] is None)):
                words = [word for _, word in run]
                if label in oracle.ENTITY and None not in words and row["file_id"] in files:
                    holders[" ".join(words), label].add(row["file_id"])
    expected = [(p, label, len(ids)) for (p, label), ids in holders.items() if (key := tuple(oracle.RUN.findall(p))) and key not in known]
    assert_same_rows(spark_rows(catalog.gazetteer_candidates(spark, str(folder))), plain_rows(expected))


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_case_revisions(spark, scale):
    folder = tables_root() / scale
    versions = defaultdict(list)
    for f in oracle.rows(folder, "case_files"):
        parsed = oracle.parse_case(f["xml"])
        if parsed is not None:
            name, url, catchphrases, sentences = parsed
            parts = {"name": [name], "url": [url], "catchphrase": catchphrases, "sentence": [raw for _, raw in sentences]}
            texts = Counter((part, oracle.re.sub("[ \t\r\n]+", " ", text).strip(" ")) for part, items in parts.items() for text in items)
            versions[oracle.case_id(f["file_name"])].append((f["modified_at"], f["file_name"], f["file_id"], texts))
    expected = []
    for id_, found in versions.items():
        found.sort(key=lambda v: v[:3])
        for version, (old, new) in enumerate(zip(found, found[1:]), 2):
            for part, text in old[3] | new[3]:
                change = new[3][part, text] - old[3][part, text]
                expected += [(id_, version, new[2], part, text, change)] if change else []
    assert expected
    assert_same_rows(spark_rows(catalog.case_revisions(spark, str(folder))), plain_rows(expected))
