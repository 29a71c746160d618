"""Related cases and spelling suggestions equal versions that compare everything."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from scriptorium import catalog
from scriptorium.operators import related, spelling
from tests import oracle
from tests.conftest import assert_same_rows, plain_rows, spark_rows, tables_root

RECORD = "id string, person array<string>, location array<string>, organization array<string>"


def all_pairs(records, top=10):
    sets = {r[0]: {(kind, word) for kind, words in enumerate(r[1:]) for word in words} for r in records}
    holders = Counter(entity for found in sets.values() for entity in found)
    weight = {entity: math.log(len(sets) / n) for entity, n in holders.items()}
    rows = []
    for a, mine in sets.items():
        found = []
        for b, theirs in sets.items():
            score = round(math.fsum(weight[e] for e in mine & theirs), 6)
            if a != b and score > 0:
                found.append((-score, b, len(mine & theirs)))
        rows += [(a, rank, b, shared, -below) for rank, (below, b, shared) in enumerate(sorted(found)[:top], 1)]
    return rows


def rounded(rows):
    """Scores may differ in their last decimal, as sums in another order do."""
    return Counter({(*key[:4], round(key[4], 5)): n for key, n in rows.items()})


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_related_cases_of_the_tables(spark, scale):
    folder = tables_root() / scale
    records = [(r[0], *r[5:]) for r in oracle.records_from_annotations(folder)]
    actual = spark_rows(catalog.related_cases(spark, str(folder)))
    assert_same_rows(rounded(actual), rounded(plain_rows(all_pairs(records))))


@pytest.mark.parametrize("seed", range(3))
def test_common_entities_lose_no_related_case(spark, seed):
    # Made-up names. Half of all cases name "everyone"; some name the same few entities, some none.
    rng = random.Random(seed)
    records = []
    for i in range(240):
        people = {f"p{int(rng.expovariate(0.25))}" for _ in range(rng.randrange(5))} | ({"everyone"} if i % 2 else set())
        places = {f"p{rng.randrange(6)}" for _ in range(rng.randrange(3))}
        records.append((f"c{i:03}", sorted(people), sorted(places), ["court"]))
    frame = spark.createDataFrame(records, RECORD)
    actual = spark_rows(related.related_cases(frame, top=3, head=5))
    assert_same_rows(rounded(actual), rounded(plain_rows(all_pairs(records, 3))))
    assert related.related_cases(frame.limit(0)).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def suggestions(asked, cases):
    rows = []
    for term in asked:
        if len(term) < 4 or not any(c.isalpha() for c in term) or term in cases:
            continue
        near = [(distance(term, t), -n, t) for t, n in cases.items() if t[0] == term[0] and abs(len(t) - len(term)) < 3]
        near = sorted(x for x in near if x[0] <= 2)[:5]
        rows += [(term, rank, t, d, -n) for rank, (d, n, t) in enumerate(near, 1)]
    return rows


def test_spelling_of_all_search_terms(spark):
    folder = tables_root() / "odd"
    cases = Counter(term for term, _ in {(term, id_) for _, term, id_, _ in oracle.postings(oracle.records_from_annotations(folder))})
    asked = {term for request in oracle.rows(folder, "search_requests") for term in oracle.terms(request["query"])}
    actual = spark_rows(catalog.search_spelling(spark, str(folder)))
    assert_same_rows(actual, plain_rows(suggestions(sorted(asked), cases)))


def test_spelling_of_short_long_and_foreign_terms(spark):
    # Made-up terms of all lengths, each with up to three edits.
    rng = random.Random(4)
    letters = "abé𝒜"
    known = {"".join(rng.choice(letters) for _ in range(n)) for n in [*range(1, 30), *range(15, 26), 90, 400] for _ in range(4)}
    asked = set()
    for term in sorted(known):
        for edits in range(1, 4):
            changed = list(term)
            for _ in range(edits):
                at = rng.randrange(len(changed) + 1)
                changed[at : at + rng.randrange(2)] = rng.choice(["", "b", "é"])
            asked.add("".join(changed))
    cases = {term: 1 + i % 3 for i, term in enumerate(sorted(known))}
    postings = spark.createDataFrame([("name", t, f"c{k}", 1) for t, n in cases.items() for k in range(n)], "field string, term string, id string, tf long")
    requests = spark.createDataFrame([(i, "judge", t) for i, t in enumerate(sorted(asked))], "request_id long, field string, query string")
    terms = {t for (t,) in spelling.missing_terms(requests, postings, 1).collect()}
    actual = spark_rows(spelling.suggest_spellings(requests, postings))
    assert_same_rows(actual, plain_rows(suggestions(sorted(terms), cases)))
