"""Approximate and learned queries stay within their stated error."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from scriptorium import catalog
from tests import oracle
from tests.conftest import tables_root


def exact_bigrams(folder):
    counts: Counter = Counter()
    docs = defaultdict(set)
    for f in oracle.rows(folder, "corpus_files"):
        if f["file_name"].startswith(("_", ".")) or f["body"] == "":
            continue
        body = f["body"]
        for end in ("\r\n", "\r", "\n"):
            if body.endswith(end):
                body = body[: -len(end)]
                break
        for line in oracle.regex.split(r"\r\n|\r|\n", body):
            stripped = line.rstrip(" ")
            tokens = [""] if line == "" else ([] if stripped == "" else stripped.split(" "))
            for i in range(len(tokens) - 1):
                gram = tokens[i] + " " + tokens[i + 1]
                counts[gram] += 1
                docs[gram].add(f["file_name"])
    return counts, docs


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_approx_doc_counts_within_bound(spark, scale):
    folder = tables_root() / scale
    _, docs = exact_bigrams(folder)
    got = {r["ngram"]: r["approx_docs"] for r in catalog.approx_ngram_doc_count(spark, str(folder)).collect()}
    assert set(got) == set(docs)
    for gram, d in docs.items():
        exact = len(d)
        bound = 1 if exact < 100 else max(1, 0.05 * exact)
        assert abs(got[gram] - exact) <= bound


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_approx_top_within_bound(spark, scale):
    folder = tables_root() / scale
    counts, _ = exact_bigrams(folder)
    total = sum(counts.values())
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    c = ordered[min(99, len(ordered) - 1)][1]
    got = {r["ngram"]: r["est_count"] for r in catalog.approx_top_ngrams(spark, str(folder)).collect()}
    assert len(got) <= 100
    slack = total / 1000
    for gram, est in got.items():
        assert counts[gram] <= est <= counts[gram] + slack
        assert counts[gram] >= c - slack
    for gram, exact in counts.items():
        if exact > c + slack:
            assert gram in got


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_quantiles_within_rank_bound(spark, scale):
    folder = tables_root() / scale
    valid = defaultdict(list)
    for r in catalog.log_records(spark, str(folder)).where("bytes IS NOT NULL").collect():
        valid[r["base_url"]].append(r["bytes"])
    got = {r["base_url"]: r for r in catalog.payload_quantiles(spark, str(folder)).collect()}
    assert set(got) == set(valid)
    for url, values in valid.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[url][name]]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_learned_tagger_held_out_f1(spark):
    folder = str(tables_root() / "sf0.1")
    scores = {r["label"]: r["f1"] for r in catalog.learned_tagger_scores(spark, folder).collect()}
    assert set(scores) == {"PERSON", "LOCATION", "ORGANIZATION"}
    assert sum(scores.values()) / 3 >= 0.8
