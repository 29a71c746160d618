"""N-gram rules on small corpora built by the tests."""

from __future__ import annotations

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scriptorium.operators import ngrams
from scriptorium.sources.files import read_corpus_lines


def corpus(spark, files):
    rows = [(i, name, body) for i, (name, body) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, body string")


def index_rows(spark, files, n, min_count):
    lines = ngrams.corpus_lines(corpus(spark, files))
    return {r["ngram"]: (r["count"], list(r["docs"])) for r in ngrams.ngram_index(lines, n, min_count).collect()}


def test_counts_and_documents_sorted_as_strings(spark):
    files = [("f2", "x y x y"), ("f10", "x y")]
    assert index_rows(spark, files, 2, 1) == {"x y": (3, ["f10", "f2"]), "y x": (1, ["f2"])}
    assert index_rows(spark, files, 2, 3) == {"x y": (3, ["f10", "f2"])}
    assert index_rows(spark, files, 2, 4) == {}


@pytest.mark.parametrize(
    "body, n, expected",
    [
        ("a b\nc d", 2, {"a b", "c d"}),
        ("a b\r\nc d\r\n", 2, {"a b", "c d"}),
        ("a  b", 2, {"a ", " b"}),
        ("a b  ", 2, {"a b"}),
        ("a\n\nb", 1, {"", "a", "b"}),
        ("   ", 1, set()),
        ("a\tb", 2, set()),
        ("Go go go.", 1, {"Go", "go", "go."}),
        ("", 1, set()),
    ],
)
def test_token_rules(spark, body, n, expected):
    assert set(index_rows(spark, [("f", body)], n, 1)) == expected


def test_hidden_files_are_not_read_and_same_names_merge(spark):
    files = [("a.txt", "p q"), ("_b.txt", "p q"), (".c", "p q"), ("a.txt", "p q")]
    assert index_rows(spark, files, 2, 1) == {"p q": (2, ["a.txt"])}


def brute_tokens(line):
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab \t.", max_size=12), min_size=1, max_size=6), st.integers(1, 3))
def test_ngram_counts_match_brute_force(spark, lines, n):
    body = "\n".join(lines)
    files = [("d", body)]
    expected = {}
    pieces = body.split("\n") if body else []
    if body.endswith("\n"):
        pieces = pieces[:-1]
    for line in pieces:
        tokens = brute_tokens(line)
        for i in range(len(tokens) - n + 1):
            gram = " ".join(tokens[i : i + n])
            expected[gram] = expected.get(gram, 0) + 1
    got = {r["ngram"]: r["count"] for r in ngrams.ngram_counts(ngrams.corpus_lines(corpus(spark, files)), n).collect()}
    assert got == expected


def test_result_does_not_depend_on_partitioning(spark):
    files = [(f"f{i}", "a b a b c\nb c") for i in range(12)]
    lines = ngrams.corpus_lines(corpus(spark, files))
    one = sorted(map(tuple, ngrams.ngram_index(lines.repartition(1), 2, 1).collect()))
    many = sorted(map(tuple, ngrams.ngram_index(lines.repartition(7), 2, 1).collect()))
    assert one == many


def test_frequent_phrases_match_brute_force(spark):
    lines = ["a b c a b c", "a b c d", "b c d b c", "a b", "x"] * 3
    files = [("d", "\n".join(lines))]
    expected = {}
    for line in lines:
        tokens = brute_tokens(line)
        for n in range(1, len(tokens) + 1):
            for i in range(len(tokens) - n + 1):
                gram = " ".join(tokens[i : i + n])
                expected[(gram, n)] = expected.get((gram, n), 0) + 1
    expected = {k: v for k, v in expected.items() if v >= 6}
    got = ngrams.frequent_phrases(ngrams.corpus_lines(corpus(spark, files)), 6).collect()
    assert {(r["ngram"], r["n"]): r["count"] for r in got} == expected


def test_folders_of_any_name_and_depth_are_read(spark, scratch):
    texts = {"a.txt": "top", "_x/b.txt": "hidden folder", "_x/c/.d/e f%+.txt": "deeper", "g/.h/i.txt": "dotted", "g/_j.txt": "no", ".k": "no"}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as file:
            file.write(f"{text}\n")
    found = {(r.doc, r.line) for r in read_corpus_lines(spark, scratch).collect()}
    assert found == {(os.path.basename(name), text) for name, text in texts.items() if text != "no"}


def test_ngrams_are_joined_row_by_row(spark):
    lines = spark.createDataFrame([("d", "a b  c"), ("d", "a b"), ("e", "a"), ("e", ""), ("e", "  "), ("e", None)], "doc string, line string")
    counts = ngrams.doc_ngram_counts(lines, 2)
    assert {tuple(r) for r in counts.collect()} == {("d", "a b", 2), ("d", "b ", 1), ("d", " c", 1)}
    assert {r.ngram for r in ngrams.ngram_counts(lines, 3).collect()} == {"a b ", "b  c"}
    assert "transform(" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_phrases_grow_without_moving_places_to_their_neighbours(spark, monkeypatch):
    plans, written = [], ngrams.written

    def stored(rows, label):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return written(rows, label)

    monkeypatch.setattr(ngrams, "written", stored)
    lines = ngrams.corpus_lines(corpus(spark, [("d", "a b c d\nx a b c d")]))
    found = {(r.ngram, r["count"]) for r in ngrams.frequent_phrases(lines.unionByName(lines), 4).collect()}
    assert found == {(gram, 4) for gram in ("a", "b", "c", "d", "a b", "b c", "c d", "a b c", "b c d", "a b c d")}
    assert plans and not [plan for plan in plans if re.search(r"hashpartitioning\([^)]*start#", plan)]
