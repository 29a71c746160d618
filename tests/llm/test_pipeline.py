"""The corpus pipeline and its stages on small made-up tables, odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, copy_id int, doc string, id int, copies int"
LINE = "This notice stands on every page of the site and says nothing that is new."


def words(seed, n=60):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n))


def write_tables(spark, folder, texts, labels):
    rows = [(i, t, "en", "web", len(t or ""), "x", i, "y", 1, 2) for i, t in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_clean_text_and_columns(spark, scratch):
    clean = [(i, words(i)) for i in range(1, 81)]
    toxic = [(i, f"{words(i, 20)} you stupid idiot {words(i + 500, 20)}") for i in range(101, 141)]
    junk = [(i, "### *** %%% " * 40 + words(i, 5)) for i in range(201, 241)]
    odd = [(301, None), (302, ""), (303, words(3).upper()), (None, words(900)), *[(i, f"{LINE}\n{words(i)}") for i in range(310, 316)]]
    labels = [(i, 1, 0) for i, _ in clean] + [(i, 1, 1) for i, _ in toxic] + [(i, 0, 0) for i, _ in junk]
    write_tables(spark, scratch, clean + toxic + junk + odd, labels)

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, scratch), "stage")
        assert docs.columns == columns, name
        rows = {r.doc_id: r for r in docs.collect()}
        assert {i for i, _ in clean} - set(rows) <= ({3} if name in ("near-duplicates", "mixing") else set()), name
        assert None in rows and not set(rows) & {i for i, _ in toxic}, name
    assert 303 not in rows and rows[3].text == words(3)
    assert [LINE in rows[i].text for i in range(310, 316)] == [False] * 5 + [True]
    assert len(set(rows) & {i for i, _ in junk}) < 20
    tokens = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(tokens) == set(rows) and tokens[1] >= 60


def test_empty_tables_pass(spark, scratch):
    write_tables(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
