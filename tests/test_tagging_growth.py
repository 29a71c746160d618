"""Dictionary tagging sends no sentences to every task."""

from __future__ import annotations

import re

from scriptorium.operators import entities


def test_sentences_meet_their_matches_without_a_broadcast(spark):
    sentences = spark.createDataFrame([("k1", 0, "Ada Bo met Cy"), ("k2", 0, "Ada alone")], "id string, pos int, raw string")
    gazetteer = spark.createDataFrame([("Ada Bo", "PERSON"), ("Cy", "LOCATION")], "phrase string, ner string")
    tags = entities.tag_with_gazetteer(sentences, gazetteer)
    plan = tags._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[id#\d+, pos#\d+\]", plan)
    assert {(r.id, r.token_pos, r.ner) for r in tags.collect()} == {("k1", 0, "PERSON"), ("k1", 1, "PERSON"), ("k1", 3, "LOCATION")}
