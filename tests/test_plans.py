"""Physical plans: shuffles stay few, scans are pruned, and no default path runs Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from scriptorium import catalog
from scriptorium.operators import logs, ngrams
from scriptorium.session import read_table
from tests.conftest import tables_root


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def log_table(spark):
    return read_table(spark, str(tables_root() / "sf0.1"), "request_log")


def corpus(spark):
    return ngrams.corpus_lines(read_table(spark, str(tables_root() / "sf0.1"), "corpus_files"))


def test_payload_stats_shuffles_once(spark):
    plan = plan_text(logs.payload_stats(log_table(spark)))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(logs.payload_stats(log_table(spark)))
    assert "received_at" not in plan and "logged_at" not in plan


def test_ngram_index_shuffles_once_without_python(spark):
    plan = plan_text(ngrams.ngram_index(corpus(spark), 2, 3))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "added_at" not in plan


SHORT = ["latest_case_files", "case_header", "case_catchphrase", "catchphrase_frequency", "entity_sets", "entity_sets_label_map"]


@pytest.mark.parametrize("name", [*SHORT, "case_sentences", "gazetteer_tags", "entity_frequency", "entity_cooccurrence"])
def test_case_files_are_parsed_once(spark, name):
    plan = plan_text(getattr(catalog, name)(spark, str(tables_root() / "odd")))
    assert plan.count("parse_case_xml(") <= 1
    if name in SHORT:
        moved = [line for line in plan.splitlines() if "Aggregate(" in line and "well_formed" in line]
        assert moved and not any("sentence" in line for line in moved)
