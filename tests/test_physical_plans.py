"""Tests for physical plan properties that matter at scale but go unnoticed on small tables."""

import re

import pytest

from quartermill.plans import (
    archives,
    load_log,
    page_audits,
    records,
    snapshots,
    ticker_stage,
)


@pytest.fixture
def plan(spark, sample_tables, capsys):
    """Yield a function that returns a query's physical plan with automatic broadcast joins disabled."""

    def explain(query):
        query(spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count(operator, plan_text):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ticker_stage.sector_slugs, 0),
        (archives.archive_catalog, 1),
        (page_audits.metric_table_cells, 1),
        (page_audits.source_label_collisions, 1),
        (load_log.pending_tickers, 2),
        (load_log.log_history_reconciliation, 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_unscalable_operators(plan, query, shuffles):
    plan_text = plan(query)
    assert count("Exchange", plan_text) == shuffles
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Broadcast|Python", plan_text
    )


@pytest.mark.parametrize(
    "query", [ticker_stage.listing_rows, records.html_field_extract]
)
def test_pages_are_parsed_once_in_arrow_batches(plan, query):
    plan_text = plan(query)
    assert (
        count("ArrowEvalPython", plan_text),
        count("BatchEvalPython", plan_text),
    ) == (1, 0)


@pytest.mark.parametrize(
    "query", [records.frequent_words, snapshots.ticker_test_sample]
)
def test_window_group_limit_applies_before_and_after_shuffle(plan, query):
    assert count("WindowGroupLimit", plan(query)) == 2
