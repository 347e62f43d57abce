"""Test jobs that split hot keys against reference SQL that does not, using data skewed towards one key."""

import datetime as dt
import random
import re

import pytest
from quartermill.plans import load_log, page_audits, snapshots
from quartermill.streaming.jobs import stream_error_fetch_match
from tests.support import (
    SQL_QUERIES,
    assert_matches_sql,
    at,
    day,
    append_landing_tables,
    measure_shuffle_rows,
)


@pytest.fixture(scope="module")
def hot_tables(tmp_path_factory):
    """Write skewed events at 10-second granularity, spanning midnights and the session time zone's DST transition."""
    rng = random.Random(1)
    choice = rng.choice

    def generate_events(count):
        for i in range(count):
            start = choice(
                ["2024-03-10 01:50"] * 3 + ["2024-03-10 23:20", "2024-03-13 23:59"]
            )
            timestamp = at(start) + dt.timedelta(seconds=10 * rng.randrange(500))
            yield i, timestamp, choice("HHHHAB")

    return append_landing_tables(
        tmp_path_factory.mktemp("hot"),
        estimate_history=[
            (
                i,
                timestamp,
                tic,
                choice(["2024Q1", str(i)]),
                "Actual",
                "",
                choice([None, 1.0]),
                i // 7,
            )
            for i, timestamp, tic in generate_events(900)
        ],
        load_log=[
            (
                timestamp,
                "parse_logger",
                tic,
                "initial_load",
                choice(["OK", "ERROR"]),
                "x" * rng.randrange(40),
            )
            for _, timestamp, tic in generate_events(600)
        ],
        metric_pages=[
            (i, timestamp, tic, tic, choice([200, 200, 503]), choice("xy"), None)
            for i, timestamp, tic in generate_events(900)
        ],
        ticker_snapshots=[
            (i, day("2024-05-06"), tic, None, None, choice("st"), choice(["AMC", None]))
            for i, _, tic in generate_events(300)
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        load_log.failure_episodes,
        load_log.error_reason_ranking,
        load_log.log_history_reconciliation,
        page_audits.redundant_fetches,
        snapshots.duplicate_tickers,
        stream_error_fetch_match,
    ],
)
def test_job_matches_sql_on_skewed_data(spark, hot_tables, unmerged_partitions, job):
    assert_matches_sql(job(spark, hot_tables), hot_tables, SQL_QUERIES[job.__name__])


@pytest.mark.parametrize(
    ("job", "whole_key"),
    [
        (load_log.failure_episodes, r"stage#\d+, \d+\)"),
        (page_audits.redundant_fetches, r"url#\d+, \d+\)"),
    ],
)
def test_shuffle_on_unsplit_hot_key_writes_two_rows_per_day(
    spark, tmp_path, job, whole_key
):
    polls = [
        (minute, at("2024-05-01") + dt.timedelta(minutes=minute))
        for minute in range(5 * 24 * 60)
    ]
    landing_dir = append_landing_tables(
        tmp_path,
        estimate_history=[
            (n, timestamp, "H", "2024Q1", "Actual", "", float(n), None)
            for n, timestamp in polls
        ],
        load_log=[
            (timestamp, "parse_logger", "H", "tic_load", ["OK", "ERROR"][n % 2], None)
            for n, timestamp in polls
        ],
        metric_pages=[
            (n, timestamp, "H", "H", 200, str(n), None) for n, timestamp in polls
        ],
    )
    shuffle_rows = measure_shuffle_rows(job(spark, landing_dir))
    assert [
        count
        for partitioning, count in shuffle_rows.items()
        if re.search(whole_key, partitioning)
    ] == [2 * 5]
