"""Tests for streaming jobs under restarts, end-of-batch interruptions, and late-arriving data."""

import datetime as dt
import shutil

import pytest

from quartermill.cli import ROCKSDB_STATE_STORE_PROVIDER
from quartermill.sources.merge_tables import MergeTable
from quartermill.streaming import jobs
from quartermill.streaming.replay import land_export
from tests.awkward import table_text
from tests.support import (
    assert_same,
    at,
    get_data_file_mtimes,
    append_landing_tables,
    count_sorts,
)

INPUTS = {
    jobs.stream_page_ingest: ["metric_pages"],
    jobs.stream_release_alerts: ["estimate_history"],
    jobs.stream_ticker_status: ["load_log"],
    jobs.stream_ticker_master: ["ticker_snapshots"],
    jobs.stream_fetch_health: ["metric_pages"],
    jobs.stream_fetch_sessions: ["metric_pages"],
    jobs.stream_error_fetch_match: ["load_log", "metric_pages"],
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the landing tables and restarts a job on the same store."""

    def append_and_run(job, **tables):
        return job(
            spark, append_landing_tables(tmp_path / "landing", **tables), str(tmp_path)
        )

    return append_and_run


def fetch(fetch_id, fetched_at, text=None):
    return (fetch_id, at(fetched_at), "A", "url", 200, text, None)


def test_restart_reads_only_new_files(spark, deliver, tmp_path):
    malformed_text = table_text("EPS FQ1", "Crowd 1")
    pages = [
        fetch(1, "2024-05-03", malformed_text),
        fetch(2, "2024-05-03", malformed_text),
    ]
    deliver(jobs.stream_page_ingest, metric_pages=pages)
    (tmp_path / "landing" / "metric_pages.parquet" / "0.parquet").write_text(
        "spoiled for the test"
    )
    deliver(
        jobs.stream_page_ingest,
        metric_pages=[pages[0], fetch(3, "2024-05-03", malformed_text)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/streams/page_ingest/quarantine")
    assert_same(
        quarantine_df.select("fetch_id", "table_text"),
        [(1, malformed_text), (2, malformed_text), (3, malformed_text)],
    )


def test_newer_page_upserts_only_the_metrics_it_contains(deliver):
    pages = [
        ("Wall St. 1", "High 2"),
        ("Wall St. 3", "High 4"),
        ("Wall St. -", "Low 5"),
        ("Wall 6", "High 7"),
    ]
    fetches = [
        fetch(n, "2024-05-03", table_text("EPS FQ1 '24", *body))
        for n, body in enumerate(pages)
    ]
    metrics_df = deliver(jobs.stream_page_ingest, metric_pages=fetches)
    expected = [
        ("Wall_St.", None, 2),
        ("W_low", 5.0, 2),
        ("Wall", 6.0, 3),
        ("W_high", 7.0, 3),
    ]
    assert_same(metrics_df.select("source", "value", "fetch_id"), expected)


def test_read_sorts_metrics_only_if_rows_were_added_since_compaction(deliver):
    initial_text = table_text("EPS FQ1 '24", "Crowd 1", "Panel 2", "Actual 3")
    metrics_df = deliver(
        jobs.stream_page_ingest, metric_pages=[fetch(1, "2024-05-03", initial_text)]
    )
    assert count_sorts(metrics_df) == 0
    assert_same(
        metrics_df.select("source", "value"),
        [("Crowd", 1.0), ("Panel", 2.0), ("Actual", 3.0)],
    )

    updated_text = table_text("EPS FQ1 '24", "Crowd 4")
    metrics_df = deliver(
        jobs.stream_page_ingest, metric_pages=[fetch(2, "2024-05-04", updated_text)]
    )
    assert_same(
        metrics_df.select("source", "value"),
        [("Crowd", 4.0), ("Panel", 2.0), ("Actual", 3.0)],
    )


def test_overwritten_export_is_replayed_in_multiple_batches(spark, tmp_path):
    entries = [
        (at("2024-05-03"), "parse_logger", tic, "tic_load", "OK", None)
        for tic in "ABCDEF"
    ]
    for exported_rows, expected_commits in ((entries[:3], 3), (entries, 5)):
        source = append_landing_tables(
            tmp_path / str(len(exported_rows)), load_log=exported_rows
        )
        shutil.copy(
            f"{source}/load_log.parquet/0.parquet", tmp_path / "load_log.parquet"
        )
        landing = land_export(
            spark, str(tmp_path), "load_log", landing=f"{tmp_path}/landing"
        )
        assert jobs.stream_ticker_status(spark, landing, str(tmp_path)).count() == len(
            exported_rows
        )
        assert (
            len(list(tmp_path.glob("streams/*/progress/commits/[0-9]*")))
            == expected_commits
        )
    with pytest.raises(NotADirectoryError):
        jobs.stream_ticker_status(spark, str(tmp_path))


@pytest.mark.parametrize("job", INPUTS)
def test_stream_without_input_files_returns_empty_table(deliver, tmp_path, job):
    for name in INPUTS[job]:
        (tmp_path / "landing" / f"{name}.parquet").mkdir(parents=True)
    assert deliver(job).isEmpty()


def build_daily_ticker_input(job, day_offset, tickers):
    """Build the input for ``job`` with one row per ticker, dated ``day_offset`` days after 2024-01-01."""
    date = dt.date(2024, 1, 1) + dt.timedelta(days=day_offset)
    if job is jobs.stream_ticker_status:
        return {
            "load_log": [
                (at(str(date)), "parse_logger", f"T{n}", "tic_load", "OK", None)
                for n in tickers
            ]
        }
    return {
        "ticker_snapshots": [
            (day_offset * 10_000 + n, date, f"T{n}", None, None, "energy", None)
            for n in tickers
        ]
    }


def count_input_file_rows(spark, df):
    return spark.read.parquet(*df.inputFiles()).count()


@pytest.mark.parametrize("job", [jobs.stream_ticker_status, jobs.stream_ticker_master])
def test_writes_only_changed_tickers_and_bounds_read_amplification(
    spark, deliver, tmp_path, monkeypatch, job
):
    all_tickers = range(3000)
    assert (
        count_input_file_rows(
            spark, deliver(job, **build_daily_ticker_input(job, 0, all_tickers))
        )
        == 3000
    )
    with monkeypatch.context() as patch:
        patch.setattr(MergeTable, "compact_if_due", lambda table: None)
        assert (
            count_input_file_rows(
                spark, deliver(job, **build_daily_ticker_input(job, 0, all_tickers))
            )
            == 3000
        )
        assert (
            count_input_file_rows(
                spark, deliver(job, **build_daily_ticker_input(job, 1, [7]))
            )
            == 3001
        )

    monkeypatch.setattr(jobs, "MAX_FILES_PER_BATCH", 1)
    for day_offset in range(2, 8):
        append_landing_tables(
            tmp_path / "landing",
            **build_daily_ticker_input(job, day_offset, all_tickers),
        )
    assert count_input_file_rows(spark, deliver(job)) == 3000
    checkpoint_dir = next(tmp_path.glob("streams/*/progress"))
    assert len(list(checkpoint_dir.glob("commits/[0-9]*"))) == 9
    assert spark.read.format("statestore").load(str(checkpoint_dir)).count() == 3000


def test_supports_rocksdb_state_store(spark, deliver):
    job = jobs.stream_ticker_master
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(provider_key, ROCKSDB_STATE_STORE_PROVIDER)
    try:
        deliver(job, **build_daily_ticker_input(job, 1, [1]))
        tickers_df = deliver(job, **build_daily_ticker_input(job, 0, [1]))
    finally:
        spark.conf.unset(provider_key)
    assert_same(
        tickers_df.select("first_seen", "last_seen"),
        [(dt.date(2024, 1, 1), dt.date(2024, 1, 2))],
    )


def test_late_fetch_merges_two_sessions(deliver):
    initial_fetches = [fetch(1, "2024-05-03 10:00"), fetch(2, "2024-05-03 10:18")]
    assert (
        deliver(jobs.stream_fetch_sessions, metric_pages=initial_fetches).count() == 2
    )
    merged_df = deliver(
        jobs.stream_fetch_sessions,
        metric_pages=[fetch(3, "2024-05-03 10:09", ""), initial_fetches[0]],
    )
    assert_same(
        merged_df, [("A", at("2024-05-03 10:00"), at("2024-05-03 10:18"), 3, 1)]
    )


def test_session_spans_midnight_without_rewriting_other_days(deliver, tmp_path):
    deliver(
        jobs.stream_fetch_sessions,
        metric_pages=[fetch(1, "2024-05-01 12:00"), fetch(2, "2024-05-03 23:51")],
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    sessions_df = deliver(
        jobs.stream_fetch_sessions,
        metric_pages=[fetch(3, "2024-05-04"), fetch(4, "2024-05-04 00:10")],
    )
    assert mtimes_before < get_data_file_mtimes(tmp_path)
    expected = [
        (at("2024-05-01 12:00"), 1),
        (at("2024-05-03 23:51"), 2),
        (at("2024-05-04 00:10"), 1),
    ]
    assert_same(sessions_df.select("started_at", "n_fetches"), expected)


def test_late_load_reevaluates_only_its_tracked_quarters(spark, deliver, tmp_path):
    def build_load_row(load_id, tic, quarter, eps):
        return (
            load_id,
            at(f"2024-04-0{load_id}"),
            tic,
            quarter,
            "Actual",
            quarter,
            eps,
            None,
        )

    initial_rows = [
        build_load_row(1, tic, quarter, eps)
        for tic in "ABC"
        for quarter, eps in (("2023Q4", 1.0), ("2024Q1", None))
    ]
    deliver(jobs.stream_release_alerts, estimate_history=initial_rows)
    deliver(
        jobs.stream_release_alerts,
        estimate_history=[
            build_load_row(2, "A", "2023Q4", 1.0),
            build_load_row(2, "A", "2024Q1", 2.0),
        ],
    )
    releases_df = spark.read.parquet(
        *(
            str(file)
            for file, _ in get_data_file_mtimes(
                tmp_path / "streams/release_alerts/releases"
            )
        )
    )
    assert_same(
        releases_df.filter(releases_df.batch_id == 1)
        .select("tic", "calendar_qrt")
        .distinct(),
        [("A", "2024Q1")],
    )


def test_late_fetch_updates_windows_starting_on_previous_day(deliver):
    deliver(
        jobs.stream_fetch_health,
        metric_pages=[fetch(1, "2024-05-03 23:59"), fetch(2, "2024-05-05")],
    )
    windows_df = deliver(
        jobs.stream_fetch_health, metric_pages=[fetch(3, "2024-05-04 00:20")]
    )
    counts = {row.window_start: row.n_fetches for row in windows_df.collect()}
    assert sum(counts.values()) == 12 and counts[at("2024-05-03 23:30")] == 2


def test_late_loads_update_and_retract_release(deliver):
    def process_loads(*loads):
        rows = [
            (n, at(f"2024-04-0{n}"), "A", "2024Q1", source, "2024Q1", eps, None)
            for n, source, eps in loads
        ]
        return deliver(jobs.stream_release_alerts, estimate_history=rows).drop(
            "tic", "calendar_qrt"
        )

    initial_df = process_loads(
        (2, "Actual", None),
        (2, "Wall_St.", 0.5),
        (5, "Wall_St.", 0.7),
        (6, "Actual", 1.0),
    )
    assert_same(initial_df, [(at("2024-04-06"), 1.0, 0.7)])
    assert_same(
        process_loads((4, "Actual", 0.9), (4, "Wall_St.", 0.6)),
        [(at("2024-04-04"), 0.9, 0.5)],
    )
    assert_same(process_loads((1, "Actual", 0.9)), [])


def test_late_fetch_matches_error_logged_on_next_day(deliver):
    error_row = (
        at("2024-05-04 00:10"),
        "parse_logger",
        "A",
        "initial_load",
        "ERROR",
        None,
    )
    assert deliver(
        jobs.stream_error_fetch_match, load_log=[error_row], metric_pages=[]
    ).isEmpty()
    late_fetches = [
        fetch(1, "2024-05-03 23:55"),
        fetch(2, "2024-05-03 23:54:59.999999"),
    ]
    assert_same(
        deliver(jobs.stream_error_fetch_match, metric_pages=late_fetches),
        [("A", error_row[0], 1, 1)],
    )
