"""Tests for pipeline stage output and logging, run through the CLI on a few synthetic pages."""

import logging
import shutil

import pytest
from pyspark.errors import AnalysisException
from quartermill.plans import archives
from quartermill.plans.load_log import log_history_reconciliation
from quartermill.plans.page_audits import landed_page_retention, metric_page_validation
from quartermill.plans.ticker_stage import StageFailed, get_run_failure_table
from tests.awkward import SITE, build_listing_page, listing_row, table_text
from tests.installation import (
    FAILURE_REASON_BY_TICKER,
    VALID_TICKERS,
    EXPECTED_HISTORY_ROWS,
    MAY_7,
    MAY_8,
    MAY_9,
    PipelineHarness,
)
from tests.support import assert_same, at, day, append_landing_tables


def test_ticker_stage_writes_logs_and_reports(site, caplog):
    caplog.set_level(logging.INFO, "quartermill")
    for date in (MAY_7, MAY_8, MAY_8):
        site.command("tickers", date=date)
    with pytest.raises(StageFailed):
        site.command("tickers", date=MAY_9)

    assert_same(
        site.snapshots().groupBy("snapshot_date").count(), [(MAY_7, 12), (MAY_8, 1)]
    )
    assert site.snapshot_dates() == [MAY_7, MAY_8]
    successes = [
        (tic, "OK") for tic in [*VALID_TICKERS, *FAILURE_REASON_BY_TICKER, "G0", "G0"]
    ]
    assert_same(
        site.logged("tic_load", "tic_name", "status"), [*successes, (None, "ERROR")]
    )
    assert (
        "2024-05-07: 12 loaded, 0 failed" in caplog.text
        and "1 pages unavailable" in caplog.text
    )


def test_rerun_with_empty_listing_overwrites_snapshot(site):
    site.command("tickers", date=MAY_8)
    empty_listing_fetch = (
        9,
        at("2024-05-08 12:00"),
        f"{SITE}/sectors/tidal-power?per=999&page=1",
        200,
        build_listing_page(),
    )
    append_landing_tables(site.landing, sector_pages=[empty_listing_fetch])
    assert site.command("tickers", date=MAY_8).isEmpty()
    assert site.snapshot_dates() == [MAY_8]
    assert site.command("history", date=MAY_8).isEmpty()


def test_ticker_stage_crash_is_logged(site, tmp_path):
    (tmp_path / "landing" / "sector_pages.parquet" / "torn.parquet").write_text(
        "a torn file, made up"
    )
    with pytest.raises(Exception, match="torn.parquet"):
        site.command("tickers")
    assert site.logged("tic_load", "tic_name", "status") == [(None, "ERROR")]
    assert site.snapshot_dates() == []


def test_ticker_stage_reads_sector_list_from_file(site, tmp_path):
    (tmp_path / "mine.txt").write_text("Tidal Power")
    site.command("tickers", "--sector-file", tmp_path / "mine.txt", date=MAY_8)
    assert_same(site.snapshots().select("tic", "sector"), [("G0", "tidal-power")])


@pytest.mark.parametrize(
    ("arguments", "error", "complaint"),
    [
        (("tickers", "--sector-file", "no.txt"), FileNotFoundError, "no.txt"),
        (
            ("tickers", "--sector-file", "/no/such.txt"),
            AnalysisException,
            "PATH_NOT_FOUND.*such.txt",
        ),
        (("history",), FileNotFoundError, "no snapshot of 2024-05-07"),
    ],
)
def test_stage_fails_before_writing_when_input_is_missing(
    site, arguments, error, complaint
):
    with pytest.raises(error, match=complaint):
        site.command(*arguments)
    assert not site.store.exists()


def test_subsector_stage_reports_counts_and_malformed_pages(site, caplog):
    caplog.set_level(logging.INFO, "quartermill")
    site.command("subsectors")
    for message in (
        "tidal-power.cables: 2 tickers",
        "in total: 2 tickers",
        "1 sub-sector pages malformed",
    ):
        assert message in caplog.text

    first_page_url = f"{SITE}/sectors/tidal-power/industries/cables?per=300&page=1"
    append_landing_tables(
        site.landing,
        sector_pages=[
            (9, at("2024-05-07 12:00"), first_page_url, 200, build_listing_page())
        ],
    )
    assert site.command("subsectors").isEmpty()


def test_history_stage_isolates_failures_and_skips_fresh_tickers(site, caplog):
    caplog.set_level(logging.INFO, "quartermill")
    site.command("tickers")
    successes = [(tic, "OK", None) for tic in VALID_TICKERS]
    failures = [
        (tic, "ERROR", reason) for tic, reason in FAILURE_REASON_BY_TICKER.items()
    ]
    expected_log = []
    for today, new_entries in [
        ("07", successes + failures),
        ("10", failures),
        ("11", successes + failures),
    ]:
        site.command("history", "--today", f"2024-05-{today}")
        expected_log += new_entries
        assert_same(
            site.logged("initial_load", "tic_name", "status", "description"),
            expected_log,
        )
        assert_same(
            site.history().groupBy("tic").count(), [(tic, 3) for tic in VALID_TICKERS]
        )
    assert_same(site.history("G0"), EXPECTED_HISTORY_ROWS)
    assert "0 loaded, 3 failed, 9 still fresh" in caplog.text


def test_new_installation_lists_seed_urls(spark, tmp_path):
    site = PipelineHarness(spark, tmp_path)
    site.command("tickers", date=MAY_8)
    site.landing = append_landing_tables(
        tmp_path / "new",
        sector_lists=[("sectors.txt", "Oil"), ("subsectors.txt", "Oil »\nRigs")],
    )
    urls = [
        f"{SITE}/sectors/oil/industries/rigs?per=300&page=1",
        f"{SITE}/sectors/oil?per=999&page=1",
    ]
    assert_same(
        site.command("listings"),
        [("oil", "rigs", urls[0], None), ("oil", None, urls[1], None)],
    )
    assert_same(
        site.command("queue", date=MAY_8).select("reason"), [("never_fetched",)] * 12
    )


def test_failed_pages_are_recorded_until_rerun_succeeds(site):
    listing_url = f"{SITE}/sectors/tidal-power?per=999&page=1"
    for date in (MAY_9, "2024-05-10"):
        with pytest.raises(StageFailed):
            site.command("tickers", date=date)
    not_fetched_row = (
        "tidal-power",
        None,
        "not_fetched",
        None,
        None,
        day("2024-05-10"),
    )
    failure_table = get_run_failure_table(site.spark, str(site.store))
    assert_same(
        failure_table.read(),
        [("tidal-power", listing_url, "unavailable", 3, 503, MAY_9), not_fetched_row],
    )

    append_landing_tables(
        site.landing,
        sector_pages=[
            (
                9,
                at("2024-05-09 12:00"),
                listing_url,
                200,
                build_listing_page(listing_row("G0")),
            )
        ],
    )
    site.command("tickers", date=MAY_9)
    assert_same(failure_table.read(), [not_fetched_row])


def test_retention_rerun_archives_superseded_fetches(spark, tmp_path):
    def build_fetch_row(fetch_id, fetched_at, status):
        return (
            fetch_id,
            at(fetched_at),
            "A",
            "url",
            status,
            "text" if status == 200 else None,
            None,
        )

    def apply_retention(*fetches):
        landing = append_landing_tables(tmp_path / "landing", metric_pages=fetches)
        result_df = landed_page_retention(
            spark, landing, f"{tmp_path}/pruned", f"{tmp_path}/archive"
        )
        return result_df.select("fetch_id", "place", "kept_as")

    first_run_df = apply_retention(
        build_fetch_row(1, "2024-04-01", 200),
        *[build_fetch_row(2, "2024-04-02", 200)] * 2,
        build_fetch_row(3, "2024-04-03", 503),
    )
    assert_same(
        first_run_df,
        [
            (1, "archive", None),
            (2, "landing", "newest_usable"),
            (3, "landing", "newest"),
        ],
    )
    second_run_df = apply_retention(
        build_fetch_row(4, "2024-05-06", 404), build_fetch_row(5, "2024-05-07", 200)
    )
    archived_rows = [(fetch_id, "archive", None) for fetch_id in (1, 2, 3)]
    assert_same(
        second_run_df,
        [*archived_rows, (4, "landing", "recent"), (5, "landing", "newest_usable")],
    )

    with pytest.raises(ValueError, match="different folders"):
        landed_page_retention(
            spark, f"{tmp_path}/landing", f"file:{tmp_path}/./landing/"
        )
    append_landing_tables(
        tmp_path / "pruned", metric_pages=[build_fetch_row(6, "2024-05-08", 200)]
    )
    with pytest.raises(ValueError, match="lacks"):
        apply_retention()


def test_backfill_overwrites_its_date_and_reports_counts(site, caplog):
    caplog.set_level(logging.INFO, "quartermill")
    site.command("tickers")
    site.command("backfill")
    site.command("backfill")
    assert caplog.text.count("3 quarters for 9 tickers") == 2
    assert site.logged("initial_load", "status") == []


def test_legacy_import_is_idempotent(site, tmp_path):
    legacy_files = {
        "2024-05-07_tickers.csv": "tic,Qurter,Report,Sector,Time\n"
        "G0,FQ1 ‘24,2024-05-09,energy,AMC\nG1,FQ1 ‘24,2024-05-09,energy,BMO\n",
        "report.csv": "date,logger_nm,tic_name,func_nm,status,description\n"
        "2024-05-06 08:00:00.000,parse_logger,G1,initial_load,OK,\n",
        "2024-05-06_history_data.csv": ",,G0,G0,G1,G1\n,,qrt,EPS,qrt,EPS\ncalendar_qrt,sources,,,,\n"
        "2024Q1,Crowd,2024Q1,0.5,2024Q1,0.7\n",
    }
    (tmp_path / "old").mkdir()
    for name, text in legacy_files.items():
        (tmp_path / "old" / name).write_text(text)

    site.command("import", "--files", tmp_path / "old")
    outcomes_df = site.command("history", "--today", MAY_7)
    site.command("import", "--files", tmp_path / "old")
    assert_same(outcomes_df, [("G0", "OK", None), ("G1", "SKIPPED", "fresh")])
    assert_same(site.history("G0"), EXPECTED_HISTORY_ROWS)
    assert_same(site.history("G1"), [("2024Q1", 0.7, None)])
    assert site.logged("initial_load", "tic_name") == [("G0",), ("G1",)]


def test_bulk_and_incremental_archive_migrations_match(spark, tmp_path):
    def build_archive_files(name, eps):
        tickers_csv = (
            f"tic,Qurter,Report,Sector,Time\nG0,FQ1 ‘24,2024-05-09,{name},AMC\n"
        )
        history_csv = f",,G0,G0\n,,qrt,EPS\ncalendar_qrt,sources,,\n2024Q1,Crowd,2024Q1,{eps}\n2024Q1,Crowd,2024Q1,9\n"
        return [
            (f"{name}/2024-05-07_tickers.csv", tickers_csv),
            (f"{name}/2024-05-08_tickers.csv", tickers_csv),
            (f"{name}/2024-05-06_history_data.csv", history_csv),
            (
                f"{name}/report.csv",
                "2024-05-06 08:00:00.000,parse_logger,G0,initial_load,OK,\n",
            ),
        ]

    files_a = build_archive_files("a", 1)
    files_b = build_archive_files("b", 2)
    for scenario, batches in {
        "together": [files_a + files_b],
        "in-turn": [files_b, files_a],
    }.items():
        site = PipelineHarness(spark, tmp_path / scenario)
        site.command("tickers", date=MAY_8)
        for files in batches:
            archives.archive_migration(
                spark,
                append_landing_tables(site.landing, archive_files=files),
                str(site.store),
            )
        rows = sorted(
            site.snapshots().select("line_id", "snapshot_date", "sector").collect()
        )
        assert [row[1:] for row in rows] == [
            (MAY_8, "tidal-power"),
            (MAY_7, "a"),
            (MAY_7, "b"),
        ]
        assert len({row.line_id for row in rows}) == 3
        assert_same(
            site.table("quarantine/held_back_lines").select("sector"), [("a",), ("b",)]
        )
        assert_same(site.history("G0"), [("2024Q1", 1.0, None)])
        assert site.logged("initial_load", "tic_name") == [("G0",)] * 2


def test_rejected_metric_pages_are_quarantined_with_their_text(site):
    metric_page_validation(site.spark, site.landing, str(site.store))
    quarantine_df = site.table("quarantine/metric_pages").select(
        "tic", "verdict", "table_text"
    )
    assert_same(
        quarantine_df, [("BROKEN", "bad_header", table_text("EPS FQ4", "Crowd 1"))]
    )
