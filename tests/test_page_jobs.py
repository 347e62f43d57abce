"""Test the HTML parsing jobs against naive reference implementations."""

import datetime as dt
import re

import pytest
from quartermill.plans import records, ticker_stage
from tests import by_hand
from tests.awkward import build_listing_page, listing_row
from tests.support import (
    SQL_QUERIES,
    assert_same,
    at,
    day,
    append_landing_tables,
    read_landing_rows,
    run_sql,
)


def test_listing_rows(spark, landing):
    expected = by_hand.expected_listing_rows(read_landing_rows(landing, "sector_pages"))
    assert_same(ticker_stage.listing_rows(spark, landing), expected)


def test_listing_rows_with_custom_css_classes(spark, awkward_tables):
    css_classes = ["linked-row hidden"]
    expected = by_hand.expected_listing_rows(
        read_landing_rows(awkward_tables, "sector_pages"), css_classes
    )
    assert_same(ticker_stage.listing_rows(spark, awkward_tables, css_classes), expected)


def test_listing_page_health(spark, landing):
    expected = by_hand.expected_listing_health(
        read_landing_rows(landing, "sector_pages")
    )
    assert_same(ticker_stage.listing_page_health(spark, landing), expected)


def test_page_is_full_when_row_count_equals_page_size(spark, tmp_path):
    rows = [listing_row("A"), listing_row("A")]
    fetches = [
        (n, at("2024-05-07"), f"s?per=2&page={n}", 200, build_listing_page(*rows[:n]))
        for n in (1, 2)
    ]
    health_df = ticker_stage.listing_page_health(
        spark, append_landing_tables(tmp_path, sector_pages=fetches)
    )
    assert_same(health_df, [(day("2024-05-07"), "s?per=2&page=", 2, 0, 0, 1, 3)])


def test_html_field_extract(spark, landing):
    assert_same(
        records.html_field_extract(spark, landing),
        by_hand.expected_web_fields(read_landing_rows(landing, "pages")),
    )


@pytest.fixture
def slugs(landing):
    return {
        slug
        for file, _, slug in run_sql(landing, SQL_QUERIES["sector_slugs"])[1]
        if file == "sectors.txt"
    }


@pytest.fixture
def expected_snapshots(landing, slugs):
    return list(
        by_hand.expected_ticker_stage(read_landing_rows(landing, "sector_pages"), slugs)
    )


def test_ticker_snapshot_job(spark, landing, expected_snapshots):
    assert_same(ticker_stage.ticker_snapshot_job(spark, landing), expected_snapshots)


def test_ticker_run_failures(spark, landing, slugs):
    expected = by_hand.expected_ticker_failures(
        read_landing_rows(landing, "sector_pages"), slugs
    )
    assert_same(ticker_stage.ticker_run_failures(spark, landing), expected)


def test_subsector_ticker_job(spark, landing):
    _, tree = run_sql(landing, SQL_QUERIES["subsector_tree"])
    pairs = {
        (sector, sub)
        for file, sector, subs in tree
        if file == "subsectors.txt"
        for sub in subs
    }
    expected = by_hand.expected_subsector_stage(
        read_landing_rows(landing, "sector_pages"), pairs
    )
    assert_same(ticker_stage.subsector_ticker_job(spark, landing), expected)


@pytest.fixture
def as_metric_pages(landing, tmp_path):
    """Return a landing directory with the release page tables in ``metric_pages`` format, so SQL can parse them."""
    fetches = read_landing_rows(landing, "release_pages")
    fetch_times = {fetch["fetch_id"]: fetch["fetched_at"] for fetch in fetches}
    return append_landing_tables(
        tmp_path,
        metric_pages=[
            (fetch_id, fetch_times[fetch_id], tic, "", 200, text, breadcrumb)
            for fetch_id, tic, _, text, breadcrumb in by_hand.expected_release_texts(
                fetches
            )
        ],
    )


def parse_usable_pages(landing_dir):
    """Return usable fetches, oldest first, with the first value per (source, quarter, metric), or None if rejected."""
    columns, rows = run_sql(landing_dir, SQL_QUERIES["metric_table_cells"])
    values_by_fetch = {}
    for cell in sorted(
        (dict(zip(columns, row)) for row in rows),
        key=lambda cell: (cell["line_no"], cell["col_no"]),
    ):
        fetch_values = values_by_fetch.setdefault(cell["fetch_id"], {})
        if cell["metric"] in ("EPS", "Revenue"):
            fetch_values.setdefault(
                (cell["source"], cell["qrt"], cell["metric"]), cell["value"]
            )
    pages = [
        page
        for page in read_landing_rows(landing_dir, "metric_pages")
        if page["table_text"] is not None
    ]
    pages.sort(key=lambda page: (page["fetched_at"], page["fetch_id"]))
    return [
        page | {"figures": values_by_fetch.get(page["fetch_id"])}
        for page in pages
        if (page["http_status"] or 400) < 400
    ]
