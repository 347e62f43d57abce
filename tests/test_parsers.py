"""Tests for custom parsers: typed records, per-row error isolation, and the listing parser on real pages."""

import datetime as dt
import re

from quartermill.operators.parsers import parse_records
from quartermill.plans.records import custom_record_parser
from tests import by_hand
from tests.awkward import build_listing_page
from tests.support import (
    assert_same,
    at,
    create_df,
    append_landing_tables,
    read_landing_rows,
)


def expected_records(landing_dir, table):
    def get_cell_text(row, name):
        cell = row.first("div", classes=[f"td {name}"])
        return cell and cell.text().replace("\n", "")

    successful_fetches = [
        row
        for row in read_landing_rows(landing_dir, table)
        if (row["http_status"] or 400) < 400
    ]
    for fetch_id, html in {
        row["fetch_id"]: row["html"]
        for row in successful_fetches
        if row["html"] is not None
    }.items():
        listing = by_hand.tree(html).first("div", token="linked-table")
        rows = listing and listing.all("a", classes=by_hand.LISTING_ROW_CLASSES)
        if rows is None or any(get_cell_text(row, "symbol") is None for row in rows):
            yield table, fetch_id, None, None, None, None, True
            continue
        for record_no, row in enumerate(rows, start=1):
            digits = re.fullmatch("[0-9]{1,9}", get_cell_text(row, "followers") or "")
            yield table, fetch_id, record_no, get_cell_text(
                row, "symbol"
            ), get_cell_text(row, "name"), digits and int(digits[0]), False


def test_listing_records_match_reference_tree_parser(
    spark, sample_tables, awkward_tables
):
    expected = [
        row
        for table in ("sector_pages", "peak_sector_pages")
        for row in expected_records(sample_tables, table)
    ]
    assert_same(custom_record_parser(spark, sample_tables), expected)
    result_df = custom_record_parser(spark, awkward_tables, tables=["sector_pages"])
    assert_same(result_df, expected_records(awkward_tables, "sector_pages"))


def test_followers_accepts_up_to_nine_ascii_digits(spark, tmp_path):
    cases = {
        "007": 7,
        "1\n2": 12,
        "999999999": 999_999_999,
        "1000000000": None,
        "1,200": None,
        "٣": None,
        " 5": None,
    }
    row_template = '<a class="linked-row closed"><div class="td symbol"></div><div class="td followers">%s</div></a>'
    pages = [
        build_listing_page(*(row_template % text for text in cases)),
        build_listing_page(),
    ]
    landing = append_landing_tables(
        tmp_path,
        sector_pages=[
            (n, at("2024-05-07"), "url", 200, page) for n, page in enumerate(pages)
        ],
    )
    result_df = custom_record_parser(spark, landing, tables=["sector_pages"]).drop(
        "page_table", "failed"
    )
    assert_same(
        result_df,
        [
            (0, record_no, "", None, count)
            for record_no, count in enumerate(cases.values(), start=1)
        ],
    )


def test_custom_parser_returns_typed_records_and_isolates_row_errors(spark, capsys):
    def parse_settings(text):
        for line in text.splitlines():
            name, value = line.split("=")
            yield {
                "name": name,
                "size": int(value) if value.isdigit() else value,
                "undeclared": object(),
            }
            if name == "dated":
                yield {"on": dt.date(2024, 5, 7), "tags": ["a", None]}

    texts = [
        "a=1\nb=2",
        "",
        None,
        "a=1\nbroken",
        "a=text",
        f"a={2**70}",
        f"dated={2**60 + 1}",
    ]
    schema = "n int, body string, text string, error string"
    input_df = create_df(
        spark, [(n, text, "kept", "clash") for n, text in enumerate(texts)], schema
    )
    result_df = parse_records(
        input_df,
        "body",
        parse_settings,
        "name string, size long, on date, tags array<string>",
    )
    result_df.explain()
    assert capsys.readouterr().out.count("PythonUDTF") == 1

    assert result_df.columns == ["n", "text", "record_no", "record", "error"]
    rows = result_df.collect()
    expected = [
        (0, 1, "a", 1, None, None),
        (0, 2, "b", 2, None, None),
        (6, 1, "dated", 2**60 + 1, None, None),
    ]
    expected += [(6, 2, None, None, dt.date(2024, 5, 7), ["a", None])]
    assert_same(
        [(row.n, row.record_no, *row.record) for row in rows if not row.error], expected
    )
    errors = {row.n: row.error.split(":")[0] for row in rows if row.record is None}
    assert errors == {3: "ValueError", 4: "ArrowInvalid", 5: "OverflowError"}


def test_quarantines_parse_failures_from_any_text_column(spark, tmp_path):
    def parse_ratios(text):
        return [{"ratio": 1 / int(token)} for token in text.split()]

    fetches = [
        (1, 200, "2 4"),
        (1, 200, "2 4"),
        (2, 200, "1 0"),
        (2, 200, "1 0"),
        (3, 503, "0"),
        (4, 200, None),
    ]
    landing = append_landing_tables(
        tmp_path,
        metric_pages=[
            (n, at("2024-05-07"), "A", "url", *rest, None) for n, *rest in fetches
        ],
    )
    result_df = custom_record_parser(
        spark,
        landing,
        landing,
        parse_ratios,
        "ratio double",
        ["metric_pages"],
        "table_text",
    )
    assert_same(
        result_df.drop("page_table"),
        [(1, 1, 0.5, False), (1, 2, 0.25, False), (2, None, None, True)],
    )
    quarantine_df = spark.read.parquet(f"{landing}/quarantine/parser_inputs.parquet")
    assert_same(
        quarantine_df, [("metric_pages", 2, "ZeroDivisionError: division by zero")]
    )


def test_empty_input_returns_no_records(spark, empty_tables):
    assert custom_record_parser(spark, empty_tables, tables=["sector_pages"]).isEmpty()
