"""Synthetic pages of every type, and a harness that runs the pipeline on them through the CLI."""

from pyspark.sql import functions as F

from quartermill import cli
from quartermill.sources.tables import (
    read_current_history,
    read_snapshots,
    get_snapshot_table,
)
from tests.awkward import (
    SITE,
    build_listing_page,
    listing_row,
    build_metric_url,
    build_release_page,
    table_text,
)
from tests.support import at, day, append_landing_tables, collect_sorted_rows

VALID_TICKERS = [f"G{i}" for i in range(9)]
FAILURE_REASON_BY_TICKER = {
    "BROKEN": "bad_header",
    "ABSENT": "no_pages",
    "UNLABELLED": "bad_label",
}
MAY_7, MAY_8, MAY_9 = (day(f"2024-05-0{day_of_month}") for day_of_month in (7, 8, 9))
# Expected (calendar_qrt, eps, revenue) history for each valid ticker.
EXPECTED_HISTORY_ROWS = [
    ("2023Q3", 3.0, None),
    ("2023Q4", None, None),
    ("2024Q1", 2.0, 1000.0),
]


def _build_metric_pages():
    pages = [("BROKEN", 6, "eps", 200, table_text("EPS FQ4 '23", "Crowd 1"))]
    pages += [
        ("BROKEN", 18, "eps", 200, table_text("EPS FQ4", "Crowd 1")),
        ("ABSENT", 6, "eps", 404, None),
    ]
    for tic in VALID_TICKERS:
        pages += [
            (tic, 6, "eps", 200, table_text("EPS FQ4 '23 FQ1 '24", "Crowd - 2")),
            (tic, 6, "revenue", 200, table_text("Revenue FQ1 '24", "Crowd 1,000")),
            (tic, 18, "eps", 200, table_text("EPS FQ3 '23 FQ4 '23", "Crowd 3 9")),
        ]
    return [
        (
            fetch_id,
            at("2024-05-06"),
            tic,
            build_metric_url(tic, "FQ1 ‘24", quarters_back, metric),
            status,
            text,
            None,
        )
        for fetch_id, (tic, quarters_back, metric, status, text) in enumerate(pages)
    ]


def release(
    fetch_id, fetched_at, tic, quarter_label, value, metric="EPS", source="Crowd"
):
    return (
        fetch_id,
        at(fetched_at),
        tic,
        SITE,
        200,
        build_release_page([metric, quarter_label], ["You"], [source, value], ["YoY"]),
    )


class PipelineHarness:
    def __init__(self, spark, base_dir):
        sector_url = f"{SITE}/sectors/tidal-power?per=999&page=1"
        rows = [
            *map(listing_row, [*VALID_TICKERS, "BROKEN", "ABSENT"]),
            listing_row("UNLABELLED", label="TBD"),
        ]
        subsector_url_prefix = (
            f"{SITE}/sectors/tidal-power/industries/cables?per=300&page="
        )
        self.landing = append_landing_tables(
            base_dir / "landing",
            sector_lists=[
                ("sectors.txt", "Tidal Power\n"),
                ("subsectors.txt", "Tidal Power »\nCables"),
            ],
            sector_pages=[
                (1, at("2024-05-07"), sector_url, 200, build_listing_page(*rows)),
                (2, at("2024-05-08"), sector_url, 200, build_listing_page(rows[0])),
                (3, at("2024-05-09"), sector_url, 503, None),
                (
                    4,
                    at("2024-05-07"),
                    subsector_url_prefix + "1",
                    200,
                    build_listing_page(*rows[:2]),
                ),
                (5, at("2024-05-07"), subsector_url_prefix + "2", 200, "<p>moved"),
            ],
            metric_pages=_build_metric_pages(),
            release_pages=[
                release(1, "2024-05-08", "G0", "FQ1 '24", "2.5"),
                release(2, "2024-05-09", "G0", "FQ1 '24", "-"),
                release(3, "2024-05-08", "G1", "FQ1", "7"),
                release(4, "2024-05-08", "UNLABELLED", "FQ1 '24", "7"),
            ],
        )
        self.spark, self.store = spark, base_dir / "store"

    def command(self, name, *options, date=MAY_7):
        arguments = [
            name,
            "--landing",
            self.landing,
            "--store",
            self.store,
            "--date",
            date,
            *options,
        ]
        return cli.run_command(
            self.spark, cli.parse_arguments([str(argument) for argument in arguments])
        )

    def table(self, name):
        return self.spark.read.parquet(f"{self.store}/{name}.parquet")

    def snapshot_dates(self):
        return get_snapshot_table(self.spark, str(self.store)).days()

    def snapshots(self):
        return read_snapshots(self.spark, str(self.store))

    def logged(self, operation, *columns):
        return collect_sorted_rows(
            self.table("load_log")
            .filter(F.col("func_nm") == operation)
            .select(*columns)
        )

    def history(self, tic=None):
        history_df = read_current_history(self.spark, str(self.store))
        return (
            history_df.filter(history_df.tic == tic).select(
                "calendar_qrt", "eps", "revenue"
            )
            if tic
            else history_df
        )
