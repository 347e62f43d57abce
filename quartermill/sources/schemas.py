"""Table schemas and related constants.

A landing folder stores each table as ``NAME.parquet``, either a single file or a folder of files. The stages
write their snapshots, log and history under the same names, and ``tables`` reads them from either location.
"""

import datetime as dt

# Text files, with one row per file or per line.
SECTOR_LISTS = "file_name string, content string"
ARCHIVE_FILES = "path string, content string"
ARCHIVE_LINES = "path string, line_no int, line string"

# Downloads, with one row per fetch. Duplicate deliveries are possible; http_status is null after a timeout.
SECTOR_PAGES = "fetch_id bigint, fetched_at timestamp_ntz, url string, http_status int, html string"
METRIC_PAGES = (
    "fetch_id bigint, fetched_at timestamp_ntz, tic string, url string, http_status int, "
    "table_text string, breadcrumb string"
)
RELEASE_PAGES = "fetch_id bigint, fetched_at timestamp_ntz, tic string, url string, http_status int, html string"
PAGES = "page_id bigint, url string, html string"
SCRAPED_RECORDS = "record_id bigint, fields array<struct<name: string, value: string>>"

# Daily ticker snapshots. If a ticker has several rows on one day, the lowest line_id takes precedence.
TICKER_SNAPSHOTS = (
    "line_id bigint, snapshot_date date, tic string, fiscal_qrt string, report_date date, "
    "sector string, report_time string"
)
# func_nm is tic_load, initial_load (the history load) or current_load, and status is OK or ERROR.
# tic_name is null for stage-level failures.
LOAD_LOG = (
    "logged_at timestamp_ntz, logger_nm string, tic_name string, func_nm string, "
    "status string, description string"
)
# Metric values as delivered by each load. Per HISTORY_KEY, the latest load's row fully replaces earlier ones.
# qrt is the company's own fiscal quarter, and revenue is in millions.
ESTIMATE_HISTORY = (
    "load_id bigint, loaded_at timestamp_ntz, tic string, calendar_qrt string, "
    "source string, qrt string, eps double, revenue double"
)
HISTORY_KEY = ["tic", "calendar_qrt", "source"]
METRICS = ["eps", "revenue"]
# Source file and line number of migrated rows.
LINEAGE_FIELDS = "path string, line_no int"
# History as persisted in a store. A backfill dates its rows on the past day it runs for, but makes them take
# effect after the rows they replace. load_id is null for rows built from pages, and the fetch timestamps
# identify values from a daily update.
STORED_HISTORY = (
    f"{ESTIMATE_HISTORY}, effective_at timestamp_ntz, "
    f"eps_fetched_at timestamp_ntz, revenue_fetched_at timestamp_ntz, {LINEAGE_FIELDS}"
)

# Values of the source column for reported results, crowd estimates and analyst estimates.
ACTUAL = "Actual"
CROWD = "Crowd"
STREET = "Wall_St."

# Default snapshot date for jobs to read.
SNAPSHOT_DATE = dt.date(2024, 5, 6)

# CSV options that round-trip all strings, except that empty strings are read back as null. Fields may contain
# newlines, so files are not splittable and are kept small instead.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}
