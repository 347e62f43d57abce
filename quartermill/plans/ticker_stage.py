"""Ticker stage: build daily ticker snapshots from manually maintained sector lists and landed listing pages.

A listing page shows the tickers of a sector or sub-sector with their next announcement. Pages are parsed
before deduplication so that only the extracted rows are shuffled, not the raw HTML.
"""

import contextlib
import datetime as dt
import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.columns import TRAILING_SPACE, is_usable_fetch, split_lines
from quartermill.functions.html import Find, extract_html
from quartermill.functions.listings import ALL_ROWS, OPEN_ROWS
from quartermill.plans.load_log import build_log_entries, run_timestamp
from quartermill.sources import schemas
from quartermill.sources.dated_tables import DatePartitionedTable
from quartermill.sources.scratch import ensure_checkpoint_dir, new_store_path
from quartermill.sources.tables import read_snapshots, get_snapshot_table

logger = logging.getLogger(__name__)

# Listing URLs without the trailing page number. They request 999 or 300 rows per page.
SITE = "https://estimates.example"
SECTOR_URL_TEMPLATE = "%s/sectors/%s?per=999&page="
SUBSECTOR_URL_TEMPLATE = "%s/sectors/%s/industries/%s?per=300&page="
LISTING_PAGE_PATTERN = r"(?s)\A(.*&page=)0*([0-9]+)\z"

MAX_BROADCAST_LISTINGS = 50_000

RUN_FAILURES_SCHEMA = "sector string, url string, reason string, fetch_id bigint, http_status int, snapshot_date date"


class StageFailed(Exception):
    """Raised when the ticker stage fails for an entire day. The reason is recorded in the load log."""


def _read_sector_lists(
    spark: SparkSession, landing: str, sector_file: str | None
) -> DataFrame:
    """Read all landed sector lists, or only ``sector_file``. A name with a slash is read as a text file path."""
    if sector_file and "/" in sector_file:
        text = spark.read.text(sector_file, wholetext=True)
        return text.select(
            F.lit(sector_file).alias("file_name"), F.col("value").alias("content")
        )
    sector_lists = spark.read.schema(schemas.SECTOR_LISTS).parquet(
        f"{landing}/sector_lists.parquet"
    )
    if sector_file:
        sector_lists = sector_lists.filter(F.col("file_name") == sector_file)
        if sector_lists.isEmpty():
            raise FileNotFoundError(
                f"no list named {sector_file} has landed in {landing}"
            )
    return sector_lists


def sector_slugs(
    spark: SparkSession, landing: str, sector_file: str | None = None
) -> DataFrame:
    """Convert each line of the flat sector lists to a URL slug, e.g. ``Tidal Power`` to ``tidal-power``."""
    sector_lists = _read_sector_lists(spark, landing, sector_file)

    name = F.regexp_replace(F.lower("line"), TRAILING_SPACE, "")
    return sector_lists.select(
        "file_name", F.posexplode(split_lines("content")).alias("pos", "line")
    ).select(
        "file_name",
        (F.col("pos") + 1).alias("line_no"),
        F.translate(name, " ", "-").alias("slug"),
    )


def subsector_tree(
    spark: SparkSession, landing: str, sector_file: str | None = None
) -> DataFrame:
    """Parse the sectioned lists into sectors, each with its sub-sector slugs in line order.

    A line containing the token ``»`` is a section header. Lines before the first header are dropped, and a
    duplicate sector keeps its last section. A file with no headers becomes a single sector named ``first pass``.
    """
    sector_lists = _read_sector_lists(spark, landing, sector_file)

    normalized_line = F.replace(
        F.replace(F.lower("line"), F.lit(",")), F.lit("."), F.lit(" dot")
    )
    is_header = F.array_contains("words", "»")
    sector = F.array_join(F.slice("words", 1, F.size("words") - 1), "-")
    slug = F.array_join(
        F.transform("words", lambda word: F.when(word == "&", "and").otherwise(word)),
        "-",
    )
    sub_sector = F.when(~is_header, F.struct("pos", slug.alias("slug")))
    # Window partitions are bounded: each holds the lines of one file, which already fit in a single row.
    file_window = Window.partitionBy("file_name")
    return (
        sector_lists.select(
            "file_name", F.posexplode_outer(split_lines("content")).alias("pos", "line")
        )
        .withColumn(
            "words", F.split(F.regexp_replace(normalized_line, TRAILING_SPACE, ""), " ")
        )
        .withColumn(
            "section_no", F.count_if(is_header).over(file_window.orderBy("pos"))
        )
        .withColumn("n_headers", F.max("section_no").over(file_window))
        .filter((F.col("section_no") > 0) | (F.col("n_headers") == 0))
        .groupBy("file_name", "section_no")
        .agg(
            F.coalesce(F.max(F.when(is_header, sector)), F.lit("first pass")).alias(
                "sector"
            ),
            F.sort_array(F.collect_list(sub_sector))["slug"].alias("sub_sectors"),
        )
        .groupBy("file_name", "sector")
        .agg(F.max_by("sub_sectors", "section_no").alias("sub_sectors"))
    )


def listing_manifest(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    sector_file: str = "sectors.txt",
    subsector_file: str = "subsectors.txt",
    site: str = SITE,
) -> DataFrame:
    """Overwrite the downloader's manifest of sector and sub-sector URLs, and return the written table.

    The manifest contains the first page of every listing, plus any other page of it that was ever fetched.
    ``last_usable_at`` is the time of a URL's latest usable fetch.
    """
    sectors = sector_slugs(spark, landing, sector_file).select(
        F.col("slug").alias("sector"),
        F.format_string(SECTOR_URL_TEMPLATE, F.lit(site), "slug").alias("listing"),
    )
    subsectors = (
        subsector_tree(spark, landing, subsector_file)
        .select("sector", F.explode("sub_sectors").alias("sub_sector"))
        .withColumn(
            "listing",
            F.format_string(
                SUBSECTOR_URL_TEMPLATE, F.lit(site), "sector", "sub_sector"
            ),
        )
    )
    listings = subsectors.unionByName(sectors, allowMissingColumns=True).distinct()
    try:
        fetches = spark.read.schema(schemas.SECTOR_PAGES).parquet(
            f"{landing}/sector_pages.parquet"
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        fetches = spark.createDataFrame([], schemas.SECTOR_PAGES)

    fetched_urls = (
        fetches.groupBy("url")
        .agg(
            F.max(F.when(is_usable_fetch("html"), F.col("fetched_at"))).alias(
                "last_usable_at"
            )
        )
        .withColumn("listing", F.regexp_extract("url", LISTING_PAGE_PATTERN, 1))
    )
    manifest = (
        listings.withColumn("url", F.concat("listing", F.lit("1")))
        .unionByName(fetched_urls.join(listings, "listing"), allowMissingColumns=True)
        .groupBy("sector", "sub_sector", "url")
        .agg(F.max("last_usable_at").alias("last_usable_at"))
    )
    path = f"{store or new_store_path(spark)}/listing_manifest.parquet"
    manifest.write.mode("overwrite").parquet(path)
    return spark.read.schema(manifest.schema).parquet(path)


def _parse_listings(pages: DataFrame, row_classes: Sequence[str]) -> DataFrame:
    """Replace ``html`` with ``rows`` (the first row per ticker) and ``flaw`` (the first validation error, if any).

    ``rows`` is null if validation fails with ``no_year``, ``no_table``, ``missing_cell`` (the symbol of any row,
    or another cell of a retained row) or ``bad_date`` (in a retained row). ``n_shown`` is the row count before
    deduplication.
    """
    cells = {
        name: Find(("div",), classes=(f"td {name}",))
        for name in ("symbol", "quarter", "reports")
    }
    table_rows = Find(
        ("a",), classes=tuple(row_classes), every=True, nested=True, take=cells
    )
    selectors = {
        "season": Find(("div",), token="season", take=Find(("strong",))),
        "rows": Find(("div",), token="linked-table", take=table_rows),
    }

    def parse_row(row: Column, index: Column) -> Column:
        symbol, quarter, reports = (F.replace(row[name], F.lit("\n")) for name in cells)
        # The reports cell concatenates the date and time slot without a separator, e.g. "May 7BMO".
        date_str = F.concat(
            F.left(reports, F.length(reports) - 3), F.lit(" "), F.col("year")
        )
        return F.struct(
            symbol.alias("tic"),
            (index + 1).alias("row_pos"),
            quarter.alias("fiscal_qrt"),
            F.try_to_date(date_str, "MMM d yyyy").alias("report_date"),
            F.right(reports, F.lit(3)).alias("report_time"),
        )

    season_words = F.split(F.replace("found.season", F.lit("\n")), " ")
    deduplicated_rows = F.filter(
        "sorted", lambda row, i: ~row["tic"].eqNullSafe(F.get("sorted", i - 1)["tic"])
    )
    has_missing_symbol = F.exists("sorted", lambda row: row["tic"].isNull())
    has_missing_cell = F.exists(
        "rows", lambda row: row["fiscal_qrt"].isNull() | row["report_time"].isNull()
    )
    validation_error = (
        F.when(F.col("year").isNull(), "no_year")
        .when(F.col("found.rows").isNull(), "no_table")
        .when(has_missing_symbol | has_missing_cell, "missing_cell")
        .when(F.exists("rows", lambda row: row["report_date"].isNull()), "bad_date")
    )
    return (
        extract_html(pages, selectors)
        .withColumn("year", F.nullif(F.get(season_words, 1), F.lit("")))
        .withColumn("sorted", F.sort_array(F.transform("found.rows", parse_row)))
        .withColumn("rows", deduplicated_rows)
        .withColumns({"flaw": validation_error, "n_shown": F.array_size("found.rows")})
        .withColumn("malformed", F.col("flaw").isNotNull())
        .withColumn("rows", F.when(~F.col("malformed"), F.col("rows")))
        .drop("found", "year", "sorted")
    )


def listing_rows(
    spark: SparkSession, landing: str, row_classes: Sequence[str] = ALL_ROWS
) -> DataFrame:
    """Extract the tickers from every usable listing page. A malformed page yields one row with null ticker fields."""
    fetches = spark.read.schema(schemas.SECTOR_PAGES).parquet(
        f"{landing}/sector_pages.parquet"
    )

    pages = fetches.filter(is_usable_fetch("html")).select("fetch_id", "html")
    return (
        _parse_listings(pages, row_classes)
        .dropDuplicates(["fetch_id"])
        .select("fetch_id", "malformed", F.inline_outer("rows"))
        .filter(F.col("malformed") | F.col("tic").isNotNull())
        .select(
            "fetch_id",
            "row_pos",
            "tic",
            "fiscal_qrt",
            "report_date",
            "report_time",
            "malformed",
        )
    )


def listing_page_health(spark: SparkSession, landing: str) -> DataFrame:
    """Count total, failed, malformed and full page fetches, and their rows, per day and listing.

    A page is full when it reaches the page size in its URL, so the results may be truncated.
    """
    fetches = spark.read.schema(schemas.SECTOR_PAGES).parquet(
        f"{landing}/sector_pages.parquet"
    )

    pages = fetches.select(
        "fetch_id",
        F.col("fetched_at").cast("date").alias("fetch_date"),
        F.regexp_extract("url", LISTING_PAGE_PATTERN, 1).alias("listing"),
        F.regexp_extract("url", r"[?&]per=([0-9]+)", 1)
        .try_cast("int")
        .alias("page_size"),
        is_usable_fetch("html").alias("usable"),
        F.when(is_usable_fetch("html"), F.col("html")).alias("html"),
    )
    return (
        _parse_listings(pages, ALL_ROWS)
        .drop("rows")
        .distinct()
        .groupBy("fetch_date", "listing")
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_if(~F.col("usable")).alias("n_failed"),
            F.count_if(F.col("usable") & F.col("malformed")).alias("n_malformed"),
            F.count_if(F.col("n_shown") >= F.col("page_size")).alias("n_full"),
            F.coalesce(F.sum("n_shown"), F.lit(0)).alias("n_rows"),
        )
    )


def _parse_latest_daily_pages(
    fetches: DataFrame, listings: DataFrame, row_classes: Sequence[str]
) -> DataFrame:
    """Parse the pages of ``listings`` (``section``, ``listing``), keeping the latest usable fetch per page and day.

    ``problem`` holds the page's validation error, or null. If a page has no usable fetch that day, its latest
    fetch is kept and ``problem`` is ``unavailable``.
    """
    pages = (
        fetches.withColumn("listing", F.regexp_extract("url", LISTING_PAGE_PATTERN, 1))
        .join(listings, "listing")
        .select(
            F.col("fetched_at").cast("date").alias("snapshot_date"),
            "section",
            "url",
            "http_status",
            F.struct(
                is_usable_fetch("html").alias("usable"), "fetched_at", "fetch_id"
            ).alias("fetch"),
            F.when(is_usable_fetch("html"), F.col("html")).alias("html"),
        )
    )
    page_error = (
        F.when(F.col("fetch.usable"), F.col("flaw"))
        .otherwise("unavailable")
        .alias("problem")
    )
    return (
        _parse_listings(pages, row_classes)
        .groupBy("snapshot_date", "section", "url")
        .agg(
            F.max_by(
                F.struct("fetch.fetch_id", "http_status", "rows", page_error), "fetch"
            ).alias("copy")
        )
        .select("snapshot_date", "section", "url", "copy.*")
    )


def _extract_daily_tickers(pages: DataFrame) -> DataFrame:
    """Return one row per day, section and ticker, taken from the lowest-numbered page that lists it.

    ``pages`` is the output of ``_parse_latest_daily_pages``.
    """
    # Order by length, then by digits, so that page numbers of any size sort numerically.
    digits = F.regexp_extract("url", LISTING_PAGE_PATTERN, 2)
    page_sort_key = F.struct(
        F.length(digits).alias("length"), digits.alias("digits"), "fetch_id"
    )
    return (
        pages.withColumn("page", page_sort_key)
        .select("snapshot_date", "section", "page", F.inline("rows"))
        .groupBy("tic", "snapshot_date", "section")
        .agg(
            F.min_by(
                F.struct("fiscal_qrt", "report_date", "report_time"), "page"
            ).alias("first")
        )
        .select("snapshot_date", "section", "tic", "first.*")
    )


def ticker_snapshot_job(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    day: dt.date | None = None,
    sector_file: str = "sectors.txt",
    log_path: str | None = None,
    site: str = SITE,
) -> DataFrame:
    """Write and log the ticker snapshot for ``day``, or for all days with landed pages in a single plan.

    A missing sector or page would make its tickers look delisted, so it fails the entire day: no snapshot is
    written, one log entry is added with a null ticker, and the failed pages go to ``ticker_run_failures``.
    Raises ``StageFailed`` if an explicitly requested ``day`` fails. Returns the written rows, plus an ``ERROR``
    row for each failed day.
    """
    ensure_checkpoint_dir(spark)
    store = store or new_store_path(spark)
    log_path = log_path or f"{store}/load_log.parquet"
    result_schema = "day date, tic string, problem string"
    run_at = run_timestamp(F.col("day"))

    listing_url = F.format_string(SECTOR_URL_TEMPLATE, F.lit(site), "slug").alias(
        "listing"
    )
    slugs = sector_slugs(spark, landing, sector_file)
    listings = slugs.select(F.col("slug").alias("section"), listing_url).distinct()
    fetches = spark.read.schema(schemas.SECTOR_PAGES).parquet(
        f"{landing}/sector_pages.parquet"
    )
    fetch_date = F.col("fetched_at").cast("date")
    # Each collect() in this job returns at most one row per day to the driver.
    if day is None:
        days = [row[0] for row in fetches.select(fetch_date).distinct().collect()]
    else:
        days, fetches = [day], fetches.filter(fetch_date == day)

    try:
        errors_by_day = _write_snapshots(fetches, listings, days, store)
    except Exception as error:
        error_results = spark.createDataFrame(
            [(date, None, str(error)) for date in days], result_schema
        )
        build_log_entries(error_results, "tic_load", run_at).write.mode(
            "append"
        ).parquet(log_path)
        raise

    snapshots = read_snapshots(spark, store)
    written = snapshots.filter(
        F.col("snapshot_date").isin(
            [date for date in days if date not in errors_by_day]
        )
    )
    tickers = written.select(F.col("snapshot_date").alias("day"), "tic").distinct()
    failed_days = {
        "day": pa.array([*errors_by_day], pa.date32()),
        "problem": pa.array(errors_by_day.values(), pa.string()),
    }
    failures = spark.createDataFrame(pa.table(failed_days))
    log_entries = build_log_entries(
        tickers.unionByName(failures, allowMissingColumns=True), "tic_load", run_at
    )
    log_entries.write.mode("append").parquet(log_path)

    successful_loads = (
        spark.read.schema(schemas.LOAD_LOG)
        .parquet(log_path)
        .filter((F.col("func_nm") == "tic_load") & (F.col("status") == "OK"))
        .select(
            F.col("logged_at").cast("date").alias("day"),
            F.col("tic_name").alias("tic"),
            "status",
        )
        .filter(F.col("day").isin(days))
        .distinct()
    )
    counts = (
        tickers.join(successful_loads, ["day", "tic"], "left")
        .groupBy("day")
        .agg(
            F.count("status").alias("loaded"),
            F.count_if(F.col("status").isNull()).alias("failed"),
        )
    )
    for row in sorted(counts.collect()):
        logger.info(
            "ticker stage of %s: %d loaded, %d failed", row.day, row.loaded, row.failed
        )
    for date, reason in sorted(errors_by_day.items()):
        logger.error("ticker stage of %s failed: %s", date, reason)
    if day in errors_by_day:
        raise StageFailed(f"no snapshot was written for {day}")

    error_rows = failures.select(
        F.col("day").alias("snapshot_date"), F.lit("ERROR").alias("status")
    )
    return (
        written.withColumn("status", F.lit("OK"))
        .unionByName(error_rows, allowMissingColumns=True)
        .select(
            "snapshot_date",
            "sector",
            "tic",
            "status",
            "fiscal_qrt",
            "report_date",
            "report_time",
        )
    )


def _write_snapshots(
    fetches: DataFrame, listings: DataFrame, days: list[dt.date], store: str
) -> dict[dt.date, str]:
    """Overwrite the snapshots of the ``days`` that pass validation, and return an error message per failed day."""
    snapshot_table = get_snapshot_table(fetches.sparkSession, store)
    listings = listings.checkpoint()
    n_sectors = listings.count()
    lookup = F.broadcast(listings) if n_sectors <= MAX_BROADCAST_LISTINGS else listings
    pages = _parse_latest_daily_pages(
        fetches.filter(F.col("url").contains("?per=999&")), lookup, ALL_ROWS
    ).checkpoint()

    daily_error_counts = pages.groupBy("snapshot_date").agg(
        (n_sectors - F.count_distinct("section")).alias("missing"),
        F.count_if(F.col("problem") == "unavailable").alias("unavailable"),
        F.count_if(F.col("problem") != "unavailable").alias("malformed"),
    )
    counts_by_day = {date: counts for date, *counts in daily_error_counts.collect()}
    errors_by_day = {}
    for date in days:
        missing, unavailable, malformed = counts_by_day.get(date, (n_sectors, 0, 0))
        if missing or unavailable or malformed:
            errors_by_day[date] = (
                f"{missing} sectors without pages, {unavailable} pages unavailable, {malformed} malformed"
            )

    _record_failures(pages, listings, days, list(errors_by_day), store)

    # New line IDs start above the stored maximum. Sorting makes the first sector win for a ticker listed in two.
    max_line_id = (
        snapshot_table.read().agg(F.max("line_id")).first()[0]
        if snapshot_table.exists()
        else None
    )
    snapshot_rows = (
        _extract_daily_tickers(
            pages.filter(~F.col("snapshot_date").isin(list(errors_by_day)))
        )
        .withColumnRenamed("section", "sector")
        .orderBy("snapshot_date", "sector", "tic")
        .withColumn("line_id", F.monotonically_increasing_id() + (max_line_id or 0) + 1)
    )
    snapshot_table.publish(
        snapshot_rows, [date for date in days if date not in errors_by_day]
    )
    return errors_by_day


def get_run_failure_table(spark: SparkSession, store: str) -> DatePartitionedTable:
    """Return the table of pages that failed the ticker stage, as of each day's latest run."""
    return DatePartitionedTable(
        spark, f"{store}/ticker_run_failures", RUN_FAILURES_SCHEMA
    )


def _record_failures(
    pages: DataFrame,
    listings: DataFrame,
    days: list[dt.date],
    failed_days: list[dt.date],
    store: str,
) -> None:
    """Overwrite the page failures for ``days``, clearing earlier failures for the days that succeeded."""
    expected_listings = listings.withColumn(
        "snapshot_date", F.explode(F.lit(failed_days).cast("array<date>"))
    )
    reason = F.when(F.col("url").isNull(), "not_fetched").otherwise(F.col("problem"))
    failures = (
        expected_listings.join(pages, ["snapshot_date", "section"], "left")
        .withColumns({"sector": F.col("section"), "reason": reason})
        .filter(F.col("reason").isNotNull() & F.lit(bool(failed_days)))
        .select("sector", "url", "reason", "fetch_id", "http_status", "snapshot_date")
    )
    get_run_failure_table(pages.sparkSession, store).publish(failures, days)


def ticker_run_failures(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    day: dt.date | None = None,
) -> DataFrame:
    """Run the ticker stage and return all page failures recorded in the store.

    ``reason`` is ``not_fetched`` (a sector with no pages), ``unavailable``, or the page's validation error.
    """
    store = store or new_store_path(spark)
    with contextlib.suppress(StageFailed):
        ticker_snapshot_job(spark, landing, store, day)
    failures = get_run_failure_table(spark, store).read()
    return failures.select(
        "snapshot_date", "sector", "url", "reason", "fetch_id", "http_status"
    )


def subsector_ticker_job(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    day: dt.date | None = None,
    sector_file: str = "subsectors.txt",
    site: str = SITE,
) -> DataFrame:
    """Write the tickers that have yet to report per ``sector.sub-sector``, for ``day`` or for all days.

    Unlike in the snapshot job, an unavailable or malformed page is skipped without failing the day. Logs the
    ticker and failed page counts, and returns the rows read back from the table.
    """
    ensure_checkpoint_dir(spark)
    listing_url = F.format_string(
        SUBSECTOR_URL_TEMPLATE, F.lit(site), "sector", "sub_sector"
    )
    listings = (
        subsector_tree(spark, landing, sector_file)
        .select("sector", F.explode("sub_sectors").alias("sub_sector"))
        .select(
            F.concat_ws(".", "sector", "sub_sector").alias("section"),
            listing_url.alias("listing"),
        )
        .distinct()
        .checkpoint()
    )
    if listings.count() <= MAX_BROADCAST_LISTINGS:
        listings = F.broadcast(listings)
    fetches = spark.read.schema(schemas.SECTOR_PAGES).parquet(
        f"{landing}/sector_pages.parquet"
    )
    if day is not None:
        fetches = fetches.filter(F.col("fetched_at").cast("date") == day)

    pages = _parse_latest_daily_pages(
        fetches.filter(F.col("url").contains("?per=300&")), listings, OPEN_ROWS
    ).checkpoint()
    # Window partitions are small: per day, a ticker has at most one row per line of the manually maintained list.
    is_duplicate = F.count("*").over(Window.partitionBy("snapshot_date", "tic")) > 1
    tickers = (
        _extract_daily_tickers(pages)
        .withColumnRenamed("section", "sect_subsect")
        .withColumn("tic_repeated", is_duplicate)
    )

    table = DatePartitionedTable(
        spark,
        f"{store or new_store_path(spark)}/subsector_tickers",
        tickers.schema.toNullable().toDDL(),
    )
    table.publish(tickers.hint("rebalance", "snapshot_date"), [day] if day else [])
    written = table.read(day)

    grouping_sets = [["snapshot_date", "sect_subsect"], ["snapshot_date"]]
    counts = written.groupingSets(
        grouping_sets, "snapshot_date", "sect_subsect"
    ).count()
    for date, section, count in sorted(counts.fillna("in total").collect()):
        logger.info("%s %s: %d tickers", date, section, count)
    error_type = F.when(F.col("problem") == "unavailable", "unavailable").otherwise(
        "malformed"
    )
    error_counts = (
        pages.filter(F.col("problem").isNotNull())
        .groupBy("snapshot_date", error_type)
        .count()
    )
    for date, reason, count in sorted(error_counts.collect()):
        logger.warning("%s: %d sub-sector pages %s", date, count, reason)
    return written
