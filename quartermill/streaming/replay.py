"""Replay exported tables through the streaming jobs.

A stream monitors a folder for new files, whereas an export is a full table, often a single file that the next
export overwrites. ``land_export`` appends its rows to a landing folder as new files. The streams ignore rows
they have already seen, so each new export can safely be landed in full.

The ``replay_`` jobs run a stream over an export from scratch, using a new landing folder and store.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from quartermill.sources.scratch import new_store_path
from quartermill.streaming import jobs


def land_export(
    spark: SparkSession, exports: str, *tables: str, landing: str | None = None
) -> str:
    """Append the ``tables`` in ``exports`` to ``landing`` (default: a new folder) and return the landing path.

    Rows keep their order and are split across enough files for a stream to process them in several batches.
    """
    landing = landing or new_store_path(spark)
    for table in tables:
        rows = spark.read.parquet(f"{exports}/{table}.parquet")
        (
            rows.write.mode("append")
            .option("maxRecordsPerFile", math.ceil(rows.count() / jobs.BACKLOG_BATCHES))
            .parquet(f"{landing}/{table}.parquet")
        )
    return landing


def replay_page_ingest(spark: SparkSession, exports: str) -> DataFrame:
    """Replay exported history pages and return the latest metric values."""
    return jobs.stream_page_ingest(spark, land_export(spark, exports, "metric_pages"))


def replay_release_alerts(spark: SparkSession, exports: str) -> DataFrame:
    """Replay exported loads and return when each quarter's reported EPS first appeared."""
    return jobs.stream_release_alerts(
        spark, land_export(spark, exports, "estimate_history")
    )


def replay_ticker_status(spark: SparkSession, exports: str) -> DataFrame:
    """Replay an exported load log and return each ticker's latest status per stage."""
    return jobs.stream_ticker_status(spark, land_export(spark, exports, "load_log"))


def replay_ticker_master(spark: SparkSession, exports: str) -> DataFrame:
    """Replay exported snapshots and return one row for every ticker ever listed."""
    return jobs.stream_ticker_master(
        spark, land_export(spark, exports, "ticker_snapshots")
    )


def replay_fetch_health(spark: SparkSession, exports: str) -> DataFrame:
    """Replay exported history pages and count usable, not-found and failed fetches in sliding one-hour windows."""
    return jobs.stream_fetch_health(spark, land_export(spark, exports, "metric_pages"))


def replay_fetch_sessions(spark: SparkSession, exports: str) -> DataFrame:
    """Replay exported history pages and sessionize each ticker's fetches into load attempts."""
    return jobs.stream_fetch_sessions(
        spark, land_export(spark, exports, "metric_pages")
    )


def replay_error_fetch_match(spark: SparkSession, exports: str) -> DataFrame:
    """Replay an exported load log and pages, and match load errors to the fetches that failed just before them."""
    return jobs.stream_error_fetch_match(
        spark, land_export(spark, exports, "load_log", "metric_pages")
    )
