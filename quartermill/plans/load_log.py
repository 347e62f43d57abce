"""Load log reporting: data freshness, recurring failures, error reasons and reconciliation with the history."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.columns import WHITE_SPACE, salt_count, time_bucket
from quartermill.sources import schemas
from quartermill.sources.schemas import SNAPSHOT_DATE
from quartermill.sources.scratch import new_store_path
from quartermill.sources.tables import HistoryTable, read_snapshots

# Number of days a history load is considered fresh.
FRESH_DAYS = 3
# Legacy history load failures were logged under a different stage name.
STAGE_NAMES = {"initial_report": "initial_load"}
# Logger name recorded in each entry, and the header row of the CSV report.
LOGGER_NAME = "parse_logger"
REPORT_HEADER = "date,logger_nm,tic_name,func_nm,status,description"


def run_timestamp(day: Column) -> Column:
    """Return the timestamp shared by a run's rows and log entries.

    Combines the run's logical date with the current time of day so that freshness checks also work
    during backfills.
    """
    time_of_day = dt.datetime.now().time().isoformat(timespec="milliseconds")
    return F.concat(day.cast("string"), F.lit(f" {time_of_day}")).cast("timestamp_ntz")


def build_log_entries(
    results: DataFrame, operation: str, logged_at: Column
) -> DataFrame:
    """Build log entries from a stage's ``results``, which contain ``tic`` and ``problem`` (null on success)."""
    return results.select(
        logged_at.alias("logged_at"),
        F.lit(LOGGER_NAME).alias("logger_nm"),
        F.col("tic").alias("tic_name"),
        F.lit(operation).alias("func_nm"),
        F.when(F.col("problem").isNull(), "OK").otherwise("ERROR").alias("status"),
        F.col("problem").alias("description"),
    )


def pending_tickers(
    spark: SparkSession, landing: str, fresh_days: int = FRESH_DAYS
) -> DataFrame:
    """Return the listed tickers whose history was missing or stale at the end of each snapshot date.

    Listings and successful loads are aggregated to one row per ticker and day, so a running maximum per
    ticker can be used instead of a range join.
    """
    snapshots = read_snapshots(spark, landing)
    log = spark.read.schema(schemas.LOAD_LOG).parquet(f"{landing}/load_log.parquet")

    listings = snapshots.select(
        "tic",
        "snapshot_date",
        F.struct("line_id", "sector", "fiscal_qrt").alias("line"),
    )
    successes = log.filter(
        (F.col("func_nm") == "initial_load") & (F.col("status") == "OK")
    ).select(
        F.col("tic_name").alias("tic"),
        F.col("logged_at").cast("date").alias("snapshot_date"),
        "logged_at",
    )
    last_ok_at = F.col("last_ok_at")
    is_stale = last_ok_at.isNull() | (
        last_ok_at.cast("date") < F.date_sub("snapshot_date", fresh_days)
    )
    return (
        listings.unionByName(successes, allowMissingColumns=True)
        .filter(F.col("tic").isNotNull())
        .groupBy("tic", "snapshot_date")
        .agg(F.min("line").alias("line"), F.max("logged_at").alias("ok_at"))
        .withColumn(
            "last_ok_at",
            F.max("ok_at").over(Window.partitionBy("tic").orderBy("snapshot_date")),
        )
        .filter(F.col("line").isNotNull() & is_stale)
        .select("snapshot_date", "tic", "line.sector", "line.fiscal_qrt", "last_ok_at")
    )


def load_status(
    spark: SparkSession,
    landing: str,
    day: dt.date = SNAPSHOT_DATE,
    start_times: Mapping[str, dt.date | dt.datetime] | None = None,
    tickers: DataFrame | None = None,
) -> DataFrame:
    """Return whether each operation has succeeded for each ticker since that operation's start time.

    By default, ``tickers`` are those listed on ``day``, and ``start_times`` checks for that day's listing and a
    fresh history load. A later failure does not override a success.
    """
    log = spark.read.schema(schemas.LOAD_LOG).parquet(f"{landing}/load_log.parquet")
    if tickers is None:
        snapshots = read_snapshots(spark, landing)
        tickers = snapshots.filter(F.col("snapshot_date") == day)
    start_times = start_times or {
        "tic_load": day,
        "initial_load": day - dt.timedelta(days=FRESH_DAYS),
    }

    is_recent = F.lit(False)
    for operation, start in start_times.items():
        is_since_start = F.col("logged_at") >= F.lit(start.isoformat()).cast(
            "timestamp_ntz"
        )
        is_recent |= (F.col("func_nm") == operation) & is_since_start
    successes = (
        log.filter((F.col("status") == "OK") & is_recent)
        .select(F.col("tic_name").alias("tic"), "func_nm", F.lit(True).alias("ok"))
        .distinct()
    )
    return (
        tickers.filter(F.col("tic").isNotNull())
        .select("tic", F.explode(F.lit(list(start_times))).alias("func_nm"))
        .distinct()
        .join(successes, ["tic", "func_nm"], "left")
        .fillna({"ok": False})
    )


def load_report(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    day: dt.date = SNAPSHOT_DATE,
) -> DataFrame:
    """Overwrite the report of when each ticker's listing, history and current metrics were last loaded.

    Covers every ticker ever listed or logged; ``listed`` indicates whether it is in the snapshot for ``day``.
    """
    snapshots = read_snapshots(spark, landing)
    log = spark.read.schema(schemas.LOAD_LOG).parquet(f"{landing}/load_log.parquet")

    listings = snapshots.select("tic", (F.col("snapshot_date") == day).alias("listed"))
    entries = log.select(
        F.col("tic_name").alias("tic"),
        F.lit(False).alias("listed"),
        "func_nm",
        "status",
        "logged_at",
    )
    ok_at = F.when(F.col("status") == "OK", F.col("logged_at"))
    report = (
        listings.unionByName(entries, allowMissingColumns=True)
        .filter(F.col("tic").isNotNull())
        .groupBy("tic")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.max(F.when(F.col("func_nm") == "tic_load", ok_at)).alias(
                "ticker_loaded_at"
            ),
            F.max(F.when(F.col("func_nm") == "initial_load", ok_at)).alias(
                "history_loaded_at"
            ),
            F.max(F.when(F.col("func_nm") == "current_load", ok_at)).alias(
                "current_loaded_at"
            ),
            F.max(F.when(F.col("status") == "ERROR", F.col("logged_at"))).alias(
                "last_error_at"
            ),
        )
    )

    path = f"{store or new_store_path(spark)}/load_report.parquet"
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def daily_load_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Count successful tickers, tickers with only failures, and stage-level errors per day and stage."""
    log = spark.read.schema(schemas.LOAD_LOG).parquet(f"{landing}/load_log.parquet")

    has_ticker = F.col("tic_name").isNotNull()
    # Key rows without a ticker on their other fields so that only duplicates are grouped together.
    stage_entry_key = F.when(
        ~has_ticker, F.struct("logged_at", "logger_nm", "func_nm", "description")
    )
    return (
        log.withColumns(
            {"log_date": F.col("logged_at").cast("date"), "stage": F.col("func_nm")}
        )
        .replace(STAGE_NAMES, subset="stage")
        .groupBy("log_date", "stage", "tic_name", stage_entry_key)
        .agg(
            F.bool_or(F.col("status") == "OK").alias("ok"),
            F.bool_or(F.col("status") == "ERROR").alias("failed"),
        )
        .groupBy("log_date", "stage")
        .agg(
            F.count_if(has_ticker & F.col("ok")).alias("tickers_ok"),
            F.count_if(has_ticker & F.col("failed") & ~F.col("ok")).alias(
                "tickers_failed"
            ),
            F.count_if(~has_ticker & F.col("failed")).alias("stage_errors"),
        )
    )


def failure_episodes(spark: SparkSession, landing: str) -> DataFrame:
    """Group consecutive errors into episodes per ticker and stage, with the recovery time, if any.

    Errors belong to the same episode if they share the same next success, which is first resolved within
    each day. Only a day's first success and its unresolved errors enter the cross-day window, which avoids
    skew from sending all entries of a frequently retried ticker to one task.
    """
    log = spark.read.schema(schemas.LOAD_LOG).parquet(f"{landing}/load_log.parquet")

    group_keys = ["tic_name", "stage"]
    ok_at = F.when(F.col("status") == "OK", F.col("logged_at"))
    error_at = F.when(F.col("status") == "ERROR", F.col("logged_at"))
    day_window = Window.partitionBy(*group_keys, "day")
    is_after_first_ok = F.col("recovered_at") > F.min("recovered_at").over(day_window)
    daily_segments = (
        log.filter(F.col("tic_name").isNotNull() & F.col("status").isin("OK", "ERROR"))
        .select("tic_name", F.col("func_nm").alias("stage"), "logged_at", "status")
        .replace(STAGE_NAMES, subset="stage")
        .distinct()
        .withColumn("day", F.col("logged_at").cast("date"))
        .withColumn(
            "recovered_at", F.min(ok_at).over(day_window.orderBy(F.desc("logged_at")))
        )
        .groupBy(*group_keys, "day", "recovered_at")
        .agg(
            F.min(error_at).alias("started_at"),
            F.max(error_at).alias("last_error_at"),
            F.count(error_at).alias("n_errors"),
        )
        .withColumn("is_inner", F.coalesce(is_after_first_ok, F.lit(False)))
    )
    cross_day_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("day"), F.desc_nulls_first("recovered_at")
    )
    return (
        daily_segments.filter(~F.col("is_inner"))
        .withColumn("recovered_at", F.min("recovered_at").over(cross_day_window))
        .union(daily_segments.filter(F.col("is_inner")))
        .filter(F.col("n_errors") > 0)
        .groupBy(*group_keys, "recovered_at")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_error_at").alias("last_error_at"),
            F.sum("n_errors").alias("n_errors"),
        )
        .select(*group_keys, "started_at", "last_error_at", "n_errors", "recovered_at")
    )


def error_reason_ranking(spark: SparkSession, landing: str) -> DataFrame:
    """Group errors by the first line of their message, with numbers masked, and rank by frequency per stage."""
    log = spark.read.schema(schemas.LOAD_LOG).parquet(f"{landing}/load_log.parquet")

    first_line = F.lower(F.regexp_extract("description", r"\A[^\r\n]*", 0))
    masked = F.trim(
        F.regexp_replace(F.regexp_replace(first_line, "[0-9]+", "#"), WHITE_SPACE, " ")
    )
    reasons = (
        log.filter(F.col("status") == "ERROR")
        .distinct()
        .replace(STAGE_NAMES, subset="func_nm")
        .withColumn("reason", F.coalesce(F.nullif(masked, F.lit("")), F.lit("(none)")))
        .groupBy(F.col("func_nm").alias("stage"), "reason")
        .agg(
            F.count("*").alias("n_errors"),
            F.count_distinct("tic_name").alias("n_tickers"),
            F.max("logged_at").alias("last_seen_at"),
        )
    )

    n_salts = salt_count(spark)
    # A stage has too many reasons for one window, so rank its distinct counts (under sqrt(2n) for n errors).
    cumulative_count = F.sum("count").over(
        Window.partitionBy("stage").orderBy(F.desc("n_errors"))
    )
    ranks = (
        reasons.groupBy("stage", "n_errors")
        .count()
        .withColumn("reason_rank", (cumulative_count - F.col("count") + 1).cast("int"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))))
    )
    # Salt the join: most reasons occur once, making n_errors = 1 a hot key.
    return (
        reasons.withColumn("salt", F.pmod(F.hash("reason", "last_seen_at"), n_salts))
        .join(ranks, ["stage", "n_errors", "salt"])
        .select(*reasons.columns, "reason_rank")
    )


def log_history_reconciliation(
    spark: SparkSession, landing: str, patience_seconds: int = 60
) -> DataFrame:
    """Find loads with no timely log entry (``not_logged``) and logged successes with no load (``not_stored``).

    A range join would pair every load of a high-volume ticker with every nearby entry. Instead, time is split
    into buckets of ``patience_seconds``, and each event is replicated into the two overlapping two-bucket blocks
    that contain it. Loads match forward in the later block, and log entries match backward in the earlier one.
    """
    loads = HistoryTable(spark, landing).merged_loads()
    log = spark.read.schema(schemas.LOAD_LOG).parquet(f"{landing}/load_log.parquet")

    load_events = loads.select(
        "tic", F.col("loaded_at").alias("event_at"), F.lit(True).alias("is_load")
    )
    log_events = log.filter(
        (F.col("status") == "OK")
        & F.col("func_nm").isin("initial_load", "current_load")
        & F.col("tic_name").isNotNull()
    ).select(
        F.col("tic_name").alias("tic"),
        F.col("logged_at").alias("event_at"),
        F.lit(False).alias("is_load"),
    )

    event_at = F.col("event_at")
    is_load = F.col("is_load")
    tolerance = F.lit(dt.timedelta(seconds=patience_seconds))
    block_window = Window.partitionBy("tic", "block")
    next_entry_at = F.min(F.when(~is_load, event_at)).over(
        block_window.orderBy(event_at.desc())
    )
    last_load_at = F.max(F.when(is_load, event_at)).over(block_window.orderBy(event_at))
    is_matched = F.when(is_load, next_entry_at <= event_at + tolerance).otherwise(
        last_load_at >= event_at - tolerance
    )
    return (
        load_events.unionByName(log_events)
        .distinct()
        .withColumn("ahead", F.explode(F.lit([False, True])))
        .withColumn(
            "block",
            time_bucket("event_at", patience_seconds) + F.col("ahead").cast("int"),
        )
        .withColumn("matched", F.coalesce(is_matched, F.lit(False)))
        .filter((F.col("ahead") == is_load) & ~F.col("matched"))
        .select(
            "tic",
            "event_at",
            F.when(is_load, "not_logged").otherwise("not_stored").alias("problem"),
        )
    )


def load_log_csv_export(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    day: dt.date | None = None,
) -> DataFrame:
    """Append the log entries for ``day`` (all days by default) to a CSV report for tools that split on commas.

    Fields are unquoted: embedded commas become semicolons and line breaks become spaces. The report is
    partitioned by date, with one header row per file. Returns the data lines read back from the report.
    """
    log = spark.read.schema(schemas.LOAD_LOG).parquet(f"{landing}/load_log.parquet")
    if day is not None:
        log = log.filter(F.col("logged_at").cast("date") == day)

    entries = log.select(
        F.col("logged_at").alias("date"),
        *[F.translate(name, ",\r\n", ";  ").alias(name) for name in log.columns[1:]],
        F.col("logged_at").cast("date").alias("log_date"),
    )

    path = f"{store or new_store_path(spark)}/exports/report"
    (
        entries.hint("rebalance", "log_date")
        .write.mode("append")
        .partitionBy("log_date")
        .options(
            header=True,
            lineSep="\n",
            emptyValue="",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSS",
        )
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        # Quoting cannot be disabled, so use a quote character that no field can contain.
        .option("quote", "\r")
        .csv(path)
    )
    lines = (
        spark.read.schema("line string")
        .text(path, lineSep="\n")
        .filter(F.col("line") != REPORT_HEADER)
    )
    return lines.select(
        F.substring_index("line", " ", 1).cast("date").alias("log_date"), "line"
    )
