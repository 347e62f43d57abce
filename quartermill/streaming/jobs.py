"""Streaming jobs that read the landing folder and each keep one table up to date.

Each job creates its table if needed, processes the landed files in several micro-batches, and returns the
table. When restarted on the same ``store``, it resumes from its checkpoint and reads only new files, so it
can run on any schedule.

Arbitrarily late rows must be processed, which rules out watermarks. Jobs with one row of state per ticker use
Spark's state store, and each batch writes only the rows it changed. The other jobs would have to keep every fetch
in the state store indefinitely, so they keep the data a late row may affect in Parquet tables. Keyed tables are
appended to and compacted when due, so read cost does not grow with the number of batches. For date-partitioned
tables, each batch atomically overwrites the partitions it affects. All writes are idempotent, because Spark
replays the last batch after a restart.
"""

import datetime as dt
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.columns import (
    finite_or_null,
    is_usable_fetch,
    salt_count,
    time_bucket,
)
from quartermill.operators.metric_tables import (
    get_latest_cell_candidates,
    validate_table,
)
from quartermill.operators.pruning import KeyFilter
from quartermill.operators.reducing import task_count
from quartermill.plans.history_stage import CELLS_PER_PAGE
from quartermill.plans.load_log import STAGE_NAMES
from quartermill.sources import schemas
from quartermill.sources.dated_tables import DatePartitionedTable
from quartermill.sources.merge_tables import MergeTable
from quartermill.sources.schemas import ACTUAL, STREET
from quartermill.sources.scratch import ensure_checkpoint_dir, new_store_path
from quartermill.sources.tables import HistoryTable, get_snapshot_table

# Target number of batches for a backlog. More are used if they would exceed MAX_FILES_PER_BATCH.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

ONE_DAY = dt.timedelta(days=1)


def _source_options(spark: SparkSession, path: str, schema: str) -> dict[str, object]:
    """Return the file source options for streaming from a landed table's folder."""
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if any(file.endswith(path[path.rindex("/") :]) for file in files):
        raise NotADirectoryError(
            f"a stream follows a folder; land {path} with replay.land_export first"
        )
    files_per_batch = min(
        math.ceil(len(files) / BACKLOG_BATCHES) or 1, MAX_FILES_PER_BATCH
    )
    # By default Spark skips files that are a week older than the newest it has seen.
    return {"path": path, "maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}


def _process_micro_batches(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job: str,
    *tables: MergeTable,
) -> None:
    """Create ``tables``, run ``process_batch`` on each batch of new or updated ``rows``, then compact them if due."""
    for table in tables:
        table.create()
    (
        rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{job}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    for table in tables:
        table.compact_if_due()


def _batch_tiebreaker() -> Column:
    """Return a value that decreases with each batch and stays the same when a batch is replayed.

    As the last struct field in a ``max``, it breaks ties in favor of the earlier row. An aggregate has therefore
    changed if and only if its ``seniority`` field equals the current batch's value.
    """
    return -F.unix_micros(F.current_timestamp())


def stream_page_ingest(
    spark: SparkSession, landing: str, store: str | None = None
) -> DataFrame:
    """Parse history pages as they land, and keep each metric value from the latest page that contains it.

    Rejected pages are quarantined with their text and do not affect the cells of other pages.
    """
    job_dir = f"{store or new_store_path(spark)}/streams/page_ingest"
    key = ["tic", "metric", "source", "qrt"]
    schema = (
        "tic string, metric string, source string, qrt string, value double, "
        "fetch_id bigint, fetched_at timestamp_ntz"
    )
    source_options = _source_options(
        spark, f"{landing}/metric_pages.parquet", schemas.METRIC_PAGES
    )
    fetches = (
        spark.readStream.schema(schemas.METRIC_PAGES)
        .format("parquet")
        .load(**source_options)
    )

    pages = fetches.filter(is_usable_fetch("table_text")).select(
        "fetch_id", "fetched_at", "tic", "table_text", validate_table().alias("verdict")
    )

    def get_latest_values(rows: DataFrame) -> DataFrame:
        latest = F.max(F.struct("fetched_at", "fetch_id", "value")).alias("newest")
        return (
            rows.groupBy(*key)
            .agg(latest)
            .select(*key, "newest.value", "newest.fetch_id", "newest.fetched_at")
        )

    metrics_table = MergeTable(
        spark, f"{job_dir}/figures", schema, get_latest_values, "tic"
    )

    def ingest_pages(batch: DataFrame, batch_id: int) -> None:
        rejected = batch.filter(F.col("verdict") != "ok").dropDuplicates(["fetch_id"])
        quarantined = spark.read.schema(batch.schema).parquet(f"{job_dir}/quarantine")
        rejected.join(quarantined, "fetch_id", "left_anti").write.mode(
            "append"
        ).parquet(f"{job_dir}/quarantine")

        # Spark would size tasks by input bytes, but each page explodes into hundreds of rows.
        n_tasks = task_count(spark, CELLS_PER_PAGE * batch.count())
        cells = get_latest_cell_candidates(
            batch.filter(F.col("verdict") == "ok"), n_tasks
        )
        latest_aggs = [
            F.min_by(name, "precedence").alias(name)
            for name in ("value", "fetch_id", "fetched_at")
        ]
        metrics_table.append(cells.groupBy(*key).agg(*latest_aggs))

    spark.createDataFrame([], pages.schema).limit(0).write.mode("ignore").parquet(
        f"{job_dir}/quarantine"
    )
    _process_micro_batches(pages, ingest_pages, job_dir, metrics_table)
    return metrics_table.current()


def stream_release_alerts(
    spark: SparkSession, landing: str, store: str | None = None
) -> DataFrame:
    """Stream history loads and record when each quarter's reported EPS first appears.

    A release is the first load with a reported EPS, provided the quarter's earliest load had none.
    ``street_eps`` is the last analyst forecast before it. A late load can move a release to any earlier time
    or retract it, so the values of both sources are retained. Each batch recomputes only those of its quarters
    that were ever seen unreported, which are few and recent, and reads no values for other quarters.
    """
    ensure_checkpoint_dir(spark)
    job_dir = f"{store or new_store_path(spark)}/streams/release_alerts"
    key = ["tic", "calendar_qrt"]
    key_schema = "tic string, calendar_qrt string"
    schema = f"{key_schema}, batch_id bigint, released_at timestamp_ntz, actual_eps double, street_eps double"
    source_options = _source_options(
        spark, HistoryTable(spark, landing).feed(), schemas.ESTIMATE_HISTORY
    )
    loads = (
        spark.readStream.schema(schemas.ESTIMATE_HISTORY)
        .format("parquet")
        .load(**source_options)
    )

    eps_values = loads.filter(F.col("source").isin(ACTUAL, STREET)).select(
        *key,
        "source",
        "loaded_at",
        "load_id",
        finite_or_null(F.col("eps")).alias("eps"),
    )
    load_order = F.struct("loaded_at", "load_id")
    is_reported = F.col("eps").isNotNull()
    n_salts = salt_count(spark)

    def get_latest_releases(rows: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("batch_id", "released_at", "actual_eps", "street_eps")
        ).alias("last")
        return rows.groupBy(*key).agg(latest).select(*key, "last.*")

    releases_table = MergeTable(
        spark, f"{job_dir}/releases", schema, get_latest_releases, "tic"
    )
    unreported_table = MergeTable(
        spark, f"{job_dir}/unreported", key_schema, lambda rows: rows.distinct(), "tic"
    )

    def recompute_releases(batch: DataFrame, batch_id: int) -> None:
        # Write sorted files so the quarter filter below can skip older quarters.
        batch.sortWithinPartitions("calendar_qrt").write.mode("append").parquet(
            f"{job_dir}/figures"
        )
        unreported_table.append(
            batch.filter((F.col("source") == ACTUAL) & ~is_reported)
            .select(*key)
            .distinct()
        )
        affected_keys = (
            batch.select(*key)
            .distinct()
            .join(unreported_table.rows(), key, "left_semi")
            .checkpoint()
        )
        n_affected, first_quarter = affected_keys.agg(
            F.count("*"), F.min("calendar_qrt")
        ).first()
        recent_eps = (
            spark.read.schema(batch.schema)
            .parquet(f"{job_dir}/figures")
            .filter(F.col("calendar_qrt") >= first_quarter)
        )
        affected_eps = KeyFilter(affected_keys, key, n_affected).join(
            recent_eps, "left_semi"
        )

        release = F.when(
            F.col("first_empty") < F.col("first_report.load"), F.col("first_report")
        )
        salted_quarters = (
            affected_eps.filter(F.col("source") == ACTUAL)
            .groupBy(*key)
            .agg(
                F.min(F.when(~is_reported, load_order)).alias("first_empty"),
                F.min(
                    F.when(is_reported, F.struct(load_order.alias("load"), "eps"))
                ).alias("first_report"),
            )
            .select(*key, release.alias("release"))
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))))
        )
        salted_forecasts = affected_eps.filter(F.col("source") == STREET).withColumn(
            "salt", F.pmod(F.hash("load_id"), n_salts)
        )
        # Quarters without a release also get a row, which retracts any previously recorded release.
        releases_table.append(
            salted_quarters.join(salted_forecasts, [*key, "salt"], "left")
            .groupBy(*key)
            .agg(
                F.lit(batch_id).cast("long").alias("batch_id"),
                F.max("release.load.loaded_at").alias("released_at"),
                F.max("release.eps").alias("actual_eps"),
                F.max_by(
                    "eps", F.when(load_order < F.col("release.load"), load_order)
                ).alias("street_eps"),
            )
        )

    _process_micro_batches(
        eps_values, recompute_releases, job_dir, releases_table, unreported_table
    )
    return (
        releases_table.current()
        .filter(F.col("released_at").isNotNull())
        .drop("batch_id")
    )


def stream_ticker_status(
    spark: SparkSession, landing: str, store: str | None = None
) -> DataFrame:
    """Stream the load log and keep each ticker's latest success and failure per stage.

    Both are max aggregates in the state store. Late or duplicate entries that change neither write nothing.
    """
    job_dir = f"{store or new_store_path(spark)}/streams/ticker_status"
    key = ["tic_name", "stage"]
    schema = "tic_name string, stage string, last_ok_at timestamp_ntz, last_error_at timestamp_ntz"
    source_options = _source_options(
        spark, f"{landing}/load_log.parquet", schemas.LOAD_LOG
    )
    load_log = (
        spark.readStream.schema(schemas.LOAD_LOG)
        .format("parquet")
        .load(**source_options)
    )

    def get_latest_entry(status: str) -> Column:
        return F.max(
            F.when(F.col("status") == status, F.struct("logged_at", "seniority"))
        )

    updates = (
        load_log.filter(
            F.col("tic_name").isNotNull() & F.col("status").isin("OK", "ERROR")
        )
        .replace(STAGE_NAMES, subset="func_nm")
        .withColumn("seniority", _batch_tiebreaker())
        .groupBy("tic_name", F.col("func_nm").alias("stage"))
        .agg(
            get_latest_entry("OK").alias("ok"), get_latest_entry("ERROR").alias("error")
        )
        .filter(
            (F.col("ok.seniority") == _batch_tiebreaker())
            | (F.col("error.seniority") == _batch_tiebreaker())
        )
        .select(
            *key,
            F.col("ok.logged_at").alias("last_ok_at"),
            F.col("error.logged_at").alias("last_error_at"),
        )
    )

    def get_latest_status(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(
            *(F.max(name).alias(name) for name in ("last_ok_at", "last_error_at"))
        )

    status_table = MergeTable(
        spark, f"{job_dir}/status", schema, get_latest_status, "tic_name"
    )
    _process_micro_batches(
        updates, lambda batch, _: status_table.append(batch), job_dir, status_table
    )
    last_ok = F.col("last_ok_at")
    last_error = F.col("last_error_at")
    return status_table.current().withColumn(
        "failing", F.coalesce(last_error > last_ok, last_ok.isNull())
    )


def stream_ticker_master(
    spark: SparkSession, landing: str, store: str | None = None
) -> DataFrame:
    """Ingest snapshots as they land, and keep one row for every ticker ever listed.

    A ticker's details come from its first line on the last day it was seen; older snapshots arriving late never
    overwrite them. The state store holds these rows, so a redelivered snapshot writes nothing.
    """
    job_dir = f"{store or new_store_path(spark)}/streams/ticker_master"
    detail_cols = ["fiscal_qrt", "report_date", "report_time", "sector", "line_id"]
    schema = (
        "tic string, first_seen date, last_seen date, fiscal_qrt string, report_date date, "
        "report_time string, sector string, line_id bigint"
    )
    source_options = _source_options(
        spark, get_snapshot_table(spark, landing).feed(), schemas.TICKER_SNAPSHOTS
    )
    snapshots = (
        spark.readStream.schema(schemas.TICKER_SNAPSHOTS)
        .format("parquet")
        .load(**source_options)
    )

    day = F.col("snapshot_date")
    line_order = ["last_seen", -F.col("line_id")]
    updates = (
        snapshots.filter(F.col("tic").isNotNull())
        .withColumns(
            {"first_seen": day, "last_seen": day, "seniority": _batch_tiebreaker()}
        )
        .groupBy("tic")
        .agg(
            F.max(
                F.struct(-F.unix_date("first_seen"), "first_seen", "seniority")
            ).alias("first"),
            F.max(F.struct(*line_order, *detail_cols, "seniority")).alias("line"),
        )
        .filter(
            (F.col("first.seniority") == _batch_tiebreaker())
            | (F.col("line.seniority") == _batch_tiebreaker())
        )
        .select(
            "tic",
            "first.first_seen",
            *(f"line.{name}" for name in ["last_seen", *detail_cols]),
        )
    )

    def merge_ticker_rows(rows: DataFrame) -> DataFrame:
        latest_line = F.max_by(
            F.struct("last_seen", *detail_cols), F.struct(*line_order)
        ).alias("line")
        merged = rows.groupBy("tic").agg(
            F.min("first_seen").alias("first_seen"), latest_line
        )
        return merged.select("tic", "first_seen", "line.*")

    tickers_table = MergeTable(
        spark, f"{job_dir}/tickers", schema, merge_ticker_rows, "tic"
    )
    _process_micro_batches(
        updates, lambda batch, _: tickers_table.append(batch), job_dir, tickers_table
    )
    return tickers_table.current().drop("line_id")


def stream_fetch_health(
    spark: SparkSession, landing: str, store: str | None = None
) -> DataFrame:
    """Count usable, not-found and failed fetches in one-hour windows that slide every 15 minutes.

    A fetch may be redelivered at any time, so counts cannot simply be incremented. Fetch outcomes are stored
    partitioned by day, and each batch recomputes the counts for the days it affects.
    """
    job_dir = f"{store or new_store_path(spark)}/streams/fetch_health"
    schema = "window_start timestamp_ntz, n_fetches bigint, n_usable bigint, n_not_found bigint, n_failed bigint"
    source_options = _source_options(
        spark, f"{landing}/metric_pages.parquet", schemas.METRIC_PAGES
    )
    fetches = (
        spark.readStream.schema(schemas.METRIC_PAGES)
        .format("parquet")
        .load(**source_options)
    )

    outcome = (
        F.when(is_usable_fetch("table_text"), "usable")
        .when(F.col("http_status") == 404, "not_found")
        .otherwise("failed")
    )
    outcomes = fetches.select(
        "fetch_id",
        "fetched_at",
        outcome.alias("outcome"),
        F.col("fetched_at").cast("date").alias("day"),
    )

    counts_table = DatePartitionedTable(
        spark, f"{job_dir}/hours", f"{schema}, day date", by="day"
    )

    def recompute_counts(batch: DataFrame, batch_id: int) -> None:
        batch.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(
            f"{job_dir}/fetches"
        )
        # The last windows of a day extend into the next day.
        batch_days = {row.day for row in batch.select("day").distinct().collect()}
        window_days = batch_days | {day - ONE_DAY for day in batch_days}
        fetch_days = window_days | {day + ONE_DAY for day in batch_days}
        counts_table.publish(
            spark.read.schema(batch.schema)
            .parquet(f"{job_dir}/fetches")
            .filter(F.col("day").isin(fetch_days))
            .distinct()
            .groupBy(
                F.window("fetched_at", "1 hour", "15 minutes")["start"].alias(
                    "window_start"
                )
            )
            .agg(
                F.count("*").alias("n_fetches"),
                F.count_if(F.col("outcome") == "usable").alias("n_usable"),
                F.count_if(F.col("outcome") == "not_found").alias("n_not_found"),
                F.count_if(F.col("outcome") == "failed").alias("n_failed"),
            )
            .withColumn("day", F.col("window_start").cast("date"))
            .filter(F.col("day").isin(window_days))
        )

    counts_table.create()
    _process_micro_batches(outcomes, recompute_counts, job_dir)
    return counts_table.read().drop("day")


def stream_fetch_sessions(
    spark: SparkSession, landing: str, store: str | None = None, gap_seconds: int = 600
) -> DataFrame:
    """Sessionize each ticker's fetches into load attempts, using an inactivity gap of ``gap_seconds``.

    Each batch recomputes the sessions for its days, so a late fetch can merge two sessions. Fetches in the same
    gap-sized time bucket always share a session, so the window sees one row per bucket however often a ticker is
    polled. Stored sessions are split at midnight, and those near midnight are merged on read.
    """
    job_dir = f"{store or new_store_path(spark)}/streams/fetch_sessions"
    schema = "tic string, started_at timestamp_ntz, ended_at timestamp_ntz, n_fetches bigint, n_usable bigint"
    source_options = _source_options(
        spark, f"{landing}/metric_pages.parquet", schemas.METRIC_PAGES
    )
    fetches = (
        spark.readStream.schema(schemas.METRIC_PAGES)
        .format("parquet")
        .load(**source_options)
    )

    outcomes = fetches.select(
        "fetch_id",
        "fetched_at",
        "tic",
        is_usable_fetch("table_text").alias("usable"),
        F.col("fetched_at").cast("date").alias("day"),
    )

    gap = dt.timedelta(seconds=gap_seconds)

    def merge_sessions(partial_sessions: DataFrame, *partition_cols: str) -> DataFrame:
        window_spec = Window.partitionBy(*partition_cols).orderBy("started_at")
        return (
            partial_sessions.withColumn(
                "opens",
                F.col("started_at") - F.lag("ended_at").over(window_spec) >= gap,
            )
            .withColumn("session_no", F.count_if("opens").over(window_spec))
            .groupBy(*partition_cols, "session_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_fetches").alias("n_fetches"),
                F.sum("n_usable").alias("n_usable"),
            )
            .drop("session_no")
        )

    sessions_table = DatePartitionedTable(
        spark, f"{job_dir}/sessions", f"{schema}, day date", by="day"
    )

    def recompute_sessions(batch: DataFrame, batch_id: int) -> None:
        batch.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(
            f"{job_dir}/fetches"
        )
        batch_days = [row.day for row in batch.select("day").distinct().collect()]
        buckets = (
            spark.read.schema(batch.schema)
            .parquet(f"{job_dir}/fetches")
            .filter(F.col("day").isin(batch_days))
            .distinct()
            .groupBy("day", "tic", time_bucket("fetched_at", gap_seconds).alias("slot"))
            .agg(
                F.min("fetched_at").alias("started_at"),
                F.max("fetched_at").alias("ended_at"),
                F.count("*").alias("n_fetches"),
                F.count_if("usable").alias("n_usable"),
            )
        )
        sessions_table.publish(merge_sessions(buckets, "tic", "day"))

    sessions_table.create()
    _process_micro_batches(outcomes, recompute_sessions, job_dir)
    sessions = sessions_table.read().drop("day")
    is_near_midnight = (F.col("started_at") - gap).cast("date") != (
        F.col("ended_at") + gap
    ).cast("date")
    return sessions.filter(~is_near_midnight).unionByName(
        merge_sessions(sessions.filter(is_near_midnight), "tic")
    )


def stream_error_fetch_match(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    look_back_seconds: int = 900,
    state: str | None = None,
) -> DataFrame:
    """Match each logged error to its ticker's recent failed fetches, returning their count and the last fetch ID.

    A stream-stream join would pair every error in a retry storm with every failed fetch. Instead, both streams
    are written to one event table partitioned by day, and each batch recomputes the days it affects. The failure
    count in an error's lookback window is the difference of two running totals. ``state`` is the folder that
    contains the load log, if it is not in ``landing``.
    """
    job_dir = f"{store or new_store_path(spark)}/streams/error_fetch_match"
    schema = "tic_name string, logged_at timestamp_ntz, n_failed bigint, last_fetch_id bigint"
    log_options = _source_options(
        spark, f"{state or landing}/load_log.parquet", schemas.LOAD_LOG
    )
    page_options = _source_options(
        spark, f"{landing}/metric_pages.parquet", schemas.METRIC_PAGES
    )
    load_log = (
        spark.readStream.schema(schemas.LOAD_LOG).format("parquet").load(**log_options)
    )
    fetches = (
        spark.readStream.schema(schemas.METRIC_PAGES)
        .format("parquet")
        .load(**page_options)
    )

    errors = load_log.filter(
        (F.col("status") == "ERROR") & F.col("tic_name").isNotNull()
    ).select(F.col("tic_name").alias("tic"), F.col("logged_at").alias("event_at"))
    failed_fetches = fetches.filter(
        ~is_usable_fetch("table_text") & ~F.col("http_status").eqNullSafe(404)
    ).select("tic", F.col("fetched_at").alias("event_at"), "fetch_id")
    events = errors.unionByName(failed_fetches, allowMissingColumns=True).withColumn(
        "day", F.col("event_at").cast("date")
    )

    # Partition by lookback-sized time buckets to spread a skewed ticker across many tasks. Each timestamp goes
    # into its own bucket, where its errors are evaluated, and is replicated into the next one.
    epoch_seconds = (
        F.col("event_at") - F.lit("1970-01-01").cast("timestamp_ntz")
    ).cast("decimal(18,6)")
    running_window = Window.partitionBy("tic", "block").orderBy(
        (epoch_seconds * 1_000_000).cast("long")
    )
    before_lookback = running_window.rangeBetween(
        Window.unboundedPreceding, -look_back_seconds * 1_000_000 - 1
    )
    n_failed = F.sum("n_fetches").over(running_window) - F.coalesce(
        F.sum("n_fetches").over(before_lookback), F.lit(0)
    )
    last_fetch_id = F.last("fetch_id", ignorenulls=True).over(running_window)

    matches_table = DatePartitionedTable(
        spark, f"{job_dir}/matches", f"{schema}, day date", by="day"
    )

    def recompute_matches(batch: DataFrame, batch_id: int) -> None:
        batch.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(
            f"{job_dir}/events"
        )
        # A fetch just before midnight can match errors on the next day.
        batch_days = {row.day for row in batch.select("day").distinct().collect()}
        error_days = batch_days | {day + ONE_DAY for day in batch_days}
        event_days = error_days | {day - ONE_DAY for day in batch_days}
        matches_table.publish(
            spark.read.schema(batch.schema)
            .parquet(f"{job_dir}/events")
            .filter(F.col("day").isin(event_days))
            .groupBy("day", "tic", "event_at")
            .agg(
                F.bool_or(F.col("fetch_id").isNull()).alias("has_error"),
                F.count_distinct("fetch_id").alias("n_fetches"),
                F.max("fetch_id").alias("fetch_id"),
            )
            .withColumn("slots_later", F.explode(F.lit([0, 1])))
            .withColumn(
                "block",
                time_bucket("event_at", look_back_seconds) + F.col("slots_later"),
            )
            .withColumns({"n_failed": n_failed, "last_fetch_id": last_fetch_id})
            .filter(
                F.col("has_error")
                & (F.col("slots_later") == 0)
                & (F.col("n_failed") > 0)
            )
            .filter(F.col("day").isin(error_days))
            .withColumnsRenamed({"tic": "tic_name", "event_at": "logged_at"})
            .select("day", "tic_name", "logged_at", "n_failed", "last_fetch_id")
        )

    matches_table.create()
    _process_micro_batches(events, recompute_matches, job_dir)
    return matches_table.read().drop("day")
