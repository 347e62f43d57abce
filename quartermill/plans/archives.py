"""Catalog and import legacy text files, and migrate a legacy installation into a store.

Spark's CSV reader cannot parse these files because schemas vary by file and records span multiple lines. The
imports use numbered lines instead, so a large file can be split across tasks. Rerunning an import overwrites its
own tables under ``imports`` and ``quarantine``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.columns import fiscal_label_to_index, split_csv_line
from quartermill.plans.wide_history import wide_history_import
from quartermill.sources import schemas
from quartermill.sources.dated_tables import DatePartitionedTable
from quartermill.sources.schemas import HISTORY_KEY, METRICS, LINEAGE_FIELDS
from quartermill.sources.scratch import ensure_checkpoint_dir, new_store_path
from quartermill.sources.tables import HistoryTable, read_current_history
from quartermill.sources.text_lines import (
    archive_lines,
    join_headers,
    assemble_multiline_records,
    line_counts,
)

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# Match a filename like "2024-01-09_tickers.csv" and the leading timestamp of a load report record.
DATED_FILENAME_PATTERN = rf"(?s)\A({DATE_PATTERN})_(.+)\.csv\z"
RECORD_START_PATTERN = rf"\A({DATE_PATTERN} {TIME_PATTERN}\.[0-9]{{3}}),"

# Maps snapshot columns to their header names in legacy ticker files (including the original misspelling).
SNAPSHOT_HEADERS = {
    "tic": "tic",
    "fiscal_qrt": "Qurter",
    "report_date": "Report",
    "sector": "Sector",
    "report_time": "Time",
}
LOG_COLUMNS = ["logged_at", "logger_nm", "tic_name", "func_nm", "status", "description"]

# Migrated load IDs start here so that any regular load with the same timestamp takes precedence.
FIRST_MIGRATED_LOAD_ID = -(2**62)


def archive_catalog(spark: SparkSession, landing: str) -> DataFrame:
    """List each file's folder, date, suffix and line count, flagging the latest per folder and suffix.

    Date and suffix are null if the filename does not match ``DATE_SUFFIX.csv``; date-based imports skip such files.
    """
    archive = line_counts(spark, landing)

    filename = F.substring_index("path", "/", -1)
    file_date = F.regexp_extract(filename, DATED_FILENAME_PATTERN, 1).try_cast("date")
    files = archive.select(
        "path",
        F.regexp_extract("path", r"(?s)\A(.*)/", 1).alias("folder"),
        file_date.alias("file_date"),
        F.when(
            file_date.isNotNull(), F.regexp_extract(filename, DATED_FILENAME_PATTERN, 2)
        ).alias("suffix"),
        "n_lines",
    )
    # Partitions stay small: each has at most one file per date, and every undated file gets its own.
    file_type_window = Window.partitionBy("folder", F.coalesce("suffix", "path"))
    is_latest = F.coalesce(
        F.col("file_date") == F.max("file_date").over(file_type_window), F.lit(False)
    )
    return files.select(
        "path", "folder", "file_date", "suffix", is_latest.alias("is_latest"), "n_lines"
    )


def snapshot_csv_import(
    spark: SparkSession, landing: str, store: str | None = None
) -> DataFrame:
    """Import legacy ``DATE_tickers.csv`` files, resolving columns by header name.

    Writes valid lines partitioned by date and quarantines the rest. Returns all lines with their ``verdict``.
    """
    store = store or new_store_path(spark)

    snapshot_date = F.regexp_extract(
        "path", rf"(?:\A|/)({DATE_PATTERN})_tickers\.csv\z", 1
    ).try_cast("date")
    has_valid_width = F.coalesce(
        F.array_size("fields") == F.array_size("header"), F.lit(False)
    )
    column_exprs = {}
    for column, header_name in SNAPSHOT_HEADERS.items():
        field = F.get("fields", F.array_position("header", header_name).cast("int") - 1)
        column_exprs[column] = F.when(has_valid_width & (field != ""), field)
    report_date = F.regexp_extract(
        "report_date", rf"\A({DATE_PATTERN})(?: {TIME_PATTERN})?\z", 1
    ).try_cast("date")
    validation_status = (
        F.when(~has_valid_width, "bad_width")
        .when(F.col("tic").isNull(), "no_tic")
        .when(fiscal_label_to_index("fiscal_qrt").isNull(), "bad_label")
        .when(F.col("report_date").isNull(), "bad_date")
        .when(F.col("report_time").isin("BMO", "AMC"), "ok")
        .otherwise("bad_time")
    )
    raw_lines = archive_lines(spark, landing).filter(
        F.col("path").endswith("_tickers.csv") & snapshot_date.isNotNull()
    )
    header_columns = [
        "path",
        snapshot_date.alias("snapshot_date"),
        split_csv_line(F.col("header")[0]).alias("header"),
    ]
    lines = (
        join_headers(raw_lines, 1, lambda headers: headers.select(header_columns))
        .filter(F.col("line") != "")
        .withColumn("fields", split_csv_line(F.col("line")))
        .withColumns(column_exprs)
        .withColumn("report_date", report_date)
        .select(
            "path",
            "line_no",
            "snapshot_date",
            *column_exprs,
            validation_status.alias("verdict"),
        )
        .checkpoint()
    )

    is_valid = F.col("verdict") == "ok"
    (
        lines.filter(is_valid)
        .drop("verdict")
        .hint("rebalance", "snapshot_date")
        .write.mode("overwrite")
        .partitionBy("snapshot_date")
        .parquet(f"{store}/imports/snapshots.parquet")
    )
    lines.filter(~is_valid).write.mode("overwrite").parquet(
        f"{store}/quarantine/snapshot_lines.parquet"
    )
    return lines


def load_log_csv_import(
    spark: SparkSession, landing: str, store: str | None = None
) -> DataFrame:
    """Import legacy ``report.csv`` load reports, reassembling multiline error messages.

    A record starts at a line that begins with a valid timestamp and is split on its first five commas.
    Truncated records are quarantined. Returns the complete records, read back from the output table.
    """
    ensure_checkpoint_dir(spark)
    lines = archive_lines(spark, landing).filter(
        F.substring_index("path", "/", -1) == "report.csv"
    )
    store = store or new_store_path(spark)

    has_timestamp = (
        F.regexp_extract("line", RECORD_START_PATTERN, 1)
        .try_cast("timestamp_ntz")
        .isNotNull()
    )
    records = assemble_multiline_records(lines, has_timestamp).checkpoint()
    records = records.withColumn("fields", F.split("record", ",", len(LOG_COLUMNS)))
    is_complete = F.size("fields") == len(LOG_COLUMNS)
    fields = [
        F.nullif(F.get("fields", i), F.lit("")).alias(name)
        for i, name in enumerate(LOG_COLUMNS)
    ]
    entries = (
        records.filter(is_complete)
        .select("path", "line_no", *fields)
        .withColumn("logged_at", F.col("logged_at").cast("timestamp_ntz"))
    )

    rejected = records.filter(~is_complete).select("path", "line_no", "record")
    rejected.write.mode("overwrite").parquet(f"{store}/quarantine/log_records.parquet")
    entries.write.mode("overwrite").parquet(f"{store}/imports/load_log.parquet")
    return spark.read.schema(entries.schema).parquet(
        f"{store}/imports/load_log.parquet"
    )


def archive_migration(
    spark: SparkSession, landing: str, store: str | None = None
) -> DataFrame:
    """Migrate a legacy installation's files into the store's snapshot, log and history tables.

    Newer data is never overwritten. Conflicts between files of the same date resolve to the lowest path and line
    number, so the migration is idempotent and can run incrementally. Lines for dates that already have a
    non-migrated snapshot are quarantined. Returns the resulting daily row counts for each of the three tables.
    """
    store = store or new_store_path(spark)
    lines = (
        snapshot_csv_import(spark, landing, store)
        .filter(F.col("verdict") == "ok")
        .drop("verdict")
    )
    entries = load_log_csv_import(spark, landing, store).select(
        *LOG_COLUMNS, "path", "line_no"
    )
    history_rows = wide_history_import(spark, landing, store)

    # Reassign all line IDs in any date partition with new lines, since a ticker's lowest ID takes precedence.
    snapshot_table = DatePartitionedTable(
        spark,
        f"{store}/ticker_snapshots",
        f"{schemas.TICKER_SNAPSHOTS}, {LINEAGE_FIELDS}",
    )
    snapshots = (
        snapshot_table.read()
        if snapshot_table.exists()
        else spark.createDataFrame([], snapshot_table.schema).limit(0)
    )
    partition_stats = (
        snapshots.groupBy("snapshot_date")
        .agg(F.max("line_id"), F.count("path"))
        .collect()
    )
    is_quarantined = F.col("snapshot_date").isin(
        [date for date, _, n_migrated in partition_stats if not n_migrated]
    )
    lines.filter(is_quarantined).write.mode("overwrite").parquet(
        f"{store}/quarantine/held_back_lines.parquet"
    )
    new_lines = (
        lines.filter(~is_quarantined)
        .join(snapshots, ["path", "line_no"], "left_anti")
        .checkpoint()
    )
    affected_dates = [
        row.snapshot_date
        for row in new_lines.select("snapshot_date").distinct().collect()
    ]
    next_id = max((max_id for _, max_id, _ in partition_stats), default=0) + 1
    snapshot_table.publish(
        snapshots.filter(F.col("snapshot_date").isin(affected_dates))
        .drop("line_id")
        .unionByName(new_lines)
        .orderBy("snapshot_date", "path", "line_no")
        .withColumn("line_id", F.monotonically_increasing_id() + next_id)
    )

    log_path = f"{store}/load_log.parquet"
    entries.limit(0).write.mode("ignore").parquet(log_path)
    log = spark.read.schema(f"{schemas.LOAD_LOG}, {LINEAGE_FIELDS}").parquet(log_path)
    entries.exceptAll(log.filter(F.col("path").isNotNull())).write.mode(
        "append"
    ).parquet(log_path)

    # Treat each history file as a load on its file date. A file that sorts before the one already migrated
    # for that date gets the next load ID and supersedes it.
    history = HistoryTable(spark, store)
    history.create()
    migrated = (
        history.rows()
        .filter(F.col("path").isNotNull())
        .groupBy(*HISTORY_KEY, "loaded_at")
        .agg(
            F.min(F.struct("path", "line_no")).alias("taken"),
            F.max("load_id").alias("last_id"),
        )
    )
    history.append(
        history_rows.groupBy(
            *HISTORY_KEY, F.col("file_date").cast("timestamp_ntz").alias("loaded_at")
        )
        .agg(F.min(F.struct("path", "line_no", "qrt", *METRICS)).alias("first"))
        .select(
            *HISTORY_KEY,
            "loaded_at",
            F.col("loaded_at").alias("effective_at"),
            "first.*",
        )
        .join(migrated, [*HISTORY_KEY, "loaded_at"], "left")
        .filter(
            F.col("taken").isNull() | (F.struct("path", "line_no") < F.col("taken"))
        )
        .withColumn(
            "load_id", F.coalesce(F.col("last_id") + 1, F.lit(FIRST_MIGRATED_LOAD_ID))
        )
        .drop("taken", "last_id")
    )

    snapshots = snapshot_table.read()
    current_history = read_current_history(spark, store, "loaded_at")
    log = spark.read.schema(schemas.LOAD_LOG).parquet(log_path)
    return (
        snapshots.select(
            F.lit("ticker_snapshots").alias("table_name"),
            F.col("snapshot_date").alias("day"),
        )
        .union(log.select(F.lit("load_log"), F.col("logged_at").cast("date")))
        .union(
            current_history.select(
                F.lit("estimate_history"), F.col("loaded_at").cast("date")
            )
        )
        .groupBy("table_name", "day")
        .agg(F.count("*").alias("n_rows"))
    )
