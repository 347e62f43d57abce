"""Reporting, change tracking and CSV storage for the daily ticker snapshots.

If a snapshot has several lines for a ticker, the one with the lowest ``line_id`` is used. Jobs select it with an
aggregation, so heavily duplicated tickers are reduced before the shuffle. Windows then run over one ticker's
days, and date arrays have one entry per day, so both are bounded by the number of calendar days.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.columns import (
    fiscal_quarter_offset,
    fiscal_label_to_index,
    format_quarter,
    salt_count,
)
from quartermill.sources import schemas
from quartermill.sources.dated_tables import DatePartitionedTable
from quartermill.sources.schemas import CSV_OPTIONS, SNAPSHOT_DATE
from quartermill.sources.scratch import new_store_path
from quartermill.sources.tables import read_snapshots

DETAIL_COLUMNS = ["fiscal_qrt", "report_date", "report_time", "sector"]
VERSIONS_SCHEMA = (
    "tic string, valid_from date, valid_to date, fiscal_qrt string, report_date date, "
    "report_time string, sector string, n_snapshots bigint, closed_in string"
)


def fiscal_calendar_shift(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the offset between each company's fiscal quarter and the calendar quarter on each day.

    ``shift_changed`` flags days on which the offset differs from its last known value. Figures loaded before and
    after such a day are misaligned.
    """
    snapshots = read_snapshots(spark, landing)

    ticker_window = Window.partitionBy("tic").orderBy("snapshot_date")
    last_shift = F.last("q_shift", ignorenulls=True).over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        snapshots.filter(F.col("tic").isNotNull())
        .groupBy("tic", "snapshot_date")
        .agg(F.min_by("fiscal_qrt", "line_id").alias("fiscal_qrt"))
        .select(
            "snapshot_date",
            "tic",
            format_quarter(fiscal_label_to_index("fiscal_qrt")).alias("qrt"),
            F.date_format(F.add_months("snapshot_date", -3), "yyyy'Q'Q").alias(
                "calendar_qrt"
            ),
            fiscal_quarter_offset("fiscal_qrt", "snapshot_date").alias("q_shift"),
        )
        .withColumn(
            "shift_changed", F.coalesce(F.col("q_shift") != last_shift, F.lit(False))
        )
    )


def sector_ticker_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Count each snapshot's lines and distinct tickers, per sector and overall (null sector), and flag duplicates."""
    snapshots = read_snapshots(spark, landing)

    grouping_sets = [["snapshot_date", "sector", "tic"], ["snapshot_date", "tic"]]
    return (
        snapshots.groupingSets(grouping_sets, "snapshot_date", "sector", "tic")
        .count()
        .groupBy("snapshot_date", "sector")
        .agg(
            F.sum("count").alias("n_lines"),
            F.count("tic").alias("n_tickers"),
            F.bool_or(F.col("tic").isNotNull() & (F.col("count") > 1)).alias(
                "has_repeats"
            ),
        )
    )


def duplicate_tickers(spark: SparkSession, landing: str) -> DataFrame:
    """Find duplicate ticker lines within each snapshot, and flag how they differ from the ticker's first line."""
    snapshots = read_snapshots(spark, landing)

    lines = snapshots.filter(F.col("tic").isNotNull()).withColumn(
        "report", F.struct("fiscal_qrt", "report_date", "report_time")
    )
    # Salt the join key to avoid skew, as one ticker may account for much of a snapshot.
    n_salts = salt_count(spark)
    first_lines = (
        lines.groupBy("tic", "snapshot_date")
        .agg(
            F.min(F.struct("line_id", "sector", "report")).alias("first"),
            F.count("*").alias("n_lines"),
        )
        .filter(F.col("n_lines") > 1)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))))
    )
    return (
        lines.withColumn("salt", F.pmod(F.hash("line_id"), n_salts))
        .join(first_lines, ["tic", "snapshot_date", "salt"])
        .filter(F.col("line_id") != F.col("first.line_id"))
        .select(
            "line_id",
            "snapshot_date",
            "tic",
            F.col("first.line_id").alias("first_line_id"),
            (F.col("sector") != F.col("first.sector")).alias("other_sector"),
            (~F.col("report").eqNullSafe(F.col("first.report"))).alias("other_values"),
        )
    )


def snapshot_changes(spark: SparkSession, landing: str) -> DataFrame:
    """Return the tickers ``added``, ``removed`` or ``changed`` since the previous snapshot, regardless of date gaps.

    Each line serves as ``now`` for its own snapshot and as ``before`` for the next, so a single aggregation
    both deduplicates the lines and pairs the two snapshots for comparison.
    """
    snapshots = read_snapshots(spark, landing)

    dates = snapshots.agg(F.sort_array(F.collect_set("snapshot_date")).alias("dates"))
    date_pairs = (
        dates.select("dates", F.posexplode("dates").alias("pos", "snapshot_date"))
        .filter(F.col("pos") > 0)
        .select(
            "snapshot_date", F.get("dates", F.col("pos") - 1).alias("previous_date")
        )
        .withColumn("line_date", F.explode(F.array("snapshot_date", "previous_date")))
    )
    line = F.struct("line_id", *DETAIL_COLUMNS)
    is_current = F.col("line_date") == F.col("snapshot_date")
    current, previous = F.col("now"), F.col("before")
    change_kind = (
        F.when(previous.isNull(), "added")
        .when(current.isNull(), "removed")
        .otherwise("changed")
    )
    in_both = current.isNotNull() & previous.isNotNull()
    field_diffs = [
        F.when(in_both & ~current[name].eqNullSafe(previous[name]), name)
        for name in sorted(DETAIL_COLUMNS)
    ]
    return (
        snapshots.filter(F.col("tic").isNotNull())
        .withColumnRenamed("snapshot_date", "line_date")
        # Small enough to broadcast: at most two rows of three dates per calendar day.
        .join(F.broadcast(date_pairs), "line_date")
        .groupBy("tic", "snapshot_date", "previous_date")
        .agg(
            F.min(F.when(is_current, line)).alias("now"),
            F.min(F.when(~is_current, line)).alias("before"),
        )
        .filter(
            ~current.dropFields("line_id").eqNullSafe(previous.dropFields("line_id"))
        )
        .select(
            "snapshot_date",
            "tic",
            "previous_date",
            change_kind.alias("change_kind"),
            F.array_compact(F.array(*field_diffs)).alias("changed_fields"),
        )
    )


def _get_version_table(spark: SparkSession, store: str) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, f"{store}/ticker_versions", VERSIONS_SCHEMA, by="closed_in"
    )


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    """Read the ticker versions written by ``merge_versions``, excluding marker rows."""
    return (
        _get_version_table(spark, store)
        .read()
        .filter(F.col("tic").isNotNull())
        .drop("closed_in")
    )


def merge_versions(snapshots: DataFrame, store: str) -> None:
    """Merge full snapshots for new, late or reprocessed dates into the versioned (SCD Type 2) ticker table.

    Existing versions are split at those dates, and adjacent intervals with equal details are merged. The table is
    partitioned by the month in which a version was closed, and months before the earliest incoming date are not
    rewritten. Each merged date is recorded as a marker row with a null ticker, because dates without changes are
    not otherwise stored but are needed to position late snapshots. Marker rows also keep every partition non-empty.

    Closing a version moves it to another partition. All affected partitions are replaced atomically, so an
    interrupted run neither loses nor duplicates it.
    """
    spark = snapshots.sparkSession
    table = _get_version_table(spark, store)
    table.create()
    existing = table.read()

    new_dates = {
        row.snapshot_date
        for row in snapshots.select("snapshot_date").distinct().collect()
    }
    if not new_dates:
        return
    # The "open" partition, which holds the current versions, sorts after every month.
    is_affected = F.col("closed_in") >= min(new_dates).isoformat()[:7]
    existing_markers = existing.filter(
        F.col("tic").isNull() & F.col("valid_to").isNotNull()
    )
    dates = sorted(
        new_dates
        | {row.valid_to for row in existing_markers.select("valid_to").collect()}
    )
    calendar = F.lit(dates).cast("array<date>")
    split_indices = F.lit(
        [index for index, date in enumerate(dates) if date in new_dates]
    ).cast("array<int>")

    def get_date_index(date_column: str) -> Column:
        return (F.array_position(calendar, F.col(date_column)) - 1).cast("int")

    # An interval holds a ticker's details from calendar index "first" to "last", inclusive.
    new_intervals = (
        snapshots.filter(F.col("tic").isNotNull())
        .groupBy("tic", get_date_index("snapshot_date").alias("first"))
        .agg(F.min_by(F.struct(*DETAIL_COLUMNS), "line_id").alias("details"))
        .withColumn("last", F.col("first"))
    )
    inner_splits = F.filter(
        split_indices,
        lambda index: (index > F.col("before")) & (index < F.col("after")),
    )
    subintervals = F.zip_with(
        F.concat(F.array("before"), inner_splits),
        F.concat(inner_splits, F.array("after")),
        lambda left, right: F.struct(
            (left + 1).alias("first"), (right - 1).alias("last")
        ),
    )
    existing_intervals = (
        existing.filter(F.col("tic").isNotNull() & is_affected)
        .withColumn("before", get_date_index("valid_from") - 1)
        .withColumn("after", F.coalesce(get_date_index("valid_to"), F.lit(len(dates))))
        .select(
            "tic", F.struct(*DETAIL_COLUMNS).alias("details"), F.inline(subintervals)
        )
        .filter(F.col("first") <= F.col("last"))
    )

    ticker_window = Window.partitionBy("tic").orderBy("first")
    expected_continuation = F.lag(
        F.struct((F.col("last") + 1).alias("first"), "details")
    ).over(ticker_window)
    versions = (
        new_intervals.unionByName(existing_intervals)
        .withColumn(
            "opens", ~expected_continuation.eqNullSafe(F.struct("first", "details"))
        )
        .withColumn("version_no", F.count_if("opens").over(ticker_window))
        .groupBy("tic", "version_no", "details")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select(
            "tic",
            F.get(calendar, "first").alias("valid_from"),
            F.get(calendar, F.col("last") + 1).alias("valid_to"),
            "details.*",
            (F.col("last") - F.col("first") + 1).cast("long").alias("n_snapshots"),
        )
    )

    marker_rows = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([*dates, None])).alias("valid_to")
    )
    table.publish(
        versions.unionByName(marker_rows, allowMissingColumns=True)
        .withColumn(
            "closed_in",
            F.coalesce(F.col("valid_to").cast("string").substr(1, 7), F.lit("open")),
        )
        .filter(is_affected)
    )


def ticker_versions(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    day: dt.date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a ticker's details were unchanged.

    The table is built from all other snapshots, and then ``day`` is merged into it. ``valid_to`` is exclusive:
    the first snapshot date after the version, or null for a current version.
    """
    snapshots = read_snapshots(spark, landing)
    store = store or new_store_path(spark)

    merge_versions(snapshots.filter(F.col("snapshot_date") != day), store)
    merge_versions(snapshots.filter(F.col("snapshot_date") == day), store)
    return read_versions(spark, store)


def earnings_calendar(
    spark: SparkSession, landing: str, day: dt.date = SNAPSHOT_DATE
) -> DataFrame:
    """Group the earnings announcements on or after ``day`` by date, time slot and sector.

    ``n_moved`` counts announcements that had a different date in an earlier snapshot. Each ``tickers`` array holds
    distinct tickers from a single snapshot, so it is bounded by the size of the market, not of the table.
    """
    snapshots = read_snapshots(spark, landing)

    upcoming = (
        snapshots.filter((F.col("snapshot_date") == day) & F.col("tic").isNotNull())
        .groupBy("tic")
        .agg(F.min_by(F.struct(*DETAIL_COLUMNS), "line_id").alias("line"))
        .select("tic", "line.*")
        .filter(F.col("report_date") >= day)
    )
    previous_report_dates = (
        snapshots.filter(F.col("snapshot_date") < day)
        .groupBy("tic", "fiscal_qrt")
        .agg(
            F.min("report_date").alias("earliest"), F.max("report_date").alias("latest")
        )
    )
    slot = F.when(
        F.col("report_time").isin("BMO", "AMC"), F.col("report_time")
    ).otherwise("unknown")
    is_rescheduled = (F.col("earliest") != F.col("report_date")) | (
        F.col("latest") != F.col("report_date")
    )
    return (
        upcoming.join(previous_report_dates, ["tic", "fiscal_qrt"], "left")
        .groupBy("report_date", slot.alias("slot"), "sector")
        .agg(
            F.count("*").alias("n_tickers"),
            F.sort_array(F.collect_list("tic")).alias("tickers"),
            F.count_if(is_rescheduled).alias("n_moved"),
        )
    )


def _get_csv_snapshot_table(
    spark: SparkSession, store: str, suffix: str
) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, f"{store}/dated/{suffix}", schemas.TICKER_SNAPSHOTS, "csv", **CSV_OPTIONS
    )


def _to_csv_snapshot(lines: DataFrame, day: dt.date) -> DataFrame:
    """Set ``snapshot_date`` to ``day`` and select the columns in CSV snapshot order."""
    date = F.lit(day).alias("snapshot_date")
    return lines.select(
        "line_id", date, "tic", "fiscal_qrt", "report_date", "sector", "report_time"
    )


def ticker_test_sample(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    day: dt.date = SNAPSHOT_DATE,
    per_sector: int = 5,
) -> DataFrame:
    """Sample tickers from each sector for test runs, and write them as the ``tickers_test`` CSV snapshot.

    Tickers are ranked by the hash of their symbol, so the sample is deterministic. Spark limits each sector to
    ``per_sector`` rows within each task before the shuffle.
    """
    snapshots = read_snapshots(spark, landing)
    store = store or new_store_path(spark)

    sample_rank = F.row_number().over(
        Window.partitionBy("sector").orderBy(F.sha2("tic", 256))
    )
    sample = (
        snapshots.filter((F.col("snapshot_date") == day) & F.col("tic").isNotNull())
        .groupBy("tic")
        .agg(F.min(F.struct("line_id", *DETAIL_COLUMNS)).alias("line"))
        .select("tic", "line.*")
        .withColumn("pick_no", sample_rank)
        .filter(F.col("pick_no") <= per_sector)
    )

    _get_csv_snapshot_table(spark, store, "tickers_test").publish(
        _to_csv_snapshot(sample, day), [day]
    )
    return sample.select(
        "tic", "sector", "pick_no", "fiscal_qrt", "report_date", "report_time"
    )


def dated_snapshot_store(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    day: dt.date = SNAPSHOT_DATE,
    suffix: str = "tickers",
) -> DataFrame:
    """Write all snapshots as CSV by date and ``suffix``, then overwrite ``day`` without null or duplicate tickers.

    Writing one date affects no other date or suffix, and an interrupted write leaves the old snapshot readable.
    Returns all dates, read back from storage.
    """
    snapshots = read_snapshots(spark, landing)
    table = _get_csv_snapshot_table(spark, store or new_store_path(spark), suffix)
    table.publish(snapshots.hint("rebalance", "snapshot_date"))

    deduplicated = (
        snapshots.filter((F.col("snapshot_date") == day) & F.col("tic").isNotNull())
        .groupBy("tic")
        .agg(F.min(F.struct("line_id", *DETAIL_COLUMNS)).alias("line"))
        .select("tic", "line.*")
    )
    table.publish(_to_csv_snapshot(deduplicated, day), [day])
    return table.read()


def read_csv_snapshots(
    spark: SparkSession, store: str, suffix: str, day: dt.date | None = None
) -> DataFrame:
    """Read the CSV snapshot for ``day``, or for all days. Raises ``FileNotFoundError`` if it was never written."""
    table = _get_csv_snapshot_table(spark, store, suffix)
    if not table.exists():
        raise FileNotFoundError(f"{store} has no list {suffix} for {day or 'any day'}")
    return table.read(day)
