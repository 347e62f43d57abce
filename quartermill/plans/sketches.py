"""Approximate counts and distributions using bounded-size sketches.

Distinct counts use theta sketches. They are exact up to their nominal size, and their estimate depends only
on the set of values, not on order, duplicates or partitioning. Tickers are hashed first, because sketches
ignore empty strings.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.columns import finite_or_null, latest_metric_value
from quartermill.plans.load_log import FRESH_DAYS
from quartermill.sources import schemas
from quartermill.sources.dated_tables import DatePartitionedTable
from quartermill.sources.schemas import ACTUAL, METRICS, SNAPSHOT_DATE, STREET
from quartermill.sources.scratch import ensure_checkpoint_dir, new_store_path
from quartermill.sources.tables import (
    read_loads,
    read_full_load_history,
    read_snapshots,
)

# 2 ** 13 hashes: at most 64 kB per merged sketch, with a standard error of 1.1%.
SKETCH_BITS = 13
# A rank error of at most 1 in 2,000.
QUANTILE_ACCURACY = 2000


def approx_coverage_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate how many tickers ever had an EPS value from each source, per quarter and overall (null quarter)."""
    loads = read_full_load_history(spark, landing)

    return (
        loads.filter(finite_or_null(F.col("eps")).isNotNull())
        .groupBy("source", "calendar_qrt")
        .agg(F.theta_sketch_agg(F.xxhash64("tic"), SKETCH_BITS).alias("sketch"))
        .groupingSets(
            [["source", "calendar_qrt"], ["source"]], "source", "calendar_qrt"
        )
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "n_tickers"
            )
        )
    )


def approx_surprise_quantiles(
    spark: SparkSession,
    landing: str,
    day: dt.date = SNAPSHOT_DATE,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate percentiles of the relative surprise against analyst estimates, per sector and metric."""
    loads = read_loads(spark, landing)
    snapshots = read_snapshots(spark, landing)

    sectors = (
        snapshots.filter(F.col("snapshot_date") == day)
        .groupBy("tic")
        .agg(F.min_by("sector", "line_id").alias("sector"))
    )
    ratios = []
    for metric in METRICS:
        actual = latest_metric_value(metric, ACTUAL)
        street = latest_metric_value(metric, STREET)
        ratios.append(F.try_divide(actual - street, F.abs(street)).alias(metric))
    quantiles = F.percentile_approx(
        "ratio", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        loads.filter(F.col("source").isin(ACTUAL, STREET))
        .groupBy("tic", "calendar_qrt")
        .agg(*ratios)
        .join(sectors, "tic", "left")
        .fillna({"sector": "unknown"})
        .unpivot("sector", METRICS, "metric", "ratio")
        .filter(F.col("ratio").isNotNull())
        .groupBy("sector", "metric")
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "quantiles")).alias(
                "pct", "ratio_at"
            ),
        )
        .select("sector", "metric", "pct", "n_values", "ratio_at")
    )


def approx_hot_tickers(
    spark: SparkSession, landing: str, share_denominator: int = 100
) -> DataFrame:
    """Find frequently reloaded tickers that account for at least ``1 / share_denominator`` of all stored rows.

    A load's rows are stored together, so partial aggregation leaves about one row per load to shuffle. This
    costs no more than a frequent-items sketch, and is exact.
    """
    loads = read_loads(spark, landing)

    total_rows = loads.count()
    return (
        loads.groupBy("tic")
        .agg(F.count("*").alias("est_rows"))
        .filter(F.col("est_rows") * share_denominator >= total_rows)
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
    )


def get_daily_sketch_table(spark: SparkSession, store: str) -> DatePartitionedTable:
    """Return the table holding one sketch of successfully processed tickers per operation and day."""
    schema = "func_nm string, log_date date, sketch binary, year int"
    return DatePartitionedTable(spark, f"{store}/daily_sketches", schema, by="year")


def approx_fresh_tickers(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    fresh_days: int = FRESH_DAYS,
) -> DataFrame:
    """Estimate how many tickers succeeded in each operation, per day and over that day's trailing window.

    The log is merged into one stored sketch per operation and day, and windows are computed from the sketches.
    This preserves days that are no longer in the log, and tolerates late or duplicate entries. Only the year
    partitions present in the log are rewritten, and an interrupted run loses no stored data.
    """
    ensure_checkpoint_dir(spark)
    log = spark.read.schema(schemas.LOAD_LOG).parquet(f"{landing}/load_log.parquet")

    new_sketches = (
        log.filter((F.col("status") == "OK") & F.col("tic_name").isNotNull())
        .groupBy("func_nm", F.col("logged_at").cast("date").alias("log_date"))
        .agg(F.theta_sketch_agg(F.xxhash64("tic_name"), SKETCH_BITS).alias("sketch"))
        .withColumn("year", F.year("log_date"))
        .checkpoint()
    )
    merged_sketch = F.theta_union_agg("sketch", SKETCH_BITS)

    table = get_daily_sketch_table(spark, store or new_store_path(spark))
    table.create()
    years = [year for (year,) in new_sketches.select("year").distinct().collect()]
    table.publish(
        table.read()
        .filter(F.col("year").isin(years))
        .unionByName(new_sketches)
        .groupBy("year", "func_nm", "log_date")
        .agg(merged_sketch.alias("sketch"))
    )

    daily_count = F.when(F.col("days_later") == 0, F.theta_sketch_estimate("sketch"))
    return (
        table.read()
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(fresh_days))))
        .groupBy(
            "func_nm", F.date_add("log_date", F.col("days_later")).alias("log_date")
        )
        .agg(
            F.max(daily_count).alias("day_tickers"),
            F.theta_sketch_estimate(merged_sketch).alias("window_tickers"),
        )
        .filter(F.col("day_tickers").isNotNull())
    )
