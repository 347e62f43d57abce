"""Reduce a large table by key, with bounded partition sizes and a single sort.

Selecting a whole row per key requires a sort-based aggregation. By default Spark sorts each input split, shuffles,
and sorts again. Splits are sized in bytes and a numeric row compresses to about four bytes, so one task can receive
tens of millions of rows. This module counts and repartitions the rows first, so they are sorted only after the shuffle.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
# Tables with at most this many rows are reduced without repartitioning.
SMALL_TABLE_ROWS = 100_000
# A key is hot if its row count exceeds this fraction of a task's rows.
HOT_KEY_FRACTION = 1 / 8


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows``, rounded up to a multiple of the core count to avoid idle cores."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(n_rows / ROWS_PER_TASK / n_cores), 1)


def reduce_by_key(
    df: DataFrame, key_column: str, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``reduce_fn(df)``, where ``reduce_fn`` groups by ``key_column`` and optionally other columns.

    To handle skew, rows with hot keys are spread across tasks and partially aggregated before being merged.
    ``df`` is rescanned for counting, so it should be backed by a table.
    """
    spark, n_rows = df.sparkSession, df.count()
    if n_rows <= SMALL_TABLE_ROWS:
        return reduce_fn(df)
    n_tasks = task_count(spark, n_rows)
    hot_key_counts = dict(
        df.groupBy(key_column)
        .count()
        .filter(F.col("count") > HOT_KEY_FRACTION * n_rows / n_tasks)
        .collect()
    )
    if not hot_key_counts:
        return reduce_fn(df.repartition(n_tasks, key_column))

    is_hot_key = F.coalesce(
        F.col(key_column).isin([key for key in hot_key_counts if key is not None]),
        F.lit(False),
    )
    if None in hot_key_counts:
        is_hot_key |= F.col(key_column).isNull()
    # Partition by row hash, because round-robin repartitioning would sort each split first.
    hot_rows = df.filter(is_hot_key).repartition(
        task_count(spark, sum(hot_key_counts.values())), F.xxhash64(*df.columns)
    )
    return reduce_fn(df.filter(~is_hot_key).repartition(n_tasks, key_column)).union(
        reduce_fn(hot_rows)
    )
