"""Helpers for distributing input evenly across Python tasks in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

Item = TypeVar("Item")

# Rows converted to Python objects at a time. Converting a full Arrow batch of text would use several times its size.
_ROWS_PER_CHUNK = 256
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def spread(df: DataFrame) -> DataFrame:
    """Prepare text for Python tasks by ensuring at least one partition per core and small Arrow batches.

    The input is shuffled only if it has too few partitions. A worker retains several times the size of its largest
    Arrow batch outside the executor heap, so the session's batch size limit is lowered unless explicitly set.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, "8m")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # Check the file count first, because counting partitions triggers every upstream shuffle.
    if len(df.inputFiles()) >= parallelism or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield a tuple of the selected columns for each row in the Arrow batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_CHUNK):
            yield from zip(
                *(
                    batch[name].slice(start, _ROWS_PER_CHUNK).to_pylist()
                    for name in columns
                )
            )


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], max_size: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items totalling at most ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size_fn(item)
        if batch and batch_size + item_size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch
