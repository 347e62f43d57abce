"""Readers for the history and snapshot tables in a landing folder or a store.

All jobs read both tables through these functions, so they all see the same rows.
"""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.columns import effective_time, finite_or_null, newest
from quartermill.sources import folders, schemas
from quartermill.sources.dated_tables import DatePartitionedTable
from quartermill.sources.merge_tables import MergeTable
from quartermill.sources.schemas import HISTORY_KEY, METRICS

logger = logging.getLogger(__name__)


def newest_rows(loads: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` (default: all) of the latest row per key. Non-finite metrics become null."""
    cleaned = loads.withColumns(
        {"effective_at": effective_time()}
        | {name: finite_or_null(F.col(name)) for name in METRICS}
    )
    latest_row = newest(*(columns or loads.drop(*HISTORY_KEY).columns))
    return (
        cleaned.groupBy(*HISTORY_KEY)
        .agg(latest_row.alias("row"))
        .select(*HISTORY_KEY, "row.*")
    )


def deduplicate_history(loads: DataFrame, *columns: str) -> DataFrame:
    """Apply ``newest_rows`` to ``loads`` that have not been repartitioned yet."""
    # Deduplication requires a sort, so repartition a single small file across all cores first.
    parallelism = loads.sparkSession.sparkContext.defaultParallelism
    if len(loads.inputFiles()) == 1 and loads.rdd.getNumPartitions() < parallelism:
        loads = loads.repartition(parallelism, *HISTORY_KEY)
    return newest_rows(loads, *columns)


class HistoryTable(MergeTable):
    """A folder's estimate history table, bucketed by ticker so that per-company windows also avoid a shuffle.

    A completed load may have no rows, either because it changed nothing or because compaction dropped them. Such
    loads are recorded in ``merged_loads``, so the load log can still be audited against the table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = f"{folder}/estimate_history"
        super().__init__(
            spark,
            path,
            schemas.STORED_HISTORY,
            newest_rows,
            "tic",
            sort_by="calendar_qrt",
        )
        self._noted = f"{folder}/merged_loads.parquet"

    def note_loads(self, loads: DataFrame) -> None:
        """Record each ``(tic, loaded_at)`` load as merged, whether or not it left any rows."""
        loads.select("tic", "loaded_at").distinct().write.mode("append").parquet(
            self._noted
        )

    def merged_loads(self) -> DataFrame:
        """Return every ``(tic, loaded_at)`` ever merged. The result may contain duplicates."""
        loads = self.rows().select("tic", "loaded_at")
        if folders.exists(self.spark, self._noted):
            return loads.union(
                self.spark.read.schema(loads.schema).parquet(self._noted)
            )
        return loads

    def compact(self) -> None:
        appended_rows = self.added()
        if appended_rows.inputFiles():
            self.note_loads(appended_rows)
            super().compact()


def read_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Read all history rows, including superseded ones. ``columns.precedence`` determines a key's current row."""
    return HistoryTable(spark, folder).rows()


def get_full_history_table(spark: SparkSession, folder: str) -> HistoryTable:
    """Return the history table for jobs that need superseded rows, warning if compaction has dropped some."""
    table = HistoryTable(spark, folder)
    if table.is_compacted():
        logger.warning(
            "the history in %s was compacted: rows that were superseded by then are missing",
            folder,
        )
    return table


def read_full_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the same rows as ``read_loads``, with the compaction warning from ``get_full_history_table``."""
    return get_full_history_table(spark, folder).rows()


def read_current_history(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read the current row per ticker, calendar quarter and source, with ``columns`` (default: all)."""
    return HistoryTable(spark, folder).reduced(
        lambda loads: newest_rows(loads, *columns)
    )


def get_snapshot_table(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the table of daily ticker snapshots in ``folder``."""
    return DatePartitionedTable(
        spark, f"{folder}/ticker_snapshots", schemas.TICKER_SNAPSHOTS
    )


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of all daily ticker snapshots."""
    return get_snapshot_table(spark, folder).read()


def copy_snapshot(spark: SparkSession, folder: str, store: str, day: dt.date) -> None:
    """Copy the snapshot for ``day`` from ``folder`` to ``store``, publishing an empty one if it is missing."""
    get_snapshot_table(spark, store).publish(
        read_snapshots(spark, folder).filter(F.col("snapshot_date") == day), [day]
    )
