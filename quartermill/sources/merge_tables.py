"""Merge-on-read tables with one row per key, append-only upserts and periodic compaction.

A table is a series of generations, and the latest committed one is current::

    NAME/generation-2-buckets-64/base     one row per key, bucketed by Spark
    NAME/generation-2-buckets-64/added    delta rows appended since the last compaction

The cost of a merge is proportional to its input, and a read shuffles only the delta rows to match the base's buckets.
Compaction writes the next generation alongside the old one, so the table stays readable if it fails at any point.
An unversioned ``NAME.parquet`` table is treated as delta rows until its first compaction. Concurrent writers are not
supported.
"""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators.reducing import SMALL_TABLE_ROWS, reduce_by_key, task_count
from quartermill.sources import folders

# Each bucket is read by a single task, so it is limited by row count as well as size. Small tables use smaller
# buckets to keep all cores busy.
BUCKET_BYTES = 1 << 25
MIN_BUCKET_BYTES = 1 << 17
# Compact when the delta exceeds this fraction of the base's rows, or this many files per bucket. The ratio bounds
# write amplification: the compactions it triggers write at most three times the merged data in total.
MAX_DELTA_RATIO = 0.5
MAX_DELTA_FILES = 64


def _parse_generation_number(generation: str) -> int:
    return int(generation.split("-")[1])


def _parse_bucket_count(generation: str | None) -> int:
    """Return the bucket count of a generation's base, or 0 if it has no base, as in the initial generation."""
    return int(generation.split("-")[3]) if generation else 0


def list_obsolete_generations(spark: SparkSession, path: str) -> list[str]:
    """List the table folders that new readers no longer use. They can be deleted once active readers finish."""
    if not (committed := folders.list_committed_folders(spark, path)):
        return []
    latest = max(map(_parse_generation_number, committed))
    obsolete = [
        name
        for name in folders.find(spark, path, "generation-*")
        if _parse_generation_number(name) < latest
    ]
    unversioned_paths = [
        table_path
        for table_path in [f"{path}.parquet"]
        if folders.exists(spark, table_path)
    ]
    return unversioned_paths + [
        f"{path}/{name}" for name in sorted(obsolete, key=_parse_generation_number)
    ]


class MergeTable:
    """A merge-on-read table at ``path`` that uses ``reducer`` to resolve its rows to one per key.

    ``bucket_by`` must be a key column. Files are sorted by ``sort_by`` so that filters on it can skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        reducer: Callable[[DataFrame], DataFrame],
        bucket_by: str,
        sort_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._reduce = reducer
        self._bucket_by = bucket_by
        self._sort_by = sort_by or bucket_by
        self._own_generations: set[str] = set()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if self._generation() is None and not folders.exists(
            self.spark, self._added_path(None)
        ):
            self._publish(self._new_generation(buckets=0))

    def append(self, df: DataFrame) -> None:
        """Append rows, which may omit columns. Existing files are untouched, so a failure loses no stored data."""
        self.create()
        df.sortWithinPartitions(self._sort_by).write.mode("append").parquet(
            self._added_path(self._generation())
        )

    def added(self) -> DataFrame:
        """Read the delta rows appended since the last compaction."""
        return self.spark.read.schema(self.schema).parquet(
            self._added_path(self._generation())
        )

    def rows(self) -> DataFrame:
        """Read all stored rows, including superseded ones.

        Grouping the result by any key that includes ``bucket_by`` does not shuffle the base.
        """
        generation = self._generation()
        delta = self.spark.read.schema(self.schema).parquet(
            self._added_path(generation)
        )
        if not (buckets := _parse_bucket_count(generation)):
            return delta
        # Spark only reads bucketing metadata from the catalog. The table is external, so dropping it keeps the files.
        table_name = f"base_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet "
            f"CLUSTERED BY ({self._bucket_by}) INTO {buckets} BUCKETS LOCATION :location",
            args={"location": self._base_path(generation)},
        )
        base = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        # A union preserves its inputs' partitioning only if it references their exact output attribute. An alias
        # guarantees that after any filter, and its metadata stops the optimizer from removing it.
        base = base.withMetadata(self._bucket_by, {"buckets": buckets})
        return base.union(delta.repartition(buckets, self._bucket_by))

    def reduced(self, reducer: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``reducer`` to all stored rows in tasks of bounded size. Its key must include ``bucket_by``."""
        df = self.rows()
        return (
            reducer(df)
            if self.is_compacted()
            else reduce_by_key(df, self._bucket_by, reducer)
        )

    def current(self) -> DataFrame:
        """Return the current row for each key."""
        if self.is_compacted():
            df = self.rows()
            current = self._reduce(df)
            # The base is already deduplicated by key.
            is_base_only = all(
                file.split("/")[-2] == "base" for file in df.inputFiles()
            )
            return df.select(current.columns) if is_base_only else current
        return self.reduced(self._reduce)

    def is_compacted(self) -> bool:
        """Return whether the table has been compacted at least once."""
        return _parse_bucket_count(self._generation()) > 0

    def feed(self) -> str:
        """Return the streaming source path that exposes every merge whose generation still exists."""
        return f"{self.path}/*/added" if self._generation() else self._added_path(None)

    def compact_if_due(self) -> None:
        """Compact if there is no base yet, or if the delta has enough rows or files to slow down reads."""
        generation = self._generation()
        _, n_files = folders.get_size_and_file_count(
            self.spark, self._added_path(generation)
        )
        if not _parse_bucket_count(
            generation
        ) or n_files > MAX_DELTA_FILES * _parse_bucket_count(generation):
            self.compact()
            return
        # Counting only reads Parquet footers. File sizes would be misleading, as the delta may compress far better.
        if self.added().count() > MAX_DELTA_RATIO * self._count_base(generation):
            self.compact()

    def compact(self) -> None:
        """Write the current rows as the base of a new generation, used by all subsequent reads and merges.

        This is a no-op if the delta is empty. The previous generation is deleted if this instance created it,
        which invalidates DataFrames read from it. Generations from earlier runs are kept and listed by ``retired``.
        """
        old_gen = self._generation()
        delta_stats = folders.get_size_and_file_count(
            self.spark, self._added_path(old_gen)
        )
        if delta_stats == (0, 0):
            return
        n_bytes = delta_stats[0] + (
            folders.get_size_and_file_count(self.spark, self._base_path(old_gen))[0]
            if _parse_bucket_count(old_gen)
            else 0
        )
        buckets_for_cores = min(
            n_bytes // MIN_BUCKET_BYTES + 1, self.spark.sparkContext.defaultParallelism
        )
        # Matching the bucket count to the task count of ``current`` avoids a second shuffle.
        n_rows = self.added().count() + self._count_base(old_gen)
        buckets_for_rows = (
            task_count(self.spark, n_rows) if n_rows > SMALL_TABLE_ROWS else 0
        )
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        # Use at least two buckets: Spark does not treat a single-partition shuffle as co-partitioned with one bucket.
        buckets = min(
            max(
                math.ceil(n_bytes / BUCKET_BYTES),
                buckets_for_cores,
                buckets_for_rows,
                2,
            ),
            max_buckets,
        )

        new_gen = self._new_generation(buckets)
        table_name = f"base_{uuid.uuid4().hex}"
        (
            self.current()
            .repartition(buckets, self._bucket_by)
            .write.bucketBy(buckets, self._bucket_by)
            .sortBy(self._sort_by)
            .saveAsTable(table_name, "parquet", path=self._base_path(new_gen))
        )
        self.spark.sql(f"DROP TABLE {table_name}")
        if (
            self._generation() != old_gen
            or folders.get_size_and_file_count(self.spark, self._added_path(old_gen))
            != delta_stats
        ):
            raise RuntimeError(
                f"{self.path} was written to during its compaction, and stays as it is"
            )
        self._publish(new_gen)

        for generation in self._own_generations - {new_gen}:
            fs, hadoop_path = folders.get_file_system(
                self.spark, f"{self.path}/{generation}"
            )
            fs.delete(hadoop_path, True)
        self._own_generations = {new_gen}

    def retired(self) -> list[str]:
        """List the obsolete folders left by earlier runs. They can be deleted once active readers finish."""
        return list_obsolete_generations(self.spark, self.path)

    def _generation(self) -> str | None:
        return max(
            folders.list_committed_folders(self.spark, self.path),
            key=_parse_generation_number,
            default=None,
        )

    def _count_base(self, generation: str | None) -> int:
        if not _parse_bucket_count(generation):
            return 0
        return (
            self.spark.read.schema(self.schema)
            .parquet(self._base_path(generation))
            .count()
        )

    def _all_generations(self) -> list[str]:
        return folders.find(self.spark, self.path, "generation-*")

    def _new_generation(self, buckets: int) -> str:
        """Create a generation folder numbered above all existing generations, including uncommitted ones."""
        generation = f"generation-{max(map(_parse_generation_number, self._all_generations()), default=0) + 1}-buckets-{buckets}"
        folders.make_folder(self.spark, self._added_path(generation))
        self._own_generations.add(generation)
        return generation

    def _publish(self, generation: str) -> None:
        folders.publish(self.spark, f"{self.path}/{generation}")

    def _added_path(self, generation: str | None) -> str:
        return (
            f"{self.path}/{generation}/added" if generation else f"{self.path}.parquet"
        )

    def _base_path(self, generation: str) -> str:
        """Return the fully qualified base path, since the catalog resolves relative paths against the warehouse."""
        return folders.qualify_path(self.spark, f"{self.path}/{generation}/base")
