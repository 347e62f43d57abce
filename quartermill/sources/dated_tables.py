"""Tables partitioned by day, month or year, with atomic overwrite of any number of partitions.

Spark's partition overwrite deletes a partition before moving the new files in, so a failure in between loses
its data. Instead, each write here creates a new version (an ``edition`` folder) of the partitions it contains::

    NAME/edition=7/snapshot_date=2024-05-07/part-...

A version is committed once all its files are written, and each partition is read from the latest committed version
that contains it. Files are immutable, so a job can write to the table it reads from, and concurrent readers are
unaffected. Partitions not in any version fall back to an unversioned table: ``NAME.parquet`` or partitions directly
under ``NAME``. Concurrent writers are not supported.
"""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartermill.sources import folders

PartitionValue = dt.date | str | int

# Parsers for the partition value in a folder name, keyed by the partition column's type.
_PARSERS = {"date": dt.date.fromisoformat, "string": str, "int": int}
# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _parse_version_number(edition: str) -> int:
    return int(edition.removeprefix("edition="))


def _list_written_partitions(spark: SparkSession, path: str) -> list[list[str]]:
    """List the ``[version, partition]`` folder names of all writes, committed or not, oldest first."""
    partitions = [
        folder.split("/") for folder in folders.find(spark, path, "edition=*/*=*")
    ]
    return sorted(partitions, key=lambda parts: _parse_version_number(parts[0]))


def list_obsolete_partitions(spark: SparkSession, path: str) -> list[str]:
    """List the partition folders that new readers no longer use. They can be deleted once active readers finish."""
    committed = set(folders.list_committed_folders(spark, path))
    max_version = max(map(_parse_version_number, committed), default=0)
    written = _list_written_partitions(spark, path)
    latest_versions = {
        partition: version for version, partition in written if version in committed
    }
    return sorted(
        f"{path}/{version}/{partition}"
        for version, partition in written
        if _parse_version_number(version) < max_version
        and latest_versions.get(partition) != version
    )


class DatePartitionedTable:
    """A versioned table at ``path``, partitioned on the ``by`` column of ``schema``.

    The partition column holds a date, a month string or an integer year. ``options`` are passed to Spark's
    reader and writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        by: str = "snapshot_date",
        **options: object,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._form = file_format
        self._by = by
        self._options = options
        self._plain = f"{path}.parquet"
        fields = StructType.fromDDL(schema)
        self._columns = fields.names
        self._parse = _PARSERS[fields[by].dataType.simpleString()]

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            folders.publish(self.spark, self._next_edition())

    def publish(
        self, df: DataFrame, partition_values: Iterable[PartitionValue] = ()
    ) -> None:
        """Atomically overwrite the partitions in ``df``, plus ``partition_values`` even if they have no rows.

        Raises ``ValueError`` and leaves the table unchanged if any row has a null partition value.
        """
        version_path = self._next_edition()
        df.write.partitionBy(self._by).save(version_path, self._form, **self._options)
        if folders.exists(self.spark, f"{version_path}/{self._by}={_NULL_PARTITION}"):
            raise ValueError(f"{self.path} takes no rows without a {self._by}")
        for value in partition_values:
            folders.make_folder(self.spark, f"{version_path}/{self._by}={value}")
        folders.publish(self.spark, version_path)

    def exists(self) -> bool:
        return bool(
            folders.list_committed_folders(self.spark, self.path)
        ) or folders.exists(self.spark, self._plain)

    def days(self) -> list[PartitionValue]:
        """Return the sorted partition values, including those of empty partitions."""
        values = {*self._folders(), *self._partitions()}
        if folders.exists(self.spark, self._plain):
            values |= {
                value
                for (value,) in self._read_plain().select(self._by).distinct().collect()
            }
        return sorted(values)

    def read(self, partition_value: PartitionValue | None = None) -> DataFrame:
        """Read the whole table or one partition. Raises ``FileNotFoundError`` if that partition was never written."""
        if partition_value is not None and partition_value not in self.days():
            raise FileNotFoundError(f"{self.path} has no snapshot of {partition_value}")
        if not folders.list_committed_folders(self.spark, self.path):
            df = self._read_plain()
        else:
            latest_paths = self._folders()
            df = self._load(latest_paths, partition_value).drop("edition")
            if fallback_paths := {
                value: path
                for value, path in self._partitions().items()
                if value not in latest_paths
            }:
                df = df.unionByName(self._load(fallback_paths, partition_value))
            if folders.exists(self.spark, self._plain):
                df = df.unionByName(
                    self._read_plain().filter(~F.col(self._by).isin(list(latest_paths)))
                )
        df = df.select(self._columns)
        return (
            df
            if partition_value is None
            else df.filter(F.col(self._by) == partition_value)
        )

    def feed(self) -> str:
        """Return the streaming source path that exposes every write."""
        return (
            self.path
            if folders.list_committed_folders(self.spark, self.path)
            else self._plain
        )

    def retired(self) -> list[str]:
        """List the obsolete partition folders. They can be deleted once active readers finish."""
        return list_obsolete_partitions(self.spark, self.path)

    def _next_edition(self) -> str:
        """Return the next version's path, numbered above all existing versions, including uncommitted ones."""
        version_numbers = map(
            _parse_version_number, folders.find(self.spark, self.path, "edition=*")
        )
        return f"{self.path}/edition={max(version_numbers, default=0) + 1}"

    def _folders(self) -> dict[PartitionValue, str]:
        committed = set(folders.list_committed_folders(self.spark, self.path))
        return {
            self._period(partition): f"{self.path}/{version}/{partition}"
            for version, partition in _list_written_partitions(self.spark, self.path)
            if version in committed
        }

    def _partitions(self) -> dict[PartitionValue, str]:
        folder_names = folders.find(self.spark, self.path, f"{self._by}=*")
        return {self._period(name): f"{self.path}/{name}" for name in folder_names}

    def _period(self, folder_name: str) -> PartitionValue:
        return self._parse(folder_name.removeprefix(f"{self._by}="))

    def _load(
        self, paths: dict[PartitionValue, str], partition_value: PartitionValue | None
    ) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, **self._options
        )
        return reader.load(
            [path for value, path in paths.items() if partition_value in (None, value)],
            self._form,
        )

    def _read_plain(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._plain)
