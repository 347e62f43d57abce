"""Folder utilities and commit markers for any file system that Spark can read.

Spark moves a job's output files into place one by one, so readers can see a partially written folder. For an atomic
update, write to a new folder and commit it with ``publish``. Readers skip uncommitted folders.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMMIT_MARKER = "_PUBLISHED"


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with a scheme and no relative components."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_file_system(spark, path)
    fs.mkdirs(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths matching a glob ``pattern``. Both the pattern and the results are relative to ``folder``."""
    fs, hadoop_path = get_file_system(spark, f"{folder}/{pattern}")
    n_parts = pattern.count("/") + 1
    matches = fs.globStatus(hadoop_path) or []
    return [
        "/".join(match.getPath().toString().split("/")[-n_parts:]) for match in matches
    ]


def get_size_and_file_count(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the total size in bytes and the number of files under ``folder``."""
    fs, hadoop_path = get_file_system(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def publish(spark: SparkSession, folder: str) -> None:
    """Commit a folder. This is atomic because it only creates one empty marker file."""
    fs, marker_path = get_file_system(spark, f"{folder}/{_COMMIT_MARKER}")
    fs.create(marker_path, False).close()


def list_committed_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the committed subfolders of ``folder``."""
    return [
        path.removesuffix(f"/{_COMMIT_MARKER}")
        for path in find(spark, folder, f"*/{_COMMIT_MARKER}")
    ]
