"""Read text files as numbered lines ``(path, line_no, line)``, so no file has to fit in a single row or task.

Small files may be landed whole in the ``archive_files`` table. ``land_text_files`` lands files of any size in
``archive_lines``. Import jobs read both the same way. Lines end at LF or CRLF and are numbered from 1 in each file.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.columns import salt_count, split_lines
from quartermill.operators.pruning import KeyFilter
from quartermill.sources import folders, schemas
from quartermill.sources.scratch import ensure_checkpoint_dir

Transform = Callable[[DataFrame], DataFrame]

LINES_PER_BLOCK = 50_000
# Measured on raw header text. Parsed headers need several times as much memory.
MAX_BROADCAST_HEADER_BYTES = 1 << 23


def land_text_files(spark: SparkSession, folder: str, landing: str) -> None:
    """Write the lines of all text files under ``folder`` to a new ``archive_lines`` table.

    Spark reads a large file in splits. Lines are numbered within each split and offset by the line count of the
    preceding splits, which avoids shuffling the text. Empty files produce no rows.
    """
    ensure_checkpoint_dir(spark)
    split_key = ["file_path", "file_block_start"]
    # The ids depend on how splits are assigned to tasks, so checkpoint them to keep them stable across both uses.
    lines = (
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        .select(
            *(f"_metadata.{name}" for name in split_key),
            "value",
            F.monotonically_increasing_id().alias("id"),
        )
        .checkpoint()
    )
    n_preceding = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - F.col("n_lines")
    split_offsets = (
        lines.groupBy(*split_key)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n_lines"))
        .select(*split_key, (n_preceding - F.col("first_id") + 1).alias("shift"))
    )
    (
        KeyFilter(split_offsets, split_key)
        .join(lines)
        .select(
            # File paths are URIs, where "+" is a literal plus rather than an encoded space.
            F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))).alias(
                "path"
            ),
            (F.col("id") + F.col("shift")).cast("int").alias("line_no"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
        .write.parquet(f"{landing}/archive_lines.parquet")
    )


def numbered_lines(texts: DataFrame) -> DataFrame:
    """Explode ``content`` into ``line_no`` and ``line``. A text with no lines yields one row with both null."""
    lines = texts.select(
        "*", F.posexplode_outer(split_lines("content")).alias("line_no", "line")
    )
    return lines.withColumn("line_no", F.col("line_no") + 1).drop("content")


def _union_archive_tables(
    spark: SparkSession,
    landing: str,
    transform_files: Transform,
    transform_lines: Transform,
) -> DataFrame:
    """Transform whichever of the ``archive_files`` and ``archive_lines`` tables exist, and union the results."""
    files_path = f"{landing}/archive_files.parquet"
    lines_path = f"{landing}/archive_lines.parquet"
    dfs = []
    if folders.exists(spark, lines_path):
        dfs.append(
            transform_lines(
                spark.read.schema(schemas.ARCHIVE_LINES).parquet(lines_path)
            )
        )
    if not dfs or folders.exists(spark, files_path):
        dfs.append(
            transform_files(
                spark.read.schema(schemas.ARCHIVE_FILES).parquet(files_path)
            )
        )
    return reduce(DataFrame.union, dfs)


def archive_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Read the lines of all landed files. Filters on ``path`` are pushed down, so excluded files are not split."""
    return _union_archive_tables(spark, landing, numbered_lines, lambda lines: lines)


def line_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Return the ``path`` and ``n_lines`` of every landed file."""
    return _union_archive_tables(
        spark,
        landing,
        lambda files: files.select(
            "path", F.size(split_lines("content")).cast("long").alias("n_lines")
        ),
        lambda lines: lines.groupBy("path").agg(F.count("*").alias("n_lines")),
    )


def join_headers(
    lines: DataFrame, n_header_lines: int, parse_headers: Transform
) -> DataFrame:
    """Parse the first ``n_header_lines`` of each file as its header, and join the result to the remaining lines.

    ``parse_headers`` receives one row per file with ``path`` and ``header`` (an array of lines) and must preserve
    ``path``. The lines are checkpointed first, so each file is split only once even if the result is reused.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    # A line can explode into thousands of rows, so even a small archive benefits from all cores.
    if lines.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        lines = lines.repartition(
            spark.sparkContext.defaultParallelism, "path", "line_no"
        )
    lines = lines.checkpoint()

    header_lines = lines.filter(F.col("line_no") <= n_header_lines)
    body_lines = lines.filter(F.col("line_no") > n_header_lines)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    headers = parse_headers(
        header_lines.groupBy("path").agg(sorted_lines["line"].alias("header"))
    )
    if (
        header_lines.agg(
            F.sum(F.octet_length("line") + F.octet_length("path"))
        ).first()[0]
        or 0
    ) <= MAX_BROADCAST_HEADER_BYTES:
        return body_lines.join(F.broadcast(headers), "path")
    # One file may contain most of the lines, so salt the join to avoid skew.
    n_salts = salt_count(spark)
    salted_headers = headers.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return (
        body_lines.withColumn("salt", F.col("line_no") % n_salts)
        .join(salted_headers, ["path", "salt"])
        .drop("salt")
    )


def assemble_multiline_records(lines: DataFrame, is_record_start: Column) -> DataFrame:
    """Group lines into ``(path, line_no, record)`` rows, starting a new record wherever ``is_record_start`` is true.

    A per-file window would sort the whole file in one task. Instead, lines are concatenated within blocks, and
    only the fragments at block boundaries are merged across blocks. Lines before the first record are skipped.
    """

    def merge_fragments(fragments: DataFrame, *partition_cols: str) -> DataFrame:
        start_line_no = F.max("opened_at").over(
            Window.partitionBy(*partition_cols).orderBy("line_no")
        )
        text = F.array_join(
            F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
        )
        return (
            fragments.withColumn("opened_at", start_line_no)
            .groupBy(*partition_cols, "opened_at")
            .agg(F.max("line_no").alias("line_no"), text.alias("line"))
        )

    blocks = lines.filter(F.col("line_no").isNotNull()).withColumns(
        {
            "block": F.ceil(F.col("line_no") / LINES_PER_BLOCK),
            "opened_at": F.when(is_record_start, F.col("line_no")),
        }
    )
    fragments = merge_fragments(blocks, "path", "block").drop("block")
    is_at_boundary = F.col("opened_at").isNull() | (
        F.col("line_no") % LINES_PER_BLOCK == 0
    )
    return (
        fragments.filter(~is_at_boundary)
        .union(merge_fragments(fragments.filter(is_at_boundary), "path"))
        .filter(F.col("opened_at").isNotNull())
        .select(
            "path", F.col("opened_at").alias("line_no"), F.col("line").alias("record")
        )
    )
