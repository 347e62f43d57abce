"""Per-folder raw text stores that support overwrite, append and ordered reads.

Files written in parallel are unordered, so each line is stored as ``folder TAB number TAB text``. Every write creates
a new *generation*, which holds its lines and a manifest of the stores written, and is published once complete. A
store consists of all its generations from the latest one that starts at line 1. Overwriting one store therefore
rewrites no other, and an interrupted write has no visible effect. Stores are hash-bucketed, which keeps the file count
independent of the number of stores and allows bucket pruning when reading one. Concurrent writers are not supported.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.columns import OUTER_SPACE
from quartermill.operators.pruning import KeyFilter
from quartermill.sources import folders
from quartermill.sources.scratch import ensure_checkpoint_dir, new_store_path
from quartermill.sources.text_lines import archive_lines, numbered_lines

# Default number of hash buckets. All reads and writes of a store must use the same number.
TEXT_BUCKETS = 16


def _bucket(name: Column, buckets: int) -> Column:
    return F.pmod(F.hash(name), buckets)


def _read_entries(spark: SparkSession, store: str) -> DataFrame:
    """Read published entries of both kinds (``stores``, ``lines``), split into ``name``, ``number`` and ``rest``."""
    path = f"{store}/scraped_text"
    committed = folders.list_committed_folders(spark, path)
    schema = "value string, generation int, kind string, bucket int"
    paths = [
        f"{path}/{subdir}"
        for subdir in folders.find(spark, path, "*/kind=*")
        if subdir.split("/")[0] in committed
    ]
    reader = spark.read.schema(schema).option("basePath", path)
    entries = (
        reader.text(paths, lineSep="\n")
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )
    parts = F.split("value", "\t", 3)
    return entries.withColumns(
        {"name": parts[0], "number": parts[1].cast("int"), "rest": parts[2]}
    )


def _get_active_generations(entries: DataFrame) -> DataFrame:
    """Return each store's active generations, with their last line number as ``last_no``."""
    base_generation = F.max(F.when(F.col("number") == 1, F.col("generation"))).over(
        Window.partitionBy("name")
    )
    return (
        entries.filter(F.col("kind") == "stores")
        .withColumn("started", base_generation)
        .filter(F.col("generation") >= F.col("started"))
        .select("generation", "name", F.col("rest").cast("int").alias("last_no"))
    )


def write_lines(
    lines: DataFrame, store: str, append: bool = False, buckets: int = TEXT_BUCKETS
) -> None:
    """Overwrite or append to the text store of each ``folder``, using its ``line_no`` and ``line`` values.

    Other stores are unchanged. Line numbers start at 1 in each folder. To write an empty store, pass a row with a
    null ``line_no`` for that folder.
    """
    spark = lines.sparkSession
    path = f"{store}/scraped_text"
    ensure_checkpoint_dir(spark)
    lines = lines.select(
        F.url_encode("folder").alias("name"), "line_no", "line"
    ).checkpoint()
    bucket = _bucket(F.col("name"), buckets).alias("bucket")

    line_offset = F.lit(0)
    if append:
        affected_buckets = [
            bucket_id for (bucket_id,) in lines.select(bucket).distinct().collect()
        ]
        active = _get_active_generations(
            _read_entries(spark, store).filter(F.col("bucket").isin(affected_buckets))
        )
        lines = KeyFilter(
            active.groupBy("name").agg(F.max("last_no").alias("last_no")), ["name"]
        ).join(lines, "left")
        line_offset = F.coalesce("last_no", line_offset)
    lines = lines.withColumn("n_before", line_offset)

    def build_entry(kind: str, line_no: Column, payload: Column) -> list[Column]:
        value = F.concat_ws(
            "\t",
            "name",
            (F.col("n_before") + line_no).cast("string"),
            payload.cast("string"),
        )
        return [value.alias("value"), F.lit(kind).alias("kind"), bucket]

    line_counts = lines.groupBy("name", "n_before").agg(
        F.count("line_no").alias("n_lines")
    )
    generation_ids = [
        int(name.removeprefix("generation="))
        for name in folders.find(spark, path, "generation=*")
    ]
    generation_path = f"{path}/generation={max(generation_ids, default=0) + 1}"
    (
        lines.filter(F.col("line_no").isNotNull())
        .select(build_entry("lines", F.col("line_no"), F.col("line")))
        .union(
            line_counts.select(
                build_entry("stores", F.lit(1), F.col("n_before") + F.col("n_lines"))
            )
        )
        .hint("rebalance", "kind", "bucket")
        .write.partitionBy("kind", "bucket")
        .text(generation_path, lineSep="\n")
    )
    folders.publish(spark, generation_path)


def write_texts(
    texts: DataFrame, store: str, append: bool = False, buckets: int = TEXT_BUCKETS
) -> None:
    """Split the ``content`` of each ``folder`` into numbered lines and write them with ``write_lines``."""
    write_lines(
        numbered_lines(texts.select("folder", "content")), store, append, buckets
    )


def read_texts(
    spark: SparkSession,
    store: str,
    folder: str | None = None,
    buckets: int = TEXT_BUCKETS,
) -> DataFrame:
    """Read trimmed lines from all stores, or in order from one ``folder``. Raises ``FileNotFoundError`` if missing."""
    if not folders.list_committed_folders(spark, f"{store}/scraped_text"):
        raise FileNotFoundError(f"{store} has no texts")
    entries = _read_entries(spark, store)
    if folder is not None:
        name = F.url_encode(F.lit(folder))
        entries = entries.filter(
            (F.col("bucket") == _bucket(name, buckets)) & (F.col("name") == name)
        )
    active_filter = KeyFilter(_get_active_generations(entries), ["generation", "name"])
    if folder is not None and not active_filter.at_most:
        raise FileNotFoundError(f"{store} has no text of the folder {folder!r}")

    lines = active_filter.join(
        entries.filter(F.col("kind") == "lines"), "left_semi"
    ).select(
        F.url_decode("name").alias("folder"),
        F.col("number").alias("line_no"),
        F.regexp_replace("rest", OUTER_SPACE, "").alias("line"),
    )
    return lines if folder is None else lines.orderBy("line_no")


def line_store(
    spark: SparkSession,
    landing: str,
    store: str | None = None,
    buckets: int = TEXT_BUCKETS,
) -> DataFrame:
    """Store each folder's raw scraped text: ``scraped.txt``, followed by ``scraped_more.txt``.

    Returns the lines read back from storage, numbered consecutively across both files.
    """
    store = store or new_store_path(spark)
    file_name = F.substring_index("path", "/", -1)
    lines = archive_lines(spark, landing).withColumn(
        "folder", F.regexp_extract("path", r"(?s)\A(.*)/", 1)
    )
    base_lines = lines.filter(file_name == "scraped.txt")
    extra_lines = lines.filter(file_name == "scraped_more.txt")

    # Truncate the stores of folders that only have scraped_more.txt, so that reruns are idempotent.
    placeholder_rows = extra_lines.select("folder").distinct()
    write_lines(
        base_lines.unionByName(placeholder_rows, allowMissingColumns=True),
        store,
        buckets=buckets,
    )
    write_lines(extra_lines, store, append=True, buckets=buckets)
    return read_texts(spark, store, buckets=buckets)
