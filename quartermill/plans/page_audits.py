"""Parsing, data quality audits and retention for the history pages in the landing table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.functions.columns import (
    OUTER_SPACE,
    PLAIN_NUMBER,
    is_usable_fetch,
    parse_number,
)
from quartermill.operators.metric_tables import (
    explode_table_cells,
    explode_table_lines,
    validate_table,
)
from quartermill.plans.load_log import FRESH_DAYS
from quartermill.sources import folders, schemas
from quartermill.sources.schemas import SNAPSHOT_DATE
from quartermill.sources.scratch import ensure_checkpoint_dir, new_store_path
from quartermill.sources.tables import read_snapshots


def metric_page_validation(
    spark: SparkSession, landing: str, store: str | None = None
) -> DataFrame:
    """Return a validation ``verdict`` for each usable fetch, and quarantine rejected pages with their text."""
    ensure_checkpoint_dir(spark)
    fetches = spark.read.schema(schemas.METRIC_PAGES).parquet(
        f"{landing}/metric_pages.parquet"
    )

    # Keep the text only for the few rejected pages, so the deduplication shuffle stays small.
    is_rejected = F.col("verdict") != "ok"
    validated = (
        fetches.filter(is_usable_fetch("table_text"))
        .withColumn("verdict", validate_table())
        .select(
            "fetch_id",
            "tic",
            "verdict",
            F.when(is_rejected, F.col("table_text")).alias("table_text"),
        )
        .distinct()
        .checkpoint()
    )

    quarantine_path = (
        f"{store or new_store_path(spark)}/quarantine/metric_pages.parquet"
    )
    validated.filter(is_rejected).write.mode("overwrite").parquet(quarantine_path)
    return validated.drop("table_text")


def metric_table_cells(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per cell of each valid page, with its metric, source, fiscal quarter and numeric value."""
    fetches = spark.read.schema(schemas.METRIC_PAGES).parquet(
        f"{landing}/metric_pages.parquet"
    )

    pages = (
        fetches.filter(is_usable_fetch("table_text"))
        .dropDuplicates(["fetch_id"])
        .filter(validate_table() == "ok")
    )
    return explode_table_cells(pages).select(
        "fetch_id", "line_no", "col_no", "tic", "metric", "source", "qrt", "value"
    )


def source_label_collisions(spark: SparkSession, landing: str) -> DataFrame:
    """Find source labels shared by several lines of a page. A load keeps only the first of those lines.

    Labels collide when two sources share an initial: ``Mean`` becomes ``W_mean`` under both ``Wall St.`` and
    ``Whisper``. Each group is limited to one page, so grouping reuses the shuffle that deduplicates fetches.
    """
    fetches = spark.read.schema(schemas.METRIC_PAGES).parquet(
        f"{landing}/metric_pages.parquet"
    )

    pages = (
        fetches.filter(is_usable_fetch("table_text"))
        .dropDuplicates(["fetch_id"])
        .filter(validate_table() == "ok")
    )
    numeric_tokens = F.filter(
        "tokens", lambda token, index: (index > 0) & parse_number(token).isNotNull()
    )
    return (
        explode_table_lines(pages)
        .withColumn(
            "kept_line_no",
            F.min("line_no").over(Window.partitionBy("fetch_id", "source")),
        )
        .filter(F.col("line_no") > F.col("kept_line_no"))
        .groupBy("fetch_id", "source", "tic", "kept_line_no")
        .agg(
            F.sort_array(F.collect_list("line_no")).alias("dropped_line_nos"),
            F.sum(F.size(numeric_tokens)).alias("n_values_lost"),
        )
    )


def rejected_cell_tokens(spark: SparkSession, landing: str) -> DataFrame:
    """Count the cell tokens that parse to null, to reveal unsupported number formats."""
    fetches = spark.read.schema(schemas.METRIC_PAGES).parquet(
        f"{landing}/metric_pages.parquet"
    )

    pages = (
        fetches.filter(is_usable_fetch("table_text"))
        .dropDuplicates(["fetch_id"])
        .filter(validate_table() == "ok")
    )
    # Nearly all tokens are plain numbers, which a regex can rule out without parsing them.
    needs_parsing = ~F.col("token").rlike(PLAIN_NUMBER)
    return (
        explode_table_cells(pages)
        .filter(needs_parsing & F.col("value").isNull())
        .groupBy("metric", "token", "tic", "fetch_id")
        .count()
        .groupBy("metric", "token")
        .agg(
            F.sum("count").alias("n_cells"),
            F.count("*").alias("n_fetches"),
            F.count_distinct("tic").alias("n_tickers"),
            F.min("fetch_id").alias("first_fetch_id"),
        )
    )


def breadcrumb_sector_check(
    spark: SparkSession,
    landing: str,
    day: dt.date = SNAPSHOT_DATE,
    state: str | None = None,
) -> DataFrame:
    """Check the sector on each ticker's latest page against its sectors in the snapshot for ``day``.

    ``state`` is the directory containing the snapshots, and defaults to ``landing``.
    """
    state = state or landing
    fetches = spark.read.schema(schemas.METRIC_PAGES).parquet(
        f"{landing}/metric_pages.parquet"
    )
    snapshots = read_snapshots(spark, state)

    sector_name = F.regexp_replace(
        F.substring_index("breadcrumb", "»", 1), OUTER_SPACE, ""
    )
    page_sectors = (
        fetches.filter(is_usable_fetch("breadcrumb") & (F.col("breadcrumb") != ""))
        .groupBy("tic")
        .agg(
            F.max_by("breadcrumb", F.struct("fetched_at", "fetch_id")).alias(
                "breadcrumb"
            )
        )
        .select("tic", F.translate(F.lower(sector_name), " ", "-").alias("page_sector"))
    )
    listed_sectors = (
        snapshots.filter(F.col("snapshot_date") == day)
        .groupBy("tic")
        .agg(F.sort_array(F.collect_set("sector")).alias("listed_sectors"))
    )
    verdict = (
        F.when(F.col("listed_sectors").isNull(), "unlisted")
        .when(F.array_contains("listed_sectors", F.col("page_sector")), "agrees")
        .otherwise("differs")
    )
    return page_sectors.join(listed_sectors, "tic", "left").withColumns(
        {"listed_sectors": F.coalesce("listed_sectors", F.array()), "verdict": verdict}
    )


def redundant_fetches(spark: SparkSession, landing: str) -> DataFrame:
    """Count the first, changed and unchanged page fetches for each ticker.

    Texts are compared by SHA-256 digest to avoid shuffling them. Fetches are first windowed by URL and day,
    and only each day's first and last fetch enter the cross-day window. This avoids skew, as the fetches of
    a frequently polled page are not all sent to one task.
    """
    fetches = spark.read.schema(schemas.METRIC_PAGES).parquet(
        f"{landing}/metric_pages.parquet"
    )

    fetch_digests = fetches.filter(is_usable_fetch("table_text")).select(
        "url",
        "fetched_at",
        "fetch_id",
        "tic",
        F.unhex(F.sha2("table_text", 256)).alias("digest"),
        F.length("table_text").alias("n_chars"),
    )
    digest = F.col("digest")
    previous_digest = F.col("previous")
    daily_window = Window.partitionBy("url", F.col("fetched_at").cast("date")).orderBy(
        "fetched_at", "fetch_id"
    )
    cross_day_window = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    with_neighbors = fetch_digests.distinct().withColumns(
        {
            "previous": F.lag(digest).over(daily_window),
            "following": F.lead(digest).over(daily_window),
        }
    )
    is_day_boundary = previous_digest.isNull() | F.col("following").isNull()
    return (
        with_neighbors.filter(is_day_boundary)
        .withColumn(
            "previous",
            F.coalesce(previous_digest, F.lag(digest).over(cross_day_window)),
        )
        .union(with_neighbors.filter(~is_day_boundary))
        .groupBy("tic")
        .agg(
            F.count_if(previous_digest.isNull()).alias("n_first"),
            F.count_if(digest != previous_digest).alias("n_changed"),
            F.count_if(digest == previous_digest).alias("n_unchanged"),
            F.sum(
                F.when(digest == previous_digest, F.col("n_chars")).otherwise(0)
            ).alias("unchanged_chars"),
        )
    )


def landed_page_retention(
    spark: SparkSession,
    landing: str,
    pruned_dir: str | None = None,
    archive_dir: str | None = None,
    today: dt.date = dt.date(2024, 5, 9),
    retention_days: int = FRESH_DAYS,
) -> DataFrame:
    """Split the history pages into a new landing table in ``pruned_dir`` and an archive in ``archive_dir``.

    A fetch is retained if it is the ``newest_usable`` or ``newest`` for its URL, or is ``recent``, so the history
    stage still loads the same data. Each run appends to the archive any expired fetches it lacks and rebuilds the
    pruned table, so superseded fetches move to the archive. The source table is never modified, so an interrupted
    run loses no data. Retire it once the downloader writes to the pruned table. Returns each fetch's location,
    read back from storage.

    Raises ``ValueError`` if two of the directories are the same, or if the pruned table has a fetch that would
    be lost.
    """
    ensure_checkpoint_dir(spark)
    fetches = spark.read.schema(schemas.METRIC_PAGES).parquet(
        f"{landing}/metric_pages.parquet"
    )
    output_dirs = {
        "landing": pruned_dir or new_store_path(spark),
        "archive": archive_dir or new_store_path(spark),
    }
    if (
        len(
            {
                folders.qualify_path(spark, folder)
                for folder in [landing, *output_dirs.values()]
            }
        )
        < 3
    ):
        raise ValueError(
            "the landed pages, the pruned table and the archive need three different folders"
        )
    paths = {
        target: f"{folder}/metric_pages.parquet"
        for target, folder in output_dirs.items()
    }
    schema = f"{schemas.METRIC_PAGES}, kept_as string"
    for path in paths.values():
        folders.make_folder(spark, path)
    retained_ids, archived_ids = (
        spark.read.schema(schema).parquet(path).select("fetch_id")
        for path in paths.values()
    )
    if not retained_ids.subtract(fetches.select("fetch_id")).isEmpty():
        raise ValueError(
            f"{output_dirs['landing']} has fetches that {landing} lacks; prune it into a new folder instead"
        )

    # Find the latest fetches on a narrow projection and join back on fetch_id, to avoid skew from hot URLs.
    sort_key = F.struct("fetched_at", "fetch_id")
    latest_fetches = (
        fetches.select(
            "url",
            sort_key.alias("fetch"),
            F.when(is_usable_fetch("table_text"), sort_key).alias("usable"),
        )
        .groupBy("url")
        .agg(
            F.max("usable")["fetch_id"].alias("usable_id"),
            F.max("fetch")["fetch_id"].alias("newest_id"),
        )
        .withColumn(
            "fetch_id", F.explode(F.array_distinct(F.array("usable_id", "newest_id")))
        )
        .withColumn(
            "rank",
            F.when(F.col("fetch_id") == F.col("usable_id"), "newest_usable").otherwise(
                "newest"
            ),
        )
    )
    is_recent = F.col("fetched_at") >= F.lit(
        today - dt.timedelta(days=retention_days)
    ).cast("timestamp_ntz")
    classified = (
        fetches.join(archived_ids, "fetch_id", "left_anti")
        .dropDuplicates(["fetch_id"])
        .join(latest_fetches.select("fetch_id", "rank"), "fetch_id", "left")
        .select(
            *fetches.columns,
            F.coalesce("rank", F.when(is_recent, "recent")).alias("kept_as"),
        )
        .checkpoint()
    )
    classified.filter(F.col("kept_as").isNull()).write.mode("append").parquet(
        paths["archive"]
    )
    classified.filter(F.col("kept_as").isNotNull()).write.mode("overwrite").parquet(
        paths["landing"]
    )

    retained, archived = (
        spark.read.schema(schema).parquet(path).withColumn("place", F.lit(target))
        for target, path in paths.items()
    )
    n_chars = F.length("table_text").cast("long").alias("n_chars")
    return retained.union(archived).select(
        "fetch_id", "url", "fetched_at", "place", "kept_as", n_chars
    )
