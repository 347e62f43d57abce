"""Check each crawl capture against the blocklists and allowlists in effect at its fetch time.

Lists change over time: a domain may be blocked while it serves spam and unblocked once it has a new owner. Dated
entries are converted to validity intervals, and an as-of join matches each capture to the entries active at fetch time.

A pattern is a domain with an optional path, such as ``example.org`` or ``example.org/forum``. It also matches
subdomains and subpaths, on whole labels and segments. Domains are case-insensitive; paths are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quartermill.sources.scratch import new_store_path

# Entry actions, from lowest to highest precedence.
ACTIONS = ["remove", "allow", "block"]

# Scheme and user, host (group 1), port, path (group 2). Unlike parse_url, it accepts unescaped characters.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"


def _host_labels(url_column: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_column, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_column: str) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url_column, _URL_PATTERN, 2)), "/"), ""
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``(list_name, pattern, action, effective_on)`` entries into validity intervals.

    An entry is valid from its timestamp, or the start of its date, until the same list changes the action for the
    pattern. ``valid_until`` is exclusive, and null if the entry is still active. For entries with the same list,
    pattern and timestamp, ``block`` overrides ``allow``, which overrides ``remove``. Repeated entries have no effect.
    Entries with a null field, an unknown action or no domain are ignored.
    """
    events = (
        entries.select(
            "list_name",
            _host_labels("pattern").alias("labels"),
            _path_segments("pattern").alias("segments"),
            F.col("effective_on").cast("timestamp_ntz").alias("valid_from"),
            F.array_position(F.lit(ACTIONS), F.col("action"))
            .cast("int")
            .alias("strength"),
        )
        .dropna()
        .filter((F.size("labels") > 0) & (F.col("strength") > 0))
        .groupBy(
            "list_name",
            F.concat_ws("/", F.array_join("labels", "."), "segments").alias("pattern"),
            F.size("labels").alias("n_labels"),
            F.size("segments").alias("n_segments"),
            "valid_from",
        )
        .agg(F.max("strength").alias("strength"))
    )

    def drop_unchanged(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_change = ~F.col("strength").eqNullSafe(F.lag("strength").over(window))
        return df.withColumn("is_change", is_change).filter(F.col("is_change"))

    # Deduplicate within each day first to limit skew: only one row per day, plus changes, reaches the pattern window.
    daily_window = Window.partitionBy(
        "list_name", "pattern", F.col("valid_from").cast("date")
    ).orderBy("valid_from")
    pattern_window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    return (
        drop_unchanged(drop_unchanged(events, daily_window), pattern_window)
        .withColumn("valid_until", F.lead("valid_from").over(pattern_window))
        .withColumn("action", F.element_at(F.lit(ACTIONS), F.col("strength")))
        .filter(F.col("action") != "remove")
        .select(
            "list_name",
            "pattern",
            "n_labels",
            "n_segments",
            "action",
            "valid_from",
            "valid_until",
        )
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching list entry to ``(url, fetched_at)`` captures.

    The most specific entry active at fetch time applies: longest domain first, then longest path. Ties go to
    a block, then to the list whose name sorts last. ``matched_list``, ``matched_pattern`` and ``matched_since``
    describe that entry. If no entry matches (e.g. a null or empty URL, or a null fetch time), they are null
    and the capture is not blocked. All rows are preserved, including duplicates, and existing columns with
    these four names are replaced. Empty input produces empty output.
    """
    spark = captures.sparkSession
    intervals_path = f"{new_store_path(spark)}/intervals"
    validity_intervals(entries).write.parquet(intervals_path)
    intervals = spark.read.parquet(intervals_path)

    # Expand each URL into one join key per domain suffix and path prefix, up to the maximum pattern
    # depth. This allows an equi-join, even for a site with many path entries.
    max_labels, max_segments = (
        intervals.agg(F.max("n_labels"), F.max("n_segments")).fillna(1).first()
    )
    fetches = captures.select(
        F.struct("*").alias("row"),
        "url",
        F.col("fetched_at").cast("timestamp_ntz").alias("at"),
    )
    label_counts = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
    segment_counts = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(max_segments))
    )
    domain = F.array_join(F.slice("labels", -F.col("last_labels"), "last_labels"), ".")
    lookup_keys = (
        fetches.select(
            "url",
            "at",
            _host_labels("url").alias("labels"),
            _path_segments("url").alias("segments"),
        )
        .filter(F.size("labels") > 0)
        .withColumn("last_labels", F.explode(label_counts))
        .withColumn("first_segments", F.explode(segment_counts))
        .select(
            "url",
            "at",
            F.concat_ws("/", domain, F.slice("segments", 1, "first_segments")).alias(
                "key"
            ),
        )
    )
    fetched_at = F.col("at")
    start_date = F.col("valid_from").cast("date")
    is_active = (F.col("key") == F.col("pattern")) & (F.col("valid_from") <= fetched_at)
    is_active &= F.col("valid_until").isNull() | (fetched_at < F.col("valid_until"))
    # Intraday intervals also join on date to limit fan-out. Longer ones start at most once a day per list and pattern.
    is_intraday = start_date.eqNullSafe(F.col("valid_until").cast("date"))
    active_matches = lookup_keys.withColumn(
        "day", F.explode(F.array(fetched_at.cast("date"), F.lit(None)))
    ).join(
        intervals, is_active & F.col("day").eqNullSafe(F.when(is_intraday, start_date))
    )
    is_block = (F.col("action") == "block").alias("blocks")
    precedence = F.struct(
        "n_labels", "n_segments", is_block, "list_name", "pattern", "valid_from"
    )
    best_matches = (
        active_matches.groupBy(F.struct("url", "at").alias("fetch"))
        .agg(F.max(precedence).alias("entry"))
        .select("fetch.*", "entry")
    )
    added_columns = {
        "blocked": F.coalesce("entry.blocks", F.lit(False)),
        "matched_list": F.col("entry.list_name"),
        "matched_pattern": F.col("entry.pattern"),
        "matched_since": F.col("entry.valid_from"),
    }
    passthrough_columns = [
        F.col("row")[name].alias(name) for name in captures.drop(*added_columns).columns
    ]
    return fetches.join(best_matches, ["url", "at"], "left").select(
        *passthrough_columns,
        *(column.alias(name) for name, column in added_columns.items()),
    )
