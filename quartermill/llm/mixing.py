"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

Blocks are allocated first to sources in proportion to their targets, then to each source's shards in
proportion to shard size. Each shard therefore has an integer quota that it can fill independently.
It concatenates its documents in a seeded order and samples its quota of consecutive blocks from a seeded
starting block, wrapping around at the end. As a result, no token repeats until the whole shard has been
sampled, and only the documents at the two ends of the sampled range are truncated.

A token is a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.llm.batches import spread
from quartermill.sources.scratch import new_store_path

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: float
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to entries with remaining capacity."""
    targets = [0.0] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    positive_weights = [
        (i, Fraction(weight)) for i, weight in enumerate(weights) if weight > 0
    ]
    for i, weight in sorted(
        positive_weights, key=lambda entry: caps[entry[0]] / entry[1]
    ):
        share = min(remaining * weight / remaining_weight, caps[i])
        targets[i], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - weight,
        )
    return targets


def sainte_lague(
    weights: Sequence[float], total: int, caps: Sequence[int]
) -> np.ndarray:
    """Allocate ``total`` units to the highest quotients ``weights / 1, weights / 3, ...``, subject to ``caps``.

    Ties go to the lower index. Instead of assigning units one at a time, bisection finds the cutoff
    quotient, so allocating billions of units takes no longer than allocating ten.
    """
    weights = np.asarray(weights, np.float64)
    caps = np.where(weights > 0, np.asarray(caps, np.int64), 0)
    if total >= caps.sum():
        return caps

    def allocate_at(quotient: float) -> np.ndarray:
        return np.minimum((weights / quotient + 1) // 2, caps).astype(np.int64)

    low = (weights / (2 * caps + 1))[weights > 0].min()
    high = 2 * weights.max()
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if allocate_at(mid).sum() > total else (low, mid)
    allocation = allocate_at(high)
    tied_indices = np.flatnonzero(allocate_at(low) > allocation)
    allocation[tied_indices[: total - allocation.sum()]] += 1
    return allocation


def plan_mix(
    documents: DataFrame,
    weights: Weights = (3, 1, 2),
    volume: float = 1.5,
    max_epochs: int = 2,
    block_tokens: int = 16,
    shard_tokens: int = 1 << 19,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each document ``(doc_id, source, text)``.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence is instead assigned
    round-robin to the sources, sorted by code point with null last. The mix is ``volume`` times the size of
    the corpus and uses no token more than ``max_epochs`` times. One row per source is collected to the driver.

    The result has one row per document: ``doc_id``, ``source``, ``shard``, ``size``, ``source_size``, the
    source's ``target``, and ``taken``, the number of tokens sampled from ``first_token`` onward with wraparound.
    It depends only on the input rows and the seed. Null or empty text has size 0, and null is a valid source.
    Rows with a null ``doc_id`` are dropped. Rows that share a ``doc_id`` are deduplicated to the longest,
    identified by ``text_hash``. Text is counted in full regardless of length, other columns are ignored, and
    empty input produces empty output.
    """
    if any(
        weight < 0
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ):
        raise ValueError("weights must not be negative")
    spark = documents.sparkSession
    sizes_path = f"{new_store_path(spark)}/sizes"
    size = F.coalesce(F.regexp_count("text", F.lit(TOKEN_PATTERN)), F.lit(0)).cast(
        "long"
    )
    text_hash = F.xxhash64("text").alias("text_hash")
    (
        spread(
            documents.select("doc_id", "source", "text").where(
                F.col("doc_id").isNotNull()
            )
        )
        .select(
            "doc_id",
            F.struct(size.alias("size"), "source", text_hash).alias("document"),
        )
        .groupBy("doc_id")
        .agg(F.max("document").alias("document"))
        .select("doc_id", "document.*")
        .write.parquet(sizes_path)
    )
    sizes = spark.read.parquet(sizes_path)

    source_sizes = dict(sizes.groupBy("source").agg(F.sum("size")).collect())
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    if not isinstance(weights, Mapping):
        weights = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    caps = [max_epochs * source_sizes[name] for name in names]
    targets = allocate_capped_targets(
        [weights.get(name, 0) for name in names],
        caps,
        volume * sum(source_sizes.values()),
    )
    source_blocks = sainte_lague(
        targets,
        round(sum(targets) / block_tokens),
        [cap // block_tokens for cap in caps],
    )
    sources = spark.createDataFrame(
        pa.table(
            {
                "name": pa.array(names, pa.string()),
                "source_size": pa.array(
                    [source_sizes[name] for name in names], pa.int64()
                ),
                "target": pa.array(targets, pa.float64()),
                "source_blocks": source_blocks,
            }
        )
    )

    # The shard count scales with source size, so the window partitions below stay bounded as the corpus grows.
    n_shards = F.floor(F.col("source_size") / shard_tokens) + 1
    sharded = sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "place",
        F.struct(
            "source", F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_shards).alias("shard")
        ),
    )

    def allocate_shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        shard_caps = max_epochs * shards["shard_size"] // block_tokens
        quota = sainte_lague(
            shards["shard_size"], shards.pop("source_blocks").iloc[0], shard_caps
        )
        return shards.assign(quota=quota)

    quotas = (
        sharded.groupBy("source", "place.shard", "source_blocks")
        .agg(F.sum("size").alias("shard_size"))
        .groupBy("source")
        .applyInPandas(
            allocate_shard_quotas,
            "source string, shard long, shard_size long, quota long",
        )
        .select(F.struct("source", "shard").alias("place"), "shard_size", "quota")
    )

    shard_window = Window.partitionBy("place").orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    )
    epoch_tokens = F.greatest("shard_size", F.lit(1))
    first_block = F.pmod(
        F.xxhash64("place", F.lit(seed)), F.ceil(epoch_tokens / block_tokens)
    )
    with_offsets = (
        sharded.join(quotas, "place")
        .withColumn("offset", F.sum("size").over(shard_window) - F.col("size"))
        .withColumn("run_start", first_block * block_tokens)
        .withColumn("run_end", F.col("run_start") + F.col("quota") * block_tokens)
    )
    # Count the document's tokens before the start and the end of the sampled range, including wraparound repeats.
    tokens_before_start, tokens_before_end = (
        F.floor(boundary / epoch_tokens) * F.col("size")
        + F.least(
            F.greatest(boundary % epoch_tokens - F.col("offset"), F.lit(0)), "size"
        )
        for boundary in (F.col("run_start"), F.col("run_end"))
    )
    return with_offsets.select(
        "doc_id",
        "source",
        "text_hash",
        "place.shard",
        "size",
        "source_size",
        "target",
        (tokens_before_end - tokens_before_start).alias("taken"),
        (tokens_before_start % F.greatest("size", F.lit(1))).alias("first_token"),
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a plan from ``plan_mix``, returning one row per pass over each sampled document.

    ``text`` is sliced to the sampled tokens, and other columns are passed through. ``shard``, ``epoch`` (the
    zero-based pass number) and ``n_tokens`` are added, replacing any columns with those names. Among rows with
    the same ``doc_id``, ``source`` and ``text``, the one whose other columns sort first as JSON is kept.
    """
    # Duplicate rows are combined map-side, and the text hash spreads different texts of one id across tasks.
    join_key = F.struct(
        "doc_id", "source", F.xxhash64("text").alias("text_hash")
    ).alias("key")
    deduplicated = (
        documents.drop("shard", "epoch", "n_tokens")
        .select(join_key, F.struct("*").alias("row"))
        .groupBy("key")
        .agg(F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row"))
    )
    sampled_plan = plan.where(F.col("taken") > 0).withColumn(
        "key", F.struct("doc_id", "source", "text_hash")
    )

    size = F.col("size")
    end = F.col("first_token") + F.col("taken")
    document_epochs = (
        deduplicated.join(sampled_plan, "key")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.floor((end - 1) / size))))
        .withColumn(
            "skipped", F.when(F.col("epoch") == 0, F.col("first_token")).otherwise(0)
        )
        .withColumn(
            "n_tokens", F.least(end - F.col("epoch") * size, size) - F.col("skipped")
        )
    )
    tokens = F.regexp_extract_all("row.text", F.lit(rf"{TOKEN_PATTERN}\s*"), 0)
    text_slice = F.array_join(F.slice(tokens, F.col("skipped") + 1, "n_tokens"), "")
    text = F.when(F.col("n_tokens") == size, F.col("row.text")).otherwise(text_slice)
    return document_epochs.withColumn(
        "row", F.col("row").withField("text", text)
    ).select("row.*", "shard", "epoch", "n_tokens")


def source_mix(
    spark: SparkSession, sf_dir: str, weights: Weights = (3, 1, 2), seed: int = 0
) -> DataFrame:
    """Return the per-document sampling plan for a mix of 1.5 times the corpus size, capped at two epochs."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    plan = plan_mix(documents, weights, volume=1.5, max_epochs=2, seed=seed)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shard",
        "first_token",
    )
