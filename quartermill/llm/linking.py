"""Shared helpers for the near-duplicate jobs: tiling of large groups, and connected components."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.batches import batch_by_size
from quartermill.sources.scratch import new_store_path

LINKS_SCHEMA = "node long, root long"
TILE_KEY = ["group", "low_block", "high_block"]


def build_cross_class_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Split groups of any size into bounded-size tiles for comparing members of different classes.

    ``members`` has ``group``, ``node``, ``known_class`` and ``weight``; other columns are passed through.
    Each group is hash-partitioned into blocks of about ``block_weight``. A tile holds two blocks, or a single
    block to compare with itself. The result has one row per member and tile, with ``block`` and the ``TILE_KEY``
    columns. Each pair of members from different classes is compared in exactly one tile.

    Members of the same class need no comparison, so a single-class group produces no tiles, and the blocks of
    a group's largest class are not paired with each other. Many duplicates with a few outliers take linear work.
    """
    groups = (
        members.groupBy("group", "known_class")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max(F.struct("weight", "known_class")).alias("largest"),
            F.sum("weight").alias("total"),
        )
        .filter(F.col("largest.weight") < F.col("total"))
        .withColumn(
            "crowd", F.when(F.col("largest.weight") > block_weight, F.col("largest"))
        )
        .withColumn("crowd_weight", F.coalesce("crowd.weight", F.lit(0)))
        .select(
            "group",
            F.col("crowd.known_class").alias("crowd_class"),
            F.ceil(F.col("crowd_weight") / block_weight).alias("crowd_blocks"),
            F.ceil((F.col("total") - F.col("crowd_weight")) / block_weight).alias(
                "other_blocks"
            ),
        )
        .hint("rebalance")
    )
    is_dominant = F.col("known_class").eqNullSafe(F.col("crowd_class"))
    dominant_blocks = F.col("crowd_blocks")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(
        is_dominant, other_blocks + F.pmod(node_hash, dominant_blocks)
    ).otherwise(F.pmod(node_hash, other_blocks))
    n_partner_blocks = F.when(is_dominant, other_blocks).otherwise(
        other_blocks + dominant_blocks
    )
    return (
        members.join(groups, "group")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)))
        .select(
            *members.columns,
            "block",
            F.least("block", "partner").alias("low_block"),
            F.greatest("block", "partner").alias("high_block"),
        )
    )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node ``0 .. n_nodes - 1`` of an in-memory graph."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
    return root


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each node to its smallest reachable ``root``, given undirected links ``(node, root)``.

    The smallest node of a component has no output row. In each iteration, tasks first contract their links
    locally, about ``links_per_task`` each. Every node is then hooked to its smallest neighbour and paths are halved,
    so the iteration count is logarithmic in the longest path. No step collects a node's adjacency list.
    """
    spark = links.sparkSession
    scratch_dir = new_store_path(spark)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_size(batches, len, links_per_task):
            endpoints = [
                batch[col_name].to_numpy()
                for col_name in ("node", "root")
                for batch in chunk
            ]
            nodes, node_indices = np.unique(
                np.concatenate(endpoints), return_inverse=True
            )
            roots = nodes[
                local_connected_components(len(nodes), *node_indices.reshape(2, -1))
            ]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

    links = links.distinct()
    for step in itertools.count():
        links.mapInArrow(contract_partition, LINKS_SCHEMA).write.parquet(
            f"{scratch_dir}/links-{step}"
        )
        links = spark.read.schema(LINKS_SCHEMA).parquet(f"{scratch_dir}/links-{step}")

        # Converged once every component is a star: no node has two roots, and no root has a root of its own.
        occurrences = links.select("node").union(links.select("root").distinct())
        if occurrences.groupBy("node").count().filter(F.col("count") > 1).isEmpty():
            return links

        parents = (
            links.groupBy("node").agg(F.min("root").alias("parent")).hint("rebalance")
        )
        links = (
            links.join(parents, "node")
            .join(parents.toDF("root", "beyond"), "root", "left")
            .select(
                F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
                    F.col("parent")
                ),
                F.coalesce("beyond", "root"),
            )
            .toDF("node", "root")
            .distinct()
            .coalesce(links.count() // links_per_task + 1)
        )
