"""Near-duplicate embedding detection using a spill forest (random-projection trees with overlapping splits).

1. Each tree recursively splits its nodes along one random direction per level until they are small.
   Projections are quantized into narrow buckets (*slabs*). Vectors in the bucket at the split *spill* into both
   children, so few close pairs are separated. Deep trees and splits through dense regions lose more pairs,
   so trees are added until a pair is unlikely to be missed by all of them.
2. The forest has two tiers (``storey``). Spark builds the upper tier from rows that hold only projections,
   until each node fits in a task. These nodes are the *cells*. Tasks build a cell's many lower trees in
   memory, so a vector is shuffled once per cell rather than once per leaf.
3. Vectors within a leaf are compared by exact cosine similarity. A pair is counted only in the first cell and
   leaf it shares, so tasks return link counts and a spanning forest instead of the pairs themselves.
4. A dense cluster of near-duplicates cannot be split. By the triangle inequality, vectors within half the
   threshold angle of a common centre are all linked. Links in such a *clique* are counted without pairwise
   comparisons, and the rest of an oversized cell or leaf is compared in tiles.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.llm.linking import (
    TILE_KEY,
    connected_components,
    local_connected_components,
    build_cross_class_tiles,
)
from quartermill.operators.pruning import KeyFilter
from quartermill.sources.scratch import new_store_path

# Nodes that are still oversized at this depth stop splitting and are compared in tiles.
_MAX_DEPTH = 40
_SLAB_LIMIT = 127
_GROUPS_PER_BATCH = 4096
# Per-vector task memory overhead in bytes, covering projections and leaf memberships.
_VECTOR_OVERHEAD = 512


@dataclass(frozen=True)
class SpillForest:
    """Spill tree parameters. ``miss_probability`` is the miss rate allowed per tier for pairs at the threshold."""

    threshold: float
    leaf_size: int
    spill: float
    miss_probability: float
    seed: int

    @property
    def clique_cosine(self) -> float:
        """Cosine similarity to a common centre that guarantees two vectors meet the threshold."""
        return math.sqrt((1 + self.threshold) / 2) + 1e-9

    @cached_property
    def crossing(self) -> np.ndarray:
        """Probability that a vector's neighbour lies across a split, indexed by bucket distance from the split.

        For a pair at the threshold, the projected gap is normal with a standard deviation of ``1 / spill`` buckets.
        """
        tail_probs = [
            math.erfc(distance * self.spill / math.sqrt(2)) / 2
            for distance in range(1, 2 * _SLAB_LIMIT + 2)
        ]
        return np.array(
            [0.0, *((near + far) / 2 for near, far in itertools.pairwise(tail_probs))]
        )

    def slabs(
        self, unit_vectors: np.ndarray, trees: int, storey: int, draw: int
    ) -> np.ndarray:
        """Return the random-projection bucket for each vector, tree and level."""
        shape = unit_vectors.shape[1], trees * _MAX_DEPTH
        directions = np.random.default_rng([self.seed, storey, draw]).standard_normal(
            shape
        )
        projected = unit_vectors @ (
            directions / (self.spill * math.sqrt(2 - 2 * self.threshold))
        )
        return (
            np.floor(projected, out=projected)
            .clip(-_SLAB_LIMIT, _SLAB_LIMIT, out=projected)
            .astype(np.int8)
        )

    def best_cut(self, buckets: np.ndarray) -> tuple[int, float] | None:
        """Return the split bucket that minimizes comparisons and its miss probability, or None if no split helps.

        The split falls near the median but avoids dense clusters of near-duplicates. Neighbours are biased
        towards dense regions, so every bucket is treated as at least as full as the spilled one.
        A neighbour is equally likely to lie on the side away from the split, so the probability is capped at 0.5.
        """
        counts = np.bincount(buckets.astype(np.int64) + _SLAB_LIMIT)
        left = np.cumsum(counts)
        right = len(buckets) - left + counts
        pairs = left**2 + right**2
        eligible = np.flatnonzero(
            (pairs < len(buckets) ** 2)
            & (np.minimum(left, right) - counts > self.leaf_size / 8)
        )
        if not len(eligible):
            return None
        split = eligible[pairs[eligible].argmin()]
        surplus = (
            np.maximum(counts - counts[split], 0)
            @ self.crossing[np.abs(np.arange(len(counts)) - split)]
        )
        return split - _SLAB_LIMIT, min(
            (counts[split] * 2 * self.crossing.sum() + surplus) / len(buckets), 0.5
        )

    def leaves(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a cell's leaves, adding lower trees until ``miss_probability`` is met.

        The trees are independent, so their miss probabilities multiply.
        """
        miss_prob, tree_ids = 1.0, itertools.count()
        while miss_prob > self.miss_probability:
            buckets = self.slabs(unit_vectors, 1, storey=0, draw=next(tree_ids))
            stack = [(np.arange(len(unit_vectors), dtype=np.int32), 0, 1.0)]
            min_recall = 1.0
            while stack:
                members, depth, recall = stack.pop()
                can_split = len(members) > self.leaf_size and depth < _MAX_DEPTH
                if can_split and (
                    best_split := self.best_cut(keys := buckets[members, depth])
                ):
                    split, loss = best_split
                    stack += [
                        (members[side], depth + 1, recall * (1 - loss))
                        for side in (keys <= split, keys >= split)
                    ]
                else:
                    min_recall = min(min_recall, recall)
                    yield members
            miss_prob *= 1 - min_recall


def _unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and L2-normalized float64 vectors for each distinct vector dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions).tolist():
        rows = np.flatnonzero(dimensions == dimension)
        unit_vectors = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .reshape(-1, dimension)
            .astype(np.float64)
        )
        # Rescale first to avoid overflow when computing the norm.
        unit_vectors /= np.abs(unit_vectors).max(1, keepdims=True)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        yield rows, unit_vectors


def _find_best_splits(
    frontier: DataFrame, forest: SpillForest, can_split: Column
) -> DataFrame:
    """Compute ``SpillForest.best_cut`` in Spark for nodes too large for a task. Unsplit nodes get a null ``cut``."""
    node_keys = ["group", "scope", "tree", "intact", "weight"]
    node_window = Window.partitionBy("group")
    n = F.col("count")
    total = F.col("n_rows")
    left = F.col("left")
    right = total - F.col("left") + n
    pairs = F.pow(left, 2) + F.pow(right, 2)
    is_eligible = (
        can_split
        & (pairs < F.pow(total, 2))
        & (F.least(left, right) - n > forest.leaf_size / 8)
    )
    candidate = F.when(is_eligible, F.struct(pairs, "slab", "count"))

    crossing = F.lit(forest.crossing)
    split = F.col("best.slab").cast("int")
    n_spilled = F.col("best.count")
    surplus = F.aggregate(
        "histogram",
        F.lit(0.0),
        lambda acc, x: acc
        + F.greatest(x["count"] - n_spilled, F.lit(0))
        * crossing[F.abs(x["slab"] - split)],
    )
    miss_prob = F.least(
        (n_spilled * 2 * float(forest.crossing.sum()) + surplus) / total, F.lit(0.5)
    )
    return (
        frontier.groupBy(*node_keys, "slab")
        .count()
        .withColumns(
            {
                "n_rows": F.sum(n).over(node_window),
                "left": F.sum(n).over(node_window.orderBy("slab")),
            }
        )
        .groupBy(*node_keys, "n_rows")
        .agg(
            F.min(candidate).alias("best"),
            F.sort_array(F.collect_list(F.struct("slab", n))).alias("histogram"),
        )
        .select(*node_keys, "n_rows", split.alias("cut"), miss_prob.alias("torn"))
    )


def _build_upper_trees(
    vectors: DataFrame, forest: SpillForest, trees: int, draw: int, cell_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return cell assignments ``(node, group, weight, is_oversized)`` and tree recalls ``(scope, tree, intact)``.

    ``group`` is the cell ID. ``intact`` is the probability that a pair at the threshold stays together on the
    tree's worst-case path.
    """

    @F.arrow_udf("array<array<tinyint>>")
    def bucketize(batch: pa.Array) -> pa.Array:
        buckets = np.empty((len(batch), trees * _MAX_DEPTH), np.int8)
        for rows, unit_vectors in _unit_vectors_by_dimension(batch):
            buckets[rows] = forest.slabs(unit_vectors, trees, storey=1, draw=draw)
        levels = pa.FixedSizeListArray.from_arrays(buckets.ravel(), _MAX_DEPTH)
        return pa.FixedSizeListArray.from_arrays(levels, trees).cast(
            pa.list_(pa.list_(pa.int8()))
        )

    spark = vectors.sparkSession
    work_dir = new_store_path(spark)
    frontier = vectors.select(
        "node",
        "scope",
        "weight",
        F.posexplode_outer(bucketize("vector")).alias("tree", "slabs"),
    )
    frontier = frontier.withColumns(
        {"group": F.xxhash64("scope", "tree", F.lit(draw)), "intact": F.lit(1.0)}
    )
    is_oversized = F.col("n_rows") * F.col("weight") > cell_bytes
    cells, all_splits = [], []
    for depth in range(_MAX_DEPTH):
        frontier.write.parquet(f"{work_dir}/level-{depth}")
        frontier = spark.read.parquet(f"{work_dir}/level-{depth}").withColumn(
            "slab", F.col("slabs")[0]
        )
        _find_best_splits(
            frontier, forest, is_oversized & F.lit(depth < _MAX_DEPTH - 1)
        ).write.parquet(f"{work_dir}/cuts-{depth}")
        level_splits = spark.read.parquet(f"{work_dir}/cuts-{depth}")
        all_splits.append(level_splits)
        split_nodes = level_splits.filter(F.col("cut").isNotNull()).select(
            "group", "cut", "torn"
        )
        leaf_nodes = level_splits.filter(F.col("cut").isNull()).select(
            "group", is_oversized.alias("is_oversized")
        )

        cells.append(
            frontier.join(leaf_nodes, "group").select(
                "node", "group", "weight", "is_oversized"
            )
        )
        if split_nodes.isEmpty():
            break
        side = F.signum(F.col("slab") - F.col("cut")).cast("int")
        sides = F.when(side == 0, F.lit([-1, 1])).otherwise(F.array(side))
        frontier = (
            frontier.join(split_nodes, "group")
            .withColumn("side", F.explode(sides))
            .select(
                "node",
                "scope",
                "weight",
                "tree",
                F.slice("slabs", 2, _MAX_DEPTH).alias("slabs"),
                F.xxhash64("group", "side").alias("group"),
                (F.col("intact") * (1 - F.col("torn"))).alias("intact"),
            )
        )
    reduce(DataFrame.union, cells).write.parquet(f"{work_dir}/cells")
    min_recall = (
        reduce(DataFrame.union, all_splits)
        .groupBy("scope", "tree")
        .agg(F.min("intact").alias("intact"))
    )
    return spark.read.parquet(f"{work_dir}/cells"), min_recall.checkpoint()


def _partition_into_cells(
    vectors: DataFrame, forest: SpillForest, trees: int, cell_bytes: int
) -> DataFrame:
    """Assign vectors to cells with ``trees`` upper trees, adding more until each scope meets the target miss rate."""
    cells, recalls, pending = [], [], vectors
    for draw in itertools.count():
        new_cells, min_recall = _build_upper_trees(
            pending, forest, trees, draw, cell_bytes
        )
        cells.append(new_cells)
        recalls.append(min_recall)
        low_recall_scopes = (
            reduce(DataFrame.union, recalls)
            .groupBy("scope")
            .agg(
                F.product(1 - F.col("intact")).alias("missed"),
                F.count("*").alias("trees"),
            )
            .filter(F.col("missed") > forest.miss_probability)
        )
        # Each upper tree costs a shuffle of the vectors, so add only the minimum needed among the remaining scopes.
        shortfall = F.least(
            F.try_divide(F.lit(math.log(forest.miss_probability)), F.log("missed")) - 1,
            F.lit(1.0),
        )
        trees = low_recall_scopes.agg(
            F.min(F.floor(shortfall * F.col("trees")) + 1)
        ).first()[0]
        if trees is None:
            return reduce(DataFrame.union, cells)
        pending = KeyFilter(low_recall_scopes.select("scope"), ["scope"]).join(
            vectors, "left_semi"
        )


def _link_cliques(
    vectors: DataFrame, oversized: DataFrame, forest: SpillForest
) -> DataFrame:
    """Return ``(node, n_links, root)`` for the clique centred on a random member of each oversized cell."""

    @F.arrow_udf("boolean")
    def is_near_centre(batch: pa.Array, centres: pa.Array) -> pa.Array:
        cosines = np.empty(len(batch))
        for (rows, left), (_, right) in zip(
            _unit_vectors_by_dimension(batch), _unit_vectors_by_dimension(centres)
        ):
            cosines[rows] = np.einsum("ij,ij->i", left, right)
        return pa.array(cosines >= forest.clique_cosine)

    # A dense cluster shares one centre, so salt the join key and replicate the centre vector to avoid skew.
    n_salts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    centres = (
        oversized.groupBy("group")
        .agg(F.min_by("node", F.xxhash64("node")).alias("centre"))
        .hint("rebalance")
    )
    salt = F.pmod(F.hash("node", "centre"), F.lit(n_salts)).alias("salt")
    candidates = KeyFilter(
        oversized.join(centres, "group").select("node", "centre", salt).distinct(),
        ["node"],
    )
    vectors = vectors.select("node", "vector")
    salted_centres = KeyFilter(
        candidates.rows.select("centre", "salt").distinct(), ["centre"]
    )
    members = (
        candidates.join(vectors)
        .join(
            salted_centres.join(vectors.toDF("centre", "centre_vector")),
            ["centre", "salt"],
        )
        .filter(is_near_centre("vector", "centre_vector"))
        .groupBy("node")
        .agg(F.min_by("centre", F.xxhash64("centre")).alias("centre"))
        .checkpoint()
    )
    clique_stats = members.groupBy("centre").agg(
        (F.count("*") - 1).alias("n_links"), F.min("node").alias("root")
    )
    return members.join(clique_stats.hint("rebalance"), "centre").drop("centre")


def _split_large_scopes(
    vectors: DataFrame, forest: SpillForest, trees: int, cell_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the tiles and clique links for scopes too large for one task. Most tiles cover a whole cell."""
    spark = vectors.sparkSession
    cells = _partition_into_cells(vectors, forest, trees, cell_bytes)
    cliques = _link_cliques(vectors, cells.filter(F.col("is_oversized")), forest)
    members = cells.join(cliques, "node", "left").select(
        "group",
        "node",
        "weight",
        "root",
        F.coalesce("root", "node").alias("known_class"),
        F.collect_list("group").over(Window.partitionBy("node")).alias("cells"),
    )
    clique_id = F.when(F.col("root").isNotNull(), F.xxhash64(F.lit("clique"), "root"))
    block_id = F.when(
        F.col("low_block") != F.col("high_block"), F.xxhash64(F.lit("block"), "block")
    )
    prior_groups = F.concat(
        F.filter("cells", lambda cell: cell < F.col("group")),
        F.array(clique_id, block_id),
    )
    assignments_path = f"{new_store_path(spark)}/places"
    assignments = build_cross_class_tiles(members.checkpoint(), cell_bytes)
    assignments.select(
        *TILE_KEY, "node", F.array_compact(prior_groups).alias("met")
    ).write.parquet(assignments_path)
    return (
        vectors.select("node", "vector").join(
            spark.read.parquet(assignments_path), "node"
        ),
        cliques,
    )


def _already_compared(
    left: pa.ListArray, right: pa.ListArray, leaf_id: int
) -> np.ndarray:
    """Return a boolean matrix marking the left/right vector pairs that share a group ID below ``leaf_id``."""
    sides = [
        (side.value_parent_indices().to_numpy(), side.flatten().to_numpy(), len(side))
        for side in (left, right)
    ]
    shared_ids = np.intersect1d(sides[0][1], sides[1][1])
    shared_ids = shared_ids[shared_ids < leaf_id]
    compared = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(shared_ids), _GROUPS_PER_BATCH):
        batch = shared_ids[start : start + _GROUPS_PER_BATCH]
        memberships = []
        for row_indices, group_ids, n_rows in sides:
            in_batch = np.isin(group_ids, batch)
            memberships.append(np.zeros((n_rows, len(batch)), np.float32))
            memberships[-1][
                row_indices[in_batch], np.searchsorted(batch, group_ids[in_batch])
            ] = 1
        compared |= memberships[0] @ memberships[1].T > 0
    return compared


def _blocks_to_compare(
    members: np.ndarray, groups: pa.ListArray, leaf_id: int, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the block pairs that cover a leaf, skipping those within its largest already-compared group."""
    compared = np.zeros(len(members), bool)
    if len(members) > block_size:
        member_groups = groups.take(members)
        group_ids = member_groups.flatten().to_numpy()
        prior_ids, counts = np.unique(
            group_ids[group_ids < leaf_id], return_counts=True
        )
        if len(prior_ids):
            compared[
                member_groups.value_parent_indices().to_numpy()[
                    group_ids == prior_ids[counts.argmax()]
                ]
            ] = True
    members = np.append(members[~compared], members[compared])
    for low in range(0, np.count_nonzero(~compared), block_size):
        for high in range(low, len(members), block_size):
            yield members[low : low + block_size], members[high : high + block_size]


def link_cell(
    unit_vectors: np.ndarray, prior_groups: pa.ListArray, forest: SpillForest
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's link count within a cell and the lowest index in its connected component.

    Pairs that share an ID in ``prior_groups`` are skipped because another task handles them.
    """
    n_links = np.zeros(len(unit_vectors), np.int64)
    roots = np.arange(len(unit_vectors))
    leaves = list(forest.leaves(unit_vectors))
    cliques = []
    is_unassigned = prior_groups.value_lengths().to_numpy() == 0
    for members in leaves:
        if len(unassigned := members[is_unassigned[members]]) > forest.leaf_size:
            cluster = unit_vectors[unassigned]
            clique = unassigned[
                cluster @ cluster[(cluster @ cluster.sum(0)).argmax()]
                >= forest.clique_cosine
            ]
            n_links[clique], roots[clique], is_unassigned[clique] = (
                len(clique) - 1,
                clique[:1],
                False,
            )
            cliques.append(clique)

    # Count each pair only in its first shared group: other tasks' groups come first, then cliques, then leaves.
    local_groups = cliques + leaves
    prior_ids = -1 - prior_groups.flatten().dictionary_encode().indices.to_numpy()
    group_ids = np.append(
        prior_ids,
        np.repeat(
            np.arange(len(local_groups), dtype=np.int32), [len(g) for g in local_groups]
        ),
    )
    row_indices = np.concatenate(
        [prior_groups.value_parent_indices().to_numpy(), *local_groups], dtype=np.int32
    )
    offsets = np.append(0, np.cumsum(np.bincount(row_indices)))
    groups = pa.ListArray.from_arrays(
        offsets, group_ids[np.argsort(row_indices, kind="stable")]
    )

    for leaf_id, members in enumerate(leaves, len(cliques)):
        for left, right in _blocks_to_compare(
            members, groups, leaf_id, forest.leaf_size
        ):
            linked = unit_vectors[left] @ unit_vectors[right].T >= forest.threshold
            if left[0] == right[0]:
                linked &= left[:, None] < right
            row_mask = linked.any(1)
            column_mask = linked.any(0)
            if not row_mask.any():
                continue
            left, right = left[row_mask], right[column_mask]
            linked = linked[row_mask][:, column_mask] & ~_already_compared(
                groups.take(left), groups.take(right), leaf_id
            )
            n_links[left] += linked.sum(1)
            n_links[right] += linked.sum(0)
            src, dst = np.nonzero(linked & (roots[left][:, None] != roots[right]))
            if len(src):
                roots = local_connected_components(
                    len(unit_vectors), roots[left[src]], roots[right[dst]]
                )[roots]
    return n_links, roots


def _link_tiles(tiles: DataFrame, forest: SpillForest) -> DataFrame:
    """Return ``(node, n_links, root)`` per tile: the count of links first seen there and the local component root."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, (_, unit_vectors) = tile["node"].to_numpy(), next(
            _unit_vectors_by_dimension(tile["vector"].combine_chunks())
        )
        n_links, roots = link_cell(unit_vectors, tile["met"].combine_chunks(), forest)
        return pa.table(
            {"node": nodes, "n_links": n_links, "root": nodes[roots]}
        ).filter(pa.array(n_links > 0))

    # Comparisons cost far more than reads, so fix the partition count to stop AQE from coalescing by size.
    n_tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles.repartition(n_tasks, *TILE_KEY)
        .groupBy(*TILE_KEY)
        .applyInArrow(link_tile, "node long, n_links long, root long")
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Return valid ``(node, scope, weight, vector)`` rows, deduplicated by ID. Links never cross a ``scope``."""
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid = df.filter(
        F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    duplicate_ids = KeyFilter(
        df.groupBy("node").count().filter(F.col("count") > 1).select("node"), ["node"]
    )
    if duplicate_ids.at_most:
        min_hash_row = F.min_by(
            F.struct("label", "vector"), F.xxhash64("label", "vector")
        ).alias("chosen")
        deduped = (
            duplicate_ids.join(valid, "left_semi")
            .groupBy("node")
            .agg(min_hash_row)
            .select("node", "chosen.*")
        )
        valid = duplicate_ids.join(valid, "left_anti").unionByName(deduped.checkpoint())
    scope = F.xxhash64("label", F.size("vector"))
    size_bytes = 8 * F.size("vector") + _VECTOR_OVERHEAD
    return valid.select(
        "node", scope.alias("scope"), size_bytes.alias("weight"), "vector"
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    trees: int = 2,
    leaf_size: int = 1024,
    spill: float = 0.6,
    seed: int = 0,
    miss_probability: float = 0.01,
    cell_bytes: int = 1 << 26,
) -> DataFrame:
    """Cluster ``(vec_id, label, embedding)`` rows with the same label and cosine similarity of at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id``
    (smallest ID in its connected component) and ``kept`` (whether it has that ID). There are no false positives.
    ``spill`` is the overlap width as a fraction of the distance between a pair at the threshold.

    Labels larger than ``cell_bytes`` are partitioned into cells of that size by at least ``trees`` upper trees,
    and a task holds at most about two cells. Trees are added to each tier until the probability of missing a
    pair at the threshold is at most ``miss_probability``. This probability is estimated from the actual splits,
    so large or tightly clustered labels get more trees and take longer. Closer pairs are missed less often.

    A vector gets no links if its label is null, or if it is null, empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Rows with a null ``vec_id`` are dropped,
    and duplicate IDs resolve to the valid row with the smallest hash. Other columns are ignored, and empty input
    gives empty output. The input is scanned several times without caching, so materialize expensive inputs first.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    if min(trees, leaf_size, cell_bytes) < 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "trees and sizes must be positive, and miss_probability lie between 0 and 1"
        )
    forest = SpillForest(threshold, leaf_size, spill, miss_probability / 2, seed)
    rows = embeddings.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("node"),
        "label",
        F.col("embedding").alias("vector"),
    )
    vectors = _prepare_vectors(rows)
    scope_sizes = vectors.groupBy("scope").agg(F.sum("weight").alias("weight"))
    large_scopes = KeyFilter(
        scope_sizes.filter(F.col("weight") > cell_bytes).select("scope"), ["scope"]
    )

    # A scope that fits in one task becomes a single cell.
    tiles = large_scopes.join(vectors, "left_anti").select(
        F.col("scope").alias("group"),
        *(F.lit(0).alias(block) for block in ("low_block", "high_block")),
        "node",
        "vector",
        F.array().cast("array<long>").alias("met"),
    )
    if large_scopes.at_most:
        split_tiles, cliques = _split_large_scopes(
            large_scopes.join(vectors, "left_semi"), forest, trees, cell_bytes
        )
        links = (
            _link_tiles(tiles.unionByName(split_tiles), forest)
            .unionByName(cliques)
            .checkpoint()
        )
    else:
        links = _link_tiles(tiles, forest).checkpoint()

    component_id = F.coalesce("root", "node")
    return (
        rows.select("node", F.lit(0).alias("n_links"))
        .union(links.select("node", "n_links"))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(connected_components(links.select("node", "root")), "node", "left")
        .select(
            F.col("node").alias("vec_id"),
            "n_links",
            component_id.alias("component_id"),
            (component_id == F.col("node")).alias("kept"),
        )
    )


def near_duplicate_embeddings(
    spark: SparkSession, sf_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component within its label."""
    return near_duplicate_vectors(
        spark.read.parquet(f"{sf_dir}/embeddings.parquet"), threshold
    )
