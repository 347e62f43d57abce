"""Build a prefix trie over conversation turns to find shared prefixes and the savings from deduplicating them.

When conversations are sorted by their turns, those with a common prefix are adjacent. The trie is determined by
the longest common prefix (LCP) array: the number of leading turns each conversation shares with the previous one.

1. Each turn is hashed to a 128-bit digest, so no text is shuffled, and Spark range-partitions the conversations.
2. Tasks split their range into bounded blocks and build a range-minimum sparse table over each block's LCPs.
   For every prefix of every conversation, a binary search to the left and right finds its member interval: the
   conversations that share it. The searches are independent, so they are vectorised and need no stack.
3. Node statistics are minima over the interval or sums over its adjacent pairs. Blocks overlap by one conversation,
   so each pair is in exactly one block, and a node that spans blocks can be aggregated from its partial nodes.

This avoids skew: a prefix shared by a third of all conversations, or as many duplicates, is split across many tasks.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.batches import batch_by_size, iter_rows
from quartermill.operators.pruning import KeyFilter
from quartermill.sources.scratch import new_store_path

_DIGEST_BYTES = 16
_IDS_PER_PIECE = 1 << 12
# One row per node and block. ``is_cut`` means the interval touches the block boundary and may extend beyond it.
_PARTIAL_NODES_SCHEMA = (
    "block long, is_cut boolean, node_id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, "
    "first_rank long, last_rank long, n_children long, n_leaves long, saved_tokens long, ends array<long>"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie represented as two DataFrames.

    ``members`` maps each ``conv_id`` to its ``rank`` in sorted order and the ``node_id`` of its terminal node.

    ``nodes`` has ``node_id`` (a deterministic digest of the prefix), ``parent_id`` and ``depth``. A node's
    ``n_convs`` members span ``first_rank`` to ``last_rank``. ``conv_id`` is its minimum member ID, and
    ``parent_conv_id`` is the parent's. ``n_children`` counts the distinct next turns, and ``n_leaves`` the leaves
    of the subtree. ``saved_tokens`` is the number of code points saved by storing the subtree's turns only once.
    """

    nodes: DataFrame
    members: DataFrame


class RangeMinSparseTable:
    """A sparse table for range minimum queries. Row ``k`` holds the minimum of each window of ``2 ** k`` values."""

    def __init__(self, values: np.ndarray) -> None:
        self._rows = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._rows)):
            half = 1 << level - 1
            prev_row = self._rows[level - 1]
            self._rows[level, :-half] = np.minimum(prev_row[:-half], prev_row[half:])

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range from ``first`` to ``last``."""
        level = np.frexp(last - first + 1)[1] - 1
        return np.minimum(
            self._rows[level, first], self._rows[level, last + 1 - (1 << level)]
        )


def member_intervals(
    lcps: np.ndarray, conv_idx: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for the first and last conversations that share ``depths`` turns with those at ``conv_idx``."""
    lcp_table = RangeMinSparseTable(lcps)
    left = conv_idx.copy()
    right = conv_idx.copy()
    for level in reversed(range(len(lcps).bit_length())):
        step = 1 << level
        active = np.flatnonzero(left >= step)
        left[active] -= step * (
            lcp_table.between(left[active] - step + 1, left[active]) >= depths[active]
        )
        active = np.flatnonzero(right + step < len(lcps))
        right[active] += step * (
            lcp_table.between(right[active] + 1, right[active] + step) >= depths[active]
        )
    return left, right


def _prefix_ids(path: bytes) -> Iterator[bytes]:
    """Yield the node ID of each prefix of a conversation, starting with the empty prefix."""
    hasher = xxhash.xxh3_128()
    yield hasher.digest()
    for offset in range(0, len(path), _DIGEST_BYTES):
        hasher.update(path[offset : offset + _DIGEST_BYTES])
        yield hasher.digest()


def _build_partial_nodes(conversations: list[tuple], start_rank: int) -> pa.RecordBatch:
    """Build the partial nodes of the block starting at ``start_rank``.

    ``conversations`` begins with the last conversation of the previous block, if there is one.
    """
    n_overlap = min(start_rank, 1)
    conv_ids, paths, lengths = zip(*conversations)
    conv_ids = np.array(conv_ids)
    n_turns = np.array([len(turn_lengths) for turn_lengths in lengths])

    # Every prefix of every conversation is a candidate node. ``roots`` indexes each conversation's empty prefix.
    roots = np.cumsum(n_turns + 1) - (n_turns + 1)
    conv_idx = np.repeat(np.arange(len(paths)), n_turns + 1)
    depths = np.arange(len(conv_idx)) - roots[conv_idx]
    node_ids = np.frombuffer(
        b"".join(itertools.chain.from_iterable(map(_prefix_ids, paths))),
        f"V{_DIGEST_BYTES}",
    )
    prefix_chars = np.cumsum(
        [length for turn_lengths in lengths for length in (0, *turn_lengths)]
    )
    prefix_chars -= prefix_chars[roots[conv_idx]]

    prev_prefix_idx = roots[conv_idx - 1] + np.minimum(depths, n_turns[conv_idx - 1])
    lcps = np.add.reduceat(
        (node_ids == node_ids[prev_prefix_idx]) & (depths > 0), roots
    )
    left, right = member_intervals(lcps, conv_idx, depths)
    min_conv_ids = RangeMinSparseTable(conv_ids).between(left, right)

    # Deduplicate candidates with the same interval and depth, keeping the one from the first member.
    canonical_idx = roots[left] + depths
    nodes = np.flatnonzero(left == conv_idx)
    is_new = conv_idx[nodes] >= n_overlap
    is_root = depths[nodes] == 0
    parents = np.where(is_root, nodes, nodes - 1)
    first, last = left[nodes], right[nodes]

    # A conversation adds a leaf if it branches off the previous one. Their shared prefix counts towards the savings.
    cum_branches = np.cumsum(lcps < np.roll(n_turns, 1))
    cum_shared_chars = np.cumsum(prefix_chars[roots + lcps])
    n_ends = np.bincount(
        canonical_idx[roots + n_turns][n_overlap:], minlength=len(conv_idx)
    )[nodes]
    return pa.record_batch(
        {
            "block": np.full(len(nodes), start_rank),
            "is_cut": (first == 0) | (last == len(paths) - 1),
            "node_id": pa.array(node_ids[nodes].tolist(), pa.binary()),
            "parent_id": pa.array(
                node_ids[parents].tolist(), pa.binary(), mask=is_root
            ),
            "depth": depths[nodes],
            "conv_id": min_conv_ids[nodes],
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=is_root),
            "first_rank": first + start_rank - n_overlap,
            "last_rank": last + start_rank - n_overlap,
            "n_children": np.bincount(
                canonical_idx[parents[is_new & ~is_root]], minlength=len(conv_idx)
            )[nodes],
            "n_leaves": is_new + cum_branches[last] - cum_branches[first],
            "saved_tokens": cum_shared_chars[last]
            - cum_shared_chars[first]
            - (last - first) * prefix_chars[parents],
            "ends": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(n_ends)), conv_ids[n_overlap:]
            ),
        }
    )


def _build_conversation_paths(
    turns: DataFrame, conv_ids: DataFrame | None
) -> DataFrame:
    """Return one row per ``conv_id`` with its ``path`` (turn digests in order) and the ``lengths`` of its texts."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.left(
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256),
        F.lit(2 * _DIGEST_BYTES),
    )
    steps = turns.select(
        F.col("conv_id").cast("long"),
        F.struct("turn", digest.alias("digest"), F.length(text).alias("length")).alias(
            "step"
        ),
    )
    if conv_ids is not None:
        steps = steps.unionByName(
            conv_ids.select(F.col("conv_id").cast("long")), allowMissingColumns=True
        )
    return (
        steps.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select("conv_id", F.unhex(F.array_join("steps.digest", "")), "steps.length")
        .toDF("conv_id", "path", "lengths")
    )


def _build_nodes_by_block(paths: DataFrame, block_turns: int) -> DataFrame:
    """Sort the conversations, split them into blocks and return each block's partial nodes."""
    # Range boundaries come from sampling, so checkpoint to keep them stable when the DataFrame is reused.
    ranged = (
        paths.repartitionByRange("path", "conv_id")
        .withColumn("range_no", F.spark_partition_id())
        .checkpoint()
    )
    sizes = dict(ranged.groupBy("range_no").count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0) + 1)
            ),
        ]
    )

    # Copy each range's last conversation into the next range as overlap, and key the ranges by their first rank.
    overlap = (
        ranged.groupBy("range_no")
        .agg(F.max(F.struct("path", "conv_id", "lengths")).alias("last"))
        .select("last.*", (F.col("range_no") + 1).alias("range_no"))
    )
    first_rank = F.lit(offsets)[F.col("range_no")]
    rows = (
        ranged.unionByName(overlap)
        .withColumn("range_no", first_rank)
        .filter(F.col("range_no") < int(offsets[-1]))
    )

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_rows = iter_rows(batches, "range_no", "conv_id", "path", "lengths")
        for rank, range_rows in itertools.groupby(sorted_rows, itemgetter(0)):
            conversations = (row[1:] for row in range_rows)
            overlap_rows = [next(conversations)] if rank else []
            for block in batch_by_size(
                conversations, lambda conv: len(conv[-1]) + 1, block_turns
            ):
                yield _build_partial_nodes(overlap_rows + block, rank)
                overlap_rows, rank = block[-1:], rank + len(block)

    by_range = rows.repartition("range_no").sortWithinPartitions(
        "range_no", "path", "conv_id"
    )
    return by_range.mapInArrow(build_partition_nodes, _PARTIAL_NODES_SCHEMA)


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = 1 << 17
) -> PrefixTrie:
    """Build the trie of the conversations in ``turns`` ``(conv_id, turn, role, text)``.

    Each distinct prefix of turns is a node, and the root is the empty prefix. Turns are equal if their role and
    text match. ``conv_ids`` may list conversations with no turns; they end at the root. A task holds about
    ``block_turns`` turns or one conversation in memory, without texts. The block size does not affect the result.

    A null role or text is treated as empty, and text length is unrestricted. A null ``turn`` sorts first, and ties
    on ``turn`` are broken by digest, consistently across conversations. Duplicate rows count as separate turns.
    Rows with a null ``conv_id`` are dropped and other columns are ignored. Empty input gives no nodes, not even a root.
    """
    spark = turns.sparkSession
    partials_path = f"{new_store_path(spark)}/pieces"
    _build_nodes_by_block(
        _build_conversation_paths(turns, conv_ids), block_turns
    ).write.parquet(partials_path)
    partial_nodes = spark.read.schema(_PARTIAL_NODES_SCHEMA).parquet(partials_path)

    boundary_nodes = partial_nodes.filter(F.col("is_cut"))
    merged = boundary_nodes.groupBy("node_id", "parent_id", "depth").agg(
        *(
            F.min(name).alias(name)
            for name in ("block", "conv_id", "parent_conv_id", "first_rank")
        ),
        F.max("last_rank").alias("last_rank"),
        *(
            F.sum(name).alias(name)
            for name in ("n_children", "n_leaves", "saved_tokens")
        ),
    )
    # Look up each boundary parent's minimum conv_id. The join key includes the block so the root is not a hot key.
    boundary_parents = boundary_nodes.select("block", "node_id").join(
        merged.select("node_id", "conv_id"), "node_id"
    )
    nodes = (
        KeyFilter(
            boundary_parents.toDF("parent_id", "block", "smallest"),
            ["block", "parent_id"],
        )
        .join(
            partial_nodes.filter(~F.col("is_cut")).select(merged.columns).union(merged),
            "left",
        )
        .select(
            "node_id",
            "parent_id",
            "depth",
            "first_rank",
            "last_rank",
            "conv_id",
            F.coalesce("smallest", "parent_conv_id").alias("parent_conv_id"),
            (F.col("last_rank") - F.col("first_rank") + 1).alias("n_convs"),
            "n_children",
            "n_leaves",
            "saved_tokens",
        )
    )
    members = partial_nodes.select(
        "*", F.posexplode("ends").alias("at", "member")
    ).select(
        F.col("member").alias("conv_id"),
        (F.greatest("block", "first_rank") + F.col("at")).alias("rank"),
        "node_id",
    )
    return PrefixTrie(nodes, members)


def _terminal_node_digests(members: DataFrame) -> DataFrame:
    """Return the SHA-256 of the ascending, comma-separated IDs of the conversations ending at each terminal node.

    The digest must be computed sequentially. IDs are concatenated in parallel into bounded chunks, and each node's
    chunks are streamed through one hasher, so its full ID list is never held in memory.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for node_id, chunks in itertools.groupby(
            iter_rows(batches, "node_id", "ids"), itemgetter(0)
        ):
            hasher = hashlib.sha256()
            for i, (_, ids) in enumerate(chunks):
                hasher.update(f",{ids}".encode() if i else ids.encode())
            yield {"node_id": node_id, "ends_sha256": hasher.hexdigest()}

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            pa.RecordBatch.from_pylist,
            batch_by_size(iter_digests(batches), len, 1 << 16),
        )

    return (
        members.groupBy(
            "node_id", F.floor(F.col("rank") / _IDS_PER_PIECE).alias("piece")
        )
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
        .repartition("node_id")
        .sortWithinPartitions("node_id", "piece")
        .mapInArrow(iter_digest_batches, "node_id binary, ends_sha256 string")
    )


def trie_report(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = 1 << 17
) -> DataFrame:
    """Return each node's counts and a digest of the conversations ending there, keyed by minimum conv_id and depth."""
    trie = build_prefix_trie(turns, conv_ids, block_turns)
    return trie.nodes.join(
        _terminal_node_digests(trie.members), "node_id", "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
