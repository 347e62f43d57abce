"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning and exact verification.

1. Each document gets a signature of one byte per MinHash. Identical shingle sets are deduplicated.
2. Two documents are candidates if their signatures share a band. Pairs are never materialized: buckets
   with the same smallest member form a *neighbourhood*, whose documents are processed by one task.
   Templated pages can belong to dozens of neighbourhoods, so in large ones, documents with too many
   unique shingles to match anything are pruned first to avoid shuffling their text.
3. Each task compares candidate signatures one batch of hashes at a time. A pair is pruned as soon as the
   posterior probability that it reaches the threshold is negligible (BayesLSH-Lite; Satuluri and
   Parthasarathy, 2012). Remaining pairs are verified on their full shingle sets, unless already connected.
4. A neighbourhood too large for one task is first linked within overlapping blocks, which connects a large
   cluster of near duplicates in linear time. Pairs still unconnected are then compared in tiles, so no
   candidate is missed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.llm.batches import batch_by_size, iter_rows, spread
from quartermill.llm.linking import (
    LINKS_SCHEMA,
    TILE_KEY,
    connected_components,
    build_cross_class_tiles,
)
from quartermill.operators.pruning import KeyFilter
from quartermill.sources.scratch import new_store_path

HASHES_PER_BAND = 6
HASHES_PER_BATCH = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 256
# Weight added to each document's text size. Bounds the number of pairs in a block of short texts.
_DOCUMENT_OVERHEAD = 4096
# Once a document belongs to more neighbourhoods than this, counting their members' shingles is worth the cost.
_NEIGHBOURHOOD_FANOUT_THRESHOLD = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    A pair exactly at the threshold is missed with probability at most ``miss_probability``, split evenly between
    banding and pruning. More similar pairs are missed far less often, and there are no false positives.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.percent < 100
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def bands(self) -> int:
        band_match_probability = (self.percent / 100) ** HASHES_PER_BAND
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-band_match_probability)
        )

    def required_matches(self) -> dict[int, int]:
        """Map the number of hashes compared after each batch to the minimum matches needed to avoid pruning.

        After ``m`` matches in ``n`` hashes, a uniform prior gives the match rate a Beta(m + 1, n - m + 1)
        posterior. Its mass above the rate ``p`` of a pair at the threshold is P(Binomial(n + 1, p) <= m). The
        probability that such a pair has ``m`` or fewer matches is at most this mass divided by ``1 - p``.
        """
        # Account for different MinHashes colliding when reduced to one byte.
        rate = self.percent / 100 + (1 - self.percent / 100) / 256
        n_hashes = self.bands * HASHES_PER_BAND
        batch_ends = [*range(HASHES_PER_BATCH, n_hashes, HASHES_PER_BATCH), n_hashes]
        epsilon = self.miss_probability / 2 / len(batch_ends) * (1 - rate)
        min_matches = {}
        for n in batch_ends:
            matches = np.arange(n + 1)
            log_binomials = np.array(
                [math.log(math.comb(n + 1, m)) for m in range(n + 1)]
            )
            pmf = np.exp(
                log_binomials
                + matches * math.log(rate)
                + (n + 1 - matches) * math.log1p(-rate)
            )
            min_matches[n] = int(np.searchsorted(np.cumsum(pmf), epsilon))
        return min_matches

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. Text shorter than ``shingle_words`` is one shingle."""
        words = (text or b"").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        n_shingles = max(len(words) - self.shingle_words + 1, 1)
        shingle_hashes = np.zeros(n_shingles, np.uint64)
        for i in range(min(self.shingle_words, len(words))):
            shingle_hashes = (
                shingle_hashes ^ word_hashes[i : i + n_shingles]
            ) * _HASH_MULTIPLIER
        shingle_hashes.sort()
        return shingle_hashes[
            np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])
        ]

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two full, non-empty shingle sets meet the Jaccard threshold."""
        n_common = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * n_common >= self.percent * (len(left) + len(right) - n_common)


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``node`` with the size, digest and MinHash signature of its shingle set."""
    n_hashes = similarity.bands * HASHES_PER_BAND
    permutations = (
        np.random.default_rng(similarity.seed).integers(
            1 << 32, size=n_hashes, dtype=np.uint32
        )
        | 1
    )
    sketch_type = pa.struct(
        {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
    )

    def compute_sketch(text: bytes | None) -> tuple[int, bytes | None, bytes | None]:
        shingles = similarity.shingles(text)
        if not len(shingles):
            return 0, None, None
        hashes32 = (shingles >> 32).astype(np.uint32)[:, None] | 1
        batch_starts = range(0, len(hashes32), _SHINGLES_PER_BATCH)
        minhashes = np.min(
            [
                (hashes32[i : i + _SHINGLES_PER_BATCH] * permutations).min(0)
                for i in batch_starts
            ],
            0,
        )
        signature = (minhashes * _HASH_MULTIPLIER >> 56).astype(np.uint8)
        return len(shingles), xxhash.xxh3_128_digest(shingles), signature.tobytes()

    @F.arrow_udf("n_shingles long, digest binary, signature binary")
    def sketch_udf(batch: pa.Array) -> pa.Array:
        return pa.array([compute_sketch(text.as_py()) for text in batch], sketch_type)

    weight = (F.octet_length("text") + _DOCUMENT_OVERHEAD).alias("weight")
    return (
        spread(texts)
        .select(
            "node",
            F.struct("text_hash", weight, sketch_udf("text").alias("sketch")).alias(
                "document"
            ),
        )
        .groupBy("node")
        .agg(F.min("document").alias("document"))
        .select("node", "document.text_hash", "document.weight", "document.sketch.*")
    )


def _build_lsh_neighbourhoods(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each ``node`` to the ``group`` (smallest member) of each bucket it shares, with those buckets' ``bands``."""
    band_starts = range(1, similarity.bands * HASHES_PER_BAND, HASHES_PER_BAND)
    bucket_keys = F.array(
        *(
            F.xxhash64(F.lit(i), F.substring("signature", i, HASHES_PER_BAND))
            for i in band_starts
        )
    )
    node_buckets = distinct_sets.select(
        "node", F.posexplode(bucket_keys).alias("band", "bucket")
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("group"), F.max("node").alias("last"))
        .filter(F.col("group") < F.col("last"))
        .hint("rebalance")
    )
    return (
        node_buckets.join(shared_buckets, "bucket")
        .groupBy("group", "node")
        .agg(F.collect_list("band").alias("bands"))
    )


def _link_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify the candidate pairs in each tile and return enough links to connect all matching pairs."""
    min_matches = similarity.required_matches()
    byte_multipliers = 256 ** np.arange(HASHES_PER_BAND)

    def link_tile(rows: list[tuple], is_self_join: bool) -> Iterator[dict[str, int]]:
        *_, blocks, nodes, classes, group_bands, signatures, texts = zip(*rows)
        classes = np.array(classes)
        signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(rows), -1
        )
        band_keys = (
            signatures.reshape(len(rows), -1, HASHES_PER_BAND) @ byte_multipliers
        )
        shingle_cache = {}
        first_block_size = len(rows) if is_self_join else blocks.count(blocks[0])
        for i in range(1 if is_self_join else first_block_size, len(rows)):
            candidates = np.flatnonzero(
                classes[: min(i, first_block_size)] != classes[i]
            )
            # A pair can appear in several neighbourhoods. Compare it only in that of its first matching band.
            band_matches = band_keys[candidates] == band_keys[i]
            is_group_band = (
                np.bincount(group_bands[i], minlength=band_keys.shape[1]) > 0
            )
            candidates = candidates[
                band_matches.any(1) & is_group_band[band_matches.argmax(1)]
            ]

            match_counts = np.zeros(len(candidates), np.int64)
            for start, end in itertools.pairwise([0, *min_matches]):
                if not len(candidates):
                    break
                match_counts += (
                    signatures[candidates, start:end] == signatures[i, start:end]
                ).sum(1)
                keep_mask = match_counts >= min_matches[end]
                candidates = candidates[keep_mask]
                match_counts = match_counts[keep_mask]

            for j in candidates[np.argsort(-match_counts, kind="stable")].tolist():
                if classes[j] == classes[i]:
                    continue
                for idx in {i, j} - shingle_cache.keys():
                    shingle_cache[idx] = similarity.shingles(texts[idx])
                if similarity.holds(shingle_cache[i], shingle_cache[j]):
                    classes[classes == classes[i]] = classes[j]
                    yield {"node": nodes[i], "root": nodes[j]}

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(
            batches,
            *TILE_KEY,
            "block",
            "node",
            "known_class",
            "bands",
            "signature",
            "text",
        )
        links = (
            link
            for (_, low_block, high_block), tile in itertools.groupby(
                rows, lambda row: row[: len(TILE_KEY)]
            )
            for link in link_tile(list(tile), low_block == high_block)
        )
        yield from map(pa.RecordBatch.from_pylist, batch_by_size(links, len, 1 << 16))

    # Comparing tiles is CPU-bound, so fix the partition count to stop AQE from coalescing partitions by size.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles.repartition(n_partitions, *TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "block", "node")
        .mapInArrow(link_partition, LINKS_SCHEMA)
    )


def _find_isolated_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidates with too many unique shingles to reach the threshold with any other candidate.

    Documents that share a long passage land in the same bucket. This rules them out without pairwise comparison.
    """

    @F.arrow_udf("array<long>")
    def shingles_udf(batch: pa.Array) -> pa.Array:
        shingle_sets = [
            similarity.shingles(text.as_py()).view(np.int64) for text in batch
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    return (
        candidates.select(
            "node", "n_shingles", F.explode_outer(shingles_udf("text")).alias("shingle")
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("n_shingles").alias("size"),
        )
        .filter(F.col("holders") == 1)
        .groupBy("node", "size")
        .count()
        .filter(
            100 * (F.col("size") - F.col("count")) < similarity.percent * F.col("size")
        )
        .select("node")
    )


def _block_counts(members: DataFrame, block_bytes: int) -> DataFrame:
    return (
        members.groupBy("group")
        .agg(F.ceil(F.sum("weight") / block_bytes).alias("blocks"))
        .hint("rebalance")
    )


def _prune_isolated_candidates(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Remove isolated candidates from neighbourhoods that span multiple blocks or have a high-fanout member."""
    high_fanout_nodes = (
        members.groupBy("node")
        .count()
        .filter(F.col("count") > _NEIGHBOURHOOD_FANOUT_THRESHOLD)
    )
    split_groups = _block_counts(members, block_bytes).filter(F.col("blocks") > 1)
    expensive_groups = (
        members.join(high_fanout_nodes, "node", "left_semi")
        .select("group")
        .union(split_groups.select("group"))
    )
    expensive_groups = expensive_groups.distinct().checkpoint()
    if expensive_groups.isEmpty():
        return members
    members_to_check = members.join(expensive_groups, "group", "left_semi")
    isolated_nodes = _find_isolated_candidates(
        candidates.join(members_to_check, "node", "left_semi"), similarity
    )
    remaining_members = members_to_check.join(isolated_nodes, "node", "left_anti")
    return (
        members.join(expensive_groups, "group", "left_anti")
        .unionByName(remaining_members)
        .checkpoint()
    )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Group documents ``(doc_id, text)`` into connected components of near duplicates.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. The result has one row per
    document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept`` (true for
    that smallest id). Each task holds about twice ``block_bytes`` of text; this does not affect the result.

    Null or blank text has no shingles and is never linked. Rows with a null ``doc_id`` are dropped. Rows that
    share a ``doc_id`` are deduplicated to the one with the smallest text hash. Other columns are ignored,
    and empty input produces empty output.
    """
    spark = documents.sparkSession
    scratch_dir = new_store_path(spark)
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("node"),
        F.xxhash64("text").alias("text_hash"),
        F.col("text").cast("binary"),
    )
    sketches = _compute_signatures(texts, similarity).checkpoint()
    distinct_sets = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(
                F.struct("node", "text_hash", "weight", "n_shingles", "signature")
            ).alias("first")
        )
        .select("digest", "first.*")
        .checkpoint()
    )

    members = _build_lsh_neighbourhoods(distinct_sets, similarity).join(
        distinct_sets.select("node", "weight"), "node"
    )
    members.write.parquet(f"{scratch_dir}/members")
    members = spark.read.parquet(f"{scratch_dir}/members")
    candidate_filter = KeyFilter(
        distinct_sets.join(members, "node", "left_semi"),
        ["node", "text_hash"],
        narrow=False,
    )
    candidates = (
        candidate_filter.rows.join(
            candidate_filter.prune(texts).dropDuplicates(candidate_filter.on),
            candidate_filter.on,
        )
        .select("node", "n_shingles", "signature", "text")
        .checkpoint()
    )
    members = _prune_isolated_candidates(members, candidates, similarity, block_bytes)
    groups = _block_counts(members, block_bytes)

    # In a split neighbourhood, hash each document into two blocks so that the overlap connects the blocks.
    block_ids = F.array(
        *(F.pmod(F.xxhash64("group", "node", F.lit(salt)), "blocks") for salt in (1, 2))
    )
    blocks = (
        members.join(groups, "group")
        .withColumn("block", F.explode(F.array_distinct(block_ids)))
        .withColumns(
            {
                "low_block": F.col("block"),
                "high_block": F.col("block"),
                "known_class": F.col("node"),
            }
        )
    )
    components = connected_components(
        _link_tiles(blocks.join(candidates, "node"), similarity)
    )

    split_groups = groups.filter(F.col("blocks") > 1)
    if not split_groups.isEmpty():
        split_members = (
            members.join(split_groups, "group", "left_semi")
            .join(components, "node", "left")
            .withColumn("known_class", F.coalesce("root", "node"))
        )
        tiles = build_cross_class_tiles(split_members.checkpoint(), block_bytes)
        cross_class_links = _link_tiles(tiles.join(candidates, "node"), similarity)
        components = connected_components(components.unionByName(cross_class_links))

    roots = distinct_sets.join(components, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("component_id")
    )
    non_blank_documents = sketches.join(roots, "digest").select(
        "node", "n_shingles", "component_id"
    )
    blank_documents = sketches.filter(F.col("n_shingles") == 0).select(
        "node", "n_shingles", "node"
    )
    return (
        non_blank_documents.union(blank_documents)
        .withColumnRenamed("node", "doc_id")
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all its columns, for each document that ``near_duplicate_groups`` marks as ``kept``.

    Among rows with the same ``doc_id`` and ``text``, keep the one whose other columns sort first as JSON.
    """
    kept_ids = (
        near_duplicate_groups(documents, similarity)
        .filter(F.col("kept"))
        .select("doc_id")
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.xxhash64("row.text"), F.to_json(F.col("row").dropFields("text"))
    )
    # Deduplicate before the join so each task shuffles only one row per id, however many duplicates it has.
    return (
        documents.select("doc_id", F.struct("*").alias("row"))
        .withColumn("choice", F.row_number().over(dedup_window))
        .filter(F.col("choice") == 1)
        .join(kept_ids, "doc_id")
        .select("row.*")
    )


def near_duplicate_documents(
    spark: SparkSession, sf_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of ``percent``."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(documents, SimilarityConfig(percent))
