"""Detect benchmark contamination in documents using approximate string matching.

An item may differ from a passage by up to ``k`` edits. If it is split into ``k + 1`` segments, at least one is
unchanged, so an exact search for all segments has no false negatives. The bit-parallel algorithm of Myers (1999)
then computes the exact edit distance around each hit. The corpus only needs to be scanned, once per block of items.

Thousands of items may share a segment, such as a question prefix. Before computing distances, a vectorized
prefilter checks that each of those items has enough of its n-grams near the hit. It never rejects a true match.

Text is lowercased for comparison, and each run of whitespace and ASCII punctuation is collapsed to one space.
"""

from __future__ import annotations

import itertools
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache, cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm.batches import batch_by_size, iter_rows, spread
from quartermill.sources.scratch import new_store_path

MATCHES_SCHEMA = "doc_id long, item_id long, distance long, item_length long"

_NGRAM_SIZE = 4
_NGRAM_HASH_BITS = 15
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def normalise(text: str | None) -> str:
    """Lowercase text, replace ASCII punctuation with spaces, and collapse and trim whitespace."""
    return " ".join(
        (text or "").lower().encode().translate(_PUNCTUATION_TO_SPACES).decode().split()
    )


class Pattern:
    """An item compiled for approximate search. Bit ``i`` of a character's mask is set if it occurs at index ``i``."""

    def __init__(self, text: str) -> None:
        self.text = text
        self._masks: dict[str, int] = {}
        for i, character in enumerate(text):
            self._masks[character] = self._masks.get(character, 0) | 1 << i

    def distance_within(self, passage: str) -> int:
        """Return the minimum Levenshtein distance between the item and any substring of ``passage``.

        One column of the edit-distance matrix is stored as two bit vectors, marking the rows with a
        vertical delta of +1 and -1 respectively.
        """
        full_mask = (1 << len(self.text)) - 1
        last_row_mask = 1 << len(self.text) - 1
        vertical_pos, vertical_neg = full_mask, 0
        min_distance = distance = len(self.text)
        for match_mask in map(self._masks.get, passage, itertools.repeat(0)):
            diagonal_zero = (
                ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
                | match_mask
                | vertical_neg
            )
            horizontal_pos = vertical_neg | (diagonal_zero | vertical_pos) ^ full_mask
            horizontal_neg = vertical_pos & diagonal_zero
            if horizontal_pos & last_row_mask:
                distance += 1
            elif horizontal_neg & last_row_mask:
                distance -= 1
                min_distance = min(min_distance, distance)
            horizontal_pos <<= 1
            vertical_pos = (
                horizontal_neg << 1 | (diagonal_zero | horizontal_pos) ^ full_mask
            ) & full_mask
            vertical_neg = horizontal_pos & diagonal_zero & full_mask
        return min_distance


def _ngram_hashes(text: str) -> np.ndarray:
    """Return a short hash of the character n-gram at each position in ``text``."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = np.zeros(max(len(code_points) - _NGRAM_SIZE + 1, 0), np.uint32)
    for offset in range(_NGRAM_SIZE):
        hashes = (hashes + code_points[offset : offset + len(hashes)]) * np.uint32(
            0x9E3779B1
        )
    return (hashes >> 32 - _NGRAM_HASH_BITS).astype(np.uint16)


class _PatternSegment:
    """A segment and the items that contain it.

    Each entry in ``owners`` holds an item's text, its maximum edit count, and how far a match can extend
    before and after the end of the segment.
    """

    def __init__(self, get_ngrams: Callable[[str], np.ndarray]) -> None:
        self.owners: list[tuple[str, int, int, int]] = []
        self._grams_of = get_ngrams

    @cached_property
    def reach(self) -> tuple[int, int]:
        return max(entry[2] for entry in self.owners), max(
            entry[3] for entry in self.owners
        )

    @cached_property
    def _grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the items' concatenated n-gram hashes, their boundary offsets and their maximum edit counts."""
        ngrams = [self._grams_of(text) for text, *_ in self.owners]
        flat_ngrams = np.concatenate(ngrams) if len(ngrams) > 1 else ngrams[0]
        return (
            flat_ngrams,
            np.cumsum([0, *map(len, ngrams)]),
            np.array([entry[1] for entry in self.owners]),
        )

    def plausible_owners(self, passage: str) -> list[tuple[str, int, int, int]]:
        """Return candidate items for ``passage``. Their n-grams do not overlap, so an edit affects at most one."""
        is_missing = np.ones(1 << _NGRAM_HASH_BITS, bool)
        is_missing[_ngram_hashes(passage)] = False
        ngrams, offsets, max_edits = self._grams
        n_missing = np.diff(np.append(0, np.cumsum(is_missing[ngrams]))[offsets])
        return [self.owners[i] for i in np.flatnonzero(n_missing <= max_edits).tolist()]


class FuzzyMatcher:
    """Matches normalised, non-empty ``items``, allowing an edit distance up to ``error_percent`` of their length."""

    def __init__(self, items: Iterable[str], error_percent: int) -> None:
        self._pattern = cache(Pattern)
        get_ngrams = cache(lambda text: _ngram_hashes(text)[::_NGRAM_SIZE].copy())
        self._pieces = ahocorasick.Automaton()
        for text in items:
            max_edits = len(text) * error_percent // 100
            ends_by_segment = defaultdict(list)
            for start, end in itertools.pairwise(
                len(text) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                ends_by_segment[text[start:end]].append(end)
            for segment, ends in ends_by_segment.items():
                if segment not in self._pieces:
                    self._pieces.add_word(segment, _PatternSegment(get_ngrams))
                self._pieces.get(segment).owners.append(
                    (
                        text,
                        max_edits,
                        ends[-1] + max_edits,
                        len(text) - ends[0] + max_edits,
                    )
                )
        self._pieces.make_automaton()

    def matches(self, document: str) -> Iterator[tuple[str, int]]:
        """Yield each item found in a normalised document, with its minimum edit distance."""
        for (text, max_edits), regions in self._regions(document).items():
            # Merge overlapping regions so repetitive text is verified only once.
            merged = []
            for start, end in sorted(regions):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            distance = min(
                self._pattern(text).distance_within(document[start:end])
                for start, end in merged
            )
            if distance <= max_edits:
                yield text, distance

    def _regions(self, document: str) -> dict[tuple[str, int], list[tuple[int, int]]]:
        """Return the candidate regions to verify in a document, keyed by item text and maximum edit count."""
        # Group nearby hits of the same segment so they are checked together.
        hits = {}
        for end_index, segment in self._pieces.iter(document):
            hits.setdefault(
                (segment, end_index // sum(segment.reach)), [end_index + 1, 0]
            )[1] = (end_index + 1)

        regions = defaultdict(list)
        for (segment, _), (start_index, end_index) in hits.items():
            candidates = segment.owners
            if not all(candidate[:2] in regions for candidate in candidates):
                candidates = segment.plausible_owners(
                    document[
                        max(start_index - segment.reach[0], 0) : end_index
                        + segment.reach[1]
                    ]
                )
            for text, max_edits, before, after in candidates:
                regions[text, max_edits].append(
                    (max(start_index - before, 0), end_index + after)
                )
        return regions


def _scan(
    batches: Iterator[pa.RecordBatch], block: Broadcast, error_percent: int
) -> Iterator[pa.RecordBatch]:
    item_ids = defaultdict(set)
    for item_id, text in block.value:
        if text := normalise(text):
            item_ids[text].add(item_id)
    if not item_ids:
        return

    matcher = FuzzyMatcher(item_ids, error_percent)
    matches = (
        {
            "doc_id": doc_id,
            "item_id": item_id,
            "distance": distance,
            "length": len(item),
        }
        for doc_id, text in iter_rows(batches, "doc_id", "text")
        for item, distance in matcher.matches(normalise(text))
        for item_id in item_ids[item]
    )
    schema = pa.schema(
        dict.fromkeys(["doc_id", "item_id", "distance", "length"], pa.int64())
    )
    for batch in batch_by_size(matches, len, 1 << 16):
        yield pa.RecordBatch.from_pylist(batch, schema)


def find_benchmark_matches(
    documents_df: DataFrame,
    items_df: DataFrame,
    error_percent: int = 8,
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Match documents ``(doc_id, text)`` to the benchmark items ``(item_id, text)`` they contain.

    A match may have an edit distance of up to ``error_percent`` of the item's length. The result contains
    ``doc_id``, ``item_id``, the minimum ``distance``, and ``item_length``. Items of any length are searched.
    Very short items must match exactly and often match by chance; callers can use ``item_length`` to account
    for this. Items are broadcast sequentially in blocks of about ``block_bytes``.

    Items that are null or contain only whitespace and punctuation never match, nor do null or empty documents.
    Rows with a null ``doc_id`` are dropped, while a null ``item_id`` is preserved. Each pair is returned once even if
    either input has duplicates, and an empty input produces no rows. Other columns are ignored.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must lie from 0 to 99")
    spark = documents_df.sparkSession
    matches_path = f"{new_store_path(spark)}/matches"
    texts_df = spread(
        documents_df.select(F.col("doc_id").cast("long"), "text").dropna()
    )
    items_df = (
        items_df.select(F.col("item_id").cast("long"), "text").distinct().checkpoint()
    )

    n_blocks = (
        items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    for block_id in range(n_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        rows = items_df.filter(in_block & (F.length("text") > 0)).collect()
        block = spark.sparkContext.broadcast([tuple(row) for row in rows])
        scan = partial(_scan, block=block, error_percent=error_percent)
        texts_df.mapInArrow(scan, MATCHES_SCHEMA).write.parquet(
            f"{matches_path}/block={block_id}"
        )
        block.unpersist()

    return (
        spark.read.parquet(matches_path)
        .groupBy("doc_id", "item_id")
        .agg(F.min(F.struct("distance", "item_length")).alias("closest"))
        .select("doc_id", "item_id", "closest.*")
    )


def contaminated_documents(
    spark: SparkSession, sf_dir: str, error_percent: int = 8
) -> DataFrame:
    """Return each document's contamination flag, matched item count and minimum edit distance."""
    documents_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    match_stats_df = (
        find_benchmark_matches(documents_df, items_df, error_percent)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.min("distance").alias("min_distance"))
    )
    return (
        documents_df.select("doc_id")
        .join(match_stats_df, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "min_distance",
        )
    )
