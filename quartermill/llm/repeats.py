"""Remove long repeated substrings using a run-length compressed suffix index.

A corpus-wide index does not fit on one machine, and matching every text against every shard's index is quadratic.
The text is therefore sharded by content so that identical substrings always land in the same shard:

1. Assign each *window* of ``min_bytes`` bytes an *anchor* (minimizer): the minimum hash of its n-grams.
   Identical windows have the same anchor. Consecutive windows with the same anchor form a *segment*.
2. Filter out windows whose anchor is unique, which eliminates most of the text using fingerprints alone.
   Deduplicate the remaining segments, extract their text and partition them by anchor.
3. Build the Burrows-Wheeler transform (BWT) of each shard, keeping only its runs and the suffix array samples
   at the run boundaries (the r-index of Gagie, Navarro and Prezza, 2018). Compute the matching statistics
   from the samples and flag the positions where they reach ``min_bytes``.
4. Join the resulting spans back to every occurrence of the segment.

A skewed anchor has more segments than fit in a shard, e.g. at the boundary of a widely quoted passage. It is
split by recursively treating its segments as texts and anchoring them on longer n-grams.

The same indexes can also report shorter repeats. The shorter length then determines the windows and anchors, and
each segment is extended so that its last window has ``min_bytes`` bytes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm.batches import batch_by_size, iter_rows, spread
from quartermill.operators.pruning import KeyFilter
from quartermill.sources.scratch import new_store_path

# About fifty short words. Shorter repeats are stock phrases and navigation lines rather than copied passages.
PASSAGE_BYTES = 250

_SPANS_TYPE = "array<struct<begin: long, end: long>>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Both sizes keep a task's arrays within the CPU cache.
_WINDOWS_PER_BATCH = 1 << 16
_SHARD_BYTES = 1 << 16
# Sentinel symbols for indexed text. The 256 byte values are offset to follow them.
_END, _SEPARATOR = 0, 1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Symbols must fit in 9 bits and end with a unique 0 sentinel."""
    length = len(symbols)
    bits = length.bit_length()
    positions = np.arange(length)
    padded = np.append(symbols, [_END] * 3).astype(np.int64)
    keys = padded[:-3] << 27 | padded[1:-2] << 18 | padded[2:-1] << 9 | padded[3:]
    ranks, prefix_len = np.empty(length, np.int64), 4
    while True:
        if 3 * bits < 64:
            # Packing the position into each key and sorting is several times faster than argsort.
            keys = np.sort(keys << bits | positions)
            order, keys = keys & (1 << bits) - 1, keys >> bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        differs = keys[1:] != keys[:-1]
        if differs.all():
            return order
        ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(differs)
        keys = ranks << bits
        keys[:-prefix_len] |= ranks[prefix_len:]
        prefix_len *= 2


class RunLengthIndex:
    """Run-length BWT index over a list of texts, with suffix array samples at both ends of each run."""

    def __init__(self, texts: list[bytes]) -> None:
        self.starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.symbols = np.frombuffer(b" ".join([*texts, b""]), np.uint8) + np.uint16(2)
        self.symbols[self.starts[1:] - 1] = _SEPARATOR
        self.symbols[-1] = _END

        suffixes = suffix_array(self.symbols)
        bwt = self.symbols[suffixes - 1]
        run_ends = np.flatnonzero(np.append(bwt[1:] != bwt[:-1], True))
        self.run_lengths = np.diff(run_ends, prepend=-1)
        self.first_samples = suffixes[run_ends - self.run_lengths + 1]
        self.last_samples = suffixes[run_ends]

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position, bounded by its text.

        A suffix's longest match is with one of its two neighbours in sorted order. Neighbours within a run
        are preceded by the same symbol, so their match continues one that began a position earlier. Only
        the samples at run boundaries start new matches. Those are compared directly, and a running maximum
        propagates the farthest match end along the text.
        """
        preceding, following, lcp = self._run_borders
        match_ends = np.arange(len(self.symbols))
        match_ends[preceding] = preceding + lcp
        match_ends[following] = np.maximum(match_ends[following], following + lcp)
        text_ends = np.repeat(self.starts[1:] - 1, np.diff(self.starts))
        return np.minimum(np.maximum.accumulate(match_ends), text_ends) - np.arange(
            len(match_ends)
        )

    def repeated_among(self, window_mask: np.ndarray, length: int) -> np.ndarray:
        """Flag positions in ``window_mask`` that start with the same ``length`` symbols as another such position.

        Between samples, a suffix's predecessor in sorted order advances with it and their match shrinks by one
        per step. These matches link identical windows, so following the links resolves them to the same root.
        """
        preceding, following, lcp = self._run_borders
        positions = np.arange(len(self.symbols))
        boundary_index = np.zeros(len(positions), np.int64)
        boundary_index[following] = np.arange(len(following))
        sample_positions = np.zeros(len(positions), np.int64)
        sample_positions[following] = following
        boundary = boundary_index[np.maximum.accumulate(sample_positions)]
        offsets = positions - following[boundary]
        roots = np.where(
            lcp[boundary] - offsets >= length, preceding[boundary] + offsets, positions
        )
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        return window_mask & (
            np.bincount(roots[window_mask], minlength=len(roots))[roots] > 1
        )

    @cached_property
    def _run_borders(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes before and after each run boundary, and their longest common prefix (LCP) length."""
        preceding = self.last_samples[:-1]
        following = self.first_samples[1:]
        return preceding, following, self._common_prefixes(preceding, following)

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = np.zeros(len(left), np.int64)
        pending = np.arange(len(left))
        width = 8
        while len(pending):
            windows = sliding_window_view(np.pad(self.symbols, (0, width)), width)
            differs = windows[(left + lcp)[pending]] != windows[(right + lcp)[pending]]
            has_mismatch = differs.any(1)
            lcp[pending] += np.where(has_mismatch, differs.argmax(1), width)
            pending, width = pending[~has_mismatch], 4 * width
        return lcp


def _compute_anchors(data: bytes, min_bytes: int, ngram_len: int) -> np.ndarray:
    """Compute each window's anchor. Both the n-gram hashes and their sliding minima are built by width doubling."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIER
    width = 8
    while step := min(width, ngram_len - width):
        hashes = (
            (hashes[:-step] ^ hashes[:-step] >> 29) + hashes[step:]
        ) * _HASH_MULTIPLIER
        width += step
    while step := min(width - ngram_len + 1, min_bytes - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes.view(np.int64)


def _fingerprint_segments(
    texts: DataFrame, short_len: int, long_len: int, ngram_len: int
) -> DataFrame:
    """Return the location, anchor and 128-bit digest of every segment, without its text."""

    def iter_segments(row_index: int, text: bytes) -> Iterator[tuple]:
        for offset in range(0, len(text) - short_len + 1, _WINDOWS_PER_BATCH):
            anchors = _compute_anchors(
                text[offset : offset + _WINDOWS_PER_BATCH + short_len - 1],
                short_len,
                ngram_len,
            )
            bounds = [
                0,
                *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
                len(anchors),
            ]
            for anchor, begin, end in zip(
                anchors[bounds[:-1]].tolist(), bounds, bounds[1:]
            ):
                # An anchor can only persist beyond its first window in periodic text.
                for start in range(
                    offset + begin, offset + end, short_len - ngram_len + 1
                ):
                    n_windows = min(offset + end - start, short_len - ngram_len + 1)
                    segment = text[start : start + n_windows + long_len - 1]
                    # Two windows in a segment can only match if the substring shared by all its windows recurs.
                    may_repeat = (
                        segment.find(segment[n_windows - 1 : short_len]) < n_windows - 1
                    )
                    digest = xxhash.xxh3_128_digest(segment, n_windows)
                    yield row_index, start, len(
                        segment
                    ), n_windows, anchor, digest, may_repeat

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        types = [
            pa.int32(),
            pa.int32(),
            pa.int32(),
            pa.int32(),
            pa.int64(),
            pa.binary(),
            pa.bool_(),
        ]
        names = [
            "key",
            "copies",
            "start",
            "length",
            "windows",
            "anchor",
            "digest",
            "may_repeat",
        ]
        for batch in batches:
            segments = (
                segment
                for i, text in enumerate(batch["data"])
                for segment in iter_segments(i, text.as_py())
            )
            while chunk := list(itertools.islice(segments, 1 << 15)):
                indices, *columns = map(pa.array, zip(*chunk), types)
                yield pa.record_batch(
                    [
                        batch["key"].take(indices),
                        batch["copies"].take(indices),
                        *columns,
                    ],
                    names,
                )

    key_type = texts.schema["key"].dataType.simpleString()
    segment_schema = "start int, length int, windows int, anchor long, digest binary, may_repeat boolean"
    return spread(texts).mapInArrow(
        fingerprint_partition, f"key {key_type}, copies int, {segment_schema}"
    )


def _find_segment_repeats(
    segments: DataFrame, short_len: int, long_len: int
) -> DataFrame:
    """Return spans ``(digest, level, begin, end)`` of repeated ``level``-byte substrings, using one index per shard."""

    def search_shard(shard: list[tuple]) -> Iterator[pa.RecordBatch]:
        # Index duplicated segments twice; the second entry represents all other copies.
        digests, _, n_windows, texts = zip(
            *shard, *(segment for segment in shard if segment[1] > 1)
        )
        index = RunLengthIndex(texts)
        repeat_masks = {long_len: index.matching_statistics() >= long_len}
        if short_len < long_len:
            # Beyond its own windows a segment overlaps the next segment, which must not count as a repeat.
            is_window = np.arange(len(index.symbols)) < np.repeat(
                index.starts[:-1] + n_windows, np.diff(index.starts)
            )
            repeat_masks[short_len] = index.repeated_among(is_window, short_len)
        for level, is_repeated in repeat_masks.items():
            bounds = np.flatnonzero(
                np.diff(is_repeated[: index.starts[len(shard)]], prepend=False)
            )
            segment_ids = np.searchsorted(index.starts, bounds[::2], "right") - 1
            begin, end = bounds.reshape(-1, 2).T - index.starts[segment_ids]
            spans = {
                "level": np.full(len(segment_ids), level),
                "begin": begin,
                "end": end - 1 + level,
            }
            yield pa.record_batch(
                {"digest": pa.array(digests, pa.binary()).take(segment_ids), **spans}
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches, "anchor", "digest", "copies", "windows", "data")
        groups = (
            [row[1:] for row in group]
            for _, group in itertools.groupby(rows, lambda row: row[0])
        )
        for shard in batch_by_size(
            groups,
            lambda group: sum(n * len(data) for _, n, _, data in group),
            _SHARD_BYTES,
        ):
            yield from search_shard([segment for group in shard for segment in group])

    # Indexing costs far more than reading, so set the partition count explicitly to prevent coalescing by size.
    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_anchor = segments.repartition(n_partitions, "anchor").sortWithinPartitions(
        "anchor"
    )
    return by_anchor.mapInArrow(
        search_partition, "digest binary, level long, begin long, end long"
    )


def _find_repeated_spans(
    texts: DataFrame, short_len: int, long_len: int, ngram_len: int, anchor_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans ``(key, level, begin, end)`` of repeats in texts ``(key, copies, data)``.

    ``level`` is the repeated substring length, either ``short_len`` or ``long_len``. The two may be equal.
    """
    spark = texts.sparkSession
    tmp_dir = new_store_path(spark)
    _fingerprint_segments(texts, short_len, long_len, ngram_len).write.parquet(
        f"{tmp_dir}/places"
    )
    locations = spark.read.parquet(f"{tmp_dir}/places")

    shared_anchors = (
        locations.groupBy("anchor")
        .agg(F.sum(F.col("copies") + F.col("may_repeat").cast("int")).alias("uses"))
        .filter(F.col("uses") > 1)
        .select("anchor")
    )
    KeyFilter(shared_anchors, ["anchor"], narrow=False).join(
        locations, "left_semi"
    ).write.parquet(f"{tmp_dir}/suspects")
    candidates = spark.read.parquet(f"{tmp_dir}/suspects")

    distinct_segments = (
        candidates.groupBy("anchor", "digest", "length", "windows")
        .agg(
            F.min(F.struct("key", "start")).alias("place"),
            F.sum("copies").alias("copies"),
        )
        .withColumn("copies", F.least("copies", F.lit(2)).cast("int"))
        .checkpoint()
    )
    skewed_anchors = (
        distinct_segments.groupBy("anchor")
        .agg((F.sum(F.col("length") * F.col("copies")) > anchor_bytes).alias("crowded"))
        .filter(F.col("crowded") & F.lit(ngram_len < long_len))
        .hint("rebalance")
    )
    source_filter = KeyFilter(
        distinct_segments.join(skewed_anchors, "anchor", "left")
        .groupBy("place.key")
        .agg(
            F.collect_list(
                F.struct(
                    "anchor",
                    "digest",
                    "copies",
                    "crowded",
                    "place.start",
                    "length",
                    "windows",
                )
            )
        )
        .toDF("key", "segments"),
        ["key"],
        narrow=False,
    )
    (
        source_filter.prune(texts.select("key", "data"))
        .dropDuplicates(["key"])
        .join(source_filter.rows, "key")
        .select("data", F.inline("segments"))
        .withColumn("data", F.substring("data", F.col("start") + 1, F.col("length")))
        .drop("start", "length")
        .write.parquet(f"{tmp_dir}/segments", compression="zstd")
    )
    segments = spark.read.parquet(f"{tmp_dir}/segments")

    spans = _find_segment_repeats(
        segments.filter(F.col("crowded").isNull()), short_len, long_len
    )
    skewed = segments.filter(F.col("crowded"))
    if not skewed.isEmpty():
        for level in {short_len, long_len}:
            trimmed_data = F.substring("data", 1, F.col("windows") + level - 1).alias(
                "data"
            )
            subtexts = skewed.select(
                F.col("digest").alias("key"), "copies", trimmed_data
            )
            spans = spans.union(
                _find_repeated_spans(
                    subtexts,
                    level,
                    level,
                    level - (level - ngram_len) // 8,
                    anchor_bytes,
                )
            )
    return (
        candidates.join(spans, "digest")
        .withColumns(
            {bound: F.col("start") + F.col(bound) for bound in ("begin", "end")}
        )
        .select("key", "level", "begin", "end")
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    whole_characters: bool = True,
    anchor_bytes: int = 2_000_000,
    report_bytes: int | None = None,
) -> DataFrame:
    """Remove from each ``text`` every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Matches never cross documents.
    Adds or replaces three columns: ``removed``, the maximal spans ``(begin, end)`` as UTF-8 byte offsets;
    ``remainder``, the remaining bytes; and ``repeated``, the spans that a threshold of ``report_bytes`` (default
    ``min_bytes``) would remove. With ``whole_characters``, spans expand to character boundaries so that the
    remainder can be cast to a string. ``anchor_bytes`` limits the shard size and does not affect the result.

    Every row is kept and treated as a separate document, even if its ``doc_id`` is null or duplicated, so
    duplicate rows count as repeats of each other. Null text is treated as empty, texts may have any length, and
    empty input produces empty output.
    """
    report_bytes = report_bytes or min_bytes
    if not 8 <= report_bytes <= min_bytes:
        raise ValueError(
            "both lengths must be 8 at least, and report_bytes must not exceed min_bytes"
        )
    texts = documents.drop("removed", "remainder", "repeated").select(
        F.struct("*").alias("row"),
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"),
    )
    data = F.col("row.text").cast("binary")
    eligible_texts = texts.filter(F.length(data) >= report_bytes).select(
        "key", F.lit(1).alias("copies"), data.alias("data")
    )
    spans = (
        _find_repeated_spans(
            eligible_texts,
            report_bytes,
            min_bytes,
            max(report_bytes // 5, 8),
            anchor_bytes,
        )
        .groupBy("key")
        .agg(
            F.flatten(
                F.sort_array(F.collect_set(F.array("level", "begin", "end")))
            ).alias("spans")
        )
    )

    def remove_spans(
        text: bytes | None, spans: list[int] | None
    ) -> tuple[list, bytes | None, list]:
        if spans is None:
            return [], None, []
        spans_by_level = {min_bytes: [], report_bytes: []}
        for merged, begin, end in zip(
            map(spans_by_level.get, spans[::3]), spans[1::3], spans[2::3]
        ):
            while whole_characters and begin > 0 and text[begin] & 0xC0 == 0x80:
                begin -= 1
            while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
                end += 1
            if merged and begin <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(merged[-1][1], end)
            else:
                merged.append((begin, end))
        bounds = [
            0,
            *itertools.chain.from_iterable(spans_by_level[min_bytes]),
            len(text),
        ]
        remainder = b"".join(
            text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2])
        )
        return spans_by_level[min_bytes], remainder, spans_by_level[report_bytes]

    @F.arrow_udf(f"removed {_SPANS_TYPE}, remainder binary, repeated {_SPANS_TYPE}")
    def remove_spans_udf(batch: pa.Array, spans: pa.Array) -> pa.Array:
        spans_type = pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()}))
        results = [
            remove_spans(text.as_py(), text_spans.as_py())
            for text, text_spans in zip(batch, spans)
        ]
        return pa.array(
            results,
            pa.struct(
                {
                    "removed": spans_type,
                    "remainder": pa.binary(),
                    "repeated": spans_type,
                }
            ),
        )

    # Only texts that contain a repeat are shuffled for the join and passed to the Python UDF.
    remainder = F.coalesce("cut.remainder", data, F.lit(b""))
    return (
        KeyFilter(spans, ["key"], narrow=False)
        .join(texts, "left")
        .withColumn(
            "cut", remove_spans_udf(F.when(F.col("spans").isNotNull(), data), "spans")
        )
        .select("row.*", "cut.removed", remainder.alias("remainder"), "cut.repeated")
    )


def repeated_passages(
    spark: SparkSession,
    sf_dir: str,
    min_bytes: int = 400,
    passage_bytes: int = PASSAGE_BYTES,
) -> DataFrame:
    """Return each document's repeated byte counts and a digest of the remaining bytes.

    A copied fifty-word passage may be shorter than ``min_bytes``, in which case it is not removed. The last two
    columns therefore report how many bytes are in repeats of at least ``passage_bytes``, and whether there are any.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    n_repeated = F.aggregate(
        "repeated",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["begin"],
    )
    deduped = remove_repeats(
        documents,
        min_bytes,
        whole_characters=False,
        report_bytes=min(passage_bytes, min_bytes),
    )
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("remainder")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
        n_repeated.alias("n_passage_bytes"),
        (F.size("repeated") > 0).alias("has_repeated_passage"),
    )
