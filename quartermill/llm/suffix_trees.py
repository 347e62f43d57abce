"""Remove passages that appear in an earlier document, using suffix trees partitioned by prefix.

A corpus-wide suffix tree does not fit on one machine. However, suffixes that share a prefix form an independent
subtree, and the prefix can be extended until that subtree fits in a task (Mansour et al., 2011).

1. Sample suffixes to keep the tree sparse. Each *window* of ``min_words`` words selects the suffix starting in it
   whose leading n-gram, or *stem*, has the smallest hash (the minimizer). Identical windows make the same
   selection, so no duplicate is missed. Consecutive windows that select the same suffix form its *passage*.
2. Filter out suffixes whose stem is not selected by any other document, using fingerprints alone. Deduplicate
   the remaining passages and extract their text.
3. Group the suffixes by prefixes of 1, 2, 4, ... words and assign each the shortest prefix whose group is small
   enough. Suffixes that start with a common phrase get a long prefix, while rare ones get a single word.
4. Build each group's subtree from the actual words. A deep internal node holds the occurrences of a right-maximal
   repeat. Extending it to the left gives the maximal repeats, and from those the earliest document containing
   each window.

A stem that is still skewed at full length, e.g. at the boundary of a widely quoted passage, is processed again
with every window as a suffix. Those prefixes can grow until a group contains a single window.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm.batches import batch_by_size, iter_rows, spread
from quartermill.llm.words import (
    BATCH_BYTES,
    TokenizedTexts,
    remove_word_spans,
    normalise_whitespace,
)
from quartermill.operators.pruning import KeyFilter
from quartermill.sources.scratch import new_store_path

SPAN_TYPE = "struct<begin: long, end: long, first_doc_id: long>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Groups are split further than memory requires, down to this size, so that each task gets several.
_MIN_GROUP_BYTES = 1 << 16
_GROUPS_PER_TASK = 4


class Subtree:
    """Compressed trie of word sequences, given as the rows of a matrix of word ids.

    ``leaves`` stores the leaves in left-to-right order. ``branches`` stores the depth at which each leaf diverges
    from the previous one, i.e. the length of their longest common prefix.
    """

    def __init__(self, sequences: np.ndarray) -> None:
        sort_keys = (
            np.ascontiguousarray(sequences).view(f"S{sequences[0].nbytes}").ravel()
        )
        self.leaves = np.argsort(sort_keys)
        matches = sequences[self.leaves[1:]] == sequences[self.leaves[:-1]]
        self.branches = np.append(0, np.logical_and.accumulate(matches, 1).sum(1))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of the shallowest node at least ``depth`` words deep on each sequence's path."""
        nodes = np.empty(len(self.leaves), np.int64)
        nodes[self.leaves] = np.cumsum(self.branches < depth)
        return nodes


def sample_suffixes(
    words: TokenizedTexts, hashes: np.ndarray, min_words: int, stem_words: int
) -> tuple[np.ndarray, ...]:
    """Return the passage start, suffix start, exclusive passage end and stem hash of each sampled suffix."""
    stems, width = hashes, 1
    while step := min(width, stem_words - width):
        stems = (stems[:-step] ^ stems[:-step] >> 29) * _HASH_MULTIPLIER + stems[step:]
        width += step
    # Pack each stem's position into the low 32 bits so the minimum also gives its location. Ties go to the leftmost.
    minimizers = stems >> 32 << 32 | np.arange(len(stems), dtype=np.uint64)
    while step := min(width - stem_words + 1, min_words - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step

    windows = np.flatnonzero(words.places + min_words <= words.counts[words.owners])
    samples = (minimizers[windows] & 0xFFFFFFFF).astype(np.int64)
    is_first = np.diff(samples, prepend=-1) != 0
    is_last = np.diff(samples, append=-1) != 0
    return (
        windows[is_first],
        samples[is_first],
        windows[is_last] + min_words,
        stems[samples[is_first]].view(np.int64),
    )


def _fingerprint_suffixes(
    texts: DataFrame, min_words: int, stem_words: int
) -> DataFrame:
    """Fingerprint each sampled suffix, omitting its text. Its passage begins ``lead`` words earlier, at ``start``."""
    metadata = texts.drop("data")

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.drop_columns(["data"])
            for chunk in batch_by_size(
                (text.as_py() for text in batch["data"]), len, BATCH_BYTES
            ):
                words = TokenizedTexts(chunk)
                hashes = words.hashes()
                begins, suffix_starts, ends, stems = sample_suffixes(
                    words, hashes, min_words, stem_words
                )
                passages = map(
                    hashes.__getitem__, map(slice, begins.tolist(), ends.tolist())
                )
                source_rows = rows.take(words.owners[begins])
                rows = rows.slice(len(chunk))
                yield pa.record_batch(
                    dict(zip(source_rows.schema.names, source_rows.columns))
                    | {
                        "start": words.places[begins],
                        "lead": suffix_starts - begins,
                        "offset": words.begins[begins],
                        "n_bytes": words.ends[ends - 1] - words.begins[begins],
                        "stem": stems,
                        "digest": pa.array(
                            map(xxhash.xxh3_128_digest, passages), pa.binary()
                        ),
                    }
                )

    suffix_schema = (
        "start long, lead long, offset long, n_bytes long, stem long, digest binary"
    )
    return texts.mapInArrow(
        fingerprint_partition,
        f"{metadata.schema.toNullable().toDDL()}, {suffix_schema}",
    )


def _split_by_prefix(
    passages: DataFrame, n_prefixes: int, group_bytes: int
) -> DataFrame:
    """Assign each suffix the shortest of its ``prefixes`` whose group is small enough, or flag it as ``crowded``."""
    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_bytes = (passages.agg(F.sum("n_bytes")).first()[0] or 0) // (
        n_partitions * _GROUPS_PER_TASK
    )
    skewed = KeyFilter(
        passages.select("n_bytes", F.explode("prefixes").alias("prefix"))
        .groupBy("prefix")
        .agg(
            (
                F.sum("n_bytes") > min(group_bytes, max(target_bytes, _MIN_GROUP_BYTES))
            ).alias("crowded")
        )
        .filter(F.col("crowded")),
        ["prefix"],
    )
    passages = passages.withColumns({"prefix": F.lit(0), "crowded": F.lit(True)})
    for i in range(n_prefixes):
        next_prefix = F.when(F.col("crowded"), F.col("prefixes")[i]).otherwise(
            F.col("prefix")
        )
        passages = (
            passages.withColumn("prefix", next_prefix)
            .drop("crowded")
            .join(skewed.rows, "prefix", "left")
        )
    return passages.drop("prefixes")


def find_earliest_documents(
    passages: list[bytes], leads: np.ndarray, doc_ids: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the smallest document id containing each window, with a row per passage and a column per window.

    A window with ``lead`` words before its suffix falls under the node at depth ``min_words - lead``. That node's
    leaves contain the same window if their left contexts also match, which is checked with a trie of the reversed
    contexts. Columns beyond a passage's last window are padded with the maximum int64 value.
    """
    words = TokenizedTexts(passages)
    positions = leads[:, None] + np.arange(-min_words, min_words)
    in_bounds = (positions >= 0) & (positions < words.counts[:, None])
    context = np.where(
        in_bounds, words.ids.take(words.starts[:, None] + positions, mode="clip"), -1
    )
    suffix_tree = Subtree(context[:, min_words:])
    left_tree = Subtree(context[:, min_words - 1 :: -1])

    earliest = np.full((len(passages), leads.max() + 1), np.iinfo(np.int64).max)
    for lead in range(leads.max() + 1):
        leaves = np.flatnonzero(
            (leads >= lead) & (words.counts - leads >= min_words - lead)
        )
        nodes = suffix_tree.nodes_at(min_words - lead) * (
            len(passages) + 1
        ) + left_tree.nodes_at(lead)
        _, group_ids = np.unique(nodes[leaves], return_inverse=True)
        min_doc_ids = np.full(len(leaves), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids[leaves])
        earliest[leaves, leads[leaves] - lead] = min_doc_ids[group_ids]
    return earliest


def _search_subtrees(passages: DataFrame, min_words: int) -> DataFrame:
    """Return passage spans ``(digest, begin, end, earliest)`` that occur in a document before ``last_doc``."""

    def search_batch(rows: list[tuple]) -> pa.RecordBatch:
        digests, first_docs, last_docs, leads, texts = zip(*rows)
        earliest = find_earliest_documents(
            texts, np.array(leads), np.array(first_docs), min_words
        )
        is_repeat = earliest < np.array(last_docs)[:, None]
        is_boundary = np.pad(
            earliest[:, 1:] != earliest[:, :-1], ((0, 0), (1, 1)), constant_values=True
        )
        passage_ids, first = np.nonzero(is_repeat & is_boundary[:, :-1])
        _, last = np.nonzero(is_repeat & is_boundary[:, 1:])
        spans = {
            "begin": first,
            "end": last + min_words,
            "earliest": earliest[passage_ids, first],
        }
        return pa.record_batch(
            {"digest": pa.array(digests, pa.binary()).take(passage_ids), **spans}
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(
            batches, "prefix", "digest", "first_doc", "last_doc", "lead", "data"
        )
        groups = (
            [row[1:] for row in group]
            for _, group in itertools.groupby(rows, itemgetter(0))
        )
        # Batch small subtrees together under a single root.
        for group_batch in batch_by_size(
            groups, lambda group: sum(len(row[-1]) for row in group), BATCH_BYTES
        ):
            yield search_batch([row for group in group_batch for row in group])

    # Building trees costs far more than reading, so set the partition count explicitly to prevent coalescing by size.
    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_prefix = passages.repartition(n_partitions, "prefix").sortWithinPartitions(
        "prefix"
    )
    return by_prefix.mapInArrow(
        search_partition, "digest binary, begin long, end long, earliest long"
    )


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, stem_words: int, group_bytes: int
) -> DataFrame:
    """Return duplicate spans ``(key, begin, end, earliest)`` in texts ``(key, first_doc, last_doc, data)``.

    Each text occurs in ``first_doc``, ``last_doc`` and possibly documents in between. Each span first occurs in
    document ``earliest``, which precedes ``last_doc``. Spans may overlap.
    """
    spark = texts.sparkSession
    tmp_dir = new_store_path(spark)
    _fingerprint_suffixes(texts, min_words, stem_words).write.parquet(
        f"{tmp_dir}/suffixes"
    )
    suffixes = spark.read.parquet(f"{tmp_dir}/suffixes")

    doc_range_aggs = F.min("first_doc").alias("first_doc"), F.max("last_doc").alias(
        "last_doc"
    )
    shared_stems = (
        suffixes.groupBy("stem")
        .agg(*doc_range_aggs)
        .filter(F.col("first_doc") < F.col("last_doc"))
    )
    candidates = KeyFilter(shared_stems.select("stem"), ["stem"], narrow=False).join(
        suffixes, "left_semi"
    )
    candidates.drop("stem").write.parquet(f"{tmp_dir}/shared")
    candidates = spark.read.parquet(f"{tmp_dir}/shared")

    source_filter = KeyFilter(
        candidates.groupBy("digest", "lead")
        .agg(
            *doc_range_aggs, F.min(F.struct("key", "offset", "n_bytes")).alias("place")
        )
        .select("*", "place.*")
        .groupBy("key")
        .agg(
            F.collect_list(
                F.struct("digest", "lead", "first_doc", "last_doc", "offset", "n_bytes")
            ).alias("cuts")
        ),
        ["key"],
        narrow=False,
    )
    lengths = sorted(
        {min(1 << power, stem_words) for power in range(stem_words.bit_length() + 1)}
    )
    prefixes = [
        F.xxhash64(F.lit(length), F.slice("words", F.col("lead") + 1, length))
        for length in lengths
    ]
    (
        source_filter.prune(texts.select("key", "data"))
        .dropDuplicates(["key"])
        .join(source_filter.rows, "key")
        .select("data", F.inline("cuts"))
        .withColumn("data", F.substring("data", F.col("offset") + 1, F.col("n_bytes")))
        .withColumn("words", F.split(F.col("data").cast("string"), r"\s+"))
        .withColumn("prefixes", F.array(*prefixes))
        .drop("offset", "words")
        .write.parquet(f"{tmp_dir}/passages", compression="zstd")
    )
    passages = _split_by_prefix(
        spark.read.parquet(f"{tmp_dir}/passages"), len(lengths), group_bytes
    )

    skewed = passages.filter(F.col("crowded")).select(
        F.col("digest").alias("key"), "first_doc", "last_doc", "data"
    )
    if stem_words == min_words or skewed.isEmpty():
        spans = _search_subtrees(passages, min_words)
    else:
        spans = _search_subtrees(
            passages.filter(F.col("crowded").isNull()), min_words
        ).union(_find_duplicate_spans(skewed, min_words, min_words, group_bytes))
    return (
        candidates.join(spans, "digest")
        .filter(F.col("earliest") < F.col("last_doc"))
        .withColumns(
            {bound: F.col("start") + F.col(bound) for bound in ("begin", "end")}
        )
        .select("key", "begin", "end", "earliest")
    )


def remove_duplicate_passages(
    documents: DataFrame, min_words: int = 50, group_bytes: int = 1 << 23
) -> DataFrame:
    """Remove from each ``text`` every window of ``min_words`` words found in a document with a smaller ``doc_id``.

    The first document keeps its copy, and repeats within a single document are kept. Windows are matched against
    the original input rather than the deduplicated text, ignoring whitespace differences. Adds or replaces two
    columns: ``removed`` lists the maximal word spans ``[begin, end)``, each with the ``first_doc_id`` containing
    one of its windows, and ``remainder`` is the text without those spans. ``group_bytes`` limits the passage bytes
    per subtree and does not affect the result.

    All rows and other columns are preserved, and empty input produces empty output. Null text is treated as empty.
    Rows with the same id are not deduplicated against each other, so duplicate rows get identical results. Rows
    with a null id are excluded from matching. Each text must fit in a task's memory, at about 150 bytes per word.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    doc_id = F.col("doc_id").cast("long")
    rows = spread(documents.drop("removed", "remainder")).select(
        F.struct("*").alias("row"),
        F.struct(doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash")).alias(
            "key"
        ),
    )
    data = F.col("row.text").cast("binary")
    texts = (
        rows.select("key", "key.doc_id", "key.doc_id", data)
        .toDF("key", "first_doc", "last_doc", "data")
        .dropna()
    )
    spans = (
        _find_duplicate_spans(texts, min_words, max(min_words // 3, 1), group_bytes)
        .groupBy("key")
        .agg(
            F.flatten(
                F.sort_array(F.collect_set(F.array("begin", "end", "earliest")))
            ).alias("spans")
        )
    )

    def remove_spans(
        text: bytes, spans: list[int]
    ) -> tuple[list[tuple[int, int, int]], bytes]:
        removed = []
        for begin, end, earliest in zip(spans[::3], spans[1::3], spans[2::3]):
            if removed and begin <= removed[-1][1]:
                begin, prev_end, prev_earliest = removed.pop()
                end = max(end, prev_end)
                earliest = min(earliest, prev_earliest)
            removed.append((begin, end, earliest))
        return removed, remove_word_spans(text, [span[:2] for span in removed])

    @F.arrow_udf(f"removed array<{SPAN_TYPE}>, remainder binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        span_type = pa.struct(
            dict.fromkeys(["begin", "end", "first_doc_id"], pa.int64())
        )
        results = [
            remove_spans(text.as_py(), s) if s else ([], None)
            for text, s in zip(texts, spans.to_pylist())
        ]
        return pa.array(
            results,
            pa.struct({"removed": pa.list_(span_type), "remainder": pa.binary()}),
        )

    # Only texts with spans to remove are shuffled for the join and passed to the Python UDF.
    remainder = F.coalesce(F.col("cut.remainder").cast("string"), "row.text", F.lit(""))
    return (
        KeyFilter(spans, ["key"], narrow=False)
        .join(rows, "left")
        .withColumn(
            "cut", remove_spans_udf(F.when(F.col("spans").isNotNull(), data), "spans")
        )
        .select("row.*", "cut.removed", remainder.alias("remainder"))
    )


def seen_passages(spark: SparkSession, sf_dir: str, min_words: int = 50) -> DataFrame:
    """Return each document's count of words duplicated from earlier documents and a digest of the remaining words."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["begin"],
    )
    n_spaces = F.octet_length("kept") - F.octet_length(F.replace("kept", F.lit(" ")))
    return (
        remove_duplicate_passages(documents, min_words)
        .withColumns(
            {"kept": normalise_whitespace("remainder"), "n_removed": n_removed}
        )
        .select(
            "doc_id",
            (F.col("n_removed") + n_spaces + (F.col("kept") != "").cast("int")).alias(
                "n_words"
            ),
            "n_removed",
            F.sha2("kept", 256).alias("kept_sha256"),
        )
    )
