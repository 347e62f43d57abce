"""Exact token counts, with large documents tokenized in parallel across tasks.

A large text is split into overlapping chunks, which are encoded independently with offsets. Tokens near a
chunk edge can be wrong, so adjacent chunks are spliced only at a *stable boundary*: the start of a word that
has the same offsets and tokens in both chunks and lies a safe distance from both edges.

A stable boundary is also a token boundary in the full text. The left chunk is correct up to it, because its
start is correct and the truncation is too far away to affect tokens before a complete word. The right chunk is
correct from it onward, because merges never cross a word start and pre-tokenization does not look behind one.
If an overlap has no stable boundary (e.g. inside a very long word), only that overlap is widened and its two
chunks are re-encoded. If it still has none once it covers a whole chunk, the two chunks are merged.
"""

from __future__ import annotations

import itertools
import os
import re
import sys
from bisect import bisect_left
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quartermill.llm.batches import batch_by_size, iter_rows, spread
from quartermill.operators.pruning import KeyFilter
from quartermill.sources.scratch import new_store_path

_OVERLAP_GROWTH_FACTOR = 8
_CHARACTERS_PER_CALL = 1 << 16
_CACHE_BYTES = 1 << 26
_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
# A chunk owns the characters from start to stop. Its first head_width characters overlap the previous chunk,
# and it also includes the first tail_width characters of the next chunk.
_LAYOUT_COLUMNS = ["start", "head_width", "stop", "tail_width"]
_CHUNK_LAYOUT_SCHEMA = ", ".join(
    ["digest string", *(f"{name} long" for name in _LAYOUT_COLUMNS)]
)
_ENCODED_CHUNK_SCHEMA = (
    f"{_CHUNK_LAYOUT_SCHEMA}, n long, head map<string,long>, tail map<string,long>"
)


class _JsonEncoder:
    """Encoder backed by a ``tokenizers`` JSON file. Word boundaries come from its pre-tokenizer."""

    def __init__(self, model_bytes: bytes) -> None:
        # Disable tokenizer threading, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.cut_reach = 4 + max(
            (len(token.content) for token in added_tokens), default=0
        )

        # A plain byte-level tokenizer always starts a word at a space that follows a non-whitespace
        # character, so for unchunked texts a task can cache the token count of each distinct word.
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._counts_by_word = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and (pre_tokenizer.use_regex, pre_tokenizer.add_prefix_space)
            == (True, False)
            and not any(" " in token.content or token.rstrip for token in added_tokens)
        )
        self._memo: dict[str, int] = {}
        self._memo_bytes = 0

    def count(self, texts: list[str]) -> list[int]:
        if not self._counts_by_word:
            return self._count_whole(texts)
        if self._memo_bytes > _CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        word_lists = [_SPACE_AFTER_WORD.split(text) for text in texts]
        first_word_counts = self._count_whole([words.pop(0) for words in word_lists])
        uncached_words = list(set().union(*word_lists).difference(self._memo))
        self._memo.update(
            zip(
                uncached_words,
                self._count_whole([f" {word}" for word in uncached_words]),
            )
        )
        self._memo_bytes += sum(map(sys.getsizeof, uncached_words))
        return [
            count + sum(map(self._memo.get, words))
            for count, words in zip(first_word_counts, word_lists)
        ]

    def _count_whole(self, texts: list[str]) -> list[int]:
        return [
            len(tokens)
            for tokens in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode(self, text: str) -> tuple[list[int], list[tuple[int, int]], list[int]]:
        """Return the ID, offsets and word index of each token."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return encoding.ids, encoding.offsets, encoding.word_ids


class _SentencePieceEncoder:
    """Encoder backed by a SentencePiece model. Each run of whitespace starts a new word."""

    cut_reach = 16

    def __init__(self, model_bytes: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model_bytes)

    def count(self, texts: list[str]) -> list[int]:
        return [len(tokens) for tokens in self._processor.encode(texts, num_threads=1)]

    def encode(self, text: str) -> tuple[list[int], list[tuple[int, int]], list[int]]:
        encoding = self._processor.encode_as_offset_mapping(text)
        piece_pairs = itertools.pairwise(encoding["pieces"])
        is_word_start = (
            piece[0] == "▁" and previous[-1] != "▁" for previous, piece in piece_pairs
        )
        return (
            encoding["ids"],
            encoding["offsets"],
            list(itertools.accumulate(is_word_start, initial=0)),
        )


def _load_encoder(vocabulary: Broadcast) -> _JsonEncoder | _SentencePieceEncoder:
    suffix, model_bytes = vocabulary.value
    return (
        _SentencePieceEncoder(model_bytes)
        if suffix == ".model"
        else _JsonEncoder(model_bytes)
    )


def _uniform_chunk_layout(
    length: int, stride: int, overlap: int
) -> Iterator[list[int]]:
    boundaries = [*range(0, max(length - overlap, 1), stride), length]
    for start, stop in itertools.pairwise(boundaries):
        yield [start, overlap if start else 0, stop, overlap if stop < length else 0]


def _encode_chunks(
    texts: DataFrame, vocabulary: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Encode the chunks listed in each text's ``layout``, or the whole text in uniform chunks if it is null."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            {
                "digest": digest,
                **dict(zip(_LAYOUT_COLUMNS, bounds)),
                "chunk": text[bounds[0] : bounds[2] + bounds[3]],
            }
            for digest, text, layout in iter_rows(batches, "digest", "text", "layout")
            for bounds in layout or _uniform_chunk_layout(len(text), stride, overlap)
        )
        yield from map(
            pa.RecordBatch.from_pylist,
            batch_by_size(chunks, lambda row: len(row["chunk"]), 1 << 22),
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load_encoder(vocabulary)
        overlap_type = pa.map_(pa.string(), pa.int64())
        int_fields = dict.fromkeys([*_LAYOUT_COLUMNS, "n"], pa.int64())
        schema = pa.schema(
            {
                "digest": pa.string(),
                **int_fields,
                "head": overlap_type,
                "tail": overlap_type,
            }
        )
        for digest, chunk, *bounds in iter_rows(
            batches, "digest", "chunk", *_LAYOUT_COLUMNS
        ):
            start, head_width, stop, tail_width = bounds
            ids, offsets, word_ids = encoder.encode(chunk)
            row = {
                "digest": digest,
                **dict(zip(_LAYOUT_COLUMNS, bounds)),
                "n": len(ids),
            }
            # Map each word in an overlap, keyed by its offsets and token IDs, to the number of preceding tokens.
            for side, overlap_start, width in (
                ("head", 0, head_width),
                ("tail", stop - start, tail_width),
            ):
                low = bisect_left(offsets, (overlap_start + encoder.cut_reach,), lo=1)
                high = bisect_left(
                    offsets, (overlap_start + width - encoder.cut_reach,)
                )
                word_starts = [
                    i for i in range(low, high) if word_ids[i] != word_ids[i - 1]
                ]
                row[side] = {
                    f"{offsets[begin][0] - overlap_start}-{offsets[end][0] - overlap_start}{ids[begin:end]}": begin
                    for begin, end in itertools.pairwise(word_starts)
                }
            yield pa.RecordBatch.from_pylist([row], schema)

    return (
        texts.mapInArrow(split_texts, f"{_CHUNK_LAYOUT_SCHEMA}, chunk string")
        .distinct()
        .mapInArrow(encode_batches, _ENCODED_CHUNK_SCHEMA)
    )


def _splice_chunks(chunks: DataFrame) -> DataFrame:
    """Add each chunk's ``share`` of its text's token count, or null if its tail has no stable boundary."""
    overlaps = chunks.withColumn(
        "next_head", F.lead("head").over(Window.partitionBy("digest").orderBy("start"))
    )
    overlaps = overlaps.withColumn(
        "word", F.get(F.array_intersect(F.map_keys("tail"), F.map_keys("next_head")), 0)
    )
    # Count this chunk's tokens up to the boundary, minus the next chunk's tokens before it, to avoid double counting.
    share = F.when(F.col("next_head").isNull(), F.col("n")).otherwise(
        F.try_element_at("tail", "word") - F.try_element_at("next_head", "word")
    )
    # Re-encoding a chunk can invalidate its other boundary, so unfinished texts keep all their head and tail maps.
    return (
        overlaps.select(*chunks.columns, share.alias("share"))
        .withColumn(
            "is_finished",
            F.every(F.col("share").isNotNull()).over(Window.partitionBy("digest")),
        )
        .withColumns(
            {
                side: F.when(~F.col("is_finished"), F.col(side))
                for side in ("head", "tail")
            }
        )
    )


def _widen_overlaps(unfinished: DataFrame) -> DataFrame:
    """Return the chunk layout for the next attempt, changing only the overlaps with no stable boundary."""
    text_window = Window.partitionBy("digest")
    ordered_window = text_window.orderBy("start")
    width = F.col("head_width")
    chunk_len = F.col("stop") - F.col("start")
    has_failed = F.col("has_failed")
    return (
        unfinished.withColumn(
            "has_failed",
            F.lag(F.col("share").isNull(), default=False).over(ordered_window),
        )
        .withColumn("length", F.max("stop").over(text_window))
        .filter(~has_failed | (width < chunk_len))
        .withColumn(
            "head_width",
            F.when(
                has_failed, F.least(width * _OVERLAP_GROWTH_FACTOR, chunk_len)
            ).otherwise(width),
        )
        .withColumn("stop", F.coalesce(F.lead("start").over(ordered_window), "length"))
        .withColumn("tail_width", F.lead("head_width", default=0).over(ordered_window))
        .select("digest", *_LAYOUT_COLUMNS)
    )


def _count_tokens_chunked(
    texts: DataFrame, vocabulary: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``digest`` for the given ``(digest, text)`` rows."""
    spark = texts.sparkSession
    scratch_path = new_store_path(spark)
    chunks = _encode_chunks(
        texts.withColumn("layout", F.lit(None)), vocabulary, stride, overlap
    )
    for attempt in itertools.count():
        _splice_chunks(chunks).write.parquet(f"{scratch_path}/attempt={attempt}")
        unfinished = spark.read.parquet(f"{scratch_path}/attempt={attempt}").filter(
            ~F.col("is_finished")
        )
        if unfinished.isEmpty():
            break
        next_chunks = _widen_overlaps(unfinished).join(
            unfinished.select(chunks.columns), ["digest", *_LAYOUT_COLUMNS], "left"
        )
        layout = F.collect_list(F.array(*_LAYOUT_COLUMNS)).alias("layout")
        retry_filter = KeyFilter(
            next_chunks.filter(F.col("n").isNull()).groupBy("digest").agg(layout),
            ["digest"],
            narrow=False,
        )
        retry_texts = (
            retry_filter.prune(texts)
            .dropDuplicates(["digest"])
            .join(retry_filter.rows, "digest")
        )
        chunks = next_chunks.filter(F.col("n").isNotNull()).union(
            _encode_chunks(retry_texts, vocabulary, stride, overlap)
        )
    finished = spark.read.parquet(scratch_path).filter(F.col("is_finished"))
    return (
        finished.groupBy("digest")
        .agg(F.sum("share").alias("n_tokens"))
        .hint("rebalance")
    )


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_size: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, excluding BOS, EOS and padding tokens.

    ``tokenizer_file`` is a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file on the driver.
    Texts larger than ``chunk_size`` bytes are split every ``chunk_size`` characters, with an initial
    overlap of ``overlap`` characters. Neither setting affects the counts.

    All rows are preserved and each count depends only on ``text``, so duplicate rows and nulls in other columns
    have no effect. Null or empty text has zero tokens. An existing ``n_tokens`` column is replaced, and empty
    input produces empty output.
    """
    if chunk_size < 1 or overlap < 1:
        raise ValueError("chunk_size and overlap must be positive")
    spark = documents.sparkSession
    path = Path(tokenizer_file)
    vocabulary = spark.sparkContext.broadcast((path.suffix, path.read_bytes()))

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _load_encoder(vocabulary)
        for texts in batches:
            text_batches = batch_by_size(
                (text.as_py() or "" for text in texts), len, _CHARACTERS_PER_CALL
            )
            yield pa.array(
                [count for batch in text_batches for count in encoder.count(batch)],
                pa.int64(),
            )

    documents = documents.drop("n_tokens")
    is_large = F.coalesce(F.octet_length("text"), F.lit(0)) > chunk_size
    small_docs = spread(documents.filter(~is_large)).withColumn(
        "n_tokens", count_tokens_udf("text")
    )
    large_docs = documents.filter(is_large).select(
        F.struct("*").alias("row"), F.sha2("text", 256).alias("digest")
    )
    counts = _count_tokens_chunked(
        large_docs.select("digest", "row.text"),
        vocabulary,
        max(chunk_size, overlap),
        overlap,
    )
    return small_docs.unionByName(
        large_docs.join(counts, "digest").select("row.*", "n_tokens")
    )


def document_token_counts(
    spark: SparkSession,
    sf_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the model's context ``limit``.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    # Compute the byte size up front so the text column is not shuffled in the join with the token counts.
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", n_bytes.alias("n_bytes")
    )
    return count_tokens(documents, tokenizer_file).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
