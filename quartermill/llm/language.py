"""Language identification with interpolated Kneser-Ney character models.

Spark counts the character n-grams in all labelled text and fits a smoothed model per language
(Chen and Goodman, 1998). Models are stored as sorted arrays of n-gram hashes for vectorized lookups.
Each text is assigned the language with the lowest per-character cross-entropy. It is *rejected* if even
that exceeds a threshold calibrated on held-out texts, as happens with unknown languages or noise.

Models are not pruned. They are encoded as *patterns*, such as ``*the`` for an n-gram and ``*th*`` for its
context, so a character's cost is the sum of the bits of all matching patterns. Because costs are additive,
models too large for one broadcast can be applied shard by shard with the same result.

Text is normalized by lowercasing it and collapsing each run of non-letters into a single space.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.llm.batches import batch_by_size, iter_rows, spread
from quartermill.sources.scratch import ensure_checkpoint_dir

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE_CODE_POINT = ord(" ")
# Matches any character in a pattern. It is not a letter, so it never appears in an n-gram.
_WILDCARD = "*"
# Approximate number of Unicode letters. The lowest order is interpolated with a uniform distribution over them.
_ALPHABET_SIZE = 1 << 17
_CHARS_PER_BATCH = 1 << 20
# One fold of the labelled texts is held out to calibrate the rejection threshold.
_CALIBRATION_FOLDS = 10
# Below roughly this many characters, sampling noise affects cross-entropy more than the type of text does.
_STEADY_LENGTH = 500


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points."""
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class CharacterModel:
    """Sorted pattern hashes and their costs in bits for one language in one shard."""

    hashes: np.ndarray
    bits: np.ndarray

    @classmethod
    def from_patterns(cls, patterns: pd.DataFrame, order: int) -> CharacterModel:
        """Build a model from the ``pattern`` and ``bits`` columns."""
        code_points = (
            patterns["pattern"]
            .to_numpy()
            .astype(f"U{order}")
            .view(np.uint32)
            .reshape(-1, order)
        )
        hashes = _hash_ngrams(code_points)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], patterns["bits"].to_numpy()[sort_indices])

    def bits_of(self, query_hashes: np.ndarray) -> np.ndarray:
        """Look up the cost in bits of each hash, returning 0 for missing patterns."""
        indices = np.minimum(
            np.searchsorted(self.hashes, query_hashes), len(self.hashes) - 1
        )
        return np.where(self.hashes[indices] == query_hashes, self.bits[indices], 0)


def ngram_costs(
    ngrams: np.ndarray, models: Iterable[CharacterModel]
) -> list[np.ndarray]:
    """Return each n-gram's cost in bits under each model, summed over all matching patterns."""
    contexts = ngrams.copy()
    contexts[:, -1] = ord(_WILDCARD)
    hashes = []
    for patterns in (ngrams.copy(), contexts):
        for position in range(ngrams.shape[1]):
            hashes.append(_hash_ngrams(patterns))
            patterns[:, position] = ord(_WILDCARD)
    # Deduplicate and sort the hashes to keep lookups cache-friendly even for large models.
    pattern_ids, unique_hashes = pd.factorize(np.concatenate(hashes), sort=True)
    return [
        model.bits_of(unique_hashes)[pattern_ids].reshape(len(hashes), -1).sum(0)
        for model in models
    ]


@dataclass(frozen=True)
class ShardedModels:
    """Broadcast models for the sorted ``languages``. Each shard maps a language to its ``CharacterModel`` arrays."""

    order: int
    languages: list[str]
    shards: list[Broadcast]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted models, each language's baseline cross-entropy in bits, and the tolerance allowed above it."""

    models: ShardedModels
    usual_bits: dict[str, float]
    tolerance: float


def _iter_ngram_batches(
    texts: Iterable[str | None], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of distinct n-grams, along with the n-gram index and text index of each occurrence."""

    def iter_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for text_id, text in enumerate(texts):
            code_points = np.frombuffer(
                f"{' ' * (order - 1)}{text or ''} ".lower().encode("utf-32-le"),
                np.uint32,
            )
            is_letter = np.char.isalpha(code_points.view("U1"))
            keep_mask = is_letter.copy()
            keep_mask[1:] |= is_letter[:-1]
            keep_mask[: order - 1] = True
            code_points = np.where(
                is_letter, code_points, np.uint32(_SPACE_CODE_POINT)
            )[keep_mask]
            for start in range(0, len(code_points) - order + 1, _CHARS_PER_BATCH):
                yield text_id, code_points[start : start + _CHARS_PER_BATCH + order - 1]

    for batch in batch_by_size(
        iter_chunks(), lambda chunk: len(chunk[1]), _CHARS_PER_BATCH
    ):
        text_ids, chunks = zip(*batch)
        lengths = np.array([len(chunk) for chunk in chunks])
        windows = sliding_window_view(np.concatenate(chunks), order)
        cross_chunk_starts = (
            np.cumsum(lengths[:-1])[:, None] - np.arange(1, order)
        ).ravel()
        starts = np.delete(np.arange(len(windows)), cross_chunk_starts)
        ngram_ids, unique_hashes = pd.factorize(
            _hash_ngrams(windows)[starts], size_hint=1 << 15
        )
        ngram_starts = np.empty(len(unique_hashes), np.int64)
        ngram_starts[ngram_ids] = starts
        yield windows[ngram_starts], ngram_ids, np.repeat(text_ids, lengths - order + 1)


def _cost_in_shard(shard: Broadcast, languages: list[str], order: int) -> Column:
    """Score ``text`` against one shard, returning a struct of per-language ``bits`` and the normalized ``length``."""

    @F.arrow_udf("bits array<double>, length long")
    def score_texts(texts: pa.Array) -> pa.Array:
        models = {
            languages.index(lang): CharacterModel(**arrays)
            for lang, arrays in shard.value.items()
        }
        bits = np.zeros((len(texts), len(languages)))
        lengths = np.zeros(len(texts), np.int64)
        for ngrams, ngram_ids, text_ids in _iter_ngram_batches(
            (text.as_py() for text in texts), order
        ):
            lengths += np.bincount(text_ids, minlength=len(texts))
            for lang_index, costs in zip(models, ngram_costs(ngrams, models.values())):
                bits[:, lang_index] += np.bincount(
                    text_ids, costs[ngram_ids], len(texts)
                )
        bits_by_text = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(languages), bits.ravel()
        )
        return pa.StructArray.from_arrays(
            [bits_by_text, pa.array(lengths)], ["bits", "length"]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and score every text twice.
    return score_texts.asNondeterministic()("text")


def _predict_best_language(documents: DataFrame, models: ShardedModels) -> DataFrame:
    """Return each document as ``row`` with its ``best`` match: ``lang``, per-character ``bits``, ``score``, ``length``."""
    row = F.struct("*").alias("row")
    costs = [
        _cost_in_shard(shard, models.languages, models.order).alias("cost")
        for shard in models.shards
    ]
    if len(costs) == 1:
        scored = documents.select(row, costs[0]).select("row", "cost.*")
    else:
        # Score each shard in a separate pass so that a task holds only one shard in memory.
        digest = F.sha2("text", 256).alias("digest")
        shard_dfs = [
            documents.select(digest, F.lit(i).alias("shard"), cost)
            for i, cost in enumerate(costs)
        ]
        # Sum in shard order to keep floating-point rounding deterministic.
        partial_costs = F.sort_array(F.collect_list(F.struct("shard", "cost.bits")))
        zeros = F.array_repeat(F.lit(0.0), len(models.languages))
        total = F.aggregate(
            partial_costs,
            zeros,
            lambda acc, x: F.zip_with(acc, x["bits"], lambda a, b: a + b),
        )
        totals = (
            reduce(DataFrame.union, shard_dfs)
            .dropDuplicates(["digest", "shard"])
            .groupBy("digest")
            .agg(total.alias("bits"), F.max("cost.length").alias("length"))
            .hint("rebalance")
        )
        scored = documents.select(row, digest).join(totals, "digest", "left")

    length = F.col("length")
    min_bits = F.col("fewest")
    # Characters are not independent, so assume evidence grows only with the square root of the length.
    odds = F.aggregate(
        "bits",
        F.lit(0.0),
        lambda acc, bits: acc + F.pow(2.0, (min_bits - bits) / F.sqrt(length)),
    )
    best_position = F.array_position("bits", min_bits).cast("int")
    best = F.struct(
        F.element_at(
            F.lit(models.languages).cast("array<string>"), best_position
        ).alias("lang"),
        (min_bits / length).alias("bits"),
        (1 / odds).alias("score"),
        length,
    )
    return scored.withColumn("fewest", F.array_min("bits")).select(
        "row", F.when((length > 0) & min_bits.isNotNull(), best).alias("best")
    )


def _lookup_by_language(values: dict[str, float], lang_col: str) -> Column:
    """Look up the value for the language in ``lang_col``, returning null if it is missing."""
    lookup_map = F.create_map(
        *(F.lit(part) for entry in values.items() for part in entry)
    )
    return F.try_element_at(lookup_map.cast("map<string,double>"), lang_col)


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams, grouped by ``lang`` and ``calibrates``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_by_key = defaultdict(list)
            for row, key in enumerate(iter_rows([batch], "lang", "calibrates")):
                rows_by_key[key].append(row)
            for (lang, is_calibration), rows in rows_by_key.items():
                for ngrams, ngram_ids, _ in _iter_ngram_batches(
                    (batch["text"][row].as_py() for row in rows), order
                ):
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "calibrates": pa.repeat(is_calibration, len(ngrams)),
                            "gram": ngrams.view(f"U{order}").ravel().tolist(),
                            "n": np.bincount(ngram_ids),
                        }
                    )

    return (
        labelled.mapInArrow(
            count_partition, "lang string, calibrates boolean, gram string, n long"
        )
        .groupBy("lang", "calibrates", "gram")
        .agg(F.sum("n").alias("n"))
    )


def _kneser_ney(counts: DataFrame, order: int, discount: float) -> DataFrame:
    """Apply Kneser-Ney smoothing and return ``(lang, pattern, bits)`` for every n-gram and context.

    Lower orders use continuation counts (the number of distinct preceding characters). A context pattern adds
    the cost of backing off to the next lower order. An observed n-gram subtracts the bits saved by its own count.
    """
    ngrams = (
        counts.withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(order))))
        .groupBy(
            "lang",
            F.right("gram", "length").alias("ending"),
            F.right("gram", F.col("length") + 1),
        )
        .agg(F.sum("n").alias("n"))
        .groupBy("lang", F.col("ending").alias("gram"))
        .agg(F.sum("n").alias("n"), F.count("*").alias("predecessors"))
    )
    adjusted_count = F.when(F.length("gram") == order, F.col("n")).otherwise(
        F.col("predecessors")
    )
    context_window = Window.partitionBy("lang", "context")
    total = F.sum(adjusted_count).over(context_window)
    discounted = (
        ngrams.withColumn("context", F.left("gram", F.length("gram") - 1))
        .select(
            "lang",
            "gram",
            "context",
            ((adjusted_count - discount) / total).alias("own"),
            (discount * F.count("*").over(context_window) / total).alias("backoff"),
        )
        .checkpoint()
    )

    backoff = F.col("backoff")
    patterns = discounted.dropDuplicates(["lang", "context"]).select(
        "lang",
        F.concat("context", F.lit(_WILDCARD)).alias("pattern"),
        (
            -F.log2(
                F.when(F.col("context") == "", backoff / _ALPHABET_SIZE).otherwise(
                    backoff
                )
            )
        ).alias("bits"),
    )
    backoff_prob = backoff * F.col("lower")
    probability = F.col("own") + backoff_prob
    level = discounted.where(F.length("gram") == 1).withColumn(
        "lower", F.lit(1 / _ALPHABET_SIZE)
    )
    for length in range(1, order + 1):
        if length > 1:
            lower_order = level.select(
                "lang", F.col("gram").alias("ending"), probability.alias("lower")
            )
            level = (
                discounted.where(F.length("gram") == length)
                .withColumn("ending", F.substring("gram", 2, length))
                .join(lower_order, ["lang", "ending"])
            )
        patterns = patterns.unionByName(
            level.select(
                "lang",
                F.col("gram").alias("pattern"),
                F.log2(backoff_prob / probability).alias("bits"),
            )
        )
    return patterns.withColumn("pattern", F.lpad("pattern", order, _WILDCARD))


def _fit_models(
    counts: DataFrame, order: int, discount: float, shard_patterns: int
) -> ShardedModels:
    """Fit unpruned models and broadcast them in shards, collecting one shard at a time to the driver."""
    patterns = _kneser_ney(counts, order, discount).hint("rebalance").checkpoint()
    pattern_counts = dict(patterns.groupBy("lang").count().collect())
    n_shards = max(1, math.ceil(sum(pattern_counts.values()) / shard_patterns))
    shards = []
    for shard_id in range(n_shards):
        shard = patterns.where(
            F.pmod(F.xxhash64("pattern"), F.lit(n_shards)) == shard_id
        ).toArrow()
        arrays = {
            lang: vars(CharacterModel.from_patterns(group, order))
            for lang, group in shard.to_pandas().groupby("lang")
        }
        shards.append(counts.sparkSession.sparkContext.broadcast(arrays))
    return ShardedModels(order, sorted(pattern_counts), shards)


def fit_language_identifier(
    documents: DataFrame,
    order: int = 4,
    discount: float = 0.75,
    shard_patterns: int = 2_000_000,
    rejection_rate: float = 0.001,
    min_tolerance: float = 0.5,
) -> LanguageIdentifier:
    """Train on the full ``text`` of all documents with a non-null ``lang``. Rows are not deduplicated.

    The models keep every n-gram and are broadcast in shards of up to roughly ``shard_patterns`` patterns (16 bytes
    each). Sharding does not affect results, but costs one pass over the texts per shard plus one shuffle of them.

    For calibration, a second set of models is trained on 90% of the texts and scores the held-out 10%. The tolerance
    is set to reject at most ``rejection_rate`` of the held-out texts, with a floor of ``min_tolerance`` bits. A language
    with no held-out text never rejects. If the labelled texts contain no letters, no language is learned.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("order must be 2 at least, and discount lie between 0 and 1")
    if shard_patterns < 1:
        raise ValueError("shard_patterns must be positive")
    ensure_checkpoint_dir(documents.sparkSession)
    # Assign folds by text hash so duplicates cannot leak between the training and calibration sets.
    labelled = spread(documents.select("lang", "text").dropna()).withColumn(
        "calibrates", F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    )
    counts = _count_ngrams(labelled, order).checkpoint()
    models = _fit_models(counts, order, discount, shard_patterns)
    calibration_models = _fit_models(
        counts.where(~F.col("calibrates")), order, discount, shard_patterns
    )

    held_out = (
        _predict_best_language(labelled.where(F.col("calibrates")), calibration_models)
        .where(F.col("best.lang") == F.col("row.lang"))
        .select("best.*")
        .checkpoint()
    )
    baseline_bits = dict(
        held_out.groupBy("lang").agg(F.round(F.avg("bits"), 4)).collect()
    )
    excess = (F.col("bits") - _lookup_by_language(baseline_bits, "lang")) / F.sqrt(
        1 + _STEADY_LENGTH / F.col("length")
    )
    histogram = (
        held_out.select((F.ceil(excess * 100) / 100).alias("level"))
        .groupBy("level")
        .count()
        .collect()
    )

    tolerance = min_tolerance
    rejection_budget = rejection_rate * sum(n_texts for _, n_texts in histogram)
    for bin_edge, n_texts in sorted(histogram, reverse=True):
        if (rejection_budget := rejection_budget - n_texts) < 0:
            tolerance = max(tolerance, bin_edge)
            break
    return LanguageIdentifier(models, baseline_bits, tolerance)


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` (bits per character) and ``rejected``.

    Every row is kept and classified using only its full ``text``. Rejected texts still get the best-matching
    language, with ties going to the language that sorts first. Texts that are null or have no letters are rejected
    as ``und`` with score 0, as are all texts if no language was learned. Empty input gives empty output.
    """
    baseline_bits = _lookup_by_language(identifier.usual_bits, "best.lang")
    rejection_threshold = baseline_bits + identifier.tolerance * F.sqrt(
        1 + _STEADY_LENGTH / F.col("best.length")
    )
    output_columns = {
        "lang_pred": F.coalesce("best.lang", F.lit(UNDETERMINED)),
        "score": F.coalesce("best.score", F.lit(0.0)),
        "cross_entropy": F.col("best.bits"),
        "rejected": F.coalesce(
            F.col("best.bits") > rejection_threshold, F.col("best").isNull()
        ),
    }
    predictions = _predict_best_language(
        spread(documents.drop(*output_columns)), identifier.models
    )
    return predictions.select(
        "row.*", *(column.alias(name) for name, column in output_columns.items())
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter are ``held_out`` from training to measure accuracy."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id",
        "lang",
        "text",
        (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out"),
    )
    identifier = fit_language_identifier(documents.where(~F.col("held_out")))
    return identify_languages(documents, identifier).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )
