"""A positive-unlabelled (PU) quality classifier trained on trusted texts and unlabelled web text.

Web text is a mixture of positives (high quality) and negatives. Given the positive fraction, the *class prior*, the
loss on negatives equals the loss on all web text minus the prior times the loss on trusted texts. This unbiased
estimate can become negative, which leads to overfitting, so it is clamped at zero (Kiryo et al., 2017):

    risk = prior * loss(trusted as positive) + max(0, loss(web as negative) - prior * loss(trusted as negative))

With a linear model and the logistic loss the risk is convex, and a few Newton steps minimise it. Each step
is one pass over the features of all documents, with no sampling.

The model uses surface and n-gram features. For the latter, all word and character n-grams of the trusted texts are
counted in hashed tables, where each text's n-grams are looked up. The counts are split into two folds and features
are computed out of fold; otherwise leakage would make trusted texts look less rare than other positives.
"""

from __future__ import annotations

import logging
import math
import operator
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm.batches import batch_by_size, iter_rows, spread
from quartermill.llm.words import BATCH_BYTES, TokenizedTexts
from quartermill.operators.pruning import KeyFilter
from quartermill.sources.scratch import new_store_path

logger = logging.getLogger(__name__)

NGRAM_KINDS = ("words", "word_pairs", "character_grams")
# Each feature is normalised to [0, 1] and does not grow with text length.
FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "line_ends",
    "words_without_letters",
    "words_in_capitals",
    "words_ending_in_symbols",
    "words_said_twice",
    "overlong_words",
    "repeated_lines",
    "pairs_said_again",
    *(
        f"{measure}_{kind}"
        for kind in NGRAM_KINDS
        for measure in ("unseen", "rarity_of")
    ),
)

_PROSE_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PROSE_PUNCTUATION + "!?")))
_BYTE_CLASSES = [
    list(chars.encode())
    for chars in (string.ascii_uppercase, string.digits, _SYMBOLS, "!?", "\n")
]
_IS_WHITESPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_LETTER = np.isin(np.arange(256), [*string.ascii_letters.encode(), *range(128, 256)])
_IS_SYMBOL_OR_EXCLAMATION = np.isin(np.arange(256), list(f"{_SYMBOLS}!".encode()))
_LONG_WORD_BYTES = 30
_REPEAT_WINDOW_WORDS = 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 18
_TABLES_SHAPE = (len(NGRAM_KINDS), 2, 1 << _TABLE_BITS)
_TABLE_PARTS = 48


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over ``FEATURES``, with the class prior used to train it."""

    prior: float
    intercept: float
    weights: tuple[float, ...]

    def score(self, features: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if it has no words (null features)."""
        margin = sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            F.lit(self.intercept),
        )
        return F.when(features.isNull(), 0.0).otherwise(1 / (1 + F.exp(-margin)))


def _surface_features(text: bytes) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    data = np.frombuffer(text, np.uint8)
    byte_freqs = np.bincount(data, minlength=256) / len(data)
    starts, ends = (
        np.flatnonzero(np.diff(_IS_WHITESPACE.take(data), prepend=True, append=True))
        .reshape(-1, 2)
        .T
    )
    word_counts = [
        len(words)
        - np.count_nonzero(np.logical_or.reduceat(_IS_LETTER.take(data), starts)),
        sum(map(bytes.isupper, words)),
        np.count_nonzero(_IS_SYMBOL_OR_EXCLAMATION.take(data[ends - 1])),
        sum(map(operator.eq, words, words[1:])),
        np.count_nonzero(ends - starts > _LONG_WORD_BYTES),
    ]
    lines = text.splitlines()
    return [
        *(byte_freqs[byte_class].sum() for byte_class in _BYTE_CLASSES),
        *(count / len(words) for count in word_counts),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
    ]


def _hash_ngrams(texts: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hash bucket and text index of every n-gram, in order, for each of ``NGRAM_KINDS``."""
    lowered = [text.lower() for text in texts]
    words = TokenizedTexts(lowered)
    hashes = words.hashes()
    is_bigram = words.places[1:] > 0
    # Character n-grams are four bytes long and start at every byte offset.
    data = b"".join(text + b"   " for text in lowered) + b"   "
    text_ids = np.repeat(np.arange(len(texts)), [len(text) + 3 for text in lowered])
    starts = np.flatnonzero(text_ids[3:] == text_ids[:-3])
    ngrams = [
        (hashes, words.owners),
        (
            (hashes[:-1] * _HASH_MULTIPLIER ^ hashes[1:])[is_bigram],
            words.owners[1:][is_bigram],
        ),
        (np.ndarray(len(text_ids), "<u4", data, strides=1)[starts], text_ids[starts]),
    ]
    return [
        ((values * _HASH_MULTIPLIER >> 64 - _TABLE_BITS).astype(np.int64), ids)
        for values, ids in ngrams
    ]


def _assign_folds(texts: Sequence[bytes]) -> np.ndarray:
    """Assign each text to one of two folds by content hash, so that duplicates share a fold."""
    return np.array([xxhash.xxh3_64_intdigest(text) & 1 for text in texts])


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """Count the hashed n-grams of every ``text`` into a fixed-size array indexed by kind, fold and bucket."""

    def serialise_counts(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for part, part_counts in counts.items():
            if part_counts.any():
                yield pa.record_batch(
                    {
                        "part": [part],
                        "counts": [part_counts.astype(np.float32).tobytes()],
                    }
                )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_TABLES_SHAPE)
        for batch in batch_by_size(
            (text for (text,) in iter_rows(batches, "text")), len, BATCH_BYTES
        ):
            offsets = _assign_folds(batch) << _TABLE_BITS
            for table, (buckets, text_ids) in zip(counts, _hash_ngrams(batch)):
                np.add.at(table.reshape(-1), offsets[text_ids] + buckets, 1.0)
        yield from serialise_counts(dict(enumerate(counts.reshape(_TABLE_PARTS, -1))))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for part, counts in iter_rows(batches, "part", "counts"):
            totals[part] = totals.get(part, 0) + np.frombuffer(
                counts, np.float32
            ).astype(float)
        yield from serialise_counts(totals)

    schema = "part long, counts binary"
    tables = np.zeros(_TABLES_SHAPE, np.float32)
    partial_counts = spread(
        texts.select(F.col("text").cast("binary")).dropna()
    ).mapInArrow(count_partition, schema)
    for part, counts in (
        partial_counts.repartition("part").mapInArrow(merge_counts, schema).collect()
    ):
        tables.reshape(_TABLE_PARTS, -1)[part] = np.frombuffer(counts, np.float32)
    return tables


def _ngram_features(texts: Sequence[bytes], rarities: np.ndarray) -> np.ndarray:
    """Compute the n-gram features (``pairs_said_again`` onwards in ``FEATURES``), one row per text."""

    def mean_by_text(text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / np.maximum(
            np.bincount(text_ids, minlength=len(texts)), 1
        )

    ngrams = _hash_ngrams(texts)
    offsets = 1 - _assign_folds(texts) << _TABLE_BITS
    bigrams, text_ids = ngrams[NGRAM_KINDS.index("word_pairs")]
    bigrams, is_repeat = text_ids << _TABLE_BITS | bigrams, np.zeros(len(bigrams), bool)
    for lag in range(1, _REPEAT_WINDOW_WORDS + 1):
        is_repeat[lag:] |= bigrams[lag:] == bigrams[:-lag]
    columns = [mean_by_text(text_ids, is_repeat)]
    for table, (buckets, text_ids) in zip(rarities, ngrams):
        rarity = table.reshape(-1)[offsets[text_ids] + buckets]
        columns += [mean_by_text(text_ids, rarity == 1), mean_by_text(text_ids, rarity)]
    return np.column_stack(columns)


def text_features(text: Column, trusted_ngrams: Broadcast) -> Column:
    """Compute ``FEATURES`` over the full text, using the broadcast ``count_ngrams`` of the trusted texts.

    The result is null if the text is null or has no words.
    """

    @F.arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Rarity ranges from 0 for a table's most frequent n-gram to 1 for an unseen one.
        log_counts = np.log1p(trusted_ngrams.value)
        rarities = 1 - log_counts / np.maximum(log_counts.max(2, keepdims=True), 1)
        for texts in batches:
            features = [
                surface and surface + ngram
                for batch in batch_by_size(
                    (value.as_py() or b"" for value in texts), len, BATCH_BYTES
                )
                for surface, ngram in zip(
                    map(_surface_features, batch),
                    _ngram_features(batch, rarities).tolist(),
                )
            ]
            yield pa.array(features, pa.list_(pa.float64()))

    return extract_features(text.cast("binary"))


def _sum_over_batches(
    examples: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn(inputs, is_trusted)`` over all batches. ``inputs`` is the features with a leading column of 1s."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            features = (
                batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
            )
            total += batch_fn(
                np.insert(features, 0, 1, axis=1), np.asarray(batch["trusted"])
            )
        yield pa.record_batch(
            {"at": np.arange(np.size(total)), "value": np.ravel(total)}
        )

    totals = (
        examples.mapInArrow(sum_partition, "at long, value double")
        .groupBy("at")
        .sum("value")
        .collect()
    )
    return np.array([value for _, value in sorted(totals)])


def _estimate_prior(examples: DataFrame, direction: np.ndarray) -> float:
    """Estimate the class prior from the texts most similar to the trusted ones (Garg et al., 2021).

    Above a threshold that only positives pass, the fraction of web texts is the prior times the fraction of trusted
    texts. The chosen threshold minimises the upper bound on that ratio. The lower bound is returned, because
    overestimating the prior forces false positives, while underestimating it only flattens the scores.
    """
    edges = np.linspace(-4, 4, 801)

    def compute_histograms(inputs: np.ndarray, is_trusted: np.ndarray) -> np.ndarray:
        bins = np.searchsorted(edges, -inputs @ direction)
        return np.array(
            [
                np.bincount(subset, minlength=len(edges) + 1)
                for subset in (bins, bins[is_trusted])
            ],
            float,
        )

    web, trusted = (
        _sum_over_batches(examples, compute_histograms).reshape(2, -1).cumsum(1)
    )
    web_fraction = web[trusted > 0] / web[-1]
    trusted_fraction = trusted[trusted > 0] / trusted[-1]
    error = 0.01 + 0.5 / math.sqrt(trusted[-1])
    best_bin = np.argmin((web_fraction + 3 * error) / trusted_fraction)
    return float(
        np.clip(
            (web_fraction[best_bin] - error) / trusted_fraction[best_bin], 0.01, 0.99
        )
    )


def risk_terms(
    examples: DataFrame, weights: np.ndarray, web_weight: float, trusted_weight: float
) -> tuple:
    """Return the values, gradients and Hessians of the positive-class and negative-class risk terms."""

    def compute_terms(inputs: np.ndarray, is_trusted: np.ndarray) -> np.ndarray:
        margin = inputs @ weights
        neg_loss = np.logaddexp(0, margin)
        prob = np.exp(margin - neg_loss)
        pos_weight = is_trusted * trusted_weight
        rows = []
        for w, loss, grad in (
            (pos_weight, neg_loss - margin, prob - 1),
            (web_weight - pos_weight, neg_loss, prob),
        ):
            hessian = (inputs.T * (w * prob * (1 - prob))) @ inputs
            rows.append([w @ loss, *(w * grad) @ inputs, *hessian.ravel()])
        return np.array(rows)

    dim = len(weights)
    totals = _sum_over_batches(examples, compute_terms).reshape(2, -1)
    return (
        totals[:, 0],
        totals[:, 1 : dim + 1],
        totals[:, dim + 1 :].reshape(2, dim, dim),
    )


def fit_quality_model(
    examples: DataFrame,
    prior: float | None = None,
    max_passes: int = 25,
    tolerance: float = 1e-5,
) -> QualityModel:
    """Fit a model on the ``features`` and ``trusted`` columns. Persist ``examples`` first, as it is read repeatedly.

    All rows form the unlabelled web set, and the ``trusted`` rows should be an unbiased sample of its positives.
    The class prior is estimated unless given. Rows with null features are ignored, a null ``trusted`` is treated
    as false, and rows are not deduplicated. With no trusted rows, returns an untrained model that predicts 0.5.
    """
    examples = examples.filter(F.col("features").isNotNull()).select(
        "features", F.coalesce("trusted", F.lit(False)).alias("trusted")
    )
    if examples.filter(F.col("trusted")).isEmpty():
        return QualityModel(0.5, 0.0, ())

    moments = _sum_over_batches(
        examples,
        lambda x, is_trusted: np.array([x.T @ x, x[is_trusted].T @ x[is_trusted]]),
    )
    dim = math.isqrt(len(moments) // 2)
    web_moments, trusted_moments = moments.reshape(2, dim, dim)
    n_web = web_moments[0, 0]
    n_trusted = trusted_moments[0, 0]
    mean = web_moments[0] / n_web
    covariance = web_moments / n_web - np.outer(mean, mean)
    # Ridge penalty on the standardised weights. It decreases as the number of trusted texts grows.
    ridge = np.diag(np.diag(covariance) + 1e-4) * (1e-3 + 5 / n_trusted)

    if prior is None:
        direction = np.linalg.solve(
            covariance + ridge, trusted_moments[0] / n_trusted - mean
        )
        direction /= math.sqrt(max(direction @ covariance @ direction, 1e-12))
        direction[0] -= direction @ mean
        prior = _estimate_prior(examples, direction)

    best_weights = np.zeros(dim)
    best_risk = math.inf
    step = np.zeros(dim)
    best_weights[0] = math.log(prior / (1 - prior))
    for _ in range(max_passes):
        weights = best_weights + step
        (pos_risk, neg_risk), gradients, hessians = risk_terms(
            examples, weights, 1 / n_web, prior / n_trusted
        )
        risk = pos_risk + max(neg_risk, 0) + weights @ ridge @ weights / 2
        if risk > best_risk:
            step /= 2
            continue
        best_weights = weights
        improvement = best_risk - risk
        best_risk = risk
        if improvement < tolerance:
            break
        # The negative-class risk gets full weight while above zero, and otherwise just enough to hold it at zero.
        penalised_grads = np.array([gradients[0] + ridge @ weights, gradients[1]])
        pos_step, neg_step = -np.linalg.solve(
            hessians.sum(0) + ridge, penalised_grads.T
        ).T
        multiplier = (neg_risk + gradients[1] @ pos_step) / max(
            -gradients[1] @ neg_step, 1e-12
        )
        step = pos_step + np.clip(multiplier, 0, 1) * neg_step
    else:
        logger.warning(
            "the quality model has not converged in %d passes; its risk is %g",
            max_passes,
            best_risk,
        )
    return QualityModel(prior, float(best_weights[0]), tuple(best_weights[1:].tolist()))


def score_quality(
    documents: DataFrame, trusted: DataFrame, prior: float | None = None
) -> DataFrame:
    """Score documents ``(doc_id, text)``, using those listed in ``trusted`` ``(doc_id)`` as positive examples.

    Returns every row with ``text`` dropped and ``score`` (0 to 1) added or replaced. The fitted model scores each
    row on its full text alone. Null or blank text scores 0. Duplicate rows get identical scores, and a row with
    a null ``doc_id`` is unlabelled. Empty input gives empty output.
    """
    spark = documents.sparkSession
    examples_path = f"{new_store_path(spark)}/examples"
    passthrough_cols = [
        documents[f"`{name}`"] for name in documents.drop("text", "score").columns
    ]
    labels = KeyFilter(
        trusted.select(
            F.col("doc_id").cast("long"), F.lit(True).alias("trusted")
        ).distinct(),
        ["doc_id"],
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), F.struct(*passthrough_cols).alias("row"), "text"
    )
    trusted_ngrams = spark.sparkContext.broadcast(
        count_ngrams(labels.join(texts, "left_semi"))
    )
    (
        spread(texts)
        .select(
            "doc_id",
            "row",
            text_features(F.col("text"), trusted_ngrams).alias("features"),
        )
        .join(labels.rows, "doc_id", "left")
        .write.parquet(examples_path)
    )
    examples = spark.read.parquet(examples_path)
    model = fit_quality_model(examples, prior)
    return examples.select("row.*", model.score(F.col("features")).alias("score"))


def document_quality(
    spark: SparkSession, sf_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document's quality. Labels are ``held_out`` for 20% of them, and negative labels are never used."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        (F.col("quality") == 1) & ~held_out
    )
    return score_quality(documents, trusted).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
