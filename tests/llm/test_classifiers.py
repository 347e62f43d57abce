"""Tests for the language and quality models: numerical correctness, held-out accuracy and edge cases."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartermill.llm.language import (
    CharacterModel,
    document_languages,
    fit_language_identifier,
    ngram_costs,
    identify_languages,
)
from quartermill.llm.quality import (
    count_ngrams,
    document_quality,
    fit_quality_model,
    risk_terms,
    score_quality,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same, create_df, read_landing_rows

LABELLED_TEXT_SCHEMA = "lang string, text string"
EXAMPLES_SCHEMA = "features array<double>, trusted boolean"
SHARD_PATTERNS = 1500


def expected_kneser_ney_cross_entropy(training, text, order=4, discount=0.75):
    """Compute the cross-entropy of ``text`` in bits, directly from the recursive Kneser-Ney definition."""

    def extract_ngrams(doc):
        padded = " " * (order - 1) + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", doc.lower())
        )
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts = {
        order: Counter(ngram for doc in training for ngram in extract_ngrams(doc))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 2**-17
        successor_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -np.mean([math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


@pytest.fixture(scope="module")
def training():
    return [
        (lang, generate_text(i, 5 + i, lang)) for lang in SYLLABLES for i in range(80)
    ]


@pytest.fixture(scope="module")
def identifier(spark, training):
    edge_cases = [(None, "unlabelled"), ("aa", None), ("aa", ""), ("no letters", "123")]
    return fit_language_identifier(
        create_df(spark, training + edge_cases, LABELLED_TEXT_SCHEMA)
    )


@pytest.fixture(scope="module")
def sharded_identifier(spark, training):
    return fit_language_identifier(
        create_df(spark, training, LABELLED_TEXT_SCHEMA), shard_patterns=SHARD_PATTERNS
    )


def test_cross_entropy_matches_reference(spark, training, identifier):
    texts = {
        "aa": "Ther onan, 12 REHE-ined xyz 𐐀",
        "bb": "Schung überkeit.",
        "cc": generate_text(999, 30, "cc"),
    }
    expected = [
        (
            lang,
            expected_kneser_ney_cross_entropy(
                [doc for doc_lang, doc in training if doc_lang == lang], text
            ),
        )
        for lang, text in texts.items()
    ]
    predictions_df = identify_languages(
        create_documents_df(spark, texts.values()), identifier
    )
    assert_same(predictions_df.select("lang_pred", "cross_entropy"), expected)


def test_shard_sizes_are_bounded_and_probabilities_sum_to_one(sharded_identifier):
    shards = [shard.value for shard in sharded_identifier.models.shards]
    assert len(shards) > 1
    assert all(
        0
        < sum(len(arrays["hashes"]) for arrays in shard.values())
        <= 1.1 * SHARD_PATTERNS
        for shard in shards
    )
    ngrams = np.array(
        [[*map(ord, " th"), code_point] for code_point in range(2**17)], np.uint32
    )
    bits = sum(ngram_costs(ngrams, [CharacterModel(**shard["aa"]) for shard in shards]))
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_sharded_model_matches_unsharded_model(spark, identifier, sharded_identifier):
    texts = [generate_text(500, 40, lang) for lang in SYLLABLES] * 2 + [
        "Съешь же ещё этих мягких булок",
        None,
        "",
        "1 * 2",
    ]
    documents_df = create_df(
        spark,
        [(None, text, "clash") for text in texts],
        f"{DOCUMENTS_SCHEMA}, digest string",
    )
    assert_same(
        identify_languages(documents_df, sharded_identifier),
        identify_languages(documents_df, identifier),
    )
    assert sharded_identifier.usual_bits == identifier.usual_bits
    assert sharded_identifier.tolerance == identifier.tolerance


def test_retains_rare_ngrams_in_large_corpus(spark):
    # Four synthetic languages of over 250,000 characters, each with a few unique words that occur only once.
    rng = random.Random(0)
    common = {
        lang: [generate_text(i, 600, lang) for i in range(100)] for lang in SYLLABLES
    }
    common["dd"] = [text[::-1] for text in common["bb"]]
    rare = {
        lang: " ".join("".join(rng.choices("fjpwxyøåæþðłžšč", k=8)) for _ in range(12))
        for lang in common
    }
    assert all(sum(map(len, texts)) > 250_000 for texts in common.values())
    corpus = {lang: [*common[lang], rare[lang]] for lang in common}
    model = fit_language_identifier(
        create_df(
            spark,
            [(lang, doc) for lang in corpus for doc in corpus[lang]],
            LABELLED_TEXT_SCHEMA,
        )
    )

    expected = []
    for lang, text in rare.items():
        cross_entropy = expected_kneser_ney_cross_entropy(corpus[lang], text)
        assert cross_entropy < model.usual_bits[lang] + model.tolerance * math.sqrt(
            1 + 500 / (len(text) + 1)
        )
        expected.append((lang, cross_entropy, False))
    predictions_df = identify_languages(
        create_documents_df(spark, rare.values()), model
    )
    assert_same(
        predictions_df.select("lang_pred", "cross_entropy", "rejected"), expected
    )


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    known = [generate_text(500, 40, "bb")] * 2 + [generate_text(501, 250_000, "bb")]
    unknown = ["Съешь же ещё этих мягких булок", "qwx zzkj vvpq jjxw " * 20]
    rows = [
        (None, text, "clash") for text in [*known, *unknown, None, "", "12 + 3 = _"]
    ]
    predictions = identify_languages(
        create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, score string"), identifier
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    for row in predictions:
        assert row.rejected == (row.text not in known)
        assert row.lang_pred in (
            ["bb"]
            if row.text in known
            else SYLLABLES if row.text in unknown else ["und"]
        )


def test_language_identification_handles_ties_and_empty_inputs(spark):
    tied_model = fit_language_identifier(
        create_df(spark, [("b", "same text"), ("a", "same text")], LABELLED_TEXT_SCHEMA)
    )
    empty_model = fit_language_identifier(create_df(spark, [], LABELLED_TEXT_SCHEMA))
    for model, expected in ((tied_model, ("a", 0.5)), (empty_model, ("und", 0.0))):
        assert_same(
            identify_languages(create_documents_df(spark, ["text"]), model).select(
                "lang_pred", "score"
            ),
            [expected],
        )
    assert identify_languages(create_documents_df(spark, []), tied_model).isEmpty()


def test_held_out_language_accuracy(spark, sample_tables):
    languages = {
        row["doc_id"]: row["lang"]
        for row in read_landing_rows(sample_tables, "documents")
    }
    held_out = (
        document_languages(spark, sample_tables).filter(F.col("held_out")).collect()
    )
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.02


def test_held_out_quality_recall_for_both_classes(spark, sample_tables):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_landing_rows(sample_tables, "labels")
    }
    held_out = (
        document_quality(spark, sample_tables).filter(F.col("held_out")).collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels.get(row.doc_id) == label
                ]
            )
            >= 0.9
        )


def sample_gaussian_mixture(prior, num_samples):
    rng = np.random.default_rng(0)
    is_positive = rng.random(num_samples) < prior
    return (
        rng.normal(size=(num_samples, 2)) + np.outer(is_positive, [4, 0]),
        is_positive,
        is_positive & (rng.random(num_samples) < 0.3),
    )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_class_prior(spark, prior):
    features, is_positive, trusted = sample_gaussian_mixture(prior, 20_000)
    model = fit_quality_model(
        create_df(
            spark, zip(features.tolist(), trusted.tolist()), EXAMPLES_SCHEMA
        ).checkpoint()
    )
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert (
        np.mean((features @ model.weights + model.intercept > 0) == is_positive) > 0.95
    )


def test_negative_class_risk_is_clamped_at_zero_when_prior_is_too_high(spark):
    features, _, trusted = sample_gaussian_mixture(0.5, 5000)
    model = fit_quality_model(
        create_df(spark, zip(features.tolist(), trusted.tolist()), EXAMPLES_SCHEMA),
        prior=0.8,
    )
    negative_loss = np.logaddexp(0, features @ model.weights + model.intercept)
    assert negative_loss.mean() - 0.8 * negative_loss[trusted].mean() == pytest.approx(
        0, abs=0.002
    )


def test_risk_and_gradient_match_reference(spark):
    features, _, trusted = sample_gaussian_mixture(0.6, 500)
    weights, prior = np.array([-0.5, 0.8, 0.3]), 0.6

    def expected_risk_terms(weights):
        probability = 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))
        positive_loss = -np.log(probability)
        negative_loss = -np.log(1 - probability)
        return np.array(
            [
                prior * positive_loss[trusted].mean(),
                negative_loss.mean() - prior * negative_loss[trusted].mean(),
            ]
        )

    examples_df = create_df(
        spark, zip(features.tolist(), trusted.tolist()), EXAMPLES_SCHEMA
    ).repartition(3)
    risks, gradients, _ = risk_terms(
        examples_df, weights, 1 / len(features), prior / trusted.sum()
    )
    numerical_gradients = [
        (expected_risk_terms(weights + step) - expected_risk_terms(weights - step))
        / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    assert risks == pytest.approx(expected_risk_terms(weights))
    assert gradients == pytest.approx(np.transpose(numerical_gradients), abs=1e-6)


def test_counts_every_ngram_in_trusted_texts(spark):
    texts = ["One two one", "one", "é", "", None, generate_text(0, 150_000)]
    counts = count_ngrams(create_documents_df(spark, texts)).sum(1)
    encoded = [(text or "").encode() for text in texts]
    word_counts = Counter(word for text in encoded for word in text.lower().split())
    assert counts.sum(1).tolist() == [
        word_counts.total(),
        word_counts.total() - 4,
        sum(map(len, encoded)),
    ]
    assert counts[0].max() == pytest.approx(max(word_counts.values()), rel=0.02)


def test_unlabelled_gibberish_and_keyword_spam_score_low(spark, sample_tables):
    # The synthetic junk is formatted like prose, so only its vocabulary marks it as low quality.
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(200)
    )
    junk_texts = [gibberish, "buy cheap pills now " * 100]
    documents_df = spark.read.parquet(f"{sample_tables}/documents.parquet").select(
        "doc_id", "text"
    )
    trusted_df = spark.read.parquet(f"{sample_tables}/labels.parquet").filter(
        F.col("quality") == 1
    )
    scored_df = score_quality(
        documents_df.union(
            create_df(spark, zip((-1, -2), junk_texts), DOCUMENTS_SCHEMA)
        ),
        trusted_df,
    )
    assert all(
        row.score < 0.3 for row in scored_df.filter(F.col("doc_id") < 0).collect()
    )
    assert (
        scored_df.join(trusted_df, "doc_id")
        .agg(F.avg((F.col("score") >= 0.3).cast("int")))
        .first()[0]
        > 0.98
    )


def test_quality_scoring_handles_edge_cases(spark):
    # The all-caps texts are synthetic low-quality examples.
    junk_texts = [generate_text(i, 30).upper().replace(" ", "!! ") for i in range(15)]
    rows = [
        (doc_id, text, 9.0)
        for doc_id, text in enumerate(
            [generate_text(i, 30) for i in range(60)] + junk_texts
        )
    ]
    rows += [
        (100, None, None),
        (101, " ", None),
        (None, generate_text(0, 100_000), None),
        rows[0],
    ]
    documents_df = create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, features double")
    trusted_df = create_df(
        spark, [(None,), (0,), *((doc_id,) for doc_id in range(30))], "doc_id long"
    )

    scored_rows = score_quality(documents_df, trusted_df).collect()
    assert (
        len(scored_rows) == len(rows)
        and len({row for row in scored_rows if row.doc_id == 0}) == 1
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.3} == {None, *range(60)}
    assert {row.score for row in scored_rows if row.doc_id in (100, 101)} == {0.0}
    assert {
        row.score for row in score_quality(documents_df, trusted_df.limit(0)).collect()
    } == {0.0, 0.5}
    assert score_quality(documents_df.limit(0), trusted_df).isEmpty()
