"""Test cross-document passage deduplication against a brute-force sliding-window index. The small texts are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartermill.llm import suffix_trees
from quartermill.llm.suffix_trees import (
    Subtree,
    remove_duplicate_passages,
    seen_passages,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, create_documents_df, generate_text
from tests.support import assert_same, create_df, read_landing_rows


def expected_word_span_dedup(documents, length):
    """Yield the ID, words, removed spans (with earliest source ID) and remaining words for each ``(doc_id, text)``."""
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in documents
    ]
    first_doc_by_window = {}
    for doc_id, words in sorted(tokenized):
        for pos in range(len(words) - length + 1):
            first_doc_by_window.setdefault(words[pos : pos + length], doc_id)
    for doc_id, words in tokenized:
        source_ids = [
            first_doc_by_window[words[pos : pos + length]]
            for pos in range(len(words) - length + 1)
        ]
        keep_mask = bytearray(b"\1" * len(words))
        for pos, source_id in enumerate(source_ids):
            if source_id < doc_id:
                keep_mask[pos : pos + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        removed_spans = [
            (start, end, min(source_ids[start : end - length + 1]))
            for start, end in spans
        ]
        yield doc_id, words, removed_spans, list(itertools.compress(words, keep_mask))


def assert_dedup_matches_reference(spark, texts, length, **options):
    rows = sorted(
        remove_duplicate_passages(
            create_documents_df(spark, texts), length, **options
        ).collect()
    )
    actual = [
        ([tuple(span) for span in row.removed], row.remainder.encode().split())
        for row in rows
    ]
    expected = [
        (removed_spans, kept_words)
        for _, _, removed_spans, kept_words in expected_word_span_dedup(
            enumerate(texts), length
        )
    ]
    assert actual == expected
    return [removed_spans for removed_spans, _ in expected]


def test_nodes_group_sequences_by_common_prefix():
    sequences = np.random.default_rng(0).choice(
        np.array([0, 1, 256, -1], np.int32), (200, 5)
    )
    tree = Subtree(sequences)
    for depth in range(6):
        nodes = tree.nodes_at(depth)
        same_prefix = (sequences[:, None, :depth] == sequences[None, :, :depth]).all(2)
        assert np.array_equal(np.equal.outer(nodes, nodes), same_prefix)


def test_seen_passages_match_brute_force(spark, sample_tables):
    documents = [
        (row["doc_id"], row["text"])
        for row in read_landing_rows(sample_tables, "documents")
    ]
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(kept_words),
            hashlib.sha256(b" ".join(kept_words)).hexdigest(),
        )
        for doc_id, words, _, kept_words in expected_word_span_dedup(documents, 50)
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same(seen_passages(spark, sample_tables), expected)


def test_passage_dedup_handles_boundary_cases(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [
        " ".join(words[:120]),
        " ".join(["x", *words[10:59], "y"]),
        "\t\n".join(["z", *words[10:60], "y"]),
    ]
    texts += [
        " ".join(words[100:]),
        " ".join(words),
        " ".join(words[:50]).upper(),
        None,
        "",
        " \n",
    ]
    texts += [
        f"{generate_text(1, 60)} {generate_text(1, 60)}",
        "la " * 49,
        "la " * 3000,
        "la " * 50,
        "é " * 99,
        "é " * 99,
    ]
    texts += [
        generate_text(2, 150_000),
        f"{generate_text(3, 20)} {generate_text(2, 150_000)[500_000:600_000]}",
    ]
    removed_spans = assert_dedup_matches_reference(spark, texts, 50)
    assert removed_spans[:5] == [[], [], [(1, 51, 0)], [], [(0, 200, 0)]]
    assert removed_spans[5:15] == [[]] * 7 + [[(0, 50, 11)], [], []]


@pytest.mark.parametrize(("length", "group_bytes"), [(1, 1 << 20), (9, 300)])
def test_frequent_prefixes_are_extended_until_groups_fit_size_limit(
    spark, monkeypatch, length, group_bytes
):
    original_search_subtrees = suffix_trees._search_subtrees
    group_sizes = []

    def spy_search_subtrees(passages_df, min_words):
        group_sizes.extend(
            size
            for _, size in passages_df.groupBy("prefix").agg(F.sum("n_bytes")).collect()
        )
        return original_search_subtrees(passages_df, min_words)

    monkeypatch.setattr(suffix_trees, "_search_subtrees", spy_search_subtrees)
    rng = random.Random(0)
    shared_words = generate_text(4, 30).split()
    texts = [
        " ".join(
            [
                *rng.choices("abc", k=8),
                *shared_words[: rng.choice([4, 7, 30])],
                *rng.choices("abc", k=8),
            ]
        )
        for _ in range(300)
    ]
    assert_dedup_matches_reference(
        spark, texts + texts[:1] * 150, length, group_bytes=group_bytes
    )
    assert 0 < max(group_sizes) <= group_bytes


def test_passage_dedup_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(5, "one two three four", "k", 1)] * 2 + [
        (5, "one two three", None, 1),
        (None, "one two three", "k", 1),
    ]
    rows += [
        (None, "a b c", "k", None),
        (-2, "a b c", "k", 1),
        (7, "so\none two three\n\nfive a b c", "k", 1),
    ]
    documents_df = create_df(
        spark, rows, f"{DOCUMENTS_SCHEMA}, key string, removed int"
    )
    result_df = remove_duplicate_passages(documents_df, 3).select(
        "doc_id", "remainder", "key"
    )
    assert_same(result_df, [row[:3] for row in rows[:-1]] + [(7, "so\n\n\nfive ", "k")])
    assert remove_duplicate_passages(documents_df.limit(0)).isEmpty()
