"""Test substring deduplication, benchmark decontamination and license detection against brute-force references."""

import hashlib
import itertools
import random
import re
from collections import Counter
from difflib import SequenceMatcher

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quartermill.llm import licenses
from quartermill.llm.decontamination import (
    FuzzyMatcher,
    Pattern,
    find_benchmark_matches,
    contaminated_documents,
    normalise,
)
from quartermill.llm.repeats import RunLengthIndex, remove_repeats, repeated_passages
from tests.llm.corpus import DOCUMENTS_SCHEMA, create_documents_df, generate_text
from tests.support import assert_same, create_df, read_landing_rows

ITEMS_SCHEMA = "item_id long, text string"
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def expected_byte_span_dedup(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[pos : pos + length])
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    for data in encoded:
        keep_mask = bytearray(b"\1" * len(data))
        for pos in range(len(data) - length + 1):
            if window_counts[hash(data[pos : pos + length])] > 1:
                keep_mask[pos : pos + length] = bytes(length)
        yield [run.span() for run in re.finditer(b"\0+", keep_mask)], bytes(
            itertools.compress(data, keep_mask)
        )


def assert_dedup_matches_reference(spark, texts, length, report_bytes=None, **options):
    deduped_df = remove_repeats(
        create_documents_df(spark, texts),
        length,
        whole_characters=False,
        report_bytes=report_bytes,
        **options,
    )
    rows = sorted(deduped_df.collect())
    actual = [([tuple(span) for span in row.removed], row.remainder) for row in rows]
    assert actual == list(expected_byte_span_dedup(texts, length))
    reported_spans = [[tuple(span) for span in row.repeated] for row in rows]
    assert reported_spans == [
        spans for spans, _ in expected_byte_span_dedup(texts, report_bytes or length)
    ]


def expected_edit_distance(item, passage):
    row = [0] * (len(passage) + 1)
    for i, item_char in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, passage_char in enumerate(passage):
            row.append(
                min(
                    prev_row[j] + (passage_char != item_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@hypothesis_settings
@given(st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=4))
def test_matching_statistics_equal_longest_repeat_lengths(texts):
    index = RunLengthIndex(texts)
    assert index.run_lengths.sum() == len(index.symbols)
    counts = Counter(
        text[start:end]
        for text in texts
        for start, end in itertools.combinations(range(len(text) + 1), 2)
    )
    expected = [
        sum(counts[text[start:end]] > 1 for end in range(start + 1, len(text) + 1))
        for text in texts
        for start in range(len(text) + 1)
    ]
    assert index.matching_statistics().tolist() == expected


def test_duplicate_texts_add_at_most_two_index_runs():
    text = generate_text(0, 100).encode()
    assert (
        len(RunLengthIndex([text] * 50).run_lengths)
        <= len(RunLengthIndex([text]).run_lengths) + 2
    )


def test_repeated_passages_match_sliding_window_reference(spark, sample_tables):
    rows = read_landing_rows(sample_tables, "documents")
    dedup_results = (
        expected_byte_span_dedup([row["text"] for row in rows], length)
        for length in (400, 250)
    )
    expected = [
        (
            row["doc_id"],
            size,
            size - len(remainder),
            len(spans),
            digest,
            size - len(non_passage_bytes),
            bool(passages),
        )
        for row, (spans, remainder), (passages, non_passage_bytes) in zip(
            rows, *dedup_results
        )
        for size, digest in [
            (len(row["text"].encode()), hashlib.sha256(remainder).hexdigest())
        ]
    ]
    assert_same(repeated_passages(spark, sample_tables), expected)


def test_passage_between_thresholds_is_reported_but_not_removed(spark, tmp_path):
    passage = generate_text(7, 51)
    assert 250 <= len(passage) < 400
    texts = [
        f"{generate_text(1, 90)}<{passage}>",
        f"[{passage}]{generate_text(2, 90)}",
        generate_text(3, 200),
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = repeated_passages(spark, str(tmp_path)).select(
        "n_removed", "n_passage_bytes", "has_repeated_passage"
    )
    assert_same(result_df, [(0, len(passage), True)] * 2 + [(0, 0, False)])


@pytest.mark.parametrize("report_bytes", [None, 20])
def test_remove_repeats_boundary_cases(spark, report_bytes):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    texts = [
        None,
        "",
        "x" * 40,
        "y" * 41,
        "short",
        "short",
        f"<{text_a[:40]}>",
        f"[{text_a[:40]}]",
        f"<{text_b[:39]}>",
    ]
    texts += [
        f"[{text_b[:39]}]",
        text_a[100:120],
        text_a[120:140],
        text_a[100:140],
        "start " + "abc" * 15 + " end",
    ]
    texts += [
        f"{text_b[100:200]}|{text_b[120:170]}",
        "z" * 200_000,
        generate_text(3, 30_000) + generate_text(3, 30_000)[65_500:65_600],
    ]
    assert_dedup_matches_reference(spark, texts, 40, report_bytes)


def test_splitting_skewed_anchor_preserves_all_matches(spark):
    rng = random.Random(0)
    passage = generate_text(4, 20)
    texts = [
        "".join(
            [
                *rng.choices("ab", k=12),
                passage[: rng.choice([25, 32, 90])],
                *rng.choices("ab", k=12),
            ]
        )
        for _ in range(300)
    ]
    assert_dedup_matches_reference(spark, texts, 40, report_bytes=34, anchor_bytes=500)


def test_remove_repeats_handles_multibyte_characters_duplicates_and_column_collisions(
    spark,
):
    middle = "0123456789"
    rows = [
        (1, f"aé{middle}éb", "k"),
        (1, f"cĩ{middle}èd", None),
        (None, "nothing alike", "k"),
    ]
    rows += [(2, "the very same row", "k")] * 2
    deduped_df = remove_repeats(
        create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, key string").withColumn(
            "removed", F.lit(1)
        ),
        10,
    )
    expected = [
        (1, "k", "ab"),
        (1, None, "cd"),
        (None, "k", "nothing alike"),
        (2, "k", ""),
        (2, "k", ""),
    ]
    assert_same(
        deduped_df.select("doc_id", "key", F.col("remainder").cast("string")), expected
    )


@hypothesis_settings
@given(st.text("abé", min_size=1, max_size=90), st.text("abcé", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(item, passage):
    assert Pattern(item).distance_within(passage) == expected_edit_distance(
        item, passage
    )


def test_finds_matches_within_max_edit_distance_in_any_block(spark):
    rng = random.Random(0)
    items = [generate_text(i, 6 + 3 * i) for i in range(5)]
    texts = []
    for i in range(60):
        chars = list(items[i % 5])
        for _ in range(rng.randrange(2 + len(chars) // 7)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x"])
        texts.append(
            f"{generate_text(100 + i, i % 3)} {''.join(chars).upper()}, {generate_text(i, i % 2)}"
        )
    expected = [
        (doc_id, item_id, distance, len(item))
        for (doc_id, text), (item_id, item) in itertools.product(
            enumerate(texts), enumerate(items)
        )
        if 100 * (distance := expected_edit_distance(item, normalise(text)))
        <= 8 * len(item)
    ]
    assert 30 < len(expected) < 60
    matches_df = find_benchmark_matches(
        create_documents_df(spark, texts),
        create_df(spark, enumerate(items), ITEMS_SCHEMA),
        block_bytes=150,
    )
    assert_same(matches_df, expected)


def test_benchmark_matching_edge_cases(spark):
    item = generate_text(0, 10)
    documents = [
        (1, item, 5),
        (1, item, 5),
        (None, item, 5),
        (2, None, 5),
        (3, "", 5),
        (4, "yes", None),
    ]
    documents += [(5, generate_text(1, 50_000, "bb") + f" {item}" * 2000, 5)]
    items_df = create_df(
        spark,
        [(7, item), (7, item), (None, item), (8, None), (9, ""), (10, "yes")],
        ITEMS_SCHEMA,
    )
    matches_df = find_benchmark_matches(
        create_df(spark, documents, f"{DOCUMENTS_SCHEMA}, item_id int"), items_df
    )
    assert_same(
        matches_df.drop("item_length"),
        [(1, 7, 0), (1, None, 0), (4, 10, 0), (5, 7, 0), (5, None, 0)],
    )
    assert find_benchmark_matches(
        create_documents_df(spark, [item]), items_df.limit(0)
    ).isEmpty()


def test_very_short_and_very_long_items_are_found(spark):
    # A synthetic 18-character question and answer.
    short = "一年之中哪一个月份的天数最少答案二月"
    long = generate_text(0, 3000)
    texts = [
        f"前言{short}后记",
        f"{short[:9]}X{short[10:]}",
        f"{long[:9000]}xx{long[9000:]}",
        long[:15_000],
    ]
    matches_df = find_benchmark_matches(
        create_documents_df(spark, texts),
        create_df(spark, enumerate([short, long, "?!"]), ITEMS_SCHEMA),
    )
    assert_same(matches_df, [(0, 0, 0, 18), (1, 0, 1, 18), (2, 1, 2, len(long))])


@hypothesis_settings
@given(
    st.sets(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=5),
    st.text("abc"),
    st.integers(0, 30),
)
def test_ngram_filter_has_no_false_negatives(items, noise, max_edit_percent):
    target = min(items)
    document = (
        noise
        + target[: len(target) // 2]
        + noise[:2]
        + target[len(target) // 2 + 1 :]
        + noise
    )
    distances = {item: expected_edit_distance(item, document) for item in items}
    expected = {
        item: distance
        for item, distance in distances.items()
        if 100 * distance <= max_edit_percent * len(item)
    }
    assert dict(FuzzyMatcher(items, max_edit_percent).matches(document)) == expected


def test_shared_prefix_alone_does_not_trigger_verification(monkeypatch):
    items = [f"which of the following {generate_text(i, 15)}" for i in range(2000)]
    document = (
        " which of the following ".join(generate_text(5000 + i, 150) for i in range(40))
        + f" {items[7]}"
    )
    verified = []
    distance_within = Pattern.distance_within

    def spy_distance_within(pattern, passage):
        verified.append(pattern.text)
        return distance_within(pattern, passage)

    monkeypatch.setattr(Pattern, "distance_within", spy_distance_within)
    assert list(FuzzyMatcher(items, 8).matches(document)) == [(items[7], 0)]
    assert len(verified) < 40


def test_flags_documents_containing_benchmark_items(spark, sample_tables):
    items = [
        normalise(row["text"]) for row in read_landing_rows(sample_tables, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalise(row["text"])
        for row in read_landing_rows(sample_tables, "documents")
    }
    rows = contaminated_documents(spark, sample_tables).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        assert (row.min_distance == 0) == any(
            item in texts[row.doc_id] for item in items
        )


def test_base_phrases_match_brute_force_search(spark, sample_tables, tmp_path):
    texts = [row["text"] for row in read_landing_rows(sample_tables, "documents")]
    texts += [
        None,
        "",
        "CC-BY cc by",
        "cc cc_by",
        "écc by",
        "All\nRIGHTS... reserved",
        "all rights reserved",
    ]
    create_documents_df(spark, [*texts, "cc by " * 20_000]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, text in enumerate([*texts, "cc by " * 20_000]):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        labels_by_pos = {
            pos: label
            for label, phrase, *_ in licenses.BASE_PHRASES
            for pos, word in enumerate(words)
            if phrase.startswith(word)
            and words[pos : pos + len(phrase.split())] == phrase.split()
        }
        bounds = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_pos),
                *bounds,
                ",".join(sorted(set(labels_by_pos.values()))),
            )
        )
    rows = licenses.document_licenses(spark, str(tmp_path)).collect()
    assert_same([row[:6] for row in rows], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0"} <= {
        row.labels for row in rows
    }


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_nearby_alignment_diagonals_merge_into_one_span(spark, max_broadcast_bytes):
    words = [f"w{i}" for i in range(20)]
    templates = [("made-up", " ".join(words), 0.8)] * 2 + [
        ("blank", "", 0.5),
        (None, "w0 w1", 0.5),
    ]
    texts = {
        1: ["before", *words, "after"],
        2: [*words[:8], "two", "more", *words[8:14], *words[15:]],
        3: [*words[:10], *["far"] * 4, *words[10:]],
        4: [*words[10:], *words[:10]],
        5: words[:15],
        None: words[:16],
    }
    rows = [
        (doc_id, " ".join(text), "clash")
        for doc_id, text in [*texts.items(), (1, texts[1])]
    ]
    result_df = licenses.scan_licenses(
        create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, spans string"),
        create_df(spark, templates, licenses.TEMPLATES_SCHEMA),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    spans_df = result_df.select("doc_id", F.inline("spans")).select(
        "doc_id", "first_word", "end_word", "coverage"
    )
    assert_same(
        spans_df,
        [(1, 1, 21, 1.0), (1, 1, 21, 1.0), (2, 0, 21, 0.95), (None, 0, 16, 0.8)],
    )


def test_license_label_requires_matching_name_and_version(spark, tmp_path):
    # These sentences are synthetic.
    expected = {
        "Hotel in Raleigh, NC 4.0 stars": "",
        "Acme SA 4.0% notes due 2030": "",
        "Licensed under the Apache License, Version 1.1": "",
        "Licensed under the Acme License, Version 2.0": "",
        "Released under the Apache License, Version 2.0": "apache-2.0",
        "Photo: CC BY-NC": "cc-by,cc-by-nc",
    }
    create_documents_df(spark, expected).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = licenses.document_licenses(spark, str(tmp_path))
    assert_same(result_df.select("doc_id", "labels"), enumerate(expected.values()))


def test_fuzzy_spans_match_reference_alignment(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(30)]
    texts, expected = [], []
    for doc_id in range(150):
        text = ["start", *words, "end"]
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(text))
            text[pos : pos + rng.randrange(2)] = ["other"] * rng.randrange(2)
        text = text[rng.choice([0, 0, 6]) :]
        texts.append(" ".join(text))
        blocks = [
            block
            for block in SequenceMatcher(None, words, text).get_matching_blocks()
            if block.size >= 3
        ]
        covered = {
            pos for block in blocks for pos in range(block.a, block.a + block.size)
        }
        if len(covered) >= 24 and {10, 29} <= covered:
            expected.append(
                (doc_id, blocks[0].b, blocks[-1].b + blocks[-1].size, len(covered) / 30)
            )
    assert 50 < len(expected) < 130
    template_df = create_df(
        spark,
        [("made-up", " ".join(words), 0.79, "W10, w29")],
        licenses.TEMPLATES_SCHEMA,
    )
    spans_df = licenses.scan_licenses(
        create_documents_df(spark, texts), template_df
    ).select("doc_id", F.inline("spans"))
    assert_same(
        spans_df.select("doc_id", "first_word", "end_word", "coverage"), expected
    )


def test_empty_inputs_return_empty_results(spark):
    empty_df = create_documents_df(spark, [])
    assert remove_repeats(empty_df).isEmpty()
    assert find_benchmark_matches(
        empty_df, create_df(spark, [(1, generate_text(0, 10))], ITEMS_SCHEMA)
    ).isEmpty()
    assert licenses.scan_licenses(
        empty_df, create_df(spark, licenses.LICENSE_NOTICES, licenses.TEMPLATES_SCHEMA)
    ).isEmpty()
    empty_templates_df = create_df(spark, [], licenses.TEMPLATES_SCHEMA)
    assert_same(
        licenses.scan_licenses(
            create_documents_df(spark, ["cc by"]), empty_templates_df
        ),
        [(0, 2, [])],
    )
