"""Test chunked token counts against full-text encoding, and source mixing against sequential apportionment."""

import os
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quartermill.llm import token_counts
from quartermill.llm.mixing import (
    allocate_capped_targets,
    apply_mix_plan,
    plan_mix,
    sainte_lague,
    source_mix,
)
from quartermill.llm.token_counts import count_tokens, document_token_counts
from tests.llm.corpus import DOCUMENTS_SCHEMA, create_documents_df, generate_text
from tests.support import assert_same, create_df, read_landing_rows, collect_sorted_rows

SOURCED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, source string"


def build_token_counter(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return path, lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return path, lambda text: len(
        tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_encoding(spark, name):
    rng = random.Random(0)
    fragments = [
        " ",
        "   ",
        "\n\n",
        "\u00a0",
        "\x1c",
        "'ll",
        "'",
        "the",
        " word",
        "12345",
        "!?",
    ]
    fragments += ["😀", "é", "é", "漢字", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)]
    # These texts have no word start in their initial chunk overlaps, so the overlaps must be widened.
    texts += [
        "x" * 3000,
        f"a b{' ' * 700}c d",
        f"{generate_text(0, 50)} {'ab' * 200} {generate_text(1, 50)}",
    ]
    path, token_counter = build_token_counter(name)
    for chunk_size in (100, 10_000):
        counts_df = count_tokens(
            create_documents_df(spark, texts), path, chunk_size, overlap=60
        )
        assert_same(
            counts_df.drop("text"),
            [(doc_id, token_counter(text)) for doc_id, text in enumerate(texts)],
        )


def test_reencodes_only_chunks_adjacent_to_failed_overlap(spark, monkeypatch):
    encode_chunks = token_counts._encode_chunks
    chunk_starts = []

    def spy_encode_chunks(*args):
        chunks_df = encode_chunks(*args).checkpoint()
        chunk_starts.append(sorted(row.start for row in chunks_df.collect()))
        return chunks_df

    monkeypatch.setattr(token_counts, "_encode_chunks", spy_encode_chunks)
    path, token_counter = build_token_counter("byte_bpe_50k.json")
    text = f"{generate_text(0, 9000)[:19_950]}{'x' * 300} {generate_text(1, 9000)}"[
        :40_000
    ]
    assert count_tokens(
        create_documents_df(spark, [text]), path, chunk_size=2000, overlap=200
    ).first().n_tokens == token_counter(text)
    assert chunk_starts == [list(range(0, 40_000, 2000)), [18_000, 20_000]]


def test_count_tokens_edge_cases(spark):
    path, token_counter = build_token_counter("byte_bpe_50k.json")
    long_text = generate_text(0, 40_000)
    rows = [
        (1, long_text, "d"),
        (1, long_text, "d"),
        (None, long_text[1:], None),
        (2, None, "d"),
        (2, "", "d"),
    ]
    counts_df = count_tokens(
        create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, digest string").withColumn(
            "n_tokens", F.lit("")
        ),
        path,
    )
    assert_same(
        counts_df.drop("text"),
        [(doc_id, digest, token_counter(text)) for doc_id, text, digest in rows],
    )
    assert count_tokens(create_documents_df(spark, []), path).isEmpty()


def test_document_token_counts(spark, sample_tables):
    _, token_counter = build_token_counter("byte_bpe_50k.json")
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n_tokens := token_counter(row["text"]),
            n_tokens > 512,
        )
        for row in read_landing_rows(sample_tables, "documents")
    ]
    assert_same(document_token_counts(spark, sample_tables), expected)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 45), st.integers(0, 30)), max_size=6),
    st.integers(0, 80),
)
def test_sainte_lague_matches_sequential_allocation(parties, seats):
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            i for i, (votes, cap) in enumerate(parties) if votes and allocated[i] < cap
        ]:
            allocated[
                max(
                    eligible,
                    key=lambda i: Fraction(parties[i][0], 2 * allocated[i] + 1),
                )
            ] += 1
    assert (
        sainte_lague(
            [votes for votes, _ in parties], seats, [cap for _, cap in parties]
        ).tolist()
        == allocated
    )


def test_allocation_above_cap_is_redistributed():
    assert allocate_capped_targets([3, 1, 2], [1000, 1000, 1000], 600) == [
        300,
        100,
        200,
    ]
    assert allocate_capped_targets([3, 1, 2], [60, 1000, 300], 600) == [60, 240, 300]
    assert allocate_capped_targets([3, 0, 2], [10, 1000, 0], 600) == [10, 0, 0]


def test_each_source_is_within_one_block_of_target(spark, sample_tables):
    plan_rows = source_mix(spark, sample_tables).collect()
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_landing_rows(sample_tables, "documents")
    }
    assert {row.doc_id: row.size for row in plan_rows} == sizes
    assert all(0 <= row.taken <= 2 * row.size for row in plan_rows)
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert sum(
            row.taken for row in plan_rows if row.source == source
        ) == pytest.approx(target, abs=16)


def test_shards_are_block_aligned_and_sampling_is_deterministic_per_seed(spark):
    rows = [
        (doc_id, generate_text(doc_id, 20 + doc_id % 50), "hot" if doc_id % 4 else None)
        for doc_id in range(400)
    ]
    documents_df = create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    options = {"weights": {"hot": 2, None: 1}, "volume": 1.2, "shard_tokens": 1500}
    plan_df = plan_mix(documents_df, **options)
    shards = (
        plan_df.groupBy("source", "shard")
        .agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
        .collect()
    )
    assert len(shards) > 10 and all(
        row.taken % 16 == 0 and row.size < 3000 for row in shards
    )
    hot_tokens = sum(row.taken for row in shards if row.source)
    total_tokens = sum(row.size for row in shards)
    assert hot_tokens == pytest.approx(0.8 * total_tokens, abs=16)
    assert collect_sorted_rows(
        plan_mix(documents_df.repartition(5), **options)
    ) == collect_sorted_rows(plan_df)
    assert collect_sorted_rows(
        plan_mix(documents_df, seed=1, **options)
    ) != collect_sorted_rows(plan_df)


def test_mix_contains_exactly_the_planned_tokens(spark):
    rows = [
        (n, "\n".join(f"{n}.{pos}" for pos in range(30 + n)), "ab"[n % 2], "clash")
        for n in range(12)
    ]
    edge_cases = [
        rows[0],
        (1, "shorter", "b", None),
        (None, "no id", "a", None),
        (20, None, "c", None),
        (21, "", None, ""),
    ]
    documents_df = create_df(
        spark, rows + edge_cases, f"{SOURCED_DOCUMENTS_SCHEMA}, size string"
    )
    plan_df = plan_mix(documents_df)
    planned_tokens = {row.doc_id: row.taken for row in plan_df.collect()}
    assert sorted(planned_tokens) == [*range(12), 20, 21]

    mix_rows = apply_mix_plan(documents_df, plan_df).collect()
    token_frequencies = Counter(token for row in mix_rows for token in row.text.split())
    assert all(
        row.n_tokens == len(row.text.split()) and row.size == "clash"
        for row in mix_rows
    )
    assert Counter(
        int(token.split(".")[0]) for token in token_frequencies.elements()
    ) == +Counter(planned_tokens)
    assert set(token_frequencies.values()) == {1, 2}
    assert plan_mix(documents_df.limit(0)).isEmpty()
