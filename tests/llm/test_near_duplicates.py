"""Test MinHash and embedding clusters against brute-force references, along with their shared graph utilities."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quartermill.llm import minhash
from quartermill.llm.embedding_dedup import (
    SpillForest,
    link_cell,
    near_duplicate_embeddings,
    near_duplicate_vectors,
)
from quartermill.llm.linking import (
    LINKS_SCHEMA,
    TILE_KEY,
    connected_components,
    build_cross_class_tiles,
)
from quartermill.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_documents,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    find_connected_components,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same, create_df, read_landing_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
# The first size fits a whole label in one cell; the second forces Spark to split it.
parametrize_cell_bytes = pytest.mark.parametrize("cell_bytes", [1 << 26, 400_000])


def expected_text_clusters(texts, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    links = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingles.items(), 2
        )
        if 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        > 0
        and (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    return [
        (node, len(shingles[node]), root, node == root)
        for node, root in find_connected_components(shingles, links).items()
    ]


def expected_embedding_clusters(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in roots.items()
    ]


def changed(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def test_connected_components_handles_long_chain_and_large_star(
    spark, unmerged_partitions
):
    chain = random.Random(0).sample(range(-200, 200), 400)
    links = [
        *itertools.pairwise(chain),
        *((2**62, 1000 + leaf) for leaf in range(500)),
        (900, 900),
    ]
    expected = [(node, -200) for node in chain] + [
        (node, 1000) for node in [2**62, *range(1000, 1500)]
    ]
    result_df = connected_components(
        create_df(spark, links, LINKS_SCHEMA), links_per_task=100
    )
    assert_same(result_df, [(node, root) for node, root in expected if node != root])


def test_tiles_cover_cross_class_pairs_once_and_skip_pairs_within_large_class(spark):
    members = [(1, node, 0 if node < 300 else node, 1) for node in range(325)]
    members += [(2, node, 7, 1) for node in range(50)]
    tiles_df = build_cross_class_tiles(
        create_df(
            spark, members, "group long, node long, known_class long, weight int"
        ),
        10,
    )
    pair_counts = Counter()
    for tile in (
        tiles_df.groupBy(*TILE_KEY)
        .agg(F.collect_list(F.struct("node", "block")).alias("rows"))
        .collect()
    ):
        assert tile.group == 1 and len(tile.rows) <= 40
        for left, right in itertools.combinations(sorted(tile.rows), 2):
            pair_counts[left.node, right.node] += (
                tile.low_block == tile.high_block or left.block != right.block
            )
    assert +pair_counts == Counter(
        pair for pair in itertools.combinations(range(325), 2) if pair[1] >= 300
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs_early():
    required = SimilarityConfig(85, miss_probability=0.01).required_matches()
    rng = np.random.default_rng(0)

    def estimate_pass_rate(similarity, n_batches):
        matches = (rng.random((20_000, max(required))) < similarity).cumsum(1)
        return np.all(
            [
                matches[:, n_hashes - 1] >= required[n_hashes]
                for n_hashes in list(required)[:n_batches]
            ],
            0,
        ).mean()

    assert estimate_pass_rate(0.85, len(required)) > 0.995
    assert estimate_pass_rate(0.3, 1) < 0.01


def test_document_clusters_match_brute_force(spark, sample_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_landing_rows(sample_tables, "documents")
    }
    assert_same(
        near_duplicate_documents(spark, sample_tables),
        expected_text_clusters(texts, 85),
    )


def test_groups_split_across_tasks_lose_no_links(spark):
    rng = random.Random(1)
    texts = [changed(generate_text(1, 150), rng, rng.randint(0, 4)) for _ in range(120)]
    texts += itertools.accumulate(
        range(60), lambda text, _: changed(text, rng, 2), initial=generate_text(2, 150)
    )
    texts += [
        f"{generate_text(3, 120)} {generate_text(100 + i, 5 + i)}" for i in range(60)
    ]
    rng.shuffle(texts)
    result_df = near_duplicate_groups(
        create_documents_df(spark, texts), SimilarityConfig(85), block_bytes=40_000
    )
    assert_same(result_df, expected_text_clusters(dict(enumerate(texts)), 85))


def test_text_shuffle_is_bounded_for_templated_pages(spark, monkeypatch):
    original_link_tiles = minhash._link_tiles
    tile_row_counts = []

    def spy_link_tiles(tiles_df, similarity):
        tile_row_counts.append(tiles_df.count())
        return original_link_tiles(tiles_df, similarity)

    monkeypatch.setattr(minhash, "_link_tiles", spy_link_tiles)
    rng = random.Random(2)
    texts = [f"{generate_text(0, 150)} {generate_text(1 + i, 50)}" for i in range(800)]
    texts += [changed(text, rng, 2) for text in texts[:40]]
    result_df = near_duplicate_groups(
        create_documents_df(spark, texts), SimilarityConfig(85)
    )
    assert_same(result_df, expected_text_clusters(dict(enumerate(texts)), 85))
    assert sum(tile_row_counts) < 2 * len(texts)


def test_applies_exact_threshold_and_handles_edge_case_texts(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    texts += [
        None,
        "",
        " \t\n",
        None,
        "One two",
        "oNE\x0btwo ",
        "one two three",
        "É",
        "é",
        "one two",
    ]
    texts += [
        generate_text(1, 60_000),
        generate_text(1, 59_000),
        "la " * 50_000,
        "la " * 5,
    ]
    expected = expected_text_clusters(dict(enumerate(texts)), 85)
    assert [row[2] for row in expected] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        10,
        11,
        12,
        13,
        13,
        15,
        15,
    ]
    assert_same(
        near_duplicate_groups(create_documents_df(spark, texts), SimilarityConfig(85)),
        expected,
    )


def test_removes_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b", "x", 1),
        (1, "a b", "x", 1),
        (2, "A b", "y", 2),
        (None, "c", "z", 3),
        (3, None, None, 4),
    ]
    deduped_df = drop_near_duplicates(
        create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, kept string, row int")
    )
    assert_same(deduped_df, [rows[0], rows[4]])


def test_embedding_clusters_match_brute_force(spark, sample_tables):
    rows = sorted(
        read_landing_rows(sample_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = expected_embedding_clusters(
        np.array([row["embedding"] for row in rows]), [row["label"] for row in rows]
    )
    assert_same(near_duplicate_embeddings(spark, sample_tables), expected)


@parametrize_cell_bytes
def test_deep_trees_recall_pairs_just_above_threshold(spark, cell_bytes):
    rng = np.random.default_rng(0)
    anchors, orthogonal = rng.standard_normal((2, 600, 64))
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    orthogonal -= anchors * (anchors * orthogonal).sum(1, keepdims=True)
    neighbors = 0.931 * anchors + math.sqrt(
        1 - 0.931**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(np.vstack([anchors, neighbors]).tolist())
    ]
    actual = near_duplicate_vectors(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), leaf_size=64, cell_bytes=cell_bytes
    ).collect()
    assert all(
        row.n_links <= 1 and row.component_id in (row.vec_id, row.vec_id - 600)
        for row in actual
    )
    assert sum(row.n_links for row in actual) >= 0.99 * len(rows)


@parametrize_cell_bytes
def test_clustered_label_gets_enough_trees_for_target_recall(spark, cell_bytes):
    # A shared component gives all pairs a cosine similarity of about 0.85, and each vector has a neighbor at 0.931.
    rng = np.random.default_rng(0)
    anchors, orthogonal = rng.standard_normal((2, 1000, 63))
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    orthogonal -= anchors * (anchors * orthogonal).sum(1, keepdims=True)
    neighbors = 0.54 * anchors + math.sqrt(1 - 0.54**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    vectors = np.hstack(
        [
            np.full((2000, 1), math.sqrt(0.85)),
            math.sqrt(0.15) * np.vstack([anchors, neighbors]),
        ]
    )
    embeddings_df = create_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )

    expected = {
        node: n_links
        for node, n_links, *_ in expected_embedding_clusters(
            vectors, [0] * len(vectors)
        )
    }
    actual = near_duplicate_vectors(
        embeddings_df, leaf_size=48, cell_bytes=cell_bytes
    ).collect()
    assert all(row.n_links <= expected[row.vec_id] for row in actual)
    assert sum(row.n_links for row in actual) >= 0.99 * sum(expected.values())


@pytest.mark.parametrize("cell_bytes", [1 << 26, 40_000])
def test_link_counts_are_exact_for_dense_cluster(spark, cell_bytes):
    rng = np.random.default_rng(1)
    noise = np.repeat([0.0, 0.02, 0.15, 5.0], [40, 200, 30, 60])[
        :, None
    ] * rng.standard_normal((330, 32))
    vectors = rng.standard_normal(32) + noise
    labels = [int(i % 10 == 0) for i in range(330)]
    embeddings_df = create_df(
        spark, zip(itertools.count(), vectors.tolist(), labels), EMBEDDINGS_SCHEMA
    )
    assert_same(
        near_duplicate_vectors(embeddings_df, leaf_size=100, cell_bytes=cell_bytes),
        expected_embedding_clusters(vectors, labels),
    )


@pytest.mark.parametrize("seed", range(5))
def test_link_cell_counts_each_pair_once_and_skips_pairs_owned_by_other_tasks(seed):
    rng = np.random.default_rng(seed)
    noise = np.repeat([0.0, 0.03, 0.25, 5.0], [50, 150, 100, 200])[
        :, None
    ] * rng.standard_normal((500, 16))
    unit_vectors = rng.permutation(rng.standard_normal(16) + noise)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    membership = rng.random((500, 3)) < 0.1 * seed
    other_cell_ids = pa.array(
        [np.flatnonzero(row) for row in membership], pa.list_(pa.int64())
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & ~(membership @ membership.T)
        & ~np.eye(500, dtype=bool)
    )

    n_links, roots = link_cell(
        unit_vectors, other_cell_ids, SpillForest(0.93, 24, 0.6, 1e-9, seed)
    )
    assert n_links.tolist() == adjacency.sum(1).tolist()
    assert dict(enumerate(roots.tolist())) == find_connected_components(
        range(500), np.argwhere(np.triu(adjacency)).tolist()
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2 + [[1.0, 0.0, 0.0]]
    rows = [(10 + i, vector, 0, "x") for i, vector in enumerate(invalid_vectors)]
    rows += [(1, [1.0, 0.0], 0, "x")] * 2 + [
        (2, [1e300, 0.0], 0, None),
        (3, [1e-300, 0.0], 0, "x"),
    ]
    rows += [
        (4, [1.0, 0.0], None, "x"),
        (5, [1.0, 0.0], None, "x"),
        (6, [1.0, 0.0], 1, "x"),
    ]
    result_df = near_duplicate_vectors(
        create_df(
            spark, [*rows, (None, [1.0, 0.0], 0)], f"{EMBEDDINGS_SCHEMA}, node string"
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows if vec_id > 3]
    assert_same(
        result_df, [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]
    )


@pytest.mark.parametrize(
    ("operator", "schema"),
    [
        (near_duplicate_groups, DOCUMENTS_SCHEMA),
        (near_duplicate_vectors, EMBEDDINGS_SCHEMA),
    ],
)
def test_empty_table_has_no_clusters(spark, operator, schema):
    assert operator(create_df(spark, [], schema)).isEmpty()
