"""Test the conversation trie against a dictionary-based reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartermill.llm import prefix_trie
from quartermill.llm.prefix_trie import build_prefix_trie, member_intervals, trie_report
from tests.support import assert_same, create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_trie_report(conversations):
    """Build the expected report from a mapping of conversation IDs to lists of ``(role, text)`` turns."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaf_counts, saved_chars, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        saved_chars[node] = sum(saved_chars[child] for child in children[node])
        if node:
            children[node[:-1]].add(node)
            saved_chars[node] += (len(members[node]) - 1) * len(node[-1][1])
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in members[node]
            if len(conversations[conv_id]) == len(node)
        )
        counts = (
            len(members[node]),
            len(children[node]),
            leaf_counts[node],
            saved_chars[node],
        )
        parent = members[node[:-1]][0] if node else None
        rows.append(
            (
                members[node][0],
                len(node),
                parent,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return rows


def create_conversation_dfs(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return create_df(spark, rows[::-1], TURNS_SCHEMA), create_df(
        spark, [(conv_id,) for conv_id in conversations], "conv_id long"
    )


@pytest.fixture(scope="module")
def crowded():
    """Return skewed conversations: a third are duplicates of one conversation, and most others share a prefix with it."""
    rng = random.Random(0)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "héllo 𐐀"), ("user", "")]
    conversations = [
        rng.choices(turns, [6, 2, 1, 1], k=rng.randrange(7)) for _ in range(400)
    ] + [turns[:1] * 3] * 200
    return dict(zip(rng.sample(range(-50, 2000), len(conversations)), conversations))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=70), st.integers(0, 5))
def test_member_intervals_match_linear_scan(lcps, depth):
    positions = np.arange(len(lcps))
    groups = np.cumsum(np.array(lcps) < depth)
    left, right = member_intervals(np.array(lcps), positions, np.full(len(lcps), depth))
    assert left.tolist() == [positions[groups == group].min() for group in groups]
    assert right.tolist() == [positions[groups == group].max() for group in groups]


@pytest.mark.parametrize("block_turns", [1, 40, 1 << 17])
def test_trie_is_independent_of_partitioning_and_block_size(
    spark, crowded, unmerged_partitions, monkeypatch, block_turns
):
    monkeypatch.setattr(prefix_trie, "_IDS_PER_PIECE", 16)
    assert_same(
        trie_report(*create_conversation_dfs(spark, crowded), block_turns),
        expected_trie_report(crowded),
    )


def test_node_rank_interval_matches_its_members(spark, crowded, unmerged_partitions):
    trie = build_prefix_trie(*create_conversation_dfs(spark, crowded), block_turns=100)
    members = trie.members.orderBy("rank").collect()
    assert [member.rank for member in members] == list(range(len(crowded)))
    for node in trie.nodes.collect():
        prefix, interval = (
            crowded[node.conv_id][: node.depth],
            members[node.first_rank : node.last_rank + 1],
        )
        ids_with_prefix = {
            conv_id
            for conv_id, turns in crowded.items()
            if turns[: node.depth] == prefix
        }
        assert {member.conv_id for member in interval} == ids_with_prefix
        assert all(
            (member.node_id == node.node_id) == (crowded[member.conv_id] == prefix)
            for member in interval
        )


def test_trie_report_handles_edge_case_rows(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 9, "user", long_text),
    ]
    rows += [
        (3, 0, "a", "b:c"),
        (4, 0, "a:b", "c"),
        (5, 0, "a", "b:c"),
        (5, 0, "a", "b:c"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (6, 0, "user", "x"),
        (6, 0, "user", "y"),
        (7, 3, "user", "y"),
        (7, 3, "user", "x"),
    ]
    rows += [(8, i, "user", str(i)) for i in range(600)]
    conversations = dict.fromkeys([1, 2], [("", ""), ("user", long_text)])
    conversations |= {3: [("a", "b:c")], 4: [("a:b", "c")], 5: [("a", "b:c")] * 2}
    conversations |= dict.fromkeys([6, 7], [("user", "x"), ("user", "y")])
    conversations |= {8: [("user", str(i)) for i in range(600)]}
    turns_df = create_df(
        spark,
        [(*row, "clash", None) for row in rows],
        f"{TURNS_SCHEMA}, path string, depth int",
    )
    assert_same(
        trie_report(turns_df, block_turns=100), expected_trie_report(conversations)
    )
    assert trie_report(turns_df.limit(0)).isEmpty()
    assert_same(
        trie_report(*create_conversation_dfs(spark, {9: [], 10: []})),
        expected_trie_report({9: [], 10: []}),
    )
