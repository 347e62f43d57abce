"""Test periodic run detection against a brute-force search over every start and period. All texts are synthetic."""

import hashlib
import itertools
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartermill.llm.periodic_runs import (
    collapse_runs,
    find_earlier_occurrences,
    scan_diagonals,
    summarise_runs,
    find_periodic_runs,
)
from quartermill.llm.words import TokenizedTexts
from tests.llm.corpus import DOCUMENTS_SCHEMA, create_documents_df, generate_text
from tests.support import assert_same, create_df

# Recursive repetition over a small alphabet produces nested and overlapping runs.
repetitive_words = st.recursive(
    st.lists(st.sampled_from("abc"), max_size=4),
    lambda inner: st.builds(
        lambda prefix, unit, repeats: (prefix + unit * repeats)[:200],
        inner,
        inner,
        st.integers(1, 7),
    ),
)


def expected_periodic_runs(words, min_words=24, min_repeats=3):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        ends = boundaries[1::2] + period
        long_enough = ends - starts >= max(min_words, min_repeats * period)
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            if not any(
                np.array_equal(
                    word_ids[start + shift : end], word_ids[start : end - shift]
                )
                for shift in range(1, period)
            ):
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def expected_runs_report(doc_id, words):
    runs = expected_periodic_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        hashlib.sha256(b"".join(b"%d,%d,%d\n" % run for run in runs)).hexdigest(),
        hashlib.sha256(
            b" ".join(
                word for pos, word in enumerate(words) if pos not in dropped_positions
            )
        ).hexdigest(),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(repetitive_words, min_size=1, max_size=3),
    st.sampled_from([1, 5, 24]),
    st.sampled_from([3, 4]),
)
def test_runs_match_brute_force(texts, min_words, min_repeats):
    actual = find_periodic_runs(
        [" ".join(words).encode() for words in texts], min_words, min_repeats
    )
    assert list(actual) == [
        expected_periodic_runs(words, min_words, min_repeats) for words in texts
    ]


def test_run_is_emitted_as_soon_as_its_diagonal_ends():
    cells = itertools.chain(
        ((pos, 1, 1) for pos in range(1, 30)),
        ((pos, 7, 1) for pos in itertools.count(30)),
    )
    assert next(scan_diagonals(cells, 24, 3)) == (0, 30, 1)


def generate_fibonacci_words(count):
    previous, current = "a", "ab"
    while len(current) < count:
        previous, current = current, current + previous
    return list(current[:count])


@pytest.mark.parametrize(
    "words",
    [["la"] * 20_000, (["la"] * 30 + ["di"]) * 600, generate_fibonacci_words(20_000)],
)
def test_cell_count_is_bounded_for_highly_repetitive_texts(words):
    assert len(
        find_earlier_occurrences(TokenizedTexts([" ".join(words).encode()]), 16)
    ) < 5 * len(words)
    assert next(
        find_periodic_runs([" ".join(words[:2000]).encode()], 24, 3)
    ) == expected_periodic_runs(words[:2000])


def test_summarise_runs_handles_boundary_cases(spark):
    nine_words = [f"w{i}" for i in range(9)]
    texts = [
        None,
        "",
        " \t\n",
        "go " * 23,
        "go " * 24,
        "go Go " * 12,
        " ".join(nine_words * 3),
        " ".join(nine_words * 3)[:-3],
    ]
    texts += [
        "é \x1c " * 30,
        "a " * 24 + "b c " * 24,
        ("x " * 25 + "y ") * 3,
        f"{generate_text(1, 700)} " * 4,
    ]
    expected = [
        expected_runs_report(doc_id, (text or "").encode().split())
        for doc_id, text in enumerate(texts)
    ]
    assert [row[1] for row in expected] == [0, 0, 0, 0, 1, 1, 1, 0, 1, 2, 4, 1]
    assert_same(summarise_runs(create_documents_df(spark, texts)), expected)


def test_collapse_runs_preserves_whitespace_and_edge_case_rows(spark):
    repetitive_text = "Title\n\n" + "buy\tnow " * 20 + "\nThe end."
    rows = [
        (1, repetitive_text, "k", 7),
        (1, repetitive_text, "k", 7),
        (None, " as  it is ", None, None),
        (2, None, "k", 7),
    ]
    rows += [(3, generate_text(2, 200_000) + " again" * 300_000, "k", 7)]
    documents_df = create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, found string, runs int")
    expected = [(1, "k", "Title\n\nbuy\tnow  \nThe end.")] * 2 + [
        (None, None, " as  it is "),
        (2, "k", ""),
    ]
    result_df = collapse_runs(documents_df).select("doc_id", "found", "collapsed")
    assert_same(result_df, [*expected, (3, "k", generate_text(2, 200_000) + " again ")])
    assert summarise_runs(documents_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="min_repeats"):
        collapse_runs(documents_df, min_repeats=2)
