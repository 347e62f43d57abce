"""Detect and collapse periodic runs: word-for-word repetitions in a text, such as those from a looping generator.

In a text's self-match matrix, a cell is set when a word equals an earlier word. A run with period ``q`` is a
contiguous segment of the diagonal at lag ``q``. The matrix is never materialised. Words are scanned in order,
and each earlier occurrence increments the match length of its lag. A match ends when its lag is not extended,
and is immediately emitted as a run if it is long enough.

Visiting every earlier occurrence would take quadratic time on common words and on the runs themselves. Only
occurrences that can be part of a run are visited, which misses no runs and limits a text to ``n log n`` cells.
Each row is processed independently, so the corpus is scanned once and nothing is shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.batches import batch_by_size, spread
from quartermill.llm.words import (
    BATCH_BYTES,
    TokenizedTexts,
    remove_word_spans,
    normalise_whitespace,
)

RUN_TYPE = "struct<start: long, length: long, period: long>"


def find_earlier_occurrences(
    words: TokenizedTexts, min_match_length: int
) -> np.ndarray:
    """Return candidate matches as ``(text_index, position, lag, context_width)`` rows, sorted by text and position.

    The context, the ``context_width`` words ending at ``position``, also occurs ``lag`` words earlier.
    A run's diagonal matches at least ``min_match_length`` words and two periods, so it includes contexts at least
    one period wide. Such a context cannot recur sooner within the run, or the period would not be minimal.
    Only the nearest previous occurrence is therefore needed, with the context width doubling as the lag grows.
    """
    min_width = 1 << min_match_length.bit_length() - 1
    n_words = len(words.ids)
    chunks = [np.empty((0, 4), np.int64)]
    ends = np.arange(n_words)
    contexts = words.owners * n_words + words.ids
    width = 1
    while len(ends):
        order = np.argsort(contexts, kind="stable")
        sorted_ends = ends[order]
        is_repeat = np.diff(contexts[order]) == 0
        if width >= min_width:
            lags = np.diff(sorted_ends)
            mask = (
                is_repeat
                & (lags <= width)
                & (lags > (width // 2 if width > min_width else 0))
            )
            idx = sorted_ends[1:][mask]
            chunks.append(
                np.column_stack(
                    [
                        words.owners[idx],
                        words.places[idx],
                        lags[mask],
                        np.full(len(idx), width),
                    ]
                )
            )

        # Prefix doubling: a context of twice the width can repeat only if both of its halves do.
        ranks = np.zeros(n_words, np.int64)
        has_duplicate = np.append(is_repeat, False) | np.append(False, is_repeat)
        ranks[sorted_ends] = np.cumsum(np.append(True, ~is_repeat)) * has_duplicate
        ends = ends[words.places[ends] >= 2 * width - 1]
        ends = ends[(ranks[ends] > 0) & (ranks[ends - width] > 0)]
        contexts = ranks[ends - width] * (n_words + 1) + ranks[ends]
        width = 2 * width

    matches = np.concatenate(chunks)
    return matches[np.lexsort((matches[:, 1], matches[:, 0]))]


def scan_diagonals(
    matches: Iterable[tuple[int, int, int]], min_words: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, length, period)`` runs from one text's sorted ``(position, lag, context_width)`` matches.

    Each run is yielded as soon as it ends. Match lengths are tracked only for lags that matched the most recent
    word, and a new lag is initialised with its context width.
    """
    active: dict[int, int] = {}
    end = 0
    for position, group in itertools.chain(
        itertools.groupby(matches, itemgetter(0)), [(-1, ())]
    ):
        extendable = active if position == end else {}
        extended = {
            lag: extendable.pop(lag, context_width - 1) + 1
            for _, lag, context_width in group
        }
        for lag, match_length in active.items():
            if (length := match_length + lag) >= max(min_words, min_repeats * lag):
                yield end - length, length, lag
        active, end = extended, position + 1


def find_periodic_runs(
    texts: list[bytes], min_words: int, min_repeats: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield the runs of each text, sorted by start and then by period."""
    matches = find_earlier_occurrences(
        TokenizedTexts(texts), min_words - min_words // min_repeats
    )
    for start, end in itertools.pairwise(
        np.searchsorted(matches[:, 0], np.arange(len(texts) + 1)).tolist()
    ):
        text_matches = zip(*matches[start:end, 1:].T.tolist())
        yield sorted(
            scan_diagonals(text_matches, min_words, min_repeats), key=itemgetter(0, 2)
        )


def collapse_runs(
    documents: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add or replace ``runs`` (the periodic runs in ``text``) and ``collapsed`` (the text with repeats removed).

    A run has a ``start`` (zero-based word index), a ``length`` and its smallest ``period``. It spans at least
    ``min_words`` words and ``min_repeats`` periods, and cannot be extended in either direction. Runs may overlap
    or nest, and are sorted by start and then by period. Collapsing removes the words of each run after its first
    period and leaves all other characters unchanged.

    Every row is kept and its result depends only on its full text, so duplicate rows get identical results and
    empty input gives empty output. Null text is treated as empty and has no runs. Other columns pass through,
    including nulls. Text length is limited only by task memory, at about 200 bytes per word.
    """
    if min_words < 1 or min_repeats < 3:
        raise ValueError("min_words must be positive, and min_repeats 3 at least")
    run_type = pa.struct(dict.fromkeys(["start", "length", "period"], pa.int64()))
    result_type = pa.struct({"runs": pa.list_(run_type), "shortened": pa.binary()})

    def collapse_texts(texts: Iterable[bytes]) -> Iterator[tuple]:
        for batch in batch_by_size(texts, len, BATCH_BYTES):
            for text, runs in zip(
                batch, find_periodic_runs(batch, min_words, min_repeats)
            ):
                repeat_spans = [
                    (start + period, start + length) for start, length, period in runs
                ]
                yield runs, remove_word_spans(text, repeat_spans) if runs else None

    @F.arrow_udf(f"runs array<{RUN_TYPE}>, shortened binary")
    def collapse_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(collapse_texts(text.as_py() or b"" for text in texts)), result_type
        )

    # Mark the UDF nondeterministic, or the optimizer inlines it into filters and evaluates it twice per text.
    result = collapse_udf.asNondeterministic()(F.col("text").cast("binary"))
    collapsed = F.coalesce(
        F.col("found.shortened").cast("string"), "row.text", F.lit("")
    )
    return (
        spread(documents.drop("runs", "collapsed"))
        .select(F.struct("*").alias("row"), result.alias("found"))
        .select("row.*", "found.runs", collapsed.alias("collapsed"))
    )


def summarise_runs(
    documents: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Return the run count, the most repeated run and two digests for each document ``(doc_id, text)``.

    Ties go to the first run, and the four columns describing it are null if there are no runs. ``runs_sha256``
    hashes one ``start,length,period`` line per run; ``collapsed_sha256`` hashes the words left after collapsing.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        collapse_runs(documents.select("doc_id", "text"), min_words, min_repeats)
        .withColumn("strongest", F.aggregate("runs", F.get("runs", 0), max_by_repeats))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "strongest.*",
            F.expr("1000 * strongest.length div strongest.period").alias(
                "exponent_milli"
            ),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2(normalise_whitespace("collapsed"), 256).alias("collapsed_sha256"),
        )
    )
