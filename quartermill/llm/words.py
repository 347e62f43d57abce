"""Word-level text utilities. Words are delimited by ASCII whitespace and compared exactly."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokenize texts in batches of this size so a task's arrays fit in the CPU cache.
BATCH_BYTES = 1 << 19


def _word_boundaries(data: bytes) -> np.ndarray:
    """Return the alternating start and end byte offsets of the words in ``data``."""
    codes = np.frombuffer(data, np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    return np.flatnonzero(np.diff(is_whitespace, prepend=True, append=True))


class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays.

    Per word: ``ids`` is its dictionary ID (shared by identical words), ``owners`` the index of its text,
    ``places`` its position in that text, and ``begins`` and ``ends`` its byte offsets in that text. Per text:
    ``starts`` is the index of its first word, and ``counts`` its word count.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        data = b" ".join(texts)
        offsets = np.append(_word_boundaries(data), len(data))
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        encoded_words = segments.take(
            np.arange(0, len(segments), 2)
        ).dictionary_encode()
        self.ids = encoded_words.indices.to_numpy()
        self._vocabulary = encoded_words.dictionary

        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        text_bounds = np.searchsorted(offsets[:-1:2], text_offsets)
        self.starts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.places = np.arange(len(self.ids)) - self.starts[self.owners]
        self.begins, self.ends = (
            offsets[:-1].reshape(-1, 2).T - text_offsets[self.owners]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike ``ids``, hashes are consistent across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._vocabulary.to_numpy(False)), np.uint64
        )[self.ids]


def remove_word_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove the words in each ``[begin, end)`` span, preserving the surrounding whitespace."""
    offsets = _word_boundaries(text)
    parts = []
    cursor = 0
    for begin, end in sorted(spans):
        parts.append(text[cursor : offsets[2 * begin]])
        cursor = max(cursor, offsets[2 * end - 1])
    return b"".join([*parts, text[cursor:]])


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s{2,}|[\t-\r]", " "))
