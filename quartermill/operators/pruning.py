"""Filter a large table to a set of keys without shuffling the rest of the table.

Spark injects its own runtime filters only for selective predicates and above fixed table sizes. Here the key
count is known, so it determines the strategy. All strategies give the same result:

- Small key sets are pushed down as an IN list, so the scan skips buckets and Parquet row groups.
- Key sets up to the broadcast threshold use a broadcast join.
- Larger key sets use a size-capped broadcast Bloom filter, and only rows that pass it are shuffled.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.sources.scratch import ensure_checkpoint_dir

MAX_LISTED_KEYS = 500
MAX_BROADCAST_ROWS = 600_000

# Each key sets four bits in one 64-bit word. At four keys per word, the false positive rate is about 1 in 200.
# The rate rises once the filter reaches its maximum size, but there are never false negatives.
BITS_PER_KEY = 4
KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 1 << 21


class KeyFilter:
    """Filter a large table by the join keys in the ``on`` columns of ``rows``.

    ``rows`` is checkpointed and counted unless ``max_rows``, an upper bound on its row count, shows it can be
    broadcast. Pass ``narrow=False`` for arbitrarily wide rows, which are never broadcast themselves. Key types
    must match those in the table, and null keys never match.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        max_rows: int | None = None,
        narrow: bool = True,
    ) -> None:
        if max_rows is None or not narrow or max_rows > MAX_BROADCAST_ROWS:
            ensure_checkpoint_dir(rows.sparkSession)
            rows = rows.checkpoint()
            max_rows = rows.count()
        self.on, self.at_most = list(on), max_rows
        self._is_broadcast = narrow and max_rows <= MAX_BROADCAST_ROWS
        self._is_listed = self._is_broadcast and max_rows <= MAX_LISTED_KEYS
        self._keys = rows.select(*on)
        self.rows = F.broadcast(rows) if self._is_broadcast else rows

    def prune(self, table: DataFrame) -> DataFrame:
        """Return all matching rows of ``table`` without shuffling it. May include false positives."""
        if self._is_listed and len(self.on) == 1:
            return self._scan(table)
        if self._is_broadcast:
            return self._scan(table).join(self.rows, self.on, "left_semi")
        return self._filter(table, "left_semi")

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Compute ``table.join(rows, on, how)``. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``."""
        keeps_unmatched = how in ("left", "left_anti")
        if self._is_broadcast:
            return (table if keeps_unmatched else self._scan(table)).join(
                self.rows, self.on, how
            )
        joined = self._filter(table, "left_semi").join(self.rows, self.on, how)
        if keeps_unmatched:
            return joined.unionByName(
                self._filter(table, "left_anti"), allowMissingColumns=True
            )
        return joined

    @cached_property
    def _listed(self) -> set:
        return {key[0] for key in self._keys.collect()}

    def _scan(self, table: DataFrame) -> DataFrame:
        return (
            table.filter(F.col(self.on[0]).isin(self._listed))
            if self._is_listed
            else table
        )

    def _filter(self, table: DataFrame, how: str) -> DataFrame:
        """Return the rows that pass (``left_semi``) or fail (``left_anti``) the Bloom filter."""
        key_hash = F.xxhash64(*self.on)
        word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % min(
            self.at_most // KEYS_PER_WORD + 1, MAX_FILTER_WORDS
        )
        mask = F.lit(0).cast("long")
        for i in range(BITS_PER_KEY):
            bit_index = F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            )
        bloom_filter = self._keys.groupBy(word_index.alias("filter_word")).agg(
            F.bit_or(mask).alias("filter_bits")
        )
        might_match = (word_index == bloom_filter["filter_word"]) & (
            bloom_filter["filter_bits"].bitwiseAND(mask) == mask
        )
        return table.join(F.broadcast(bloom_filter), might_match, how)
