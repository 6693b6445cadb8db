"""Pre-filter a large table with a Bloom filter, so that a join shuffles only the rows that may have a match.

When the other side is too large to broadcast, a join shuffles every row, however few of them match. A Bloom filter
represents that side's keys in a fraction of their size. This is a split-block Bloom filter (Putze, Sanders and Singler,
2007) stored as a table: a key's hash selects one block and sets one bit in each of its words. The blocks are built by
an aggregation, probed by a broadcast join and capped at ``MAX_BLOCKS``. The filter affects only which rows are
shuffled, never the result.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from musterroll.functions.columns import all_of, column, make_unique_name
from musterroll.scale.skew import estimate_input_bytes, is_broadcastable, lookup
from musterroll.scale.staging import staged

WORDS_PER_BLOCK = 4
# Gives a false positive rate of about 1%.
KEYS_PER_BLOCK = 24
# Caps the bit array at 32 MB.
MAX_BLOCKS = 1 << 20
# With more keys, the false positive rate is so high that filtering saves little.
MAX_KEYS = 100 * MAX_BLOCKS
# Below this size, shuffling the table is faster than building a filter.
MIN_SIFTED_BYTES = 16 << 20


class BloomFilter:
    """A Bloom filter keyed on all columns of ``keys``, which is read several times and so should be staged.

    The rows to filter must have columns of the same names. If the types differ, all rows count as hits.
    """

    def __init__(self, keys: DataFrame):
        self.keys, self.on = keys, keys.columns

    def hits(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return self._probed(rows, "left_semi") if self._pays_for(rows) else rows

    def misses(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``hits``. None of these rows matches a key."""
        return (
            self._probed(rows, "left_anti") if self._pays_for(rows) else rows.limit(0)
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the exact semi-join with the keys. Hot keys are salted."""
        return lookup(
            rows if is_broadcastable(self.keys) else self.hits(rows),
            self.keys,
            self.on,
            "left_semi",
        )

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the exact anti-join with the keys. ``rows`` may be read twice."""
        if is_broadcastable(self.keys):
            return lookup(rows, self.keys, self.on, "left_anti")
        return lookup(self.hits(rows), self.keys, self.on, "left_anti").unionByName(
            self.misses(rows)
        )

    def _pays_for(self, rows: DataFrame) -> bool:
        key_types_match = set(self.keys.dtypes) <= set(rows.dtypes)
        return (
            key_types_match
            and estimate_input_bytes(rows) >= MIN_SIFTED_BYTES
            and self._key_count <= MAX_KEYS
        )

    @cached_property
    def _key_count(self) -> int:
        return self.keys.count()

    @cached_property
    def _place(self) -> tuple[Column, list[Column]]:
        """A key's block index and one bit mask per word. Each mask uses six bits of the hash; the index uses the rest."""
        key_hash = xxhash64(*map(column, self.on))
        num_blocks = min(self._key_count // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        shifts = (
            shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
            for word in range(WORDS_PER_BLOCK)
        )
        masks = [
            call_function("shiftleft", lit(1).cast("bigint"), shift) for shift in shifts
        ]
        return shiftrightunsigned(key_hash, 6 * WORDS_PER_BLOCK) % num_blocks, masks

    @cached_property
    def _blocks(self) -> DataFrame:
        block_index, masks = self._place
        words = (
            bit_or(mask).alias(f"sieve_word{word}") for word, mask in enumerate(masks)
        )
        return staged(
            self.keys.groupBy(block_index.alias("sieve_block")).agg(*words), "sieve"
        )

    def _probed(self, rows: DataFrame, how: str) -> DataFrame:
        block_index, masks = self._place
        block_col, *word_cols = names = [
            make_unique_name(name, rows.columns) for name in self._blocks.columns
        ]
        all_bits_set = all_of(
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(word_cols, masks, strict=True)
        )
        return rows.join(
            broadcast(self._blocks.toDF(*names)),
            (col(block_col) == block_index) & all_bits_set,
            how,
        )


def bloom_filtered_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run an inner ``lookup`` where few rows match. Stages the table and drops most unmatched rows before the shuffle."""
    on = [on] if isinstance(on, str) else list(on)
    table = staged(table, "lookup")
    if not is_broadcastable(table):
        rows = BloomFilter(table.select(*map(column, on))).hits(rows)
    return lookup(rows, table, on, "inner")
