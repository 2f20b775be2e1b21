"""Join a large table to a much smaller one without shuffling the rows that cannot match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.frames import unused_name
from queuecast.operators.sizes import fits_broadcast
from queuecast.storage.folders import stage, stage_measuring

#: Bloom filter sizing: the number of keys per 64-bit word, and the number of bits each key sets in its word.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 3
#: Caps the size of the broadcast filter. Above its capacity, more false positives reach the exact join.
_MOST_WORDS = 1 << 20


class BloomFilteredTable:
    """A staged ``table`` of ``count`` rows, with a Bloom filter on its join column ``key``."""

    def __init__(self, table: DataFrame, key: str, lasting: bool = False):
        self.table, self.count = stage_measuring(table, F.count("*"), lasting=lasting)
        self._key = key

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Return the same result as ``rows.join(table, key, how)`` for ``inner``, ``left``, ``left_semi`` and ``left_anti``.

        Only rows that pass the Bloom filter are shuffled. Join types that keep unmatched rows scan ``rows`` twice.
        """
        if fits_broadcast(self.table):
            return rows.join(F.broadcast(self.table), self._key, how)
        word_column = unused_name("word")
        mask_column = unused_name("mask")
        key_hash = F.xxhash64(self._key)
        word_index = F.shiftrightunsigned(key_hash, 32) % min(
            self.count // _KEYS_PER_WORD + 1, _MOST_WORDS
        )
        key_bits = reduce(
            Column.bitwiseOR,
            (_bit_mask(F.shiftright(key_hash, 6 * i)) for i in range(_BITS_PER_KEY)),
        )
        bloom_filter = F.broadcast(
            self.table.groupBy(word_index.alias(word_column)).agg(
                F.bit_or(key_bits).alias(mask_column)
            )
        )
        might_contain = (word_index == F.col(word_column)) & (
            key_bits.bitwiseOR(F.col(mask_column)) == F.col(mask_column)
        )
        joined = rows.join(bloom_filter, might_contain, "left_semi").join(
            self.table, self._key, how
        )
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(
            rows.join(bloom_filter, might_contain, "left_anti"),
            allowMissingColumns=True,
        )


def deduplicate_by_key(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``. Duplicate keys are found in the narrow ``keys`` table, so only their rows are shuffled."""
    duplicate_keys = BloomFilteredTable(
        keys.groupBy(key).count().where(F.col("count") > 1).select(key),
        key,
        lasting=True,
    )
    if not duplicate_keys.count:
        return rows
    deduplicated = stage(
        duplicate_keys.join(rows, "left_semi").dropDuplicates([key]), lasting=True
    )
    return duplicate_keys.join(rows, "left_anti").union(deduplicated)


def _bit_mask(hash_value: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
    )
