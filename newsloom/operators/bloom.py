"""Avoid shuffling wide rows by pre-filtering their join keys with a Bloom filter at scan time."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# 67 million bits, under 20 MB as a broadcast table. The false positive rate is about 1% at six million keys.
FILTER_BLOCKS = 2**17
_WORDS_PER_BLOCK = 8
_BIT_ADDRESS = 6


class BloomFilter:
    """A split-block Bloom filter over ``columns``. Each key sets one bit in every 64-bit word of one block (row).

    The table has at most ``FILTER_BLOCKS`` rows regardless of the number of keys, so it is safe to broadcast.
    A saturated filter gives more false positives but no false negatives. ``keys`` is rescanned on every use.
    """

    def __init__(self, keys: DataFrame, *columns: str):
        key_hash = xxhash64(*columns)
        one = lit(1).cast("bigint")
        block_id = pmod(xxhash64(key_hash), lit(FILTER_BLOCKS))
        bit_positions = {
            f"_bloom_word_{n}": shiftright(key_hash, _BIT_ADDRESS * n)
            .bitwiseAND(2**_BIT_ADDRESS - 1)
            .cast("int")
            for n in range(_WORDS_PER_BLOCK)
        }
        words = (
            bit_or(call_function("shiftleft", one, bit)).alias(word)
            for word, bit in bit_positions.items()
        )
        self._blocks = broadcast(
            keys.groupBy(block_id.alias("_bloom_block")).agg(*words)
        )
        bit_checks = (
            getbit(self._blocks[word], bit) == 1 for word, bit in bit_positions.items()
        )
        self._hit = reduce(and_, bit_checks, block_id == self._blocks["_bloom_block"])

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return rows.join(self._blocks, self._hit, "left_semi")

    def impossible(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of :meth:`possible`)."""
        return rows.join(self._blocks, self._hit, "left_anti")


def _cast_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Cast the join key to its type in ``rows``, because equal values of different types can hash differently."""
    return keys.select(col(key).try_cast(rows.schema[key].dataType).alias(key))


def bloom_semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Perform an exact semi-join. Of ``rows``, only matches and false positives are shuffled."""
    keys = _cast_keys(rows, keys, key)
    return (
        BloomFilter(keys, key)
        .possible(rows)
        .join(keys, key, "left_semi")
        .select(*rows.columns)
    )


def bloom_anti_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Perform an exact anti-join. ``rows`` is scanned twice, and only matches and false positives are shuffled."""
    keys = _cast_keys(rows, keys, key)
    bloom_filter = BloomFilter(keys, key)
    return bloom_filter.impossible(rows).unionByName(
        bloom_filter.possible(rows).join(keys, key, "left_anti")
    )
