"""Bloom filtering to avoid shuffling a large table for a join that matches few of its rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.scratch import materialize

# Maximum rows in a Bloom filter, regardless of the number of keys, so it can always be broadcast.
WORDS = 2**20
BITS_PER_KEY = 4
# Below this many keys, use a plain join and let Spark broadcast them.
MIN_KEYS = 4096


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a DataFrame of 64-bit words. `key_hash` hashes the key of a probe row.

    There are no false negatives, but false positives increase with the number of keys, so an exact check must follow.
    """

    words: DataFrame
    key_hash: Column

    @classmethod
    def of_keys(
        cls, df: DataFrame, keys: Sequence[str], probe_schema: StructType
    ) -> BloomFilter:
        """Build a filter from the keys of `df`, cast to the `probe_schema` types because hashes depend on type."""
        cast_keys = (F.col(key).try_cast(probe_schema[key].dataType) for key in keys)
        return cls.of_hashes(
            df.select(F.xxhash64(*cast_keys).alias("key_hash")), F.xxhash64(*keys)
        )

    @classmethod
    def of_hashes(cls, hashes: DataFrame, key_hash: Column) -> BloomFilter:
        """Build a filter from the precomputed `key_hash` column of `hashes`."""
        index, mask = _word_index_and_mask(F.col("key_hash"))
        return cls(
            materialize(
                hashes.groupBy(index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
            ),
            key_hash,
        )

    def hits(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._test(df, "semi")

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._test(df, "anti")

    def _test(self, df: DataFrame, how: str) -> DataFrame:
        index, mask = _word_index_and_mask(self.key_hash)
        all_bits_set = (F.col("_word") == index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.words), all_bits_set, how)


def should_use_bloom_filter(key_count: int) -> bool:
    return key_count >= MIN_KEYS


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Derive the word index from the hash's upper 32 bits and the bit mask from 6-bit chunks of its lower bits."""
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return F.shiftrightunsigned(key_hash, 32) % WORDS, reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )
