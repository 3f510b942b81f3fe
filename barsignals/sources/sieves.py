"""A Bloom filter using built-in Spark functions to drop rows with no matching join key before a shuffle.

Each key sets a few bits within one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). This costs one or two bytes per key, compared with about 100 per row in a broadcast table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.sources.scratch import materialize

# The false positive rate is about 1 in 30 with one byte per key, and 1 in 200 with two.
MIN_KEY_BYTES, MAX_KEY_BYTES = 1, 2
BITS_PER_KEY = 4
PAGE_WORDS = 128
PAGE_BYTES = 8 * PAGE_WORDS


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as `page_count` rows, each with a `page` index and its array of `words`."""

    pages: DataFrame
    page_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str, max_bytes: int) -> BloomFilter | None:
        """Materialize a filter over a stored table's keys, or return None if it would be saturated at `max_bytes`."""
        bloom_filter = cls.planned(df, F.col(key), df.count(), max_bytes)
        return bloom_filter and replace(
            bloom_filter, pages=materialize(bloom_filter.pages, "sieve")
        )

    @classmethod
    def planned(
        cls, df: DataFrame, key: Column, keys: int, max_bytes: int
    ) -> BloomFilter | None:
        """Build a filter like `of`, given the key count `keys`. It isn't materialized, so each query recomputes it."""
        page_count = min(
            keys * MAX_KEY_BYTES // PAGE_BYTES + 1, max_bytes // PAGE_BYTES
        )
        if page_count * PAGE_BYTES <= keys * MIN_KEY_BYTES:
            return None
        zero_words = df.sparkSession.range(page_count * PAGE_WORDS).selectExpr(
            "id AS word", "0L AS bits"
        )
        word_masks = zero_words.union(
            df.select(*_word_index_and_mask(F.xxhash64(key), page_count))
        )
        words = word_masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
        sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))[
            "bits"
        ].alias("words")
        pages = words.groupBy(_page_index(F.col("word")).alias("page")).agg(
            sorted_words
        )
        return cls(pages, page_count)

    def passing(self, df: DataFrame, key: Column) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives. `key` must have the filter's key type."""
        return self._join(df, key, "left_semi")

    def stopped(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows excluded by `passing`, whose keys are definitely not in the source table."""
        return self._join(df, key, "left_anti")

    def _join(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        # Without the explode, Catalyst would recompute the hash for each reference in the join condition.
        hashed = df.withColumn("_hashed", F.explode(F.array(F.xxhash64(key))))
        word_index, mask = _word_index_and_mask(F.col("_hashed"), self.page_count)
        all_bits_set = (
            self.pages["words"][(word_index % PAGE_WORDS).cast("int")].bitwiseAND(mask)
            == mask
        )
        page_matches = _page_index(word_index) == self.pages["page"]
        return hashed.join(
            F.broadcast(self.pages), page_matches & all_bits_set, how
        ).drop("_hashed")


def _word_index_and_mask(key_hash: Column, page_count: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for a hash. Only the lowest six bits of each shift amount are used."""
    shifts = (
        F.shiftrightunsigned(key_hash, 58 - 6 * n).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts
    )
    return F.pmod(key_hash, F.lit(page_count * PAGE_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def _page_index(word_index: Column) -> Column:
    return (word_index / PAGE_WORDS).cast("long")
