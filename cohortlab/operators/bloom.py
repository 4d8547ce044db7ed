"""A Bloom filter built and probed in Spark, sized by the number of distinct keys.

Implements the split block filter of Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters"
(WEA 2007). A key's hash selects a block of eight 64-bit words and one bit in each word. Each block
is a DataFrame row, so building the filter takes one aggregation and probing it one broadcast join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
)

from cohortlab.functions.columns import all_of
from cohortlab.sources.workspace import ScratchScope, materialize

MAX_BYTES_SETTING = "spark.cohortlab.bloomFilter.maxBytes"
DEFAULT_MAX_BYTES = 128 << 20

_WORD_COLUMNS = [f"_word{index}" for index in range(8)]

# Size of one block in a broadcast join: its words, its index and Spark's overhead.
BLOCK_BYTES = 96

# Keys per block at false positive rates of about 1% and 50%, respectively.
_MAX_SELECTIVE_LOAD = 48
_SATURATED_LOAD = 160


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` blocks, with only the non-empty ones stored in ``blocks``."""

    blocks: DataFrame
    size: int

    def join(self, df: DataFrame, key_hash: Column, how: str) -> DataFrame:
        """Semi- or anti-join ``df`` against the filter without a shuffle.

        Every inserted hash matches, along with some false positives.
        """
        word_masks = (
            (self.blocks[word_col], _bit_mask(key_hash, word_col))
            for word_col in _WORD_COLUMNS
        )
        all_bits_set = all_of(word.bitwiseAND(mask) != 0 for word, mask in word_masks)
        in_block = self.blocks["_block"] == _block_index(key_hash, self.size)
        return df.join(broadcast(self.blocks), in_block & all_bits_set, how)


def build_bloom_filter(df: DataFrame, key_hash: Column) -> BloomFilter | None:
    """Build a Bloom filter from the rows' 64-bit hashes, using two bytes per distinct hash.

    The size is capped by the session's ``spark.cohortlab.bloomFilter.maxBytes``, beyond which the
    false positive rate rises. Return ``None`` if that rate would exceed about 50%.
    """
    max_blocks = (
        int(df.sparkSession.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES)))
        // BLOCK_BYTES
    )
    with ScratchScope() as scratch:
        hashes = materialize(df.select(key_hash.alias("hash")))
        n_keys = hashes.agg(approx_count_distinct("hash")).first()[0]
        n_blocks = min(n_keys // _MAX_SELECTIVE_LOAD + 1, max_blocks)
        if n_keys >= n_blocks * _SATURATED_LOAD:
            return None
        word_aggs = (
            bit_or(_bit_mask(col("hash"), word_col)).alias(word_col)
            for word_col in _WORD_COLUMNS
        )
        blocks = hashes.groupBy(
            _block_index(col("hash"), n_blocks).alias("_block")
        ).agg(*word_aggs)
        return BloomFilter(scratch.keep(blocks), n_blocks)


def _block_index(key_hash: Column, n_blocks: int) -> Column:
    return pmod(key_hash, lit(n_blocks))


def _bit_mask(key_hash: Column, word_col: str) -> Column:
    bit_position = F.hash(key_hash, lit(_WORD_COLUMNS.index(word_col)))
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
