"""Bloom filter joins that attach per-document results to documents without shuffling most unmatched rows.

The lookup table's join keys are aggregated into a split-block Bloom filter (Putze et al., 2007), stored as a table
with one row per block. Only that table is broadcast, and its size is capped. Rows that pass the filter go through an
exact shuffle join, so a saturated filter affects performance but never the result.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key sets one bit in each 64-bit word of its block.
_WORDS_PER_BLOCK = 8

# The false positive rate is about 0.1% at this load and 3% at twice the load.
_KEYS_PER_BLOCK = 32

# Caps the filter at 32 MB.
MAX_BLOCKS = 1 << 19


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches on ``row_key`` in the materialized ``lookup_df``."""
    num_blocks = min(MAX_BLOCKS, lookup_df.count() // _KEYS_PER_BLOCK + 1)
    block_id = F.pmod(F.hash("row_key"), F.lit(num_blocks))
    masks = [
        F.expr(f"shiftleft(1L, int(shiftright(xxhash64(row_key), {6 * word}) & 63))")
        for word in range(_WORDS_PER_BLOCK)
    ]
    bloom_filter = lookup_df.groupBy(block_id.alias("_block")).agg(
        F.array(*map(F.bit_or, masks)).alias("_words")
    )
    probed = rows.join(F.broadcast(bloom_filter), block_id == F.col("_block"), "left")
    bit_checks = [
        F.col("_words")[word].bitwiseAND(mask) != 0 for word, mask in enumerate(masks)
    ]
    might_match = reduce(operator.and_, bit_checks, F.col("_words").isNotNull())
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)


def join_with_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join wide rows to a narrow lookup table on ``row_key``, prefiltering them with a Bloom filter.

    Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``. Join types that return unmatched rows scan ``rows``
    twice: once for the possible matches and once for the definite non-matches.
    """
    candidates, unmatched = split_by_bloom_filter(rows, lookup_df)

    def join_candidates(right_df: DataFrame, join_type: str) -> DataFrame:
        return candidates.join(right_df.hint("shuffle_hash"), "row_key", join_type)

    # The optimizer would push a native semi- or anti-join below the Bloom filter, where it would shuffle every row.
    if how == "left_semi":
        return join_candidates(lookup_df.select("row_key").distinct(), "inner")
    if how == "left_anti":
        flagged = join_candidates(
            lookup_df.select("row_key", F.lit(True).alias("_listed")), "left"
        )
        return (
            flagged.filter(F.isnull("_listed")).drop("_listed").unionByName(unmatched)
        )
    return (
        join_candidates(lookup_df, how).unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else join_candidates(lookup_df, how)
    )
