"""Use a Bloom filter to find the few rows of a large table that match a set of keys, without shuffling the rest.

The keys are inserted into a split-block Bloom filter (Putze et al., 2007), stored as a table with one row per block.
Only that table is broadcast, and its size is capped. The filter has false positives but no false negatives, so an
exact check must follow. A saturated filter costs time but never changes the result.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.scaling.joins import skew_safe_join

CANDIDATE_COLUMN = "_suspect"

# A key sets one bit in each 64-bit word of its block.
_WORDS_PER_BLOCK = 8

# The false positive rate is about 0.1% at this load, and about 3% at twice the load.
_KEYS_PER_BLOCK = 32

# Caps the bit array at 32 MB.
MAX_BLOCKS = 1 << 19


def mark_candidates(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``CANDIDATE_COLUMN``, which is true if the row's keys may be in ``lookup``.

    ``lookup`` must be materialized. Null keys match like any other value.
    """
    num_blocks = min(MAX_BLOCKS, lookup.count() // _KEYS_PER_BLOCK + 1)
    block_id = F.pmod(F.hash(*keys), F.lit(num_blocks))
    hash_expr = f"xxhash64({', '.join(keys)})"
    bit_masks = [
        F.expr(f"shiftleft(1L, int(shiftright({hash_expr}, {6 * word}) & 63))")
        for word in range(_WORDS_PER_BLOCK)
    ]
    bloom_filter = lookup.groupBy(block_id.alias("_block")).agg(
        F.array(*map(F.bit_or, bit_masks)).alias("_words")
    )
    bit_checks = [
        F.col("_words")[word].bitwiseAND(mask) != 0
        for word, mask in enumerate(bit_masks)
    ]
    might_contain = reduce(operator.and_, bit_checks, F.col("_words").isNotNull())
    return rows.join(
        F.broadcast(bloom_filter), block_id == F.col("_block"), "left"
    ).select(*rows.columns, might_contain.alias(CANDIDATE_COLUMN))


def bloom_anti_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join against the materialized ``lookup``, scanning ``rows`` twice but shuffling only candidate matches."""
    flagged = mark_candidates(rows, lookup, keys)
    # The optimizer would push a native anti-join below the Bloom filter, where it would shuffle every row.
    joined = skew_safe_join(
        flagged.filter(CANDIDATE_COLUMN),
        lookup.select(*keys, F.lit(True).alias("_listed")),
        keys,
        "left",
    )
    unmatched = joined.filter(F.isnull("_listed")).select(rows.columns)
    return (
        flagged.filter(~F.col(CANDIDATE_COLUMN)).select(rows.columns).union(unmatched)
    )
