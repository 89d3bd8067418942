"""Bloom filters and filter cascades, built and probed using only built-in Spark functions."""

import math
import struct
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.scaling.scratch import Workspace

# The cascade is embedded in the query plan, so cap its size at 16 MB (about five million keys).
MAX_CASCADE_BITS = 1 << 27

# Size of the bitmaps produced by ``bitmap_construct_agg``.
_BLOCK_BITS = 1 << 15

# Minimum number of hash functions per level, which caps the false positive rate at 1 in 32.
_MIN_HASHES = 5


class CascadeTooLargeError(ValueError):
    """The cascade needs at least ``bits`` bits, exceeding the size limit for sending it to every executor."""

    def __init__(self, bits: int, max_bits: int):
        super().__init__(
            f"the listed keys need at least {bits} bits, and {max_bits} are allowed"
        )
        self.bits = bits


def collect_bitmap(df: DataFrame, position: Column, num_bits: int) -> bytes:
    """Build a little-endian bitmap of ``num_bits`` bits with each row's position set. Only the bitmap is collected."""
    blocks = (
        df.select(position.alias("position"))
        .groupBy(F.expr(f"position div {_BLOCK_BITS}"))
        .agg(F.bitmap_construct_agg(F.col("position") % _BLOCK_BITS))
    )
    bitmap = bytearray((num_bits + _BLOCK_BITS) // 8)
    for block_index, block in blocks.collect():
        bitmap[block_index * len(block) : (block_index + 1) * len(block)] = block
    return bytes(bitmap[: num_bits // 8])


def _bit_positions(
    key: Column, salt: int, num_hashes: int, num_bits: int
) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(salt), F.lit(index), key), F.lit(num_bits))
        for index in range(num_hashes)
    ]


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set with no false negatives and a false positive rate of about 1 in ``2 ** hashes``."""

    bitmap: bytes
    hashes: int
    salt: int

    def might_contain(self, key: Column) -> Column:
        # Send the bitmap to the JVM as a string in one call; the optimiser constant-folds it into an array of longs.
        serialized_words = ",".join(
            str(word) for (word,) in struct.iter_unpack("<q", self.bitmap)
        )
        words = F.split(F.lit(serialized_words), ",").cast("array<long>")
        positions = F.array(
            *_bit_positions(key, self.salt, self.hashes, 8 * len(self.bitmap))
        )
        return F.forall(
            positions,
            lambda pos: F.getbit(words[F.shiftright(pos, 6).cast("int")], pos % 64)
            == 1,
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    """Bloom filters that give exact membership for the keys of a known universe (Larisch et al., 2017).

    The first level holds the member keys, the second the non-members that pass the first, the third the members
    that pass the second, and so on until a level has no false positives.
    """

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. Keys outside the universe may produce false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def _subtract_keys(keys: DataFrame, other_keys: DataFrame) -> DataFrame:
    """Return the distinct keys not in ``other_keys``. Partial aggregation reduces hot keys before the shuffle."""
    combined = keys.withColumn("other", F.lit(False)).unionByName(
        other_keys.withColumn("other", F.lit(True))
    )
    return (
        combined.groupBy("key")
        .agg(F.max("other").alias("other"))
        .filter(~F.col("other"))
        .select("key")
    )


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bits: int = MAX_CASCADE_BITS
) -> BloomFilterCascade:
    """Build a cascade that separates the ``key`` values in ``members`` from the rest of ``universe``, ignoring nulls.

    The universe may contain duplicate keys. It is scanned twice and never shuffled: the first level is sized to
    yield about as many false positives as there are members, and only those are processed further.
    """
    levels: list[BloomFilter] = []
    with Workspace(members.sparkSession) as workspace:
        included = workspace.save(members.select("key").dropna().distinct())
        excluded = universe.select("key").dropna()
        excluded_count = excluded.agg(F.approx_count_distinct("key")).first()[0]
        while included_count := included.count():
            num_hashes = max(
                _MIN_HASHES,
                math.ceil(math.log2(max(excluded_count, 1) / included_count)),
            )
            num_bits = 64 * math.ceil(included_count * num_hashes / math.log(2) / 64)
            if (
                total_bits := num_bits + sum(8 * len(level.bitmap) for level in levels)
            ) > max_bits:
                raise CascadeTooLargeError(total_bits, max_bits)
            position = F.explode(
                F.array(
                    *_bit_positions(F.col("key"), len(levels), num_hashes, num_bits)
                )
            )
            levels.append(
                BloomFilter(
                    collect_bitmap(included, position, num_bits),
                    num_hashes,
                    salt=len(levels),
                )
            )
            false_positives = workspace.save(
                _subtract_keys(
                    excluded.filter(levels[-1].might_contain(F.col("key"))), included
                )
            )
            included, excluded, excluded_count = (
                false_positives,
                included,
                included_count,
            )
    return BloomFilterCascade(tuple(levels))
