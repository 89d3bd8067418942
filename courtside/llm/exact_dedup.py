"""Exact deduplication using composable polynomial fingerprints, verified by comparing texts chunk by chunk.

The hash of the bytes ``s`` is ``sum(s[i] * HASH_BASE ** i)`` modulo a prime. Since
``hash(a + b) = hash(a) + HASH_BASE ** len(a) * hash(b)``, the chunks of a large text can be hashed in separate tasks
and combined afterwards, and the fingerprint is independent of the chunk size.
"""

from collections.abc import Callable, Mapping
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import map_texts
from courtside.llm.documents import ascii_lower, select_keyed_texts, bind_once
from courtside.llm.sieve import join_with_bloom_filter
from courtside.scaling.groups import union_all
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.scratch import Workspace, materialize

CHUNK_BYTES = 1 << 16
HASH_BASE = 1_000_003

# The two largest primes below 2 ** 31, so that the product of two residues fits in a long.
HASH_PRIMES = (2_147_483_647, 2_147_483_629)

# Limit the chunk size so that the sum of a chunk's terms also fits in a long.
_MAX_CHUNK_BYTES = 1 << 24

# Approximate bytes per salt bucket (lane) when comparing copies of a chunk. Salting spreads a large group across tasks.
LANE_BYTES = 8 << 20

# Shuffle overhead per row, excluding the chunk itself.
_ROW_BYTES = 100

TextExpression = Callable[[Column], Column]


@lru_cache(maxsize=1)
def _compute_base_powers(count: int, primes: tuple[int, ...]) -> np.ndarray:
    """Return at least the first ``count`` powers of ``HASH_BASE`` modulo each prime, with one row per prime."""
    powers = np.ones((len(primes), 1), np.int64)
    while (num_powers := powers.shape[1]) < count:
        shift = np.array([[pow(HASH_BASE, num_powers, prime)] for prime in primes])
        powers = np.hstack([powers, powers * shift % np.array(primes)[:, None]])
    return powers


def _hash_chunks(
    chunks: list[bytes], chunk_bytes: int, primes: tuple[int, ...]
) -> list[list[list[int]]]:
    powers = _compute_base_powers(chunk_bytes, primes)
    sums = [
        powers[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8).astype(np.int64)
        for chunk in chunks
    ]
    return [(np.array(sums) % primes).tolist()]


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into one row per chunk, with a zero-based ``chunk_no``. Empty text yields one empty chunk."""

    def split_bytes(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(chunk_bytes)
        )
        return F.transform(starts, lambda start: F.substring(data, start, chunk_bytes))

    chunks = F.posexplode(bind_once(F.col("text").cast("binary"), split_bytes)).alias(
        "chunk_no", "text"
    )
    return texts.select(*texts.drop("text").columns, chunks)


def _combine_chunk_hashes(
    chunk_hashes: Column, number: int, prime: int, chunk_bytes: int
) -> Column:
    """Combine chunk hashes from last to first using Horner's rule, shifting by one chunk length per step."""
    shift = pow(HASH_BASE, chunk_bytes, prime)
    zero = F.lit(0).cast("long")
    return F.reduce(
        chunk_hashes,
        zero,
        lambda acc, chunk: (chunk["hashes"][number] + shift * acc) % prime,
    )


def fingerprint_texts(
    docs: DataFrame,
    normalise: TextExpression = ascii_lower,
    measures: Mapping[str, TextExpression] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    primes: tuple[int, ...] = HASH_PRIMES,
) -> DataFrame:
    """Compute the number of ``copies``, the ``fingerprint`` (length and hashes) and ``measures`` per ``row_key``."""
    if not 1 <= chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be between 1 and {_MAX_CHUNK_BYTES}")
    measure_cols = {
        name: measure(F.col("text")) for name, measure in (measures or {}).items()
    }

    def filter_and_chunk(condition: Column) -> DataFrame:
        texts = (
            select_keyed_texts(docs)
            .filter(condition)
            .withColumn("text", normalise(F.col("text")))
        )
        return _split_into_chunks(
            texts.withColumns({"n_bytes": F.octet_length("text"), **measure_cols}),
            chunk_bytes,
        )

    is_multi_chunk = F.octet_length("text") > chunk_bytes
    chunks = filter_and_chunk(~is_multi_chunk).union(
        filter_and_chunk(is_multi_chunk).hint("rebalance", "row_key", "chunk_no")
    )
    hashed = map_texts(
        chunks,
        partial(_hash_chunks, chunk_bytes=chunk_bytes, primes=primes),
        "hashes array<long>",
    )
    texts = hashed.groupBy("row_key", "n_bytes", *measure_cols).agg(
        F.count_if(F.col("chunk_no") == 0).alias("copies"),
        F.sort_array(F.collect_set(F.struct("chunk_no", "hashes")), asc=False).alias(
            "chunk_hashes"
        ),
    )
    hashes = [
        _combine_chunk_hashes(F.col("chunk_hashes"), *indexed_prime, chunk_bytes)
        for indexed_prime in enumerate(primes)
    ]
    return texts.select(
        "row_key",
        "copies",
        F.array("n_bytes", *hashes).alias("fingerprint"),
        *measure_cols,
    )


def _select_canonical_candidates(
    fingerprints: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return texts that share a fingerprint, with their group's largest key (``keeper``) and salt count (``lanes``)."""
    groups = fingerprints.groupBy("fingerprint").agg(
        F.max("row_key").alias("keeper"), F.count("*").alias("texts")
    )
    candidates = skew_safe_join(
        fingerprints, groups.filter("texts > 1"), ["fingerprint"]
    )
    row_bytes = F.least(F.col("fingerprint")[0], F.lit(chunk_bytes)) + _ROW_BYTES
    num_salts = F.ceil(F.col("texts") * row_bytes / LANE_BYTES)
    return candidates.select(
        "row_key", "copies", "fingerprint", "keeper", num_salts.alias("lanes")
    )


def _find_chunk_mismatches(chunks: DataFrame) -> DataFrame:
    """Return the ``row_key`` of each chunk whose bytes differ from the corresponding chunk of the canonical text."""
    is_canonical = F.col("row_key") == F.col("keeper")
    candidates = chunks.filter(~is_canonical).withColumn(
        "lane", F.pmod(F.xxhash64("row_key"), "lanes") + 1
    )
    canonical = chunks.filter(is_canonical).withColumn(
        "lane", F.explode(F.sequence(F.lit(1), "lanes"))
    )
    return candidates.join(
        canonical.hint("merge"), ["keeper", "lane", "chunk_no", "text"], "left_anti"
    ).select("row_key")


def _verify_canonical_candidates(
    docs: DataFrame,
    fingerprints: DataFrame,
    normalise: TextExpression,
    chunk_bytes: int,
) -> DataFrame:
    """Return the verified canonical key (``keeper``) of each duplicated text.

    Texts that match their canonical candidate only through a hash collision are regrouped and verified again.
    """
    verified = []
    with Workspace(docs.sparkSession) as workspace:
        while True:
            candidates = workspace.save(
                _select_canonical_candidates(fingerprints, chunk_bytes)
            )
            texts = join_with_bloom_filter(
                select_keyed_texts(docs),
                candidates.select("row_key", "keeper", "lanes"),
                "inner",
            )
            texts = texts.withColumn("text", normalise(F.col("text")))
            mismatches = workspace.save(
                _find_chunk_mismatches(
                    workspace.save(_split_into_chunks(texts, chunk_bytes))
                )
            )
            verified.append(candidates.join(mismatches, "row_key", "left_anti"))
            if mismatches.count() == 0:
                return materialize(union_all(verified).drop("fingerprint"))
            fingerprints = candidates.join(mismatches, "row_key", "left_semi").drop(
                "keeper"
            )


def find_exact_duplicate_groups(
    docs: DataFrame,
    normalise: TextExpression = ascii_lower,
    measures: Mapping[str, TextExpression] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    primes: tuple[int, ...] = HASH_PRIMES,
) -> DataFrame:
    """Group documents with identical normalised text, choosing the largest id in each group as canonical.

    Returns one row per document: ``doc_id``, the canonical row's id as ``keep_id``, the ``group_size`` in rows,
    ``kept``, and a column for each of the ``measures`` of the normalised text. Null text is treated as empty, and
    null ids sort first. Duplicate rows are counted separately and only one of them is kept. Empty input returns no
    rows. Only texts that share a fingerprint are compared, one chunk at a time regardless of their length.
    """
    fingerprints = materialize(
        fingerprint_texts(docs, normalise, measures, chunk_bytes, primes)
    )
    members = _verify_canonical_candidates(docs, fingerprints, normalise, chunk_bytes)
    sizes = members.groupBy("keeper").agg(F.sum("copies").alias("group_size"))
    joined = fingerprints.join(
        skew_safe_join(members.drop("copies"), sizes, ["keeper"]), "row_key", "left"
    )
    canonical_key = F.coalesce("keeper", "row_key")
    return joined.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        "row_key.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", "copies").alias("group_size"),
        ((F.col("row_key") == canonical_key) & (F.col("copy_no") == 1)).alias("kept"),
        *(measures or ()),
    )
