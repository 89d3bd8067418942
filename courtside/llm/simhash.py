"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and connected components."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtside.llm.batches import map_texts
from courtside.llm.byte_index import KEY_BYTES, find_spanning_edges
from courtside.llm.components import find_component_roots
from courtside.llm.documents import filter_by_row_keys, select_keyed_texts
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.scratch import Workspace, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42

# Shingles processed per block. Bounds memory use and keeps each block's bit counts within 16 bits.
_BLOCK = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of the XXH64 hashes of the text's shingles as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[start : start + _BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_simhashes(texts: list[bytes], shingle_words: int) -> list[list[int]]:
    return [[simhash(text, shingle_words) for text in texts]]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key_bytes: int = KEY_BYTES,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. Every occurrence of a shingle
    counts, a text shorter than one shingle is treated as a single shingle, and tied bits are 0. Null and empty texts
    have fingerprint zero and are linked like any other. ``key_bytes`` affects performance only.

    Returns one row per input row, including duplicates: ``doc_id``, ``fingerprint`` (a signed long),
    ``component_id``, ``kept`` and ``row_key``. The document with the smallest id in each group is kept, and its id
    is the ``component_id``; null ids sort last. Empty input returns no rows.
    """
    compute_fingerprints = partial(_compute_simhashes, shingle_words=shingle_words)
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = workspace.save(
            map_texts(
                select_keyed_texts(docs), compute_fingerprints, "fingerprint long"
            )
        )
        distinct_fingerprints = workspace.save(
            fingerprints.select("fingerprint").distinct()
        )
        roots = find_component_roots(
            find_spanning_edges(
                distinct_fingerprints, max_distance, workspace, key_bytes
            )
        )
        with_roots = skew_safe_join(
            fingerprints,
            roots.withColumnRenamed("node", "fingerprint"),
            ["fingerprint"],
            "left",
        )
        with_roots = materialize(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
    nulls_last = F.struct(F.isnull("row_key.doc_id"), "row_key")
    representatives = with_roots.groupBy("root").agg(
        F.min(nulls_last)["row_key"].alias("keeper")
    )
    return skew_safe_join(with_roots, representatives, ["root"]).select(
        "row_key.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("keeper")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one row per near-duplicate group, with all columns, even if that row has exact duplicates."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys = materialize(
        groups.groupBy("row_key", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = filter_by_row_keys(docs, duplicate_keys, "left_anti")
    if duplicate_keys.filter("kept").count() == 0:
        return unique_docs
    return unique_docs.union(
        filter_by_row_keys(
            docs, duplicate_keys.filter("kept"), "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )
