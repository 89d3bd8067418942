"""Link 64-bit fingerprints within a small Hamming distance using an inverted index of their positional bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. Candidate pairs from
the index are filtered by that minimum number of matching bytes, then verified by their exact Hamming distance.

The posting list for one byte at one position holds 1/256 of all fingerprints, so its pair count is quadratic in
the corpus size. Posting lists are therefore keyed by several positional bytes, which precomputes their
intersection. The position sets are chosen so that every pair that reaches the minimum still shares a list. Each
list is identified by a bit ``mask`` and the masked ``value`` of its fingerprints.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.documents import bind_once
from courtside.scaling.groups import union_all
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.scratch import Workspace
from courtside.scaling.workers import ship_library

KEY_BYTES = 4

# Longer posting lists are split, never truncated.
MAX_POSTING_LIST_LENGTH = 1024


def build_covering_position_sets(
    min_shared: int, key_bytes: int
) -> list[tuple[int, ...]]:
    """Greedily select sets of ``key_bytes`` byte positions so that any ``min_shared`` positions contain one."""
    uncovered = [set(positions) for positions in combinations(range(8), min_shared)]
    selected = []
    while uncovered:
        candidates = combinations(range(8), min(key_bytes, min_shared))
        selected.append(
            max(
                candidates,
                key=lambda key: sum(shared.issuperset(key) for shared in uncovered),
            )
        )
        uncovered = [
            shared for shared in uncovered if not shared.issuperset(selected[-1])
        ]
    return selected


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(0xFF * (position in positions) for position in range(8)),
        "little",
        signed=True,
    )


def _refine_masks(mask: Column, num_groups: int) -> Column:
    """Split the unmasked bits into ``num_groups`` groups and return ``mask`` extended by each group.

    A pair that differs in fewer than ``num_groups`` bits must match on at least one group (pigeonhole principle).
    """

    def extend_mask(free_bits: Column, group: int) -> Column:
        group_bits = F.filter(free_bits, lambda _, index: index % num_groups == group)
        return F.reduce(group_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    all_bits = F.expr("transform(sequence(0, 63), position -> shiftleft(1L, position))")
    unmasked = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) == 0)
    return bind_once(
        unmasked,
        lambda free_bits: F.array(
            *(extend_mask(free_bits, i) for i in range(num_groups))
        ),
    )


def _build_postings(fingerprints: DataFrame, masks: Column) -> DataFrame:
    postings = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return postings.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each node pair in place, pointing every node at the smallest in its tree."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_posting_list_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Filter and verify the candidate pairs in each posting list, emitting only a spanning forest of the matches."""
    for batch in batches:
        posting_lists = batch["fingerprints"]
        postings = posting_lists.flatten().to_numpy()
        lengths = posting_lists.value_lengths().to_numpy()
        list_ends = np.repeat(np.cumsum(lengths), lengths)
        nodes, node_indices = np.unique(postings, return_inverse=True)
        roots = np.arange(len(nodes))
        left_indices = np.arange(len(postings))
        for offset in range(1, lengths.max(initial=0)):
            left_indices = left_indices[left_indices + offset < list_ends[left_indices]]
            diff_bits = (postings[left_indices] ^ postings[left_indices + offset]).view(
                np.uint64
            )
            shared_bytes = (diff_bits.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
            verified = left_indices[
                candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
            ]
            _union_trees(roots, node_indices[verified], node_indices[verified + offset])
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"fingerprint": nodes[has_parent], "other": nodes[roots[has_parent]]}
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    workspace: Workspace,
    key_bytes: int = KEY_BYTES,
    max_list_length: int = MAX_POSTING_LIST_LENGTH,
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as all pairs within ``max_distance`` bits.

    A posting list longer than ``max_list_length`` is replaced by ``max_distance + 1`` sets of lists with more
    selective masks, which preserves every matching pair. Splitting terminates because the fingerprints are
    distinct: a list with ``n`` unmasked bits holds at most ``2 ** n`` of them.
    """
    if not 0 <= max_distance < 8 or max_list_length < 2**max_distance:
        raise ValueError(
            "max_distance must be between 0 and 7, and max_list_length at least 2 ** max_distance"
        )
    ship_library(fingerprints.sparkSession)
    masks = [
        F.lit(_byte_mask(positions)).cast("long")
        for positions in build_covering_position_sets(8 - max_distance, key_bytes)
    ]
    postings = _build_postings(fingerprints, F.array(*masks))
    is_oversized = F.col("count") > max_list_length
    list_key = ["value", "mask"]
    posting_lists = []
    while True:
        lengths = workspace.save(
            postings.groupBy(*list_key).count().filter("count > 1")
        )
        bounded_postings = skew_safe_join(
            postings, lengths.filter(~is_oversized), list_key, "left_semi"
        )
        posting_lists.append(
            bounded_postings.groupBy(*list_key).agg(
                F.collect_list("fingerprint").alias("fingerprints")
            )
        )
        if lengths.filter(is_oversized).count() == 0:
            break
        oversized = lengths.filter(is_oversized).withColumn(
            "masks", _refine_masks(F.col("mask"), max_distance + 1)
        )
        postings = workspace.save(
            _build_postings(
                skew_safe_join(postings, oversized, list_key), F.col("masks")
            ).distinct()
        )
    find_edges = partial(_find_posting_list_edges, max_distance=max_distance)
    return (
        union_all(posting_lists)
        .select("fingerprints")
        .mapInArrow(find_edges, "fingerprint long, other long")
    )
