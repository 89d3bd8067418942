"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest
import xxhash

from courtside.llm.byte_index import build_covering_position_sets, find_spanning_edges
from courtside.llm.components import find_component_roots
from courtside.llm.queries import near_duplicates
from courtside.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from courtside.scaling.scratch import Workspace
from tests.llm.support import (
    NO_COALESCE_SETTINGS,
    EDGE_CASE_DOCUMENTS,
    documents,
    in_order,
    read_sample_rows,
)
from tests.support import make_dataframe, values


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, labels, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while (
        (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def test_near_duplicates_match_reference_on_sample_documents(spark, small_dir):
    ids, texts = zip(*read_sample_rows(small_dir, "documents", "doc_id", "text"))
    fingerprints = list(map(fingerprint, texts))
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_connected_components(fingerprints, ids, 3),
    )
    assert values(near_duplicates(spark, small_dir)) == sorted(expected)


def test_builds_covering_sets_for_five_positions():
    assert len(build_covering_position_sets(5, 4)) == 14
    assert build_covering_position_sets(5, 1) == [(0,), (1,), (2,), (3,)]


@pytest.mark.parametrize(
    ("max_distance", "key_bytes", "max_list_length"),
    [(3, 4, 1024), (3, 1, 1024), (3, 4, 40), (6, 4, 1024)],
)
def test_spanning_edges_preserve_connectivity_in_dense_clusters(
    spark, configure, max_distance, key_bytes, max_list_length
):
    configure(NO_COALESCE_SETTINGS)
    random, unique_fingerprints = Random(4), {0, -1}
    for cluster_size, bit_range in [(500, 64), (300, 20), *[(4, 64)] * 150]:
        centre = random.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit
                for bit in random.sample(range(bit_range), random.randint(0, 5))
            )
            unique_fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints = sorted(unique_fingerprints)
    fingerprints_df = make_dataframe(
        spark, {"fingerprint": "bigint"}, zip(fingerprints)
    )
    with Workspace(spark) as workspace:
        roots = find_component_roots(
            find_spanning_edges(
                fingerprints_df, max_distance, workspace, key_bytes, max_list_length
            )
        )
    expected = zip(
        fingerprints,
        reference_connected_components(fingerprints, fingerprints, max_distance),
    )
    assert values(roots) == [(node, root) for node, root in expected if node != root]


def test_long_chain_forms_single_component(spark):
    roots = find_component_roots(spark.range(300).selectExpr("id", "id + 1 AS next"))
    assert values(roots) == [(node, 0) for node in range(1, 301)]


def test_groups_edge_case_documents(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (8, "no ID at all")]
    groups = values(
        find_near_duplicate_groups(documents(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    component_ids = {2: 1, 3: 1, None: 8}
    expected = [
        (doc_id, fingerprint(text), component_ids.get(doc_id, doc_id))
        for doc_id, text, *_ in rows
    ]
    assert in_order(
        (doc_id, bits % 2**64, component_id) for doc_id, bits, component_id in groups
    ) == in_order(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in values(deduplicated_df, "doc_id")] == [
        None,
        -7,
        1,
        4,
        5,
        6,
        6,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
