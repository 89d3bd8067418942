"""Tests for exact deduplication: polynomial fingerprinting followed by text comparison."""

from collections import defaultdict
from random import Random

import pytest

from courtside.llm import exact_dedup, sieve
from courtside.llm.exact_dedup import (
    HASH_BASE,
    HASH_PRIMES,
    find_exact_duplicate_groups,
    fingerprint_texts,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, in_order
from tests.support import values


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append((doc_id,))
    for members in groups.values():
        *duplicates, (canonical_id,) = in_order(members)
        yield canonical_id, canonical_id, len(members), True
        yield from (
            (doc_id, canonical_id, len(members), False) for (doc_id,) in duplicates
        )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_fingerprint_is_independent_of_chunk_size(spark, chunk_bytes):
    text = "Chunks may end inside é or 漢."
    data = text.encode().lower()
    expected_hashes = [
        sum(byte * HASH_BASE**position for position, byte in enumerate(data)) % prime
        for prime in HASH_PRIMES
    ]
    actual = fingerprint_texts(
        documents(spark, [(1, text)] * 2), chunk_bytes=chunk_bytes
    )
    assert values(actual, "copies", "fingerprint") == [
        (2, [len(data), *expected_hashes])
    ]


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9, LONG_TEXT.upper()),
        (10, LONG_TEXT[:-1] + "x"),
        (11, "É"),
        (12, "é"),
        (13, "\x00"),
    ]
    assert values(find_exact_duplicate_groups(documents(spark, rows))) == in_order(
        reference_exact_dedup(rows)
    )


def test_resolves_fingerprint_collisions_across_salt_buckets(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "LANE_BYTES", 500)
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 1)
    rng = Random(5)
    rows = [(doc_id, "".join(rng.choices("aAb", k=3))) for doc_id in range(60)]
    actual = find_exact_duplicate_groups(
        documents(spark, rows), chunk_bytes=2, primes=(2,)
    )
    assert values(actual) == in_order(reference_exact_dedup(rows))


def test_no_documents(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).count() == 0
