"""Tests comparing winnowing-based decontamination with a brute-force sliding-window search."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtside.llm.decontamination import drop_contaminated, find_contamination
from courtside.llm.winnowing import winnow
from courtside.llm.words import CASE_FOLDED_WORD_TABLE, find_words
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    in_order,
    random_text,
    with_colliding_columns,
)
from tests.support import make_dataframe, values


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(docs, items, window=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window, 0) + 1) if words else ():
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text, *_ in docs:
        words = words_of(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        )


def assert_matches_brute_force(spark, docs, items, window=10, ngram_size=5):
    actual = find_contamination(
        documents(spark, docs),
        with_colliding_columns(make_dataframe(spark, BENCHMARK_SCHEMA, items)),
        window,
        ngram_size,
    )
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert values(actual, *columns) == in_order(
        brute_force_contamination(docs, items, window)
    )


@given(st.lists(st.text(max_size=40), min_size=1, max_size=5))
def test_tokenization_and_hashing_are_position_independent(texts):
    words = find_words([text.encode() for text in texts * 2], CASE_FOLDED_WORD_TABLE)
    tokenized_texts = [
        words.phrase(start, stop) for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert tokenized_texts == list(map(words_of, texts * 2))
    all_words = [word for text in tokenized_texts for word in text]
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_winnowing_is_sparse_but_covers_every_window():
    words = find_words([random_text(1, 5000).encode()], CASE_FOLDED_WORD_TABLE)
    positions, _ = winnow(words.hashes(), words.text_numbers(), span=10, gram=5)
    assert np.diff(positions).max() <= 6
    assert len(positions) < 0.32 * 5000


@pytest.mark.parametrize(
    ("vocabulary", "window", "gram"), [(2, 10, 5), (3, 7, 1), (4, 6, 6)]
)
def test_matches_brute_force_with_frequent_hash_ties(spark, vocabulary, window, gram):
    rng = Random(vocabulary)
    docs = [(n, random_text(n, rng.randrange(80), vocabulary)) for n in range(200)] + [
        (200, "w0 " * 50)
    ]
    items = [
        (n, random_text(1000 + n, rng.randrange(window - 2, 16), vocabulary))
        for n in range(14)
    ] + [(99, "w0 " * 20)]
    assert_matches_brute_force(spark, docs, items, window, gram)


def test_edge_case_rows(spark):
    tail = " ".join(LONG_TEXT.split()[-12:])
    items = [
        (1, tail),
        (1, tail),
        (2, "the same"),
        (None, "ID"),
        (3, None),
        (4, "..."),
        (5, "ünïcode"),
        (6, "漢字 🫨"),
    ]
    assert_matches_brute_force(spark, EDGE_CASE_DOCUMENTS, items)


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_tables(spark, docs, items):
    assert_matches_brute_force(spark, docs, items)


def test_merges_spans_and_ignores_matches_shorter_than_window(spark):
    item = "a b c d e f g h i j k"
    docs = documents(
        spark,
        [(1, "x A, b c d e f g h i j k. b c d e f g h i j k y " + item), (2, item[4:])],
    )
    benchmark = make_dataframe(spark, BENCHMARK_SCHEMA, [(1, item)])
    assert values(find_contamination(docs, benchmark), "doc_id", "spans") == [
        (1, [(1, 22), (23, 34)]),
        (2, []),
    ]
    assert values(drop_contaminated(docs, benchmark)) == values(
        docs.filter("doc_id = 2")
    )
