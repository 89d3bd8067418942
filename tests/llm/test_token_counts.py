"""Test token counts against the tokenizer libraries' counts for unsegmented text."""

from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from courtside.llm.batches import WordEncodingCache, split_ranges_by_size
from courtside.llm.queries import (
    COUNTING_TOKENIZER,
    PIECE_MODEL,
    token_counts,
    resolve_tokenizer_path,
)
from courtside.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, in_order, read_sample_rows
from tests.support import values

FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x85\u00a0\u2028\u180e.,。'_²漢é▁",
    "'s",
    "'ll",
    "the",
    "42",
    "<|endoftext|>",
]


@cache
def library_count(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    ("name", "segment_bytes"),
    [
        (COUNTING_TOKENIZER, 1 << 16),
        (COUNTING_TOKENIZER, 3),
        (PIECE_MODEL, 3),
        ("word_bpe_49k.json", 3),
    ],
)
def test_segmentation_preserves_token_counts(spark, name, segment_bytes):
    random = Random(7)
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, "".join(random.choices(FRAGMENTS, k=random.randrange(25))))
        for n in range(3000)
    ]
    expected = [
        (doc_id, len((text or "").encode()), library_count(name)(text or ""))
        for doc_id, text, *_ in rows
    ]
    assert values(
        count_tokens(
            documents(spark, rows), resolve_tokenizer_path(name), segment_bytes
        )
    ) == in_order(expected)


def test_token_counts_match_reference_on_sample_documents(spark, tiny_dir):
    reference_count = library_count(COUNTING_TOKENIZER)
    rows = read_sample_rows(tiny_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            reference_count(text),
            reference_count(text) > 1024,
        )
        for doc_id, text in rows
    ]
    assert values(token_counts(spark, tiny_dir)) == sorted(expected)


def test_ignores_truncation_and_padding_in_tokenizer_file(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=2)
    tokenizer.save(path := str(Path(tmp_path, "limited.json")))
    assert values(
        count_tokens(documents(spark, [(1, "a"), (2, "a-b-c")]), path), "n_tokens"
    ) == [(1,), (5,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
        ).count()
        == 0
    )


def test_batches_are_balanced_by_bytes():
    assert list(split_ranges_by_size(np.array([4, 0, 6, 50, 3, 3, 3]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 7),
    ]
    assert list(split_ranges_by_size(np.array([], int), 10)) == []


def test_encoding_cache_is_cleared_when_full():
    cache_misses = []
    encoding_cache = WordEncodingCache(
        lambda words: [cache_misses.append(word) or len(word) for word in words],
        max_bytes=250,
    )
    batches = [[["a", "bb", "a"]], [["bb"], ["ccc"]], [["a"]]]
    assert list(map(encoding_cache.results, batches)) == [
        [[1, 2, 1]],
        [[2], [3]],
        [[1]],
    ]
    assert sorted(cache_misses) == ["a", "a", "bb", "ccc"]
