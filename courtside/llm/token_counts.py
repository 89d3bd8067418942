"""Token counting in Arrow batches of equal byte size. Only counts are returned from the tokenizer.

Texts are split only at safe boundaries, where no token spans the split and each side is tokenized independently.
Segment counts therefore sum exactly to the count for the whole text. This allows the segments of a long text to be
processed by different tasks, and a batch to encode each distinct word only once.
"""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from courtside.llm.batches import BATCH_BYTES, WordEncodingCache, map_texts
from courtside.llm.documents import row_key, text_or_empty
from courtside.llm.pieces import encodes_words_independently, load_codec, broadcast_file

SEGMENT_BYTES = 1 << 16

# The byte-level pre-tokenizer always splits where whitespace follows non-whitespace, and where a Latin or East Asian
# full stop or comma follows a letter or digit.
_BYTE_LEVEL_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[.,、。，])"
)
_BYTE_LEVEL_WORD_PATTERN = re.compile(r"(?:\s*+\S++(?![ \t\r\n]))*+(?:\s*+\S++|\s*+)")

# Matches a single space, which is dropped on splitting because the model prepends one to each text.
_PIECE_BOUNDARY_PATTERN = re.compile(r"(?<=[^ ▁]) (?=[^ ▁])")


def _get_byte_level_boundary(tokenizer_file: bytes) -> re.Pattern | None:
    config = json.loads(tokenizer_file)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config["normalizer"]
    )
    may_cross_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _BYTE_LEVEL_BOUNDARY_PATTERN.search(token["content"])
        for token in config["added_tokens"]
    )
    return (
        _BYTE_LEVEL_BOUNDARY_PATTERN
        if is_supported
        and not pre_tokenizer["add_prefix_space"]
        and not may_cross_boundary
        else None
    )


def _get_piece_boundary(model_file: bytes) -> re.Pattern | None:
    model = ModelProto.FromString(model_file)
    normalizer = model.normalizer_spec
    is_supported = (
        normalizer.add_dummy_prefix
        and normalizer.escape_whitespaces
        and not normalizer.precompiled_charsmap
    )
    return (
        _PIECE_BOUNDARY_PATTERN
        if is_supported and encodes_words_independently(model)
        else None
    )


@lru_cache(maxsize=1)
def _build_json_token_counter(
    tokenizer_file: bytes,
) -> Callable[[list[bytes]], list[int]]:
    # Avoid oversubscribing CPUs: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    split_words = (
        _BYTE_LEVEL_WORD_PATTERN.findall
        if _get_byte_level_boundary(tokenizer_file)
        else lambda text: [text]
    )
    cache = WordEncodingCache(
        lambda words: map(
            len, tokenizer.encode_batch_fast(words, add_special_tokens=False)
        )
    )
    return lambda texts: list(
        map(sum, cache.results([split_words(text.decode()) for text in texts]))
    )


def _build_piece_token_counter(model_file: bytes) -> Callable[[list[bytes]], list[int]]:
    return lambda texts: [
        len(ids) for ids, _ in load_codec(model_file).encode(texts, markers=False)
    ]


# Maps each tokenizer file extension to its token counter factory and safe boundary detector.
_TOKENIZER_FACTORIES = {
    ".json": (_build_json_token_counter, _get_byte_level_boundary),
    ".model": (_build_piece_token_counter, _get_piece_boundary),
}


def split_text(text: str, boundary: re.Pattern | None, length: int) -> list[str]:
    """Split the text at the first boundary after every ``length`` characters. Text without a boundary is not split."""
    segments, start = [], 0
    while boundary and (match := boundary.search(text, start + length)):
        segments.append(text[start : match.start()])
        start = match.end()
    return [*segments, text[start:]]


def _split_texts(
    texts: list[bytes], boundary: re.Pattern | None, length: int
) -> list[list[list[str]]]:
    return [[split_text(text.decode(), boundary, length) for text in texts]]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    segment_bytes: int = SEGMENT_BYTES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row, including duplicates.

    The tokenizer is a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model``. No special tokens are
    added, truncation and padding are disabled, and special token strings in a text get the library's default
    handling. Null and empty texts have zero bytes and tokens; invalid UTF-8 is tokenized as U+FFFD. Empty input
    returns no rows.

    Texts up to ``segment_bytes`` are counted without a shuffle. Longer texts are split into segments and rebalanced
    across the cluster if the tokenizer's configuration guarantees a safe boundary; otherwise they are not split.
    """
    extension = os.path.splitext(tokenizer_path)[1]
    if extension not in _TOKENIZER_FACTORIES:
        raise ValueError(
            f"a tokenizer file must end in one of {list(_TOKENIZER_FACTORIES)}"
        )
    build_counter, get_boundary = _TOKENIZER_FACTORIES[extension]
    tokenizer = broadcast_file(docs.sparkSession, tokenizer_path)

    def add_token_counts(texts: DataFrame) -> DataFrame:
        return map_texts(
            texts,
            lambda batch: [build_counter(tokenizer.value)(batch)],
            "n_tokens long",
            batch_bytes,
        )

    texts = docs.select(
        row_key(docs).alias("row_key"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    is_long = F.col("n_bytes") > segment_bytes
    split_batch = partial(
        _split_texts, boundary=get_boundary(tokenizer.value), length=segment_bytes
    )
    segments = (
        map_texts(
            texts.filter(is_long), split_batch, "segments array<string>", batch_bytes
        )
        .select(
            "row_key", "n_bytes", F.posexplode("segments").alias("segment_no", "text")
        )
        .hint("rebalance", "row_key", "segment_no")
    )
    long_text_counts = (
        add_token_counts(segments)
        .groupBy("row_key", "n_bytes")
        .agg(
            F.sum("n_tokens").alias("total"),
            F.count_if(F.col("segment_no") == 0).alias("copies"),
        )
        .selectExpr(
            "row_key",
            "n_bytes",
            "explode(array_repeat(total div copies, int(copies))) AS n_tokens",
        )
    )
    return (
        add_token_counts(texts.filter(~is_long))
        .unionByName(long_text_counts)
        .select("row_key.doc_id", "n_bytes", "n_tokens")
    )
