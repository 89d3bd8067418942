"""Tests comparing token IDs, offsets and decoding with the SentencePiece library."""

import hashlib
import struct
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from courtside.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from courtside.llm.queries import PIECE_MODEL, piece_encodings, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, in_order, read_sample_rows
from tests.support import values

FRAGMENTS = [
    *" \n\t\x00\x01\u00a0\u200b\u3000▁ﬁ①㍿¨Ａé漢🫨\u0301ｶﾞ",
    "  ",
    "e",
    "the",
    "ing",
    "12",
    "<s>",
    "<Ａ>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=20
)


@cache
def variant(
    rules=None,
    squeezed=False,
    prefixed=True,
    suffix=False,
    bytes_known=True,
    symbol=None,
):
    """The library and the codec for the given model with other settings for normalisation."""
    model = ModelProto.FromString(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    )
    if rules:
        model.normalizer_spec.ParseFromString(
            SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
        )
    spec = model.normalizer_spec
    spec.remove_extra_whitespaces, spec.add_dummy_prefix, spec.escape_whitespaces = (
        squeezed,
        prefixed,
        True,
    )
    model.trainer_spec.treat_whitespace_as_suffix = suffix
    if not bytes_known:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    if symbol:
        model.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    return SentencePieceProcessor(model_proto=model.SerializeToString()), PieceCodec(
        model.SerializeToString()
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"rules": "nmt_nfkc", "squeezed": True},
        {"rules": "nmt_nfkc_cf", "prefixed": False, "symbol": "<Ａ>"},
        {"rules": "nfkc", "suffix": True},
        {"squeezed": True, "bytes_known": False},
    ],
    ids=str,
)
@settings(max_examples=300, deadline=None, database=None)
@given(text=TEXTS)
def test_ids_and_spans_match_sentencepiece(options, text):
    processor, codec = variant(**options)
    [(ids, offsets)] = codec.encode([text.encode()], markers=False)
    expected = [
        (piece.id, piece.begin, piece.end)
        for piece in processor.encode_as_proto(text).pieces
    ]
    assert list(zip(ids.tolist(), offsets.tolist(), offsets[1:].tolist())) == expected


def test_edge_case_rows_round_trip_and_spans_cover_text(spark):
    processor = variant()[0]
    path = resolve_tokenizer_path(PIECE_MODEL)
    encoded = encode_pieces(documents(spark, EDGE_CASE_DOCUMENTS), path)
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_DOCUMENTS]
    expected = [
        (
            doc_id,
            processor.encode(text, add_bos=True, add_eos=True),
            0,
            len(text.encode()),
        )
        for doc_id, text in texts
    ]
    actual = encoded.selectExpr(
        "doc_id", "ids", "offsets[0] AS first", "offsets[int(n_tokens)] AS last"
    )
    assert values(actual) == in_order(expected)
    assert values(decode_pieces(encoded, path)) == in_order(
        (row[0], processor.decode(row[1])) for row in expected
    )


def test_packed_id_decoding_matches_sentencepiece(spark):
    processor = variant()[0]
    path = resolve_tokenizer_path(PIECE_MODEL)
    packed = encode_pieces(documents(spark, EDGE_CASE_DOCUMENTS), path, packed=True)
    expected = [
        (doc_id, processor.decode(processor.encode(text or "")))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert values(decode_pieces(packed, path)) == in_order(expected)
    missing_ids = spark.createDataFrame(
        [(1, None), (2, b"")], "doc_id long, ids binary"
    )
    assert values(decode_pieces(missing_ids, path)) == [(1, ""), (2, "")]


def test_null_ids_invalid_utf8_and_no_documents(spark):
    path = resolve_tokenizer_path(PIECE_MODEL)
    missing_ids = spark.createDataFrame(
        [(1, None), (2, [None])], "doc_id long, ids array<int>"
    )
    assert values(decode_pieces(missing_ids, path)) == [(1, ""), (2, "")]
    invalid_utf8 = spark.range(1).select(
        F.col("id").alias("doc_id"), F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    assert values(encode_pieces(invalid_utf8, path, round_trip=True), "decoded") == [
        ("a\ufffd",)
    ]
    assert encode_pieces(documents(spark, []), path).count() == 0


def test_sample_document_encodings_match_sentencepiece(spark, tiny_dir):
    processor, expected = variant()[0], []
    for doc_id, text in read_sample_rows(tiny_dir, "documents", "doc_id", "text"):
        ids = processor.encode(text, add_bos=True, add_eos=True)
        hash_inputs = struct.pack(f"<{len(ids)}I", *ids), processor.decode(ids).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert values(piece_encodings(spark, tiny_dir)) == sorted(expected)
