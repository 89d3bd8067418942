"""SentencePiece encoding that tracks each token's byte offsets in the original text."""

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from courtside.llm.batches import WordEncodingCache, map_texts
from courtside.llm.documents import text_or_empty
from courtside.llm.piece_normaliser import SPACE_MARK, Normaliser
from courtside.scaling.workers import ship_library

_MARK = SPACE_MARK.decode()
_MARKED_WORD_PATTERN = re.compile(f"{_MARK}*+[^{_MARK}]+|{_MARK}+")


class Encoding(NamedTuple):
    """The token ids of a text. Token ``i`` covers bytes ``offsets[i]:offsets[i + 1]`` of the text."""

    ids: np.ndarray
    offsets: np.ndarray


def encodes_words_independently(model: ModelProto) -> bool:
    """Return whether the model is BPE and no token spans a word boundary, so words can be encoded separately."""
    is_bpe = model.trainer_spec.model_type == model.trainer_spec.BPE
    vocab = [piece.piece for piece in model.pieces]
    return (
        is_bpe
        and _MARK in vocab
        and not any(_MARK in piece.lstrip(_MARK) for piece in vocab)
    )


def _disable_normalisation(model: ModelProto) -> bytes:
    model_copy = ModelProto()
    model_copy.CopyFrom(model)
    settings = model_copy.normalizer_spec
    settings.precompiled_charsmap = b""
    settings.add_dummy_prefix = settings.remove_extra_whitespaces = False
    return model_copy.SerializeToString()


class PieceCodec:
    """Normalises text, tokenizes it with SentencePiece, and maps the tokens back to source offsets."""

    def __init__(self, model_file: bytes):
        model = ModelProto.FromString(model_file)
        self._normalise = Normaliser(model)
        self._library = SentencePieceProcessor(model_proto=model_file)
        self._segmenter = SentencePieceProcessor(
            model_proto=_disable_normalisation(model)
        )
        self._split = (
            _MARKED_WORD_PATTERN.findall
            if encodes_words_independently(model)
            else lambda text: [text]
        )
        self._memo = WordEncodingCache(self._packed_ids)
        self._widths = np.array(
            [
                1 if piece.type == piece.BYTE else len(piece.piece.encode())
                for piece in model.pieces
            ]
        )
        self._first, self._last = (
            np.array([token_id] * (token_id >= 0), np.int32)
            for token_id in (self._library.bos_id(), self._library.eos_id())
        )

    def encode(self, texts: list[bytes], markers: bool = True) -> list[Encoding]:
        """Encode valid UTF-8. ``markers`` adds the model's BOS and EOS tokens, which have zero-length spans."""
        normalised = list(map(self._normalise, texts))
        packed = self._memo.results(
            [self._split(text.decode()) for text, _ in normalised]
        )
        encodings = []
        for (text, source_offsets), encoded_words in zip(normalised, packed):
            ids = np.frombuffer(b"".join(encoded_words), np.int32)
            offsets = source_offsets[self._piece_edges(text, ids)]
            if markers:
                ids = np.concatenate([self._first, ids, self._last])
                offsets = np.concatenate(
                    [
                        offsets[: len(self._first)],
                        offsets,
                        offsets[-1:][: len(self._last)],
                    ]
                )
            encodings.append(Encoding(ids, offsets))
        return encodings

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text with SentencePiece."""
        return self._library.decode(ids.tolist())

    def _packed_ids(self, words: list[str]) -> Iterator[bytes]:
        return (
            array("i", ids).tobytes()
            for ids in self._segmenter.encode(words, num_threads=1)
        )

    def _piece_edges(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """Return token boundaries in the normalised text. With byte fallback, the last token spans the character."""
        widths = self._widths[ids]
        if self._library.unk_id() in ids:
            widths = np.array(
                [
                    len(piece.encode())
                    for piece in self._segmenter.encode_as_pieces(text.decode())
                ]
            )
        boundaries = np.concatenate([[0], np.cumsum(widths)])
        data = np.frombuffer(text + b"\0", np.uint8)
        while (is_continuation_byte := data[boundaries] & 0xC0 == 0x80).any():
            boundaries -= is_continuation_byte
        return boundaries


@lru_cache(maxsize=1)
def load_codec(model_file: bytes) -> PieceCodec:
    """Build a model's codec and cache it for later tasks on the same worker."""
    return PieceCodec(model_file)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to the executors. It is only a few megabytes, regardless of corpus size."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    markers: bool = True,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Encode every text as the SentencePiece library does, without sampling and without a shuffle.

    Returns one row per document, including duplicates: ``doc_id``, ``n_tokens``, ``ids`` and ``offsets``. There is
    one more offset than ids, and token ``i`` covers UTF-8 bytes ``offsets[i]:offsets[i + 1]`` of the text.
    ``markers`` adds the BOS and EOS tokens. ``packed`` stores the ids as little-endian 32-bit integers in one binary
    value, the format used by training shards. ``round_trip`` adds the ``decoded`` text in the same pass.

    Null or empty text produces only the BOS and EOS tokens, and texts are never truncated. Invalid UTF-8 is first
    replaced with U+FFFD, and offsets refer to the resulting text. Empty input returns no rows.
    """
    broadcast_model = broadcast_file(docs.sparkSession, model_path)

    def encode_batch(texts: list[bytes]) -> list[list]:
        codec = load_codec(broadcast_model.value)
        ids, offsets = zip(*codec.encode(texts, markers))
        output_ids = [row.astype("<u4").tobytes() for row in ids] if packed else ids
        return [list(map(len, ids)), output_ids, offsets] + (
            [list(map(codec.decode, ids))] if round_trip else []
        )

    schema = (
        f"n_tokens long, ids {'binary' if packed else 'array<int>'}, offsets array<int>"
    )
    texts_df = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return map_texts(
        texts_df, encode_batch, schema + (", decoded string" if round_trip else "")
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode packed or array ``ids``, returning ``doc_id`` and ``text``. Null or empty ids decode to empty text."""
    ship_library(encoded_df.sparkSession)
    broadcast_model = broadcast_file(encoded_df.sparkSession, model_path)
    is_packed = encoded_df.select("ids").dtypes[0][1] == "binary"

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = load_codec(broadcast_model.value)
        rows = (
            np.frombuffer(row.as_py(), "<u4") if is_packed else row.values.to_numpy()
            for row in ids
        )
        return pa.array(list(map(codec.decode, rows)), pa.string())

    non_null_ids = (
        F.coalesce("ids", F.lit(b""))
        if is_packed
        else F.coalesce(F.array_compact("ids"), F.array())
    )
    return encoded_df.select("doc_id", decode(non_null_ids).alias("text"))
