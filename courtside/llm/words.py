"""Vectorized word tokenization and hashing for batches of texts."""

import string
from typing import NamedTuple

import numpy as np

_SPACE = ord(" ")
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()

# Tables for ``bytes.translate`` that map word delimiters to spaces.
# Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased:
CASE_FOLDED_WORD_TABLE = bytes(
    byte if byte > 127 or byte in _ALPHANUMERIC else _SPACE for byte in range(256)
).lower()
# Words are delimited by ASCII whitespace and left unchanged:
VERBATIM_WORD_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordSpans(NamedTuple):
    """Word offsets: word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    def phrase(self, start: int, stop: int) -> list[bytes]:
        """Return the words in the range ``start:stop``."""
        return (
            self.data[self.starts[start] : self.ends[stop - 1]].split()
            if start < stop
            else []
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes, that is stable across processes."""
        lengths = self.ends - self.starts
        if max_bytes is not None:
            lengths = np.minimum(lengths, max_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        first_chunk_idx = np.cumsum(num_extra_chunks) - num_extra_chunks
        word_idx = np.repeat(long_words, num_extra_chunks)
        offsets = 8 * (
            np.arange(len(word_idx)) - np.repeat(first_chunk_idx, num_extra_chunks) + 1
        )
        chunks = (
            uint64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks ^ mix64(offsets.astype(np.uint64))), first_chunk_idx
        )
        return hashes


def find_words(texts: list[bytes], table: bytes) -> WordSpans:
    """Split texts into word spans, using the translation table to identify delimiters."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(
        data,
        starts,
        ends,
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)])),
    )
