"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): sparse fingerprints guaranteed to detect long shared spans."""

import numpy as np

from courtside.llm.words import mix64

# Odd multiplier (the 64-bit golden ratio constant) for the polynomial hash of a word n-gram.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def winnow(
    hashes: np.ndarray, text_indices: np.ndarray, span: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and fingerprints of the minimum ``gram``-word hash in each ``span``-word window of a text.

    Ties go to the rightmost n-gram. Selection depends only on the window, so two texts that share ``span``
    consecutive words select the same n-gram at the same offset within them.
    """
    num_windows = len(hashes) - span + 1
    grams_per_window = span - gram + 1
    if num_windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gram_hashes = np.zeros(len(hashes) - gram + 1, np.uint64)
    for offset in range(gram):
        gram_hashes *= _HASH_MULTIPLIER
        gram_hashes += hashes[offset : offset + len(gram_hashes)]

    # Pack the offset from the window's right edge into the low bits, so one minimum gives both hash and position.
    offset_bits = grams_per_window.bit_length()
    gram_hashes = mix64(gram_hashes) << offset_bits
    minima = gram_hashes[grams_per_window - 1 :].copy()
    for offset in range(grams_per_window - 1):
        np.minimum(
            minima,
            gram_hashes[offset : offset + num_windows]
            | (grams_per_window - 1 - offset),
            out=minima,
        )

    valid_windows = np.flatnonzero(
        text_indices[:num_windows] == text_indices[span - 1 :]
    )
    minima = minima[valid_windows]
    positions = (
        valid_windows
        + grams_per_window
        - 1
        - (minima & ((1 << offset_bits) - 1)).astype(np.int64)
    )
    is_new = np.diff(positions, prepend=-1) != 0
    return positions[is_new], (minima[is_new] >> offset_bits).astype(np.int64)
