"""SentencePiece text normalisation that tracks the source offset of each output byte."""

import re
from typing import NamedTuple

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto

# The symbol that SentencePiece uses to represent a space.
SPACE_MARK = "▁".encode()

_SPACE = ord(" ")

# Maps a rewrite's start offset to its (end offset, replacement).
RewriteRules = dict[int, tuple[int, bytes]]


class AlignedText(NamedTuple):
    """Text whose byte ``i`` maps to source offset ``origins[i]``. The last entry of ``origins`` is the end offset."""

    text: bytes
    origins: np.ndarray


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie of patterns followed by null-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._replacements = charsmap[4 + trie_size :]
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) != 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._value = units & 0x7FFFFFFF

    def longest_rules(self, text: bytes) -> RewriteRules:
        """Return the longest matching rule at each offset, using a trie traversal vectorised over all offsets."""
        matches: RewriteRules = {}
        if not len(self._label):
            return matches
        # No rule contains a null byte, so this sentinel terminates every traversal.
        data = np.frombuffer(text + b"\0", np.uint8)
        starts = np.arange(len(text))
        nodes = np.zeros(len(text), np.int64)
        length = 0
        while len(starts):
            next_bytes = data[starts + length]
            nodes = self._children[nodes] ^ next_bytes
            is_match = (self._label[nodes] == next_bytes) & (next_bytes != 0)
            starts = starts[is_match]
            nodes = nodes[is_match]
            length = length + 1
            is_terminal = self._ends_rule[nodes]
            for start, offset in zip(
                starts[is_terminal].tolist(),
                self._value[self._children[nodes[is_terminal]]].tolist(),
            ):
                matches[start] = (
                    start + length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return matches


class Normaliser:
    """Reproduces the normalisation that a SentencePiece model applies before tokenization."""

    def __init__(self, model: ModelProto):
        self._settings = model.normalizer_spec
        self._space_goes_last = model.trainer_spec.treat_whitespace_as_suffix
        self._map = CharacterMap(self._settings.precompiled_charsmap)
        symbols = [
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == piece.USER_DEFINED
        ]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbols = re.compile(b"(?=(%b))" % symbol_pattern) if symbols else None

    def __call__(self, source: bytes) -> AlignedText:
        """Normalise valid UTF-8, leaving user-defined symbols unchanged."""
        rules = self._map.longest_rules(source)
        if self._symbols:
            rules |= {
                symbol.start(): (symbol.end(1), symbol[1])
                for symbol in self._symbols.finditer(source)
            }
        (text, offsets), start = _apply_rewrite_rules(source, rules), 0
        if self._settings.remove_extra_whitespaces:
            (text, offsets), start = _collapse_spaces(
                text, offsets
            ), _skip_leading_spaces(source, rules)
        needs_dummy_space = self._settings.add_dummy_prefix and start < len(source)
        if needs_dummy_space and not self._space_goes_last:
            text = b" " + text
            offsets = np.concatenate([[start], offsets], dtype=np.int32)
        if self._settings.escape_whitespaces:
            text, offsets = _escape_spaces(text, offsets)
        space = SPACE_MARK if self._settings.escape_whitespaces else b" "
        if self._settings.remove_extra_whitespaces:
            end = len(text)
            while text.endswith(space, 0, end):
                end -= len(space)
            text, offsets = text[:end], offsets[: end + 1]
        if needs_dummy_space and self._space_goes_last:
            text = text + space
            offsets = np.pad(offsets, (0, len(space)), "edge")
        return AlignedText(text, offsets)


def _apply_rewrite_rules(source: bytes, rules: RewriteRules) -> AlignedText:
    """Apply the rules from left to right, skipping any that overlap a rule already applied."""
    offsets = np.arange(len(source) + 1, dtype=np.int32)
    if not rules:
        return AlignedText(source, offsets)
    parts = []
    cursor = 0
    output_lengths = np.ones(len(offsets), np.int32)
    for start, (end, replacement) in sorted(rules.items()):
        if start >= cursor:
            parts += [source[cursor:start], replacement]
            output_lengths[start], output_lengths[start + 1 : end], cursor = (
                len(replacement),
                0,
                end,
            )
    return AlignedText(
        b"".join([*parts, source[cursor:]]), np.repeat(offsets, output_lengths)
    )


def _skip_leading_spaces(source: bytes, rules: RewriteRules) -> int:
    """Return the offset of the first character that is not a space after rewriting."""
    offset = 0
    while (rule := rules.get(offset, (offset + 1, source[offset : offset + 1])))[
        1
    ] == b" ":
        offset = rule[0]
    return offset


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> AlignedText:
    """Strip leading spaces and collapse consecutive spaces into one."""
    data = np.frombuffer(b" " + text, np.uint8)
    keep_mask = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    return AlignedText(
        data[1:][keep_mask].tobytes(), offsets[np.append(keep_mask, True)]
    )


def _escape_spaces(text: bytes, offsets: np.ndarray) -> AlignedText:
    is_space = np.frombuffer(text + b"\0", np.uint8) == _SPACE
    return AlignedText(
        text.replace(b" ", SPACE_MARK),
        np.repeat(offsets, 1 + (len(SPACE_MARK) - 1) * is_space),
    )
