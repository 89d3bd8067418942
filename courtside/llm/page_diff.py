"""Separate page content from the site template by aligning a page's lines with those of a neighbouring page."""

import re
from collections import Counter, deque
from collections.abc import Collection, Hashable, Iterable, Iterator, Sequence

import numpy as np

from courtside.llm.html_lines import Line, Zone

_NUMBER_PATTERN = re.compile(r"\d+")

# Weight of text that follows a headline relative to other text, such as a long comment thread.
_HEADLINE_WEIGHT = 5

# Maximum size of the longest common subsequence (LCS) table, in bits. Larger alignments are split recursively.
_MAX_TABLE_BITS = 1 << 26


def _iter_lcs_rows(left: Sequence[int], right: Sequence[int]) -> Iterator[int]:
    """Yield LCS table rows as bit vectors, with a 0 in each column where the length increases (Hyyrö, 2004)."""
    columns_by_item: dict[int, list[int]] = {}
    for column, item in enumerate(right):
        columns_by_item.setdefault(item, []).append(column)
    # Each mask uses one bit per column, so only cache masks for frequent items.
    masks = {
        item: sum(1 << column for column in columns)
        for item, columns in columns_by_item.items()
        if len(columns) > 16
    }
    row = full_mask = (1 << len(right)) - 1
    yield row
    for item in left:
        matches = row & (
            masks.get(item)
            or sum(1 << column for column in columns_by_item.get(item, ()))
        )
        row = ((row + matches) | (row - matches)) & full_mask
        yield row


def _compute_lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    (row,) = deque(_iter_lcs_rows(left, right), maxlen=1)
    packed = np.frombuffer(row.to_bytes(len(right) // 8 + 1, "little"), np.uint8)
    return np.concatenate(
        [
            [0],
            np.cumsum(np.unpackbits(packed, count=len(right), bitorder="little") == 0),
        ]
    )


def _align(left: Sequence[int], right: Sequence[int], max_table_bits: int) -> list[int]:
    if len(left) > 1 and len(left) * len(right) > max_table_bits:
        mid = len(left) // 2
        lengths = (
            _compute_lcs_lengths(left[:mid], right)
            + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        split = int(lengths.argmax())
        second_half = _align(left[mid:], right[split:], max_table_bits)
        return _align(left[:mid], right[:split], max_table_bits) + [
            mid + position for position in second_half
        ]
    rows = list(_iter_lcs_rows(left, right))
    aligned, position, column = [], len(left), len(right)
    while position and column:
        if left[position - 1] == right[column - 1]:
            position, column = position - 1, column - 1
            aligned.append(position)
        elif rows[position] >> (column - 1) & 1:
            column -= 1
        else:
            position -= 1
    return aligned[::-1]


def find_longest_common_subsequence(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    max_table_bits: int = _MAX_TABLE_BITS,
) -> list[int]:
    """Return the positions in ``left`` of a longest common subsequence, using bounded memory (Hirschberg, 1975)."""
    id_by_item = {item: item_id for item_id, item in enumerate(set(left) & set(right))}
    positions = [position for position, item in enumerate(left) if item in id_by_item]
    left_ids, right_ids = (
        [id_by_item[item] for item in items if item in id_by_item]
        for items in (left, right)
    )
    return [positions[index] for index in _align(left_ids, right_ids, max_table_bits)]


def _comparison_key(line: Line) -> Hashable:
    """Return a line's alignment key. Menus, adverts and dates vary in text across pages but keep the same slot."""
    if line.zone == Zone.FURNITURE or line.is_link and not line.is_headline:
        return line.slot
    return (
        line.text
        if line.is_prose or line.zone == Zone.ARTICLE
        else _NUMBER_PATTERN.sub("0", line.text)
    )


def _find_main_slot(lines: Iterable[Line]) -> int:
    """Return the slot of the container with the most non-link text, boosting those whose prose follows a headline."""
    lengths = Counter()
    boosted = set()
    after_headline = False
    for line in lines:
        lengths[line.box] += 0 if line.is_link else len(line.text)
        if line.is_prose and not line.is_link:
            if after_headline:
                boosted.add(line.box)
            after_headline = line.is_headline
    return max(
        lengths,
        key=lambda container: lengths[container]
        * (_HEADLINE_WEIGHT if container in boosted else 1),
    )[0]


def _find_main_range(lines: Collection[Line]) -> range:
    """Return the range of line indices spanning all containers in the main slot."""
    slot = _find_main_slot(lines)
    containers = [line.box for line in lines if line.box[0] == slot]
    return range(
        min(start for _, start, _ in containers), max(stop for _, _, stop in containers)
    )


def _find_article_lines(lines: list[Line]) -> set[int]:
    """Return the line indices of a declared article's headline and the prose in its main containers."""
    article_lines = {
        i: line
        for i, line in enumerate(lines)
        if line.zone == Zone.ARTICLE and line.is_prose
    }
    slot = _find_main_slot(article_lines.values()) if article_lines else None
    return {
        i
        for i, line in article_lines.items()
        if line.is_headline or line.box[0] == slot
    }


def remove_shared_lines(
    lines: list[Line], neighbours: Sequence[list[Line]]
) -> tuple[list[str], int]:
    """Return the text of the page-specific lines and the number of shared lines removed.

    The page is compared with the first of ``neighbours`` that is not a duplicate of it. The body of a declared
    article is kept even if shared, since two articles can have a paragraph in common. Alignment misses boilerplate
    with no counterpart, such as extra comments or the whole template of a single-page site. A final pass therefore
    drops lines marked as boilerplate and, if no article is declared, lines outside the main text container.
    """
    content_indices = {i for i, line in enumerate(lines) if line.zone != Zone.FURNITURE}
    keys = list(map(_comparison_key, lines))
    alignments = (
        set(
            find_longest_common_subsequence(keys, list(map(_comparison_key, neighbour)))
        )
        for neighbour in neighbours
    )
    shared_indices = next(
        (aligned for aligned in alignments if not aligned >= content_indices), set()
    )
    removed_indices = shared_indices - _find_article_lines(lines)

    content_lines = {i: lines[i] for i in sorted(content_indices - removed_indices)}
    if any(line.zone == Zone.UNMARKED for line in content_lines.values()):
        main_range = _find_main_range(content_lines.values())
        content_lines = {
            i: line
            for i, line in content_lines.items()
            if line.is_headline or i in main_range
        }
    return [line.text for line in content_lines.values()], len(removed_indices)
