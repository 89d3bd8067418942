"""Keyword matching and value extraction for play descriptions."""

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.reuse import built_once

DESCRIPTION_COLUMNS = ("homedescription", "visitordescription")

# Lowercase substrings that identify each action type in a description.
KEYWORDS = {
    "miss": "miss",
    "three": "3pt",
    "rebound": "rebound",
    "assist": " ast",
    "steal": "steal",
    "block": "block",
}

# A shot's distance in feet, as in "Name 25' 3PT Jump Shot".
_DISTANCE_PATTERN = r"(?<![0-9])([0-9]{1,2})'"


@built_once
def mentions(
    keyword: str,
    columns: tuple[str, ...] = DESCRIPTION_COLUMNS,
    null_safe: bool = False,
) -> Column:
    """Return whether any column contains the keyword as a case-insensitive substring.

    If nothing matches and any column is null, the result is null. Set ``null_safe`` to treat nulls as empty strings.
    """
    has_match = reduce(
        operator.or_, (F.lower(column).contains(keyword.lower()) for column in columns)
    )
    return has_match.eqNullSafe(True) if null_safe else has_match


@built_once
def mentions_word(word: str, columns: tuple[str, ...] = DESCRIPTION_COLUMNS) -> Column:
    """Match a whole word (no adjacent ASCII letter or digit) in any column, ignoring case. Never returns null."""
    pattern = f"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])"
    return reduce(
        operator.or_, (F.col(column).rlike(pattern) for column in columns)
    ).eqNullSafe(True)


@built_once
def shot_distance(columns: tuple[str, ...] = DESCRIPTION_COLUMNS) -> Column:
    """Extract the first shot distance in feet from the columns, or return null if there is none."""
    return F.coalesce(
        *(
            F.regexp_extract(column, _DISTANCE_PATTERN, 1).try_cast("int")
            for column in columns
        )
    )
