"""Parsers for ids, numbers and game clocks in raw play-by-play strings. Malformed input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z because $ would also match before a trailing newline.
_DIGITS_PATTERN = r"^[0-9]+\z"
_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
_EXPORTED_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+(?:\.0)?\s*\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_CLOCK_PATTERN = r"^[0-9]{1,2}:[0-5][0-9]\z"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null, matching the result of a CSV round trip."""
    return F.when(text != "", text)


def canonical_game_id(text: Column) -> Column:
    """Strip leading zeros from numeric ids to produce a consistent join key. Empty strings become null.

    The last ``coalesce`` argument is unreachable. It tells the optimizer that non-empty input never yields null,
    so the null filter inferred before each join does not parse the id a second time.
    """
    unpadded = F.greatest(F.ltrim(text, F.lit("0")), F.lit("0"))
    return F.when(
        text != "",
        F.coalesce(F.when(text.rlike(_DIGITS_PATTERN), unpadded), text, F.lit("")),
    )


def parse_integer(text: Column) -> Column:
    """Parse a signed 32-bit integer from ASCII digits, ignoring surrounding whitespace."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def contains_only_digits(*columns: Column) -> Column:
    """Return whether all columns contain only ASCII digits. Nulls and empty strings pass the check."""
    return F.concat_ws("", F.lit("0"), *columns).rlike(_DIGITS_PATTERN)


def parse_exported_integer(
    text: Column, data_type: str, digits_only: Column | bool = False
) -> Column:
    """Parse an integer that may have been exported as a float, such as ``4.0``.

    Rows where ``digits_only`` is true skip the regex check, which is more expensive than the cast.
    """
    number = F.when(F.lit(digits_only), text).when(
        text.rlike(_EXPORTED_INTEGER_PATTERN), F.substring_index(text, ".", 1)
    )
    return number.try_cast(data_type)


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_margin(text: Column) -> Column:
    """Parse the home team's score margin from a signed integer or ``TIE`` (0)."""
    return F.when(text == "TIE", 0).otherwise(parse_integer(text))


def clock_seconds(clock: Column) -> Column:
    """Convert an ``M:SS`` or ``MM:SS`` game clock to seconds remaining in the period."""
    minutes = F.substring_index(clock, ":", 1).try_cast("int")
    seconds = F.substring_index(clock, ":", -1).try_cast("int")
    return F.when(clock.rlike(_CLOCK_PATTERN), minutes * 60 + seconds)
