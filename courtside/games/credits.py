"""Corrected play classification that counts made free throws and attributes each stat to the responsible player."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import codes
from courtside.functions.arithmetic import indicator
from courtside.functions.reuse import built_once
from courtside.functions.situations import (
    acting_side,
    is_player,
    person_id_or_null,
    shot_value,
)
from courtside.functions.text import KEYWORDS, mentions, mentions_word, shot_distance

# Maps each secondary role to the event code it applies to and the column that holds the player id.
_SECONDARY_ROLES = {
    "assist_by": (codes.MADE_SHOT, "player2_id"),
    "steal_by": (codes.TURNOVER, "player2_id"),
    "block_by": (codes.MISSED_SHOT, "player3_id"),
    "entering_id": (codes.SUBSTITUTION, "player2_id"),
}

_FLAG_COLUMNS = ("fga", "fgm", "three_pt", "fta", "ftm", "rebound", "turnover", "foul")

CREDIT_COLUMNS = ("side", "player_id", *_FLAG_COLUMNS, "points", *_SECONDARY_ROLES)


def _has_event_code(*event_codes: int) -> Column:
    return F.col("eventmsgtype").isin(*event_codes)


@built_once
def _description_stat_columns() -> dict[str, Column]:
    is_shot = _has_event_code(codes.MADE_SHOT, codes.MISSED_SHOT)
    return {
        "three_pt": indicator(is_shot & mentions(KEYWORDS["three"])),
        "ftm": indicator(
            _has_event_code(codes.FREE_THROW) & ~mentions_word(KEYWORDS["miss"])
        ),
        "feet": F.when(is_shot, shot_distance()),
    }


@built_once
def _event_code_stat_columns() -> dict[str, Column]:
    person_type = F.col("person1type")
    is_made_shot = _has_event_code(codes.MADE_SHOT)
    return {
        "side": acting_side(person_type),
        "player_id": F.when(
            is_player(person_type), person_id_or_null(F.col("player1_id"))
        ),
        "fga": indicator(_has_event_code(codes.MADE_SHOT, codes.MISSED_SHOT)),
        "fgm": indicator(is_made_shot),
        "fta": indicator(_has_event_code(codes.FREE_THROW)),
        "rebound": indicator(_has_event_code(codes.REBOUND)),
        "turnover": indicator(_has_event_code(codes.TURNOVER)),
        "foul": indicator(_has_event_code(codes.FOUL)),
        "points": shot_value(is_made_shot, F.col("three_pt") == 1, F.col("ftm") == 1),
    } | {
        role: F.when(_has_event_code(code), person_id_or_null(F.col(column)))
        for role, (code, column) in _SECONDARY_ROLES.items()
    }


def parse_descriptions(plays_df: DataFrame) -> DataFrame:
    """Extract ``three_pt``, ``ftm`` and ``feet`` from the descriptions so the text can be dropped before a shuffle."""
    return plays_df.withColumns(_description_stat_columns())


def add_credit_columns(plays_df: DataFrame) -> DataFrame:
    """Add the remaining credit columns to the output of ``parse_descriptions``."""
    return plays_df.withColumns(_event_code_stat_columns())


def possessions_used() -> Column:
    """Sum field goal attempts, free throw attempts and turnovers: 0 or 1 per credited play, a count on aggregates."""
    return F.col("fga") + F.col("fta") + F.col("turnover")
