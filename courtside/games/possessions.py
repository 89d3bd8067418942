"""Segment games into possessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside import codes
from courtside.scaling.scans import Scan, number_runs

# Event types that indicate which side has possession.
_POSSESSION_EVENT_CODES = (
    codes.MADE_SHOT,
    codes.MISSED_SHOT,
    codes.FREE_THROW,
    codes.REBOUND,
    codes.TURNOVER,
)

# Game situation columns, taken from the first play of each possession.
_SITUATION_COLUMNS = ("seconds_left", "margin_before", "clutch")


def assign_possession_numbers(
    credited: DataFrame, scan: Scan, *extra_columns: str
) -> DataFrame:
    """Filter to possession events and add a per-game ``possession_no``, retaining ``extra_columns``."""
    possession_events = credited.filter(
        F.col("side").isNotNull() & F.col("eventmsgtype").isin(*_POSSESSION_EVENT_CODES)
    )
    plays = possession_events.select("game_id", "seq", "period", "side", *extra_columns)
    return number_runs(
        plays, ["game_id"], ["seq"], F.struct("period", "side"), "possession_no", scan
    )


def team_possessions(credited: DataFrame, scan: Scan) -> DataFrame:
    """Return one row per run of consecutive possession events by the same side within a period.

    Offensive rebounds, fouls, timeouts and substitutions do not end a possession.
    """
    numbered = assign_possession_numbers(credited, scan, "points", *_SITUATION_COLUMNS)
    return numbered.groupBy("game_id", "possession_no", "period", "side").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count("*").alias("plays"),
        F.sum("points").alias("points"),
        *(F.min_by(name, "seq").alias(name) for name in _SITUATION_COLUMNS),
    )
