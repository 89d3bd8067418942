"""Classify plays using the rules of the published tables.

Flags use three-valued logic: 1 (true), 0 (false) or null (unknown). Downstream, every flag is attributed to the
play's first player, and keywords also match inside names. ``courtside.games.credits`` has neither limitation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import codes
from courtside.functions.situations import shot_value
from courtside.functions.text import KEYWORDS, mentions

_SCORING_FEATURES = (
    "is_miss",
    "is_three",
    "fg_make",
    "fg_miss",
    "ft_make",
    "ft_miss",
    "points",
)
_FEATURES = (
    *_SCORING_FEATURES,
    "rebound",
    "assist",
    "steal",
    "block",
    "turnover",
    "foul",
)


def _has_event_type(code: int) -> Column:
    return F.col("eventmsgtype") == code


def _with_flags(plays: DataFrame, **conditions: Column) -> DataFrame:
    return plays.withColumns(
        {name: condition.cast("int") for name, condition in conditions.items()}
    )


def shot_text_flags(plays: DataFrame, null_safe_text: bool = False) -> DataFrame:
    """Add the boolean columns ``is_miss`` and ``is_three`` from the descriptions."""
    return plays.withColumns(
        {
            f"is_{name}": mentions(KEYWORDS[name], null_safe=null_safe_text)
            for name in ("miss", "three")
        }
    )


def field_goal_flags(plays: DataFrame) -> DataFrame:
    """Add ``fg_make`` and ``fg_miss`` based only on the event code."""
    return _with_flags(
        plays,
        fg_make=_has_event_type(codes.MADE_SHOT),
        fg_miss=_has_event_type(codes.MISSED_SHOT),
    )


def free_throw_flags(plays: DataFrame) -> DataFrame:
    """Add ``ft_make`` and ``ft_miss``. Requires ``is_miss`` because both outcomes share one event code."""
    is_free_throw = _has_event_type(codes.FREE_THROW)
    is_miss = F.col("is_miss")
    return _with_flags(
        plays, ft_make=is_free_throw & ~is_miss, ft_miss=is_free_throw & is_miss
    )


def event_points(plays: DataFrame) -> DataFrame:
    """Add a non-null ``points`` column, defaulting to 0 unless the play is known to have scored."""
    return plays.withColumn(
        "points",
        shot_value(F.col("fg_make") == 1, F.col("is_three"), F.col("ft_make") == 1),
    )


def box_score_flags(plays: DataFrame, null_safe_text: bool = False) -> DataFrame:
    """Add ``rebound``, ``assist``, ``steal`` and ``block`` from the descriptions, regardless of event code."""
    actions = ("rebound", "assist", "steal", "block")
    return _with_flags(
        plays,
        **{
            name: mentions(KEYWORDS[name], null_safe=null_safe_text) for name in actions
        },
    )


def turnover_foul_flags(plays: DataFrame) -> DataFrame:
    """Add ``turnover`` and ``foul`` from the event code."""
    return _with_flags(
        plays,
        turnover=_has_event_type(codes.TURNOVER),
        foul=_has_event_type(codes.FOUL),
    )


def with_event_features(plays: DataFrame, null_safe_text: bool = False) -> DataFrame:
    """Add all 13 feature columns in their published order.

    The two steps that search the descriptions are adjacent so that Spark lowercases each description only once.
    """
    return (
        plays.withColumns(dict.fromkeys(_FEATURES, F.lit(None)))
        .transform(shot_text_flags, null_safe_text)
        .transform(box_score_flags, null_safe_text)
        .transform(field_goal_flags)
        .transform(free_throw_flags)
        .transform(event_points)
        .transform(turnover_foul_flags)
    )
