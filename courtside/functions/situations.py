"""Column expressions for game state and the acting player or team."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside import codes
from courtside.functions.arithmetic import indicator
from courtside.functions.reuse import built_once
from courtside.settings import CLUTCH_WINDOW, FINAL_STRETCH_SECONDS, ClutchWindow

PLAY_BUCKET_SIZE = 16


@built_once
def in_closing_time(window: ClutchWindow = CLUTCH_WINDOW) -> Column:
    """Return whether ``period`` and ``seconds_left`` fall within the clutch window, regardless of score."""
    is_clutch_period = F.col("period").isin(*window.periods)
    if window.overtime:
        is_clutch_period |= F.col("period") > codes.FINAL_PERIOD
    return is_clutch_period & (F.col("seconds_left") <= window.max_seconds)


@built_once
def in_window(margin: str, window: ClutchWindow = CLUTCH_WINDOW) -> Column:
    """Return whether both the game time and the named margin column fall within the clutch window."""
    return in_closing_time(window) & F.col(margin).between(
        -window.max_margin, window.max_margin
    )


def play_sort_keys(event_number_column: str = "eventnum") -> list[Column]:
    """Return ascending sort keys for plays. Clock precedes event number because late entries are numbered last."""
    return [F.col("period"), -F.col("seconds_left"), F.col(event_number_column)]


def play_bucket() -> Column:
    """Bucket a game's plays into ranges of ``PLAY_BUCKET_SIZE`` event numbers. A null ``eventnum`` yields null."""
    return F.floor(F.col("eventnum") / PLAY_BUCKET_SIZE)


def final_minutes_flag(
    seconds_left: Column, cutoff: int = FINAL_STRETCH_SECONDS
) -> Column:
    """Return 1 if at most ``cutoff`` seconds remain in the period, or 0 if more remain or the clock is null."""
    return indicator(seconds_left <= cutoff)


def period_length(period: Column) -> Column:
    """Return the length of a regulation or overtime period in seconds."""
    return F.when(period > codes.FINAL_PERIOD, codes.OVERTIME_SECONDS).otherwise(
        codes.PERIOD_SECONDS
    )


def acting_side(person_type: Column) -> Column:
    """Map a player or team person type to ``home`` or ``away``. Other types yield null."""
    is_home = person_type.isin(codes.HOME_TEAM, codes.HOME_PLAYER)
    is_away = person_type.isin(codes.AWAY_TEAM, codes.AWAY_PLAYER)
    return F.when(is_home, "home").when(is_away, "away")


def side_sign(side: Column) -> Column:
    """Return +1 for home and -1 for away. Multiply the home margin by this to get the given side's lead."""
    return F.when(side == "home", 1).when(side == "away", -1)


def is_player(person_type: Column) -> Column:
    """Return whether the person type is a home or away player."""
    return person_type.isin(codes.HOME_PLAYER, codes.AWAY_PLAYER)


def person_id_or_null(person_id: Column) -> Column:
    """Replace the ``NO_PERSON`` sentinel with null."""
    return F.when(person_id != codes.NO_PERSON, person_id)


def shot_value(
    is_made_field_goal: Column, is_three_pointer: Column, is_made_free_throw: Column
) -> Column:
    """Return the points scored on a play: 2 or 3 for a made field goal, 1 for a made free throw, otherwise 0."""
    return F.when(is_made_field_goal, 2 + indicator(is_three_pointer)).otherwise(
        indicator(is_made_free_throw)
    )


def acting_side_description() -> Column:
    """Return the acting side's play description, or null if the play belongs to neither side."""
    side = acting_side(F.col("person1type"))
    return F.when(side == "home", F.col("homedescription")).when(
        side == "away", F.col("visitordescription")
    )
