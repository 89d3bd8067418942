"""Select clutch plays: those that occur late in a close game."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.parsing import clock_seconds
from courtside.functions.situations import in_window
from courtside.operators.classification import with_event_features
from courtside.operators.cleaning import Dimensions, join_dimensions
from courtside.settings import CLUTCH_WINDOW, ClutchWindow
from courtside.sources.schemas import CLUTCH_EVENTS, PLAY_KEY


def filter_clutch_plays(
    plays: DataFrame, window: ClutchWindow = CLUTCH_WINDOW
) -> DataFrame:
    """Add ``seconds_left`` and filter to the clutch window, using each play's own ``score_margin``."""
    with_seconds_left = plays.withColumn(
        "seconds_left", clock_seconds(F.col("time_remaining"))
    )
    return with_seconds_left.filter(in_window("score_margin", window))


def project_clutch_events(plays: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the 16 columns of the clutch table, followed by ``extra_columns``."""
    renamed = plays.withColumnsRenamed(
        {"player1_id": "player_id", "player_name_full": "player_name"}
    )
    return renamed.select(*CLUTCH_EVENTS, *extra_columns)


def clutch_events(
    classified_plays: DataFrame,
    *extra_columns: str,
    window: ClutchWindow = CLUTCH_WINDOW
) -> DataFrame:
    """Build the clutch table by filtering classified plays, without a join or shuffle."""
    return project_clutch_events(
        filter_clutch_plays(classified_plays, window), *extra_columns
    )


def build_clutch_events(
    plays: DataFrame, dimensions: Dimensions, *extra_columns: str
) -> DataFrame:
    """Build the clutch table from any cleaned plays, such as one batch of the live feed."""
    return clutch_events(
        with_event_features(join_dimensions(plays, dimensions)), *extra_columns
    )


def join_event_features(
    clutch_plays: DataFrame, classified_plays: DataFrame
) -> DataFrame:
    """Build the clutch table when clutch plays and event features are stored in separate tables.

    Season, clock and margin come from ``clutch_plays``; the player and features come from every classified row with
    the same play key. When keys are unique and non-null, this is equivalent to ``clutch_events``.
    """
    context_columns = ("season_id", "seconds_left", "score_margin")
    joined = clutch_plays.select(*PLAY_KEY, *context_columns).join(
        classified_plays.drop(*context_columns), list(PLAY_KEY)
    )
    return project_clutch_events(joined)
