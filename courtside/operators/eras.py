"""Compare clutch performance across decades and between segments of the clutch window.

Grouping by only five eras does not send an entire era to one task: aggregates are partially computed within
each input partition, and distinct counts are shuffled by both era and value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import safe_ratio
from courtside.functions.seasons import era_label
from courtside.functions.situations import final_minutes_flag
from courtside.operators.leaderboards import top_scorers_per_group
from courtside.operators.player_stats import (
    PLAYER_KEY,
    compute_player_totals,
    with_shooting_rates,
    with_season_year,
)
from courtside.scaling.scratch import materialize
from courtside.settings import FINAL_STRETCH_SECONDS, LEADERBOARD_SIZE

# Output columns of the era summary, in published order.
_VOLUME_COLUMNS = ("clutch_events", "clutch_games", "unique_players")
_TOTALS = {
    "total_points": "points",
    "total_fg_make": "fg_make",
    "total_fg_miss": "fg_miss",
    "total_ft_make": "ft_make",
    "total_ft_miss": "ft_miss",
    "total_turnovers": "turnover",
}
_ATTEMPT_COLUMNS = ("fg_attempts", "ft_attempts")
_RATE_COLUMNS = (
    "fg_pct",
    "ft_pct",
    "points_per_event",
    "points_per_game",
    "turnovers_per_game",
)

# Published chart labels for the two segments of the clutch window.
_EARLIER_LABEL = "Earlier Clutch Window"
_FINAL_LABEL = "Final 2 Minutes"


def with_era(df: DataFrame) -> DataFrame:
    """Add ``season_year`` and ``era`` from ``season_id``."""
    return with_season_year(df).withColumn("era", era_label(F.col("season_year")))


def compute_era_totals(clutch_events: DataFrame) -> DataFrame:
    """Aggregate counts and totals per era, including clutch events that have no player."""
    return (
        with_era(clutch_events)
        .groupBy("era")
        .agg(
            F.count("*").alias("clutch_events"),
            F.count_distinct("game_id").alias("clutch_games"),
            F.count_distinct("player_id").alias("unique_players"),
            *(
                F.sum(source_col).alias(total_col)
                for total_col, source_col in _TOTALS.items()
            ),
        )
    )


def with_era_rates(totals: DataFrame) -> DataFrame:
    """Add shooting and scoring rates. Per-game metrics combine both teams."""
    return with_shooting_rates(totals, reads="total_", writes="").withColumns(
        {
            "points_per_event": safe_ratio("total_points", "clutch_events"),
            "points_per_game": safe_ratio("total_points", "clutch_games"),
            "turnovers_per_game": safe_ratio("total_turnovers", "clutch_games"),
        }
    )


def summarize_eras(clutch_events: DataFrame) -> DataFrame:
    """Return one row per era with clutch events (at most five), sorted chronologically with the unknown era last."""
    summary = with_era_rates(compute_era_totals(clutch_events)).select(
        "era", *_VOLUME_COLUMNS, *_TOTALS, *_ATTEMPT_COLUMNS, *_RATE_COLUMNS
    )
    return summary.coalesce(1).sortWithinPartitions("era")


def era_report(summary: DataFrame) -> DataFrame:
    """Select the main summary metrics, sorted chronologically with the unknown era last."""
    return summary.select(
        "era", *_VOLUME_COLUMNS, "total_points", *_RATE_COLUMNS
    ).orderBy("era")


def era_fg_series(summary: DataFrame) -> DataFrame:
    """Return chart data for field-goal percentage by era, sorted chronologically."""
    return era_report(summary).select("era", "fg_pct")


def era_top_scorers(clutch_events: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``k`` named scorers per era with their share of the era's total clutch points."""
    totals = compute_player_totals(with_era(clutch_events), ("era", *PLAYER_KEY))
    scorers = materialize(
        totals.select("era", *PLAYER_KEY, "clutch_points", "clutch_games_played")
    )
    era_totals = scorers.groupBy("era").agg(F.sum("clutch_points").alias("era_points"))
    leaders = top_scorers_per_group(scorers, ["era"], k).join(era_totals, "era")
    return leaders.withColumn(
        "era_points_share", safe_ratio("clutch_points", "era_points")
    ).drop("era_points")


def compute_window_split(
    clutch_events: DataFrame, cutoff_seconds: int = FINAL_STRETCH_SECONDS
) -> DataFrame:
    """Compute mean points per event for the final minutes (1) and the earlier clutch window (0)."""
    segment_flag = final_minutes_flag(F.col("seconds_left"), cutoff_seconds).alias(
        "final_two_minutes"
    )
    return clutch_events.groupBy(segment_flag).agg(F.avg("points").alias("avg_points"))


def build_window_split_series(window_split: DataFrame) -> DataFrame:
    """Return labelled chart data for the two window segments, with the earlier segment first."""
    label = F.when(F.col("final_two_minutes") == 1, _FINAL_LABEL).otherwise(
        _EARLIER_LABEL
    )
    return window_split.select(
        "final_two_minutes", label.alias("label"), "avg_points"
    ).orderBy("final_two_minutes")
