"""Queries for the published tables and related analyses, computed from a directory of source tables.

Queries for the ten published tables write their result to temporary Parquet and read it back. To persist tables
after the application exits, or to build one from its stored parent, use ``courtside.plans.rebuild``.
"""

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import clutch, eras, estimates, leaderboards
from courtside.operators.classification import with_event_features
from courtside.operators.player_stats import compute_player_season_stats
from courtside.operators.published import derive_table
from courtside.settings import PUBLISHED_RULES, ClutchWindow, Rules
from courtside.sources.archive import read_sources
from courtside.sources.warehouse import Warehouse


def _derive_from_data_dir(
    spark: SparkSession, data_dir: str, table_name: str, rules: Rules = PUBLISHED_RULES
) -> DataFrame:
    return derive_table(read_sources(spark, data_dir), table_name, rules)


def _stored(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return Warehouse.temporary(spark).write_table(
        table_name, _derive_from_data_dir(spark, data_dir, table_name)
    )


def classified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plays with points scored and flags for shots, free throws and box-score actions."""
    return _stored(spark, data_dir, "classified_events")


def clutch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays from the last five minutes of the fourth period with a margin of at most five points."""
    return _stored(spark, data_dir, "clutch_events")


def clutch_feature_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clutch table by joining the stored cleaned and classified plays on the play key."""
    warehouse = Warehouse.temporary(spark)
    cleaned = warehouse.write_table(
        "cleaned_plays", _derive_from_data_dir(spark, data_dir, "cleaned_plays")
    )
    classified = warehouse.write_table(
        "classified_events", with_event_features(cleaned)
    )
    return clutch.join_event_features(clutch.filter_clutch_plays(cleaned), classified)


def repaired_clutch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clutch events with score margins forward-filled, all made free throws counted and overtime included."""
    rules = Rules(
        window=ClutchWindow(overtime=True),
        missing_margin="carry_forward",
        null_safe_text=True,
    )
    return _derive_from_data_dir(spark, data_dir, "clutch_events", rules)


def player_clutch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's clutch scoring, shooting, possessions used and games played."""
    return _stored(spark, data_dir, "player_clutch_stats")


def clutch_player_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for named players, including efficiency and usage."""
    return _stored(spark, data_dir, "clutch_player_rankings")


def player_season_clutch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics, efficiency and usage per player and season."""
    return compute_player_season_stats(
        _derive_from_data_dir(spark, data_dir, "clutch_events")
    )


def scoring_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statistics for the top 20 scorers, including unnamed players."""
    return leaderboards.scoring_preview(
        _derive_from_data_dir(spark, data_dir, "player_clutch_stats")
    )


def top_clutch_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 named players by clutch points."""
    return _stored(spark, data_dir, "top_clutch_scorers")


def top_clutch_fg_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 players by clutch field-goal percentage (minimum 50 attempts)."""
    return _stored(spark, data_dir, "top_clutch_fg_pct")


def high_usage_low_eff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 players by usage in the high-usage, low-efficiency cohort."""
    return _stored(spark, data_dir, "high_usage_low_eff")


def low_usage_high_eff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 players by efficiency in the low-usage, high-efficiency cohort."""
    return _stored(spark, data_dir, "low_usage_high_eff")


def qualified_shooters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statistics for players who qualify for the field-goal percentage leaderboard."""
    return leaderboards.filter_qualified_shooters(
        _derive_from_data_dir(spark, data_dir, "clutch_player_rankings")
    )


def high_usage_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statistics for players with high usage and low efficiency."""
    return leaderboards.high_usage_cohort(
        _derive_from_data_dir(spark, data_dir, "clutch_player_rankings")
    )


def low_usage_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statistics for players with low usage and high efficiency."""
    return leaderboards.low_usage_cohort(
        _derive_from_data_dir(spark, data_dir, "clutch_player_rankings")
    )


def player_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ranked player's cohort flags and their usage and efficiency percentiles."""
    return leaderboards.player_cohorts(
        _derive_from_data_dir(spark, data_dir, "clutch_player_rankings")
    )


def era_bias_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clutch volume, shooting and scoring metrics per decade."""
    return _stored(spark, data_dir, "era_bias_summary")


def era_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main metrics from the stored era summary, sorted chronologically."""
    return eras.era_report(era_bias_summary(spark, data_dir))


def era_fg_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for clutch field-goal percentage by decade."""
    return eras.era_fg_series(
        _derive_from_data_dir(spark, data_dir, "era_bias_summary")
    )


def era_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 scorers per decade with their share of the decade's clutch points."""
    return eras.era_top_scorers(_derive_from_data_dir(spark, data_dir, "clutch_events"))


def final_two_minutes_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data comparing points per event in the final two minutes and the earlier clutch window."""
    return eras.build_window_split_series(
        eras.compute_window_split(
            _derive_from_data_dir(spark, data_dir, "clutch_events")
        )
    )


def approx_era_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clutch games and players per season, per era and overall from stored season sketches."""
    sketches = estimates.season_sketches(
        _derive_from_data_dir(spark, data_dir, "clutch_events")
    )
    return estimates.roll_up_sketches(
        Warehouse.temporary(spark).write_table("season_sketches", sketches)
    )


def approx_cohort_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate usage and efficiency quantiles per era."""
    return estimates.compute_cohort_quantiles(
        player_season_clutch_stats(spark, data_dir)
    )
