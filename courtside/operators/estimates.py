"""Approximate distinct counts and quantiles using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import distinct_sketch
from courtside.functions.seasons import era_label
from courtside.operators.player_stats import filter_named_players, with_season_year

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def season_sketches(clutch_events: DataFrame) -> DataFrame:
    """Compute the event count and mergeable HyperLogLog sketches of games and players for each season."""
    return (
        with_season_year(clutch_events)
        .groupBy("season_year")
        .agg(
            F.count("*").alias("clutch_events"),
            distinct_sketch(F.col("game_id")).alias("games"),
            distinct_sketch(F.col("player_id")).alias("players"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the season sketches to estimate distinct games and players per season, per era and overall."""
    year = F.col("season_year")
    labels = {
        "season": F.coalesce(year.cast("string"), F.lit("unknown")),
        "era": era_label(year),
        "all": F.lit("all"),
    }
    sketches_by_grain = sketches.withColumns(labels).unpivot(
        sketches.columns, list(labels), "grain", "label"
    )
    return sketches_by_grain.groupBy("grain", "label").agg(
        F.sum("clutch_events").alias("clutch_events"),
        F.hll_sketch_estimate(F.hll_union_agg("games")).alias("approx_games"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("approx_players"),
    )


def compute_cohort_quantiles(
    season_stats: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate usage and efficiency quantiles per era for comparison with the fixed cohort thresholds."""
    valid_stats = filter_named_players(season_stats).filter(
        F.col("points_per_poss").isNotNull()
    )
    metric_values = valid_stats.withColumn(
        "era", era_label(F.col("season_year"))
    ).unpivot("era", ["usage_per_game", "points_per_poss"], "metric", "value")
    quantiles = metric_values.groupBy("era", "metric").agg(
        F.count("*").alias("player_seasons"),
        F.percentile_approx(
            "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("pct", "estimate")
    return quantiles.select("*", exploded_estimates).select(
        "era", "metric", "pct", "player_seasons", "estimate"
    )
