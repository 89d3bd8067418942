"""Compare clutch performance with published rankings, non-clutch play and season averages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import safe_ratio, sum_where, sums
from courtside.games.credits import possessions_used
from courtside.scaling.ranks import with_rank_and_percentile
from courtside.scaling.scratch import materialize


def ranking_shift(rankings: DataFrame, corrected_stats: DataFrame) -> DataFrame:
    """Rank each player by clutch points before and after the corrections. Ties share a rank."""
    published_points = rankings.groupBy("player_id").agg(
        F.max("clutch_points").alias("published_points")
    )
    corrected_points = corrected_stats.select(
        "player_id", F.col("points").alias("corrected_points")
    )
    points = published_points.join(corrected_points, "player_id", "full")
    ranked = with_rank_and_percentile(
        materialize(points),
        before=F.col("published_points"),
        after=F.col("corrected_points"),
    )
    return ranked.select(
        *points.columns,
        F.col("before.rank").alias("published_rank"),
        F.col("after.rank").alias("corrected_rank"),
        (F.col("before.rank") - F.col("after.rank")).alias("places_gained"),
    )


def compare_clutch_to_non_clutch(
    credited_plays: DataFrame, by: Sequence[str] = ("player_id",)
) -> DataFrame:
    """Compare each player's clutch and non-clutch field-goal percentages using a two-proportion z-score."""
    is_clutch, fgm = F.col("clutch"), F.col("fgm")
    shooting_splits = (
        credited_plays.filter((F.col("fga") == 1) & F.col("player_id").isNotNull())
        .groupBy(*by)
        .agg(
            F.count_if(is_clutch).alias("clutch_fga"),
            F.count_if(~is_clutch).alias("rest_fga"),
            safe_ratio(sum_where(is_clutch, fgm), F.count_if(is_clutch)).alias(
                "clutch_fg_pct"
            ),
            safe_ratio(sum_where(~is_clutch, fgm), F.count_if(~is_clutch)).alias(
                "rest_fg_pct"
            ),
            F.avg(fgm).alias("pooled"),
        )
        .filter((F.col("clutch_fga") > 0) & (F.col("rest_fga") > 0))
    )
    standard_error = F.expr(
        "sqrt(pooled * (1 - pooled) * (1 / clutch_fga + 1 / rest_fga))"
    )
    fg_pct_diff = F.col("clutch_fg_pct") - F.col("rest_fg_pct")
    return shooting_splits.withColumn(
        "z_score", safe_ratio(fg_pct_diff, standard_error)
    ).drop("pooled")


def compute_season_scoring(clutch_plays: DataFrame) -> DataFrame:
    """Aggregate clutch possessions used and points scored by player and season."""
    possession_plays = clutch_plays.filter(possessions_used() > 0).dropna(
        subset=["player_id", "season_year"]
    )
    return possession_plays.groupBy("player_id", "season_year").agg(
        F.count("*").alias("possessions_used"), *sums("points")
    )


def era_adjusted_scoring(clutch_plays: DataFrame) -> DataFrame:
    """Compare each player's clutch points with those expected at each season's average points per possession."""
    season_scoring = materialize(compute_season_scoring(clutch_plays))
    league_rates = season_scoring.groupBy("season_year").agg(
        (F.sum("points") / F.sum("possessions_used")).alias("rate")
    )
    # Safe to broadcast: there is one row per season year, which has at most four digits.
    career_totals = (
        season_scoring.join(F.broadcast(league_rates), "season_year")
        .groupBy("player_id")
        .agg(
            F.count("*").alias("seasons"),
            *sums("possessions_used", "points"),
            F.sum(F.col("possessions_used") * F.col("rate")).alias("expected_points"),
        )
    )
    return career_totals.withColumn(
        "scoring_index", safe_ratio(100 * F.col("points"), "expected_points")
    )
