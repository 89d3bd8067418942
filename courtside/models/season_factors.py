"""Estimate each season's clutch scoring difficulty, controlling for player skill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import lookup, safe_ratio, sums
from courtside.scaling.iteration import cached
from courtside.scaling.scratch import materialize


def _ratio_or_one(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(safe_ratio(numerator, denominator), F.lit(1.0))


def _refit_skills_and_factors(
    careers: DataFrame, factors: dict[int, float]
) -> DataFrame:
    """Fit each player's skill to the given season factors, then each season's factor to those skills."""

    def add_weighted_possessions(acc: Column, season: Column) -> Column:
        return acc + season.possessions_used * lookup(
            factors, season.season_year, default=1.0
        )

    skill = _ratio_or_one(
        F.col("career_points"),
        F.aggregate("seasons", F.lit(0.0), add_weighted_possessions),
    )
    return (
        careers.withColumn("skill", skill)
        .select("skill", F.inline("seasons"))
        .groupBy("season_year")
        .agg(
            F.count("*").alias("players"),
            *sums("possessions_used", "points"),
            _ratio_or_one(
                F.sum("points"), F.expr("sum(possessions_used * skill)")
            ).alias("factor"),
        )
    )


def fit_difficulty_factors(
    season_scoring: DataFrame, iterations: int = 20
) -> DataFrame:
    """Model points per possession as player skill times a season factor. A factor above 1 means easier scoring.

    ``season_scoring`` has one row per player and season. Each career is collected into one row, so an iteration
    is a scan that shuffles only per-season partial sums. Only the factors, one per four-digit year, are collected
    to the driver.
    """
    careers = materialize(
        season_scoring.groupBy("player_id").agg(
            F.sum("points").alias("career_points"),
            F.collect_list(F.struct("season_year", "possessions_used", "points")).alias(
                "seasons"
            ),
        )
    )
    factors: dict[int, float] = {}
    with cached(careers):
        for _ in range(iterations - 1):
            factors = dict(
                _refit_skills_and_factors(careers, factors)
                .select("season_year", "factor")
                .collect()
            )
    return _refit_skills_and_factors(careers, factors)
