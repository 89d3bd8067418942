"""Reliability estimates that separate clutch shooting skill from sampling noise."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.arithmetic import safe_ratio, sums
from courtside.functions.seasons import era_label
from courtside.players.comparisons import compare_clutch_to_non_clutch
from courtside.scaling.scratch import materialize

# Rate variances below this threshold are treated as floating-point error.
_VARIANCE_EPSILON = 1e-12


def compute_regressed_accuracy(clutch_plays: DataFrame) -> DataFrame:
    """Shrink each shooter's clutch field-goal percentage towards the league average based on sample size.

    This ranks every shooter, whereas a minimum-attempts cutoff drops most and still favours those just above it.
    The between-player variance is estimated by subtracting binomial sampling noise from the observed variance
    (DerSimonian and Laird, 1986). ``reliability`` is the weight given to the player's observed rate.
    """
    shots = clutch_plays.filter(F.col("fga") == 1).dropna(subset="player_id")
    player_totals = materialize(shots.groupBy("player_id").agg(*sums("fga", "fgm")))
    league = player_totals.selectExpr(
        "count(*) AS players",
        "try_divide(sum(fgm), sum(fga)) AS rate",
        "sum(fgm / fga * fgm) - try_divide(pow(sum(fgm), 2), sum(fga)) AS observed",
        "sum(fga) - try_divide(sum(pow(fga, 2)), sum(fga)) AS weight",
    ).first()
    league_rate = league.rate or 0.0
    shot_variance = league_rate * (1 - league_rate)
    between_player_variance = (
        max(0.0, league.observed - (league.players - 1) * shot_variance) / league.weight
        if league.players > 1
        else 0.0
    )
    scaled_variance = between_player_variance * F.col("fga")
    reliability = F.coalesce(
        safe_ratio(scaled_variance, scaled_variance + shot_variance), F.lit(0.0)
    )
    player_rate = safe_ratio("fgm", "fga")
    return player_totals.withColumns(
        {
            "fg_pct": player_rate,
            "reliability": reliability,
            "regressed_fg_pct": league_rate + reliability * (player_rate - league_rate),
        }
    )


def compute_skill_persistence(credited_plays: DataFrame) -> DataFrame:
    """Measure, per era, how the clutch edge (clutch minus non-clutch FG%) persists into a player's next season.

    ``edge_correlation`` correlates the edge across consecutive seasons; a value near 0 suggests clutch shooting is
    not a distinct, persistent skill. ``rest_correlation`` does the same for non-clutch shooting, as a baseline.
    Each season pair is weighted by the harmonic mean of its clutch attempts. ``standard_error`` assumes a true
    correlation of 0 and uses the effective sample size of the weighted pairs.
    """
    player_seasons = compare_clutch_to_non_clutch(
        credited_plays.dropna(subset="season_year"), by=("player_id", "season_year")
    )
    clutch_edge = F.col("clutch_fg_pct") - F.col("rest_fg_pct")
    season_stats = F.struct(
        "season_year",
        "clutch_fga",
        clutch_edge.alias("edge"),
        F.col("rest_fg_pct").alias("rest"),
    )
    player_window = Window.partitionBy("player_id").orderBy("season_year")
    season_pairs = player_seasons.select(
        season_stats.alias("first"),
        F.lead(season_stats).over(player_window).alias("second"),
    )
    weight = 2 / (1 / F.col("first.clutch_fga") + 1 / F.col("second.clutch_fga"))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def weighted_cov(left: Column, right: Column) -> Column:
        return weighted_mean(left * right) - weighted_mean(left) * weighted_mean(right)

    def weighted_corr(metric: str) -> Column:
        first = F.col(f"first.{metric}")
        second = F.col(f"second.{metric}")
        variances = weighted_cov(first, first), weighted_cov(second, second)
        stddev_product = F.when(
            F.least(*variances) > _VARIANCE_EPSILON, F.sqrt(variances[0] * variances[1])
        )
        return (weighted_cov(first, second) / stddev_product).alias(
            f"{metric}_correlation"
        )

    standard_error = (F.sqrt(F.sum(weight * weight)) / F.sum(weight)).alias(
        "standard_error"
    )
    return (
        season_pairs.filter(
            F.col("second.season_year") == F.col("first.season_year") + 1
        )
        .groupBy(era_label(F.col("first.season_year")).alias("era"))
        .agg(
            F.count("*").alias("season_pairs"),
            weighted_corr("edge"),
            weighted_corr("rest"),
            standard_error,
        )
    )
