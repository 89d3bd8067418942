"""A composite impact score for each player and season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import safe_ratio
from courtside.scaling.scratch import materialize

# Weight of each box score stat, in points. Based on Hollinger's game score, with a single weight for offensive
# and defensive rebounds and a total weight of 1.5 for clutch points.
STAT_WEIGHTS = {
    "points": 1.0,
    "fgm": 0.4,
    "fga": -0.7,
    "ftm": 0.4,
    "fta": -0.4,
    "rebounds": 0.4,
    "assists": 0.7,
    "steals": 1.0,
    "blocks": 0.7,
    "fouls": -0.4,
    "turnovers": -1.0,
    "clutch_points": 0.5,
}

# Number of league-average games added to each player's season as a prior, to reduce small-sample noise.
PRIOR_GAMES = 5


def compute_impact_scores(box_scores: DataFrame, players: DataFrame) -> DataFrame:
    """Compute weighted production per game and ``impact_score`` for each player and season.

    The score is production above the season average, in points per game, shrunk towards 0 for players with
    few games. It is relative to the season, so it is comparable across eras.
    """
    production = sum(weight * F.sum(stat) for stat, weight in STAT_WEIGHTS.items())
    player_seasons = materialize(
        box_scores.groupBy("season_year", "player_id").agg(
            F.count("*").alias("games"), production.alias("production")
        )
    )
    season_averages = player_seasons.groupBy(F.col("season_year").alias("year")).agg(
        safe_ratio(F.sum("production"), F.sum("games")).alias("average")
    )
    player_names = players.groupBy(F.col("person_id").alias("player_id")).agg(
        F.max("player_name_full").alias("player_name")
    )
    production_above_average = F.col("production") - F.col("games") * F.col("average")
    # Safe to broadcast: there is one row per season year, which has at most four digits.
    return (
        player_seasons.join(
            F.broadcast(season_averages), F.col("season_year").eqNullSafe(F.col("year"))
        )
        .join(player_names, "player_id", "left")
        .select(
            "season_year",
            "player_id",
            "player_name",
            "games",
            safe_ratio("production", "games").alias("production_per_game"),
            (production_above_average / (F.col("games") + PRIOR_GAMES)).alias(
                "impact_score"
            ),
        )
    )
