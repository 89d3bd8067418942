"""Box scores aggregated from the credited plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import safe_ratio, sum_where, sums
from courtside.functions.situations import side_sign
from courtside.games.credits import possessions_used

# Maps each stat credited to a play's primary player to the play column it sums.
_PRIMARY_STATS = {
    "points": "points",
    "fgm": "fgm",
    "fga": "fga",
    "ftm": "ftm",
    "fta": "fta",
    "rebounds": "rebound",
    "turnovers": "turnover",
    "fouls": "foul",
}

# Maps each stat credited to a supporting player to the play column holding that player's ID.
_SUPPORTING_STATS = {"assists": "assist_by", "steals": "steal_by", "blocks": "block_by"}

BOX_SCORE_STATS = (*_PRIMARY_STATS, *_SUPPORTING_STATS)


def compute_box_scores(credited_plays: DataFrame, *game_columns: str) -> DataFrame:
    """Return one box score per game and credited player, including clutch points and possessions.

    ``side`` is the player's most frequent side as the primary player, or null if they only have supporting
    stats. ``game_columns`` are additional game register columns to keep.
    """
    credits = credited_plays.unpivot(
        [
            "game_id",
            "season_year",
            *game_columns,
            "side",
            "clutch",
            *_PRIMARY_STATS.values(),
        ],
        [F.col("player_id").alias("actor"), *_SUPPORTING_STATS.values()],
        "role",
        "player_id",
    ).filter(F.col("player_id").isNotNull())
    is_primary = F.col("role") == "actor"
    is_clutch_primary = is_primary & F.col("clutch")
    side_balance = F.sum(F.when(is_primary, side_sign(F.col("side"))))
    return credits.groupBy("game_id", "player_id", "season_year", *game_columns).agg(
        F.when(side_balance >= 0, "home").when(side_balance < 0, "away").alias("side"),
        *(
            sum_where(is_primary, F.col(column)).alias(stat)
            for stat, column in _PRIMARY_STATS.items()
        ),
        *(
            F.count_if(F.col("role") == column).alias(stat)
            for stat, column in _SUPPORTING_STATS.items()
        ),
        sum_where(is_clutch_primary, F.col("points")).alias("clutch_points"),
        sum_where(is_clutch_primary, possessions_used()).alias("clutch_possessions"),
    )


def compute_corrected_clutch_stats(clutch_plays: DataFrame) -> DataFrame:
    """Compute each player's career clutch totals, shooting percentages, efficiency and usage."""
    career_totals = (
        compute_box_scores(clutch_plays)
        .groupBy("player_id")
        .agg(F.count("*").alias("games"), *sums(*BOX_SCORE_STATS))
    )
    possessions = F.col("fga") + F.col("fta") + F.col("turnovers")
    return career_totals.withColumns(
        {
            "possessions_used": possessions,
            "fg_pct": safe_ratio("fgm", "fga"),
            "ft_pct": safe_ratio("ftm", "fta"),
            "points_per_poss": safe_ratio("points", possessions),
            "usage_per_game": safe_ratio(possessions, "games"),
        }
    )
