"""Fourth-period win expectancy by game state and win probability added (WPA) by player."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import codes
from courtside.functions.arithmetic import clamp
from courtside.scaling.scratch import materialize

# Margins are clamped to +/- this limit, so the win expectancy table has at most 13 x 31 rows.
MARGIN_LIMIT = 15

_NEUTRAL_WIN_PROBABILITY = 0.5


def _minutes_left() -> Column:
    return F.ceil(F.col("seconds_left") / 60).cast("int").alias("minutes_left")


def _clamp_margin(column: str) -> Column:
    return clamp(F.col(column), -MARGIN_LIMIT, MARGIN_LIMIT)


def compute_win_expectancy(credited: DataFrame) -> DataFrame:
    """Compute the home win rate by minutes left and margin, with Laplace smoothing to stabilize sparse states."""
    states_df = credited.filter(
        (F.col("period") == codes.FINAL_PERIOD) & F.col("home_won").isNotNull()
    ).select(
        "game_id",
        "home_won",
        _minutes_left(),
        _clamp_margin("margin_after").alias("margin"),
    )
    counts_df = (
        states_df.distinct()
        .groupBy("minutes_left", "margin")
        .agg(F.count("*").alias("games"), F.count_if("home_won").alias("home_wins"))
    )
    return counts_df.withColumn(
        "home_win_rate", (F.col("home_wins") + 1) / (F.col("games") + 2)
    )


def compute_win_probability_added(credited: DataFrame) -> DataFrame:
    """Compute each player's win probability added from clutch scoring plays."""
    is_clutch_score = F.col("clutch") & (F.col("points") > 0)
    plays_df = materialize(
        credited.filter(F.col("period") == codes.FINAL_PERIOD)
        .withColumn("player_id", F.when(is_clutch_score, F.col("player_id")))
        .select(
            "game_id",
            "home_won",
            "period",
            "seconds_left",
            "margin_before",
            "margin_after",
            "side",
            "player_id",
        )
    )
    win_rates_df = (
        compute_win_expectancy(plays_df)
        .groupBy("minutes_left")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("margin", "home_win_rate"))
            ).alias("rate_by_margin")
        )
    )
    prob_before, prob_after = (
        F.coalesce(
            F.try_element_at("rate_by_margin", _clamp_margin(margin)),
            F.lit(_NEUTRAL_WIN_PROBABILITY),
        )
        for margin in ("margin_before", "margin_after")
    )
    return (
        plays_df.filter(F.col("player_id").isNotNull())
        .select("*", _minutes_left())
        .join(F.broadcast(win_rates_df), "minutes_left", "left")
        .withColumn(
            "gain",
            F.when(F.col("side") == "home", prob_after - prob_before).otherwise(
                prob_before - prob_after
            ),
        )
        .groupBy("player_id")
        .agg(
            F.count("*").alias("scoring_plays"),
            F.sum("gain").alias("wins_added"),
            F.max("gain").alias("best_gain"),
        )
    )
