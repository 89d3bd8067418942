"""Score reconciliation, game flow metrics, scoring runs and game-winning shots, computed from credited plays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import codes
from courtside.functions.arithmetic import sum_where
from courtside.functions.situations import side_sign
from courtside.scaling.scans import Scan, number_runs, previous_non_null
from courtside.settings import FINAL_STRETCH_SECONDS

_SHOT_COLUMNS = (
    "eventnum",
    "period",
    "seconds_left",
    "side",
    "player_id",
    "points",
    "margin_before",
)


def points_by_side() -> list[Column]:
    """Return the ``home_points`` and ``away_points`` aggregates. Plays that belong to neither side are ignored."""
    return [
        sum_where(F.col("side") == side, F.col("points")).alias(f"{side}_points")
        for side in ("home", "away")
    ]


def reconcile_scores(credited: DataFrame, games_df: DataFrame) -> DataFrame:
    """Compare each game's official score with its play-by-play totals and add a reconciliation ``status``."""
    totals_df = credited.groupBy("game_id").agg(
        F.count("*").alias("plays"),
        *points_by_side(),
        F.max_by("margin_after", "seq").alias("last_margin"),
    )
    status = (
        F.when(F.col("plays") == 0, "no_plays")
        .when(F.col("pts_home").isNull() | F.col("pts_away").isNull(), "no_score")
        .when(F.expr("home_points = pts_home AND away_points = pts_away"), "match")
        .otherwise("mismatch")
    )
    joined_df = games_df.select("game_id", "pts_home", "pts_away").join(
        totals_df, "game_id", "left"
    )
    return joined_df.fillna(0, ["plays", "home_points", "away_points"]).withColumn(
        "status", status
    )


def game_flow(credited: DataFrame, scan: Scan) -> DataFrame:
    """Compute each game's lead changes, ties, largest leads and the largest deficit overcome by the winner."""
    margin = F.col("margin_after").cast("bigint")
    home_leads = F.when(margin != 0, margin > 0)
    plays_df = scan(
        credited.select("game_id", "seq", "margin_before", "margin_after", "clutch"),
        ["game_id"],
        ["seq"],
        home_led=previous_non_null(home_leads),
    )
    games_df = plays_df.groupBy("game_id").agg(
        F.max_by("margin_after", "seq").alias("final_margin"),
        F.count_if(home_leads != F.col("home_led")).alias("lead_changes"),
        F.count_if((margin == 0) & (F.col("margin_before") != 0)).alias("times_tied"),
        F.greatest(F.max(margin), F.lit(0)).alias("max_home_lead"),
        F.greatest(F.max(-margin), F.lit(0)).alias("max_away_lead"),
        F.count_if("clutch").alias("clutch_plays"),
    )
    final_margin = F.col("final_margin")
    comeback = F.when(final_margin > 0, F.col("max_away_lead")).when(
        final_margin < 0, F.col("max_home_lead")
    )
    return games_df.select(
        *games_df.columns[:-1], comeback.alias("comeback"), "clutch_plays"
    )


def clutch_runs(credited: DataFrame, scan: Scan, min_points: int = 8) -> DataFrame:
    """Find runs of at least ``min_points`` unanswered points that include a clutch scoring play."""
    scoring_plays_df = credited.filter(
        (F.col("points") > 0) & F.col("side").isNotNull()
    ).select(
        "game_id", "seq", "side", "points", "clutch", "margin_before", "margin_after"
    )
    numbered_df = number_runs(
        scoring_plays_df, ["game_id"], ["seq"], F.col("side"), "run_no", scan
    )
    runs_df = numbered_df.groupBy("game_id", "run_no", "side").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum("points").alias("points"),
        sum_where(F.col("clutch"), F.col("points")).alias("clutch_points"),
        F.min_by("margin_before", "seq").alias("margin_before"),
        F.max_by("margin_after", "seq").alias("margin_after"),
    )
    return runs_df.filter(
        (F.col("points") >= min_points) & (F.col("clutch_points") > 0)
    ).drop("run_no")


def find_winning_shots(credited: DataFrame) -> DataFrame:
    """Return each winner's final go-ahead score if it came in the last two minutes of regulation or an overtime."""
    winner_sign = F.when(F.col("home_won"), 1).otherwise(-1)
    ahead_before, ahead_after = (
        winner_sign * F.signum(margin) > 0
        for margin in ("margin_before", "margin_after")
    )
    is_late_game = (F.col("period") >= codes.FINAL_PERIOD) & (
        F.col("seconds_left") <= FINAL_STRETCH_SECONDS
    )
    takes_lead = (
        is_late_game
        & ahead_after
        & (F.col("points") > 0)
        & (side_sign(F.col("side")) == winner_sign)
    )
    play = F.struct(*_SHOT_COLUMNS, takes_lead.alias("takes_lead"))
    return (
        credited.filter(
            F.col("home_won").isNotNull() & (F.col("period") >= codes.FINAL_PERIOD)
        )
        .groupBy("game_id")
        .agg(
            F.max_by(play, F.when(~ahead_before, F.col("seq"))).alias("deciding"),
            F.max_by(ahead_after, "seq").alias("finished_ahead"),
        )
        .filter(F.col("finished_ahead") & F.col("deciding.takes_lead"))
        .select(
            "game_id", *(F.col("deciding")[name].alias(name) for name in _SHOT_COLUMNS)
        )
    )
