"""Corrected clutch totals by team, situation and clutch definition."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import safe_ratio, sum_where, sums
from courtside.functions.situations import final_minutes_flag, in_window
from courtside.games.flow import points_by_side
from courtside.quality.register import unpivot_team_games
from courtside.settings import ClutchWindow

SWEEP_WINDOWS = tuple(
    ClutchWindow(max_margin=margin, max_seconds=seconds, overtime=overtime)
    for margin, seconds, overtime in product((3, 5, 10), (60, 120, 300), (False, True))
)


def _aggregate_by_game_and_by_player(
    plays: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` by ``keys`` at both game and player grain in a single pass.

    ``game_id`` is set on game rows and null on player rows. Each grain sums to the overall total, and together
    they are sufficient for distinct counts of games and players.
    """
    grouping_sets = [[*keys, "game_id"], [*keys, "player_id"]]
    return plays.groupingSets(grouping_sets, *keys, "game_id", "player_id").agg(
        *sums(*measures)
    )


def compute_split_totals(clutch_plays: DataFrame) -> DataFrame:
    """Aggregate clutch shooting and scoring by era, phase, side and stretch, labelling subtotals ``ALL``."""
    dimensions = ["era", "phase", "side", "stretch"]
    measures = ("points", "fga", "fgm", "three_pt", "fta", "ftm", "turnover")
    stretch = F.when(
        final_minutes_flag(F.col("seconds_left")) == 1, "final_two"
    ).otherwise("earlier")
    plays = clutch_plays.filter(F.col("side").isNotNull()).withColumn(
        "stretch", stretch
    )
    totals = (
        _aggregate_by_game_and_by_player(plays, dimensions, measures)
        .cube(*dimensions)
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.count_distinct("player_id").alias("players"),
            *(
                sum_where(F.col("game_id").isNotNull(), F.col(name)).alias(name)
                for name in measures
            ),
        )
    )
    return totals.fillna("ALL", dimensions).select(
        *dimensions,
        "games",
        "players",
        "points",
        "fga",
        F.col("turnover").alias("turnovers"),
        safe_ratio("fgm", "fga").alias("fg_pct"),
        safe_ratio("three_pt", "fga").alias("three_share"),
        safe_ratio("ftm", "fta").alias("ft_pct"),
    )


def _smallest_upper_bound(value: Column, bounds: set[int]) -> Column:
    """Return the smallest bound greater than or equal to ``value``."""
    return F.coalesce(*(F.when(value <= bound, bound) for bound in sorted(bounds)))


def sweep_clutch_definitions(
    credited: DataFrame, windows: Sequence[ClutchWindow] = SWEEP_WINDOWS
) -> DataFrame:
    """Compute volume, accuracy and the top scorer for each clutch definition in a single pass.

    Plays are pre-aggregated by the tightest bounds they satisfy, so only the aggregates are replicated per window.
    """
    measures = ("plays", "points", "fga", "fgm")
    widest_window = ClutchWindow(
        periods=tuple({period for window in windows for period in window.periods}),
        max_margin=max(window.max_margin for window in windows),
        max_seconds=max(window.max_seconds for window in windows),
        overtime=any(window.overtime for window in windows),
    )
    window_flags = F.array(*(in_window("margin_before", window) for window in windows))
    plays = credited.filter(in_window("margin_before", widest_window)).withColumns(
        {
            "plays": F.lit(1),
            "margin_before": _smallest_upper_bound(
                F.abs("margin_before"), {window.max_margin for window in windows}
            ),
            "seconds_left": _smallest_upper_bound(
                F.col("seconds_left"), {window.max_seconds for window in windows}
            ),
        }
    )
    totals = (
        _aggregate_by_game_and_by_player(
            plays, ["period", "seconds_left", "margin_before"], measures
        )
        .select("*", F.posexplode(window_flags).alias("window_no", "applies"))
        .filter("applies")
        .groupBy("window_no", "game_id", "player_id")
        .agg(*sums(*measures))
    )
    is_game_row = F.col("game_id").isNotNull()
    is_player_row = F.col("player_id").isNotNull()
    window_totals = totals.groupBy("window_no").agg(
        F.count("game_id").alias("games"),
        F.min_by(
            "player_id", F.when(is_player_row, F.struct(-F.col("points"), "player_id"))
        ).alias("top_scorer"),
        *(sum_where(is_game_row, F.col(name)).alias(name) for name in measures),
    )
    definition_structs = [
        F.struct(
            *(
                F.lit(getattr(window, name)).alias(name)
                for name in ("max_margin", "max_seconds", "overtime")
            )
        )
        for window in windows
    ]
    definitions = credited.sparkSession.tvf.posexplode(
        F.array(*definition_structs)
    ).toDF("window_no", "definition")
    count_columns = ["plays", "games", "points", "fga"]
    results = definitions.join(window_totals, "window_no", "left").fillna(
        0, count_columns
    )
    return results.select(
        "definition.*",
        *count_columns,
        safe_ratio("fgm", "fga").alias("fg_pct"),
        "top_scorer",
    )


def compute_team_records(clutch_plays: DataFrame, register: DataFrame) -> DataFrame:
    """Compute each team's season record, overall and in games that reached clutch time."""
    clutch_points = clutch_plays.groupBy("game_id").agg(*points_by_side())
    is_clutch_game = F.col("home_points").isNotNull()
    is_home = F.col("side") == "home"
    home_points = F.coalesce("home_points", F.lit(0))
    away_points = F.coalesce("away_points", F.lit(0))
    records = (
        unpivot_team_games(register)
        .join(clutch_points, "game_id", "left")
        .groupBy("season_year", "team_id")
        .agg(
            F.count("*").alias("games"),
            F.count_if("won").alias("wins"),
            F.count_if(is_clutch_game).alias("clutch_games"),
            F.count_if(is_clutch_game & F.col("won")).alias("clutch_wins"),
            F.sum(F.when(is_home, home_points).otherwise(away_points)).alias(
                "clutch_points_for"
            ),
            F.sum(F.when(is_home, away_points).otherwise(home_points)).alias(
                "clutch_points_against"
            ),
        )
    )
    return records.withColumn(
        "clutch_win_pct", safe_ratio("clutch_wins", "clutch_games")
    )


def era_correction_impact(published: DataFrame, clutch_plays: DataFrame) -> DataFrame:
    """Join the published era summary with the same metrics computed from the corrected clutch plays."""
    corrected = clutch_plays.groupBy("era").agg(
        F.count("*").alias("clutch_events"),
        safe_ratio(F.sum("fgm"), F.sum("fga")).alias("fg_pct"),
        safe_ratio(F.sum("ftm"), F.sum("fta")).alias("ft_pct"),
        safe_ratio(F.sum("points"), F.count_distinct("game_id")).alias(
            "points_per_game"
        ),
    )
    sources = ("published", "corrected")
    event_counts = [
        F.coalesce(f"{source}.clutch_events", F.lit(0)).alias(f"{source}_events")
        for source in sources
    ]
    rates = [
        F.col(f"{source}.{rate}").alias(f"{source}_{rate}")
        for rate, source in product(("fg_pct", "ft_pct", "points_per_game"), sources)
    ]
    return (
        published.alias("published")
        .join(corrected.alias("corrected"), "era", "full")
        .select("era", *event_counts, *rates)
    )
