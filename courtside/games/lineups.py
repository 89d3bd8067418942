"""Player stint reconstruction and on-court statistics.

Starting lineups and substitutions between periods are never logged, so a player is assumed to start a period on
court unless their first event in that period is being substituted in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import codes
from courtside.functions.arithmetic import indicator, sums
from courtside.functions.situations import period_length
from courtside.scaling.groups import apply_per_group
from courtside.scaling.scans import (
    Scan,
    previous_non_null,
    running_count,
    running_max,
    running_sum,
)
from courtside.scaling.scratch import materialize

_PERIOD_KEYS = ["game_id", "period"]
_PLAYER_PERIOD_KEYS = [*_PERIOD_KEYS, "side", "player_id"]

# Credited play columns required by this module and ``team_possessions``.
_STINT_INPUT_COLUMNS = (
    *_PLAYER_PERIOD_KEYS,
    "seq",
    "seconds_left",
    "eventmsgtype",
    "entering_id",
)
_SCORING_INPUT_COLUMNS = ("points", "margin_before", "clutch")


def _extract_stint_events(credited: DataFrame, scan: Scan) -> DataFrame:
    """Extract each player's substitutions and first non-substitution play in each period.

    ``enters`` is true or false for substitutions and null otherwise. Plays without a player are dropped only
    after the period's first and last ``seq`` have been computed.
    """
    is_substitution = F.col("eventmsgtype") == codes.SUBSTITUTION
    is_valid = F.col("side").isNotNull() & ~F.col("player_id").eqNullSafe(
        F.col("entering_id")
    )
    player_id = F.when(is_valid & F.col("enters"), F.col("entering_id")).when(
        is_valid, F.col("player_id")
    )
    events = (
        credited.withColumn(
            "enters", F.explode_outer(F.when(is_substitution, F.lit([False, True])))
        )
        .withColumns(
            {
                "player_id": player_id,
                "substitution": F.when(is_substitution, F.col("seq")),
            }
        )
        .groupBy(*_PLAYER_PERIOD_KEYS, "substitution", "enters")
        .agg(
            F.min("seq").alias("seq"),
            F.max("seq").alias("last_seq"),
            F.max("seconds_left").alias("seconds_left"),
        )
    )
    events = scan(
        events,
        _PERIOD_KEYS,
        [-F.col("last_seq")],
        period_last=running_max(F.col("last_seq")),
    )
    events = scan(
        events, _PERIOD_KEYS, ["seq"], negated_first=running_max(-F.col("seq"))
    )
    return events.withColumn("period_first", -F.col("negated_first")).filter(
        F.col("player_id").isNotNull()
    )


def player_stints(credited: DataFrame, scan: Scan) -> DataFrame:
    """Return one row per stint, a continuous interval that a player spent on court within a period.

    Entering while already on court or exiting while benched indicates a missing substitution and is ignored.
    """
    events = _extract_stint_events(credited, scan)
    is_sub_in = F.col("enters").eqNullSafe(True)
    is_sub_out = F.col("enters").eqNullSafe(False)
    is_benched = F.col("last_entered").eqNullSafe(False)
    transitions = (
        scan(
            events,
            _PLAYER_PERIOD_KEYS,
            ["seq"],
            nth=running_count(),
            last_entered=previous_non_null(F.col("enters")),
        )
        .withColumns(
            {
                "opens": (F.col("nth") == 1) | (is_sub_in & is_benched),
                "closes": is_sub_out & ~is_benched,
            }
        )
        .filter(F.col("opens") | F.col("closes"))
    )
    numbered = scan(
        transitions,
        _PLAYER_PERIOD_KEYS,
        ["seq"],
        stint_no=running_sum(indicator(F.col("opens"))),
    )

    def get_event_value(condition: Column, column: str, default: Column) -> Column:
        return F.coalesce(F.max(F.when(condition, F.col(column))), default)

    return numbered.groupBy(
        *_PLAYER_PERIOD_KEYS, F.col("stint_no").cast("int").alias("stint_no")
    ).agg(
        get_event_value(is_sub_in, "seq", F.max("period_first")).alias("from_seq"),
        get_event_value(is_sub_out, "seq", F.max("period_last")).alias("to_seq"),
        get_event_value(
            is_sub_in, "seconds_left", period_length(F.col("period"))
        ).alias("from_seconds"),
        get_event_value(is_sub_out, "seconds_left", F.lit(0)).alias("to_seconds"),
    )


def explode_stint_boundaries() -> Column:
    """Explode a stint into two rows: its first ``seq`` with ``sign`` -1 and its last with ``sign`` +1."""
    start = F.struct(F.col("from_seq").alias("seq"), F.lit(-1).alias("sign"))
    end = F.struct(F.col("to_seq").alias("seq"), F.lit(1).alias("sign"))
    return F.inline(F.array(start, end))


def compute_stint_boundary_totals(
    stints: DataFrame, events: DataFrame, scan: Scan
) -> DataFrame:
    """Compute the running totals of a game's events at the start and end of each stint.

    ``events`` must have ``game_id``, a ``seq`` that is unique within the game, and the numeric columns to sum.
    ``sign`` is -1 at a stint's start and +1 at its end, so summing ``sign * total`` gives the stint's total.
    This takes a single pass over stints and events and avoids the per-game Cartesian product of a range join.
    """
    measures = [name for name in events.columns if name not in ("game_id", "seq")]
    timeline = stints.select(
        "game_id", "side", "player_id", explode_stint_boundaries()
    ).unionByName(events.withColumn("sign", F.lit(0)), allowMissingColumns=True)
    totals = {name: running_sum(F.coalesce(name, F.lit(0))) for name in measures}
    return scan(
        timeline, ["game_id"], ["seq", "sign", "side", "player_id"], **totals
    ).filter(F.col("sign") != 0)


def materialize_final_periods(credited: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize fourth-period plays, which include all clutch plays, for analyses that read them twice."""
    plays = credited.filter(F.col("period") == codes.FINAL_PERIOD)
    return materialize(
        plays.select(*_STINT_INPUT_COLUMNS, *_SCORING_INPUT_COLUMNS, *extra_columns)
    )


def _compute_on_court_points(plays: DataFrame, scan: Scan) -> DataFrame:
    """Compute on-court clutch points for and against per game, for each player on court for any clutch play."""
    is_home = F.col("side") == "home"
    events = plays.filter(F.col("clutch") & F.col("side").isNotNull()).select(
        "game_id",
        "seq",
        F.lit(1).alias("plays"),
        F.when(is_home, F.col("points")).alias("home"),
        F.when(~is_home, F.col("points")).alias("away"),
    )
    sign = F.col("sign")
    home_points = F.col("home")
    away_points = F.col("away")
    return (
        compute_stint_boundary_totals(player_stints(plays, scan), events, scan)
        .groupBy("game_id", "player_id")
        .agg(
            F.sum(sign * F.col("plays")).alias("plays"),
            F.sum(sign * F.when(is_home, home_points).otherwise(away_points)).alias(
                "points_for"
            ),
            F.sum(sign * F.when(is_home, away_points).otherwise(home_points)).alias(
                "points_against"
            ),
        )
        .filter(F.col("plays") > 0)
    )


def plus_minus(credited: DataFrame) -> DataFrame:
    """Compute each player's on-court clutch points for, points against and plus-minus."""
    on_court_points = apply_per_group(
        materialize_final_periods(credited), "game_id", _compute_on_court_points
    )
    totals = on_court_points.groupBy("player_id").agg(
        F.count("*").alias("games"), *sums("points_for", "points_against")
    )
    return totals.withColumn(
        "plus_minus", F.col("points_for") - F.col("points_against")
    )
