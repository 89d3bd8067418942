"""Integrity checks on source keys and values, to run before relying on a rebuild."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import codes
from courtside.functions.arithmetic import distinct_sketch
from courtside.functions.parsing import parse_margin
from courtside.operators import cleaning
from courtside.quality.validation import has_several_versions, with_clock_and_version
from courtside.scaling.groups import union_all
from courtside.sources.archive import Sources
from courtside.sources.schemas import PLAY_KEY


def _count_key_violations(
    rows: DataFrame, key: tuple[str, ...], has_conflict: Column, **row_checks: Column
) -> DataFrame:
    """Count null, duplicate and conflicting key violations, plus row-level check failures, for each key value."""
    counts_by_key = rows.groupBy(*key).agg(
        F.count("*").alias("total_rows"),
        has_conflict.alias("conflicting"),
        *(
            F.count_if(is_violation).alias(name)
            for name, is_violation in row_checks.items()
        ),
    )
    has_complete_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
    return counts_by_key.select(
        "total_rows",
        F.when(~has_complete_key, F.col("total_rows")).alias("null_key"),
        F.when(has_complete_key, F.col("total_rows") - 1).alias("repeated_key"),
        (has_complete_key & F.col("conflicting"))
        .cast("bigint")
        .alias("conflicting_key"),
        *row_checks,
    )


def _summarize_violations(table_name: str, *violation_dfs: DataFrame) -> DataFrame:
    """Sum the failure count columns across the DataFrames and unpivot them to one row per check."""
    counts = union_all(violation_dfs, allow_missing=True)
    totals = counts.select(
        [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns]
    )
    check_results = totals.unpivot("total_rows", None, "check_name", "failures")
    return check_results.select(
        F.lit(table_name).alias("table_name"), "check_name", "failures", "total_rows"
    )


def _count_plays_per_game(raw_plays: DataFrame) -> DataFrame:
    return cleaning.aggregate_per_game(raw_plays, plays=F.count("*"))


def _count_plays_per_person(raw_plays: DataFrame) -> DataFrame:
    return raw_plays.groupBy(F.col("player1_id").alias("person_id")).agg(
        F.count("*").alias("plays")
    )


def audit_integrity(sources: Sources) -> DataFrame:
    """Count null, duplicate, conflicting and orphaned keys and unparseable values, returning one row per check."""
    plays = with_clock_and_version(cleaning.clean_plays(sources.plays, "scoremargin"))
    games = cleaning.standardize_games(sources.games)
    players = cleaning.standardize_players(sources.players)
    plays_per_game = _count_plays_per_game(sources.plays)
    plays_per_person = _count_plays_per_person(sources.plays).filter(
        F.col("person_id") != codes.NO_PERSON
    )
    game_ids = games.select("game_id").dropna().distinct()
    person_ids = players.select("person_id").distinct()
    margin = F.col("scoremargin")
    play_checks = {
        "bad_clock": F.col("seconds_left").isNull(),
        "bad_margin": (margin != "") & parse_margin(margin).isNull(),
    }
    # One full outer join finds unmatched keys on both sides, so Spark scans the plays only once for this check.
    joined_games = plays_per_game.join(
        game_ids.withColumn("listed", F.lit(True)), "game_id", "full"
    )
    unknown_game = F.when(F.col("listed").isNull(), F.col("plays")).alias(
        "unknown_game"
    )
    return union_all(
        [
            _summarize_violations(
                "play_by_play",
                _count_key_violations(
                    plays, PLAY_KEY, has_several_versions(), **play_checks
                ),
                joined_games.select(unknown_game),
                plays_per_person.join(person_ids, "person_id", "left_anti").select(
                    F.col("plays").alias("unknown_player")
                ),
            ),
            _summarize_violations(
                "games",
                _count_key_violations(
                    games,
                    ("game_id",),
                    F.count_distinct(F.struct(*cleaning.GAME_COLUMNS)) > 1,
                ),
                joined_games.select(
                    F.col("plays").isNull().cast("int").alias("no_plays")
                ),
            ),
            _summarize_violations(
                "players",
                _count_key_violations(
                    players,
                    ("person_id",),
                    F.count_distinct(F.struct(*cleaning.PLAYER_COLUMNS)) > 1,
                    no_name=F.col("player_name_full").isNull(),
                ),
            ),
        ]
    )


def build_fanout_report(sources: Sources) -> DataFrame:
    """Report games and players with multiple versions and the extra rows each adds through join fan-out."""

    def compute_fanout(
        dimension: str, rows: DataFrame, key: str, play_counts: DataFrame
    ) -> DataFrame:
        version_counts = (
            rows.dropna(subset=key).groupBy(key).agg(F.count("*").alias("versions"))
        )
        duplicate_keys = version_counts.filter(F.col("versions") > 1).join(
            play_counts, key, "left"
        )
        return duplicate_keys.fillna(0, "plays").select(
            F.lit(dimension).alias("dimension"),
            F.col(key).cast("string").alias("key_value"),
            "versions",
            "plays",
            (F.col("plays") * (F.col("versions") - 1)).alias("extra_rows"),
        )

    game_fanout = compute_fanout(
        "game",
        cleaning.clean_games(sources.games),
        "game_id",
        _count_plays_per_game(sources.plays),
    )
    player_fanout = compute_fanout(
        "player",
        cleaning.clean_players(sources.players),
        "person_id",
        _count_plays_per_person(sources.plays),
    )
    return game_fanout.unionByName(player_fanout)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column, in a single pass per table."""

    def profile_table(table_name: str, rows: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(name)).alias("null_count"),
                F.hll_sketch_estimate(distinct_sketch(F.col(name))).alias(
                    "approx_distinct"
                ),
            )
            for name in rows.columns
        ]
        return rows.select(F.array(*column_stats).alias("columns")).select(
            F.lit(table_name).alias("table_name"), F.inline("columns")
        )

    return union_all(
        profile_table(table_name, rows) for table_name, rows in tables.items()
    )
