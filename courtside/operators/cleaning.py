"""Clean the three source tables and enrich plays with the game and player dimensions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import sums
from courtside.functions.parsing import (
    blank_to_null,
    canonical_game_id,
    clock_seconds,
    parse_margin,
)
from courtside.functions.reuse import built_once
from courtside.functions.situations import play_sort_keys
from courtside.scaling.groups import apply_per_group
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.scans import Scan, last_non_null
from courtside.settings import MarginStrategy
from courtside.sources.archive import Sources
from courtside.sources.schemas import CLEAN_PLAYS

GAME_COLUMNS = ("game_id", "season_id", "game_date", "team_id_home", "team_id_away")
PLAYER_COLUMNS = ("person_id", "player_name_full")


class Dimensions(NamedTuple):
    """The cleaned game and player dimension tables used to enrich plays."""

    games: DataFrame
    players: DataFrame


@built_once
def _play_cleaning_exprs() -> dict[str, Column]:
    return {
        "game_id": canonical_game_id(F.col("game_id")),
        "time_remaining": blank_to_null(F.col("pctimestring")),
        "score_margin": parse_margin(F.col("scoremargin")),
        "homedescription": blank_to_null(F.col("homedescription")),
        "visitordescription": blank_to_null(F.col("visitordescription")),
    }


@built_once
def _game_cleaning_exprs() -> dict[str, Column]:
    return {
        "game_id": canonical_game_id(F.col("game_id")),
        "season_id": blank_to_null(F.col("season_id")),
    }


def standardize_plays(raw: DataFrame, *keep: str) -> DataFrame:
    """Return the ``keep`` columns and the 13 standardized play columns. A missing ``score_margin`` stays null."""
    return raw.withColumns(_play_cleaning_exprs()).select(*keep, *CLEAN_PLAYS)


def standardize_games(raw: DataFrame) -> DataFrame:
    """Normalize the ``game_id`` join key and convert a blank ``season_id`` to null, keeping all rows."""
    return raw.withColumns(_game_cleaning_exprs())


def standardize_players(raw: DataFrame) -> DataFrame:
    """Add ``player_name_full`` to every player row, converting blank names to null."""
    return raw.withColumn(
        "player_name_full", blank_to_null(F.col("display_first_last"))
    )


def aggregate_per_game(
    raw_plays: DataFrame, *by: str, **agg_exprs: Column
) -> DataFrame:
    """Compute additive aggregates of raw plays, grouped by normalized, non-null game id and the ``by`` columns.

    Pre-aggregating by raw id means the id is parsed once per group instead of once per play.
    """
    partial_totals = raw_plays.groupBy("game_id", *by).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    cleaned = partial_totals.withColumn(
        "game_id", _play_cleaning_exprs()["game_id"]
    ).dropna(subset="game_id")
    return cleaned.groupBy("game_id", *by).agg(*sums(*agg_exprs))


def _forward_fill_margin(plays: DataFrame) -> DataFrame:
    """Forward-fill null margins within each game. Duplicate plays share one lookup row.

    A play with a null ``eventnum`` is ordered by period and clock, after the numbered plays in the same second.
    """
    join_keys = ["game_id", "period", "seconds_left", "turn"]
    event_order = F.coalesce(F.col("eventnum").cast("bigint"), F.lit(2**31))
    keyed_plays = plays.withColumns(
        {"seconds_left": clock_seconds(F.col("time_remaining")), "turn": event_order}
    )

    def build_margin_lookup(game_plays: DataFrame, scan: Scan) -> DataFrame:
        margins = (
            game_plays.dropna(subset=join_keys)
            .groupBy(*join_keys)
            .agg(F.max("score_margin").alias("logged"))
        )
        return scan(
            margins,
            ["game_id"],
            play_sort_keys("turn"),
            carried=last_non_null(F.col("logged")),
        )

    joined = skew_safe_join(
        keyed_plays,
        apply_per_group(keyed_plays, "game_id", build_margin_lookup),
        join_keys,
        "left",
    )
    return joined.withColumn(
        "score_margin", F.coalesce("score_margin", "carried")
    ).select(plays.columns)


def fill_margin(plays: DataFrame, strategy: MarginStrategy = "zero") -> DataFrame:
    """Fill null margins. The source records a margin only when the score changes or a period ends.

    ``zero`` treats every missing margin as a tie. ``carry_forward`` uses the last known margin, falling back to a
    tie only before the first score or for plays missing a game id, a period or a parseable clock.
    """
    if strategy == "carry_forward":
        plays = _forward_fill_margin(plays)
    elif strategy != "zero":
        raise ValueError(f"unknown margin strategy {strategy!r}")
    return plays.withColumn("score_margin", F.coalesce("score_margin", F.lit(0)))


def clean_plays(
    raw: DataFrame, *keep: str, missing_margin: MarginStrategy = "zero"
) -> DataFrame:
    """Return one row per source row, with a normalized game id and a numeric margin. Duplicates are kept."""
    return fill_margin(standardize_plays(raw, *keep), missing_margin)


def deduplicate_dimension(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and drop exact duplicates. Conflicting rows for the same key are all kept."""
    return df.select(*columns).distinct()


def clean_games(raw: DataFrame) -> DataFrame:
    """Standardize games and deduplicate on game id, season, date and teams."""
    return deduplicate_dimension(standardize_games(raw), *GAME_COLUMNS)


def clean_players(raw: DataFrame) -> DataFrame:
    """Standardize players and deduplicate on person id and name."""
    return deduplicate_dimension(standardize_players(raw), *PLAYER_COLUMNS)


def join_games(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Add season, date and teams. Unmatched plays are dropped; duplicate game ids fan out the join."""
    game_columns = [name for name in games.columns if name != "game_id"]
    return skew_safe_join(plays, games, ["game_id"]).select(
        *plays.columns, *game_columns
    )


def join_players(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Add the acting player's name, or null if unmatched. Duplicate person ids fan out the join."""
    player_names = players.withColumnRenamed("person_id", "player1_id")
    return skew_safe_join(plays, player_names, ["player1_id"], "left").select(
        *plays.columns, "player_name_full"
    )


def clean_dimensions(sources: Sources) -> Dimensions:
    """Build the cleaned game and player dimensions from the source tables."""
    return Dimensions(clean_games(sources.games), clean_players(sources.players))


def join_dimensions(plays: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the game columns and player name. Requires a normalized ``game_id`` and a ``player1_id`` column."""
    return join_players(join_games(plays, dimensions.games), dimensions.players)


def build_enriched_plays(
    sources: Sources, missing_margin: MarginStrategy = "zero"
) -> DataFrame:
    """Return the cleaned plays of known games, enriched with season, date, teams and player name."""
    return join_dimensions(
        clean_plays(sources.plays, missing_margin=missing_margin),
        clean_dimensions(sources),
    )
