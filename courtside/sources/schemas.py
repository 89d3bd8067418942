"""Explicit schemas for the sources and stored tables. Schemas are never inferred from the data."""

from pyspark.sql import DataFrame, SparkSession

Schema = dict[str, str]

PLAYS: Schema = {
    "game_id": "string",
    "eventnum": "int",
    "eventmsgtype": "int",
    "eventmsgactiontype": "int",
    "period": "int",
    "pctimestring": "string",
    "homedescription": "string",
    "neutraldescription": "string",
    "visitordescription": "string",
    "scoremargin": "string",
    "person1type": "int",
    "player1_id": "bigint",
    "player1_team_id": "bigint",
    "player2_id": "bigint",
    "player3_id": "bigint",
}

GAMES: Schema = {
    "game_id": "string",
    "season_id": "string",
    "game_date": "date",
    "team_id_home": "bigint",
    "team_id_away": "bigint",
    "pts_home": "int",
    "pts_away": "int",
    "season_type": "string",
}

PLAYERS: Schema = {
    "person_id": "bigint",
    "display_first_last": "string",
    "height": "string",
    "from_year": "int",
}

ENVELOPE: Schema = {
    "message_id": "bigint",
    "sent_at": "timestamp",
    "received_at": "timestamp",
    "op": "string",
}

FEED: Schema = ENVELOPE | PLAYS

VOTES: Schema = {"person_id": "bigint", "season_year": "int", "vote_share": "double"}

DELIVERY_FILES: Schema = {"file_path": "string", "file_text": "string"}

CLEAN_PLAYS: Schema = {
    "game_id": "string",
    "eventnum": "int",
    "eventmsgtype": "int",
    "eventmsgactiontype": "int",
    "period": "int",
    "time_remaining": "string",
    "score_margin": "int",
    "person1type": "int",
    "player1_id": "bigint",
    "player2_id": "bigint",
    "player3_id": "bigint",
    "homedescription": "string",
    "visitordescription": "string",
}

CLUTCH_EVENTS: Schema = {
    "game_id": "string",
    "season_id": "string",
    "eventnum": "int",
    "seconds_left": "int",
    "score_margin": "int",
    "player_id": "bigint",
    "player_name": "string",
    "points": "int",
    "fg_make": "int",
    "fg_miss": "int",
    "ft_make": "int",
    "ft_miss": "int",
    "rebound": "int",
    "assist": "int",
    "steal": "int",
    "turnover": "int",
}

PLAYER_STATISTICS: Schema = {
    "clutch_games_played": "bigint",
    "clutch_possessions_used": "bigint",
    "clutch_points": "bigint",
    "clutch_fg_make": "bigint",
    "clutch_fg_miss": "bigint",
    "clutch_fg_attempts": "bigint",
    "clutch_fg_pct": "double",
    "clutch_ft_make": "bigint",
    "clutch_ft_miss": "bigint",
    "clutch_ft_attempts": "bigint",
    "clutch_ft_pct": "double",
    "clutch_assists": "bigint",
    "clutch_rebounds": "bigint",
    "clutch_steals": "bigint",
    "clutch_turnovers": "bigint",
}

# Natural key of a play. The sources do not enforce uniqueness.
PLAY_KEY = ("game_id", "eventnum")

# Source columns that the published tables do not need, so a CSV file may omit them.
OPTIONAL_COLUMNS = frozenset(
    {
        "neutraldescription",
        "player1_team_id",
        "pts_home",
        "pts_away",
        "season_type",
        "height",
        "from_year",
    }
)


def required(schema: Schema) -> Schema:
    """Return the subset of a source schema that every file must provide."""
    return {
        name: data_type
        for name, data_type in schema.items()
        if name not in OPTIONAL_COLUMNS
    }


def ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    columns = [
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    ]
    return spark.range(0).selectExpr(*columns).limit(0)
