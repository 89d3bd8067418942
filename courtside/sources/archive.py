"""Read the Parquet source tables, each stored as ``NAME.parquet`` in a data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from courtside.sources import schemas

SOURCE_SCHEMAS = {
    "play_by_play": schemas.PLAYS,
    "games": schemas.GAMES,
    "players": schemas.PLAYERS,
    "play_feed": schemas.FEED,
    "mvp_votes": schemas.VOTES,
    "delivery_files": schemas.DELIVERY_FILES,
}


class Sources(NamedTuple):
    """The three source tables for the published statistics, typed but not yet cleaned."""

    plays: DataFrame
    games: DataFrame
    players: DataFrame


def _path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_source(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(schemas.ddl(SOURCE_SCHEMAS[table_name])).parquet(
        _path(data_dir, table_name)
    )


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the plays, games and players tables from a data directory."""
    return Sources(
        *(
            read_source(spark, data_dir, name)
            for name in ("play_by_play", "games", "players")
        )
    )


def source_signature(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Return a hash of the tables' file paths, sizes and modification times, without reading file contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([_path(data_dir, name) for name in table_names])
    return files.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]
