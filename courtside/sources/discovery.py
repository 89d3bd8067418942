"""Locate the three source files in a directory tree of unknown layout."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.filesystem import escape_glob, exists, glob

# Expected source file names.
PLAYS_FILE = "play_by_play.csv"
GAMES_FILE = "game.csv"
PLAYERS_FILE = "common_player_info.csv"
SOURCE_FILES = (PLAYS_FILE, GAMES_FILE, PLAYERS_FILE)


class SourceNotFound(FileNotFoundError):
    """Raised when a directory tree is missing one of the three source files."""


class Delivery(NamedTuple):
    """A folder containing a play-by-play file, with flags for whether it also has the other two sources."""

    folder: str
    has_games: bool
    has_players: bool

    def is_complete(self) -> bool:
        return self.has_games and self.has_players


def file_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def source_folders(file_listing: DataFrame) -> DataFrame:
    """Return the folders that directly contain a play-by-play file, with flags for the other two sources.

    ``chosen`` marks the folder that a rebuild reads. It has the minimum depth, so it is not nested in another
    candidate. Ties are broken by preferring complete deliveries, then by folder name.
    """
    name = file_name(F.col("file_path"))
    folders = (
        file_listing.filter(name.isin(PLAYS_FILE, GAMES_FILE, PLAYERS_FILE))
        .groupBy(F.regexp_replace("file_path", r"/?[^/]+\z", "").alias("folder"))
        .agg(
            F.bool_or(name == GAMES_FILE).alias("has_games"),
            F.bool_or(name == PLAYERS_FILE).alias("has_players"),
            F.sum(F.when(name == PLAYS_FILE, F.col("file_bytes"))).alias("play_bytes"),
        )
        .filter(F.col("play_bytes").isNotNull())
    )
    depth = F.when(F.col("folder") == "", 0).otherwise(F.size(F.split("folder", "/")))
    is_incomplete = ~(F.col("has_games") & F.col("has_players"))
    chosen_df = (
        folders.orderBy(depth, is_incomplete, "folder")
        .limit(1)
        .select("folder", F.lit(True).alias("chosen"))
    )
    return folders.join(chosen_df, "folder", "left").fillna(False, "chosen")


def _glob_patterns_by_depth(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a folder glob pattern for each depth of the tree. Globs also match names that Spark's listing hides."""
    for depth in count():
        pattern = escape_glob(root.rstrip("/")) + "/*" * depth
        if not any(glob(spark, f"{pattern}/*")):
            return
        yield pattern


def find_deliveries(spark: SparkSession, root: str) -> list[Delivery]:
    """List all folders under ``root``, of any name, that directly contain a play-by-play file. Empty files count."""
    if not exists(spark, root):
        raise SourceNotFound(f"there is no folder {root}")
    name_glob = "{" + ",".join(SOURCE_FILES) + "}"
    files = {
        path
        for pattern in _glob_patterns_by_depth(spark, root)
        for path in glob(spark, f"{pattern}/{name_glob}", files_only=True)
    }
    folders = sorted(
        path.removesuffix(f"/{PLAYS_FILE}")
        for path in files
        if path.endswith(f"/{PLAYS_FILE}")
    )
    return [
        Delivery(
            folder,
            f"{folder}/{GAMES_FILE}" in files,
            f"{folder}/{PLAYERS_FILE}" in files,
        )
        for folder in folders
    ]


def _shallowest_play_folders(spark: SparkSession, root: str) -> list[str]:
    """Search breadth-first, so nothing deeper than the first level with a play-by-play file is listed."""
    for pattern in _glob_patterns_by_depth(spark, root):
        if folders := [
            path.removesuffix(f"/{PLAYS_FILE}")
            for path in glob(spark, f"{pattern}/{PLAYS_FILE}")
        ]:
            return folders
    return []


def discover_source(spark: SparkSession, root: str) -> str:
    """Return the folder under ``root`` that ``source_folders`` would choose, glob-escaped for Spark's readers.

    Folders of any name are searched. A source may be a single file or a folder of part files with the same name.
    """

    def find_missing_files(folder: str) -> list[str]:
        return [
            name
            for name in (GAMES_FILE, PLAYERS_FILE)
            if not exists(spark, f"{folder}/{name}")
        ]

    candidates = sorted(_shallowest_play_folders(spark, root))
    if not candidates:
        raise SourceNotFound(f"no {PLAYS_FILE} below {root}")
    for folder in candidates:
        if not find_missing_files(folder):
            return escape_glob(folder)
    raise SourceNotFound(
        f"no {find_missing_files(candidates[0])[0]} beside {candidates[0]}/{PLAYS_FILE}"
    )
