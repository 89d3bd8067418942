"""Persist the game log for reuse across analyses.

Validating and ordering the plays dominates the cost of every corrected analysis. ``store_game_log`` writes the
result alongside the sources, keyed by a signature of their files. ``read_game_log`` uses it only while that
signature matches, so it never returns stale data.
"""

from pyspark.sql import DataFrame, SparkSession

from courtside.filesystem import exists
from courtside.games.timeline import GameLog, ReplayedGameLog
from courtside.scaling.groups import GroupJob, apply_per_group
from courtside.sources.archive import read_source, source_signature
from courtside.sources.warehouse import Warehouse

# Bump this whenever a rule change alters the credited plays. A test enforces this.
FORMAT_VERSION = 1

_SOURCE_TABLES = ("play_by_play", "games")


class StoredGameLog(GameLog):
    """A game log whose credited plays are read from a table."""

    def __init__(self, credited: DataFrame, raw_games: DataFrame):
        super().__init__(raw_games)
        self._credited = credited

    def per_game(self, job: GroupJob) -> DataFrame:
        return apply_per_group(self._credited, "game_id", job)

    def credited(self) -> DataFrame:
        return self._credited


def _get_game_log_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, f"{data_dir}/game_log/format-{FORMAT_VERSION}")


def _replay_game_log(spark: SparkSession, data_dir: str) -> GameLog:
    return ReplayedGameLog(
        *(read_source(spark, data_dir, name) for name in _SOURCE_TABLES)
    )


def store_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the credited plays for ``data_dir``, clustering the clutch plays to enable data skipping."""
    signature = source_signature(spark, data_dir, *_SOURCE_TABLES)
    credited = (
        _replay_game_log(spark, data_dir)
        .credited()
        .sortWithinPartitions("clutch", "game_id", "seq")
    )
    return _get_game_log_warehouse(spark, data_dir).write_table(signature, credited)


def read_game_log(spark: SparkSession, data_dir: str) -> GameLog:
    """Return the stored game log if it matches the current sources; otherwise recompute it."""
    warehouse = _get_game_log_warehouse(spark, data_dir)
    if exists(spark, warehouse.root):
        signature = source_signature(spark, data_dir, *_SOURCE_TABLES)
        if warehouse.finished_at(signature) is not None:
            return StoredGameLog(
                warehouse.read_table(signature), read_source(spark, data_dir, "games")
            )
    return _replay_game_log(spark, data_dir)
