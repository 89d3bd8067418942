"""Scratch space on shared storage for intermediate tables that must survive executor loss."""

import tempfile
import uuid
from collections import deque
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from courtside.filesystem import make_temporary_folder, remove_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    folder = f"{_shared_folder(spark)}/courtside-{uuid.uuid4().hex}"
    make_temporary_folder(spark, folder)
    return folder


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, it allows column pruning and gives the planner
    accurate size statistics, so the result is broadcast exactly when it is small enough.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


class Workspace:
    """Context manager for scratch tables. They are deleted on exit, so DataFrames used later must not depend on them.

    In a loop, set ``keep`` to the number of most recent tables to retain; older ones are deleted on each save.
    """

    def __init__(self, spark: SparkSession, keep: int | None = None):
        self._spark = spark
        self._keep = keep
        self._folders: deque[str] = deque()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._shrink_to(0)

    def folder(self) -> str:
        """Create an empty folder in this workspace and return its path."""
        self._folders.append(create_scratch_folder(self._spark))
        return self._folders[-1]

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows in this workspace. See ``materialize``."""
        saved = _write_and_read_back(rows, self.folder())
        if self._keep is not None:
            self._shrink_to(self._keep)
        return saved

    def _shrink_to(self, max_folders: int) -> None:
        while len(self._folders) > max_folders:
            remove_folder(self._spark, self._folders.popleft())
