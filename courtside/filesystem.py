"""Hadoop file system helpers for operations that Spark's readers do not provide."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# Spark writes this file last, once every task of a write has committed.
_COMMIT_MARKER = "_SUCCESS"

# The only directories that the library is allowed to delete.
_temporary_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def count_consecutive(index_exists: Callable[[int], bool]) -> int:
    """Count items using exponential search to limit existence checks. Indices must be contiguous from 0."""
    upper_bound = 1
    while index_exists(upper_bound):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound), True, key=lambda index: not index_exists(index)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str, files_only: bool = False) -> Iterator[str]:
    """Return matching paths, including hidden ones (prefixed with ``_`` or ``.``) that Spark's readers skip."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return (
        status.getPath().toString()
        for status in matches
        if not files_only or status.isFile()
    )


def get_commit_timestamp(spark: SparkSession, table_dir: str) -> int | None:
    """Return a table's commit time in epoch milliseconds, or ``None`` if it has no commit marker."""
    file_system, marker = _resolve_hadoop_path(spark, f"{table_dir}/{_COMMIT_MARKER}")
    return (
        file_system.getFileStatus(marker).getModificationTime()
        if file_system.exists(marker)
        else None
    )


def committed_children(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the names of the subdirectories that contain a commit marker."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{parent_dir}/*/{_COMMIT_MARKER}"
    )
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or ()
    ]


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _temporary_folders.add(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory that this application created with ``make_temporary_folder``, without waiting for exit."""
    if path not in _temporary_folders:
        raise PermissionError(f"{path} is not a temporary folder of this application")
    _temporary_folders.remove(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(content)
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())
