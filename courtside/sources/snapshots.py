"""Snapshot metadata files that list the folders making up a keyed table after each batch."""

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from courtside.filesystem import count_consecutive, exists, read_file, write_file


class Snapshot(NamedTuple):
    """A table's active folders as of ``batch``, each identified by a (batch, bucket) pair.

    ``base`` holds initial load rows, ``settled`` the changes retained by the last compaction, and ``log`` later ones.
    """

    batch: int
    bucket_count: int
    base: Sequence[Sequence[int]] = ()
    settled: Sequence[Sequence[int]] = ()
    log: Sequence[Sequence[int]] = ()


class SnapshotLog(Sequence[Snapshot]):
    """An ordered log of a table's snapshots. They are numbered consecutively, so lookups need no directory listing."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def __len__(self) -> int:
        return count_consecutive(lambda number: exists(self._spark, self._path(number)))

    def __getitem__(self, number: int) -> Snapshot:
        if not exists(self._spark, self._path(number)):
            raise IndexError(number)
        return Snapshot(**json.loads(read_file(self._spark, self._path(number))))

    def append(self, snapshot: Snapshot) -> None:
        write_file(
            self._spark, self._path(len(self)), json.dumps(snapshot._asdict()).encode()
        )

    def at(self, through: float = math.inf) -> Snapshot | None:
        """Return the latest snapshot at or before batch ``through``, or ``None`` if there is none."""
        count = self._count_through(through)
        return self[count - 1] if count else None

    def after(self, batch: int) -> list[Snapshot]:
        return [self[number] for number in range(self._count_through(batch), len(self))]

    def _count_through(self, batch: float) -> int:
        return (
            len(self)
            if batch == math.inf
            else bisect_right(self, batch, key=lambda snapshot: snapshot.batch)
        )

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"
