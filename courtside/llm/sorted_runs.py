"""Hash counts persisted on shared storage as LSM-style sorted runs.

Each batch adds a run at level 0, and every ``fanout`` runs at a level are compacted into one at the next. Each run is
a Parquet table bucketed and sorted by hash, so compactions and merge joins with a new batch read the runs bucket by
bucket without shuffling them. The number of live runs grows logarithmically with the number of batches.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.filesystem import (
    get_commit_timestamp,
    count_consecutive,
    exists,
    read_file,
    write_file,
)
from courtside.scaling.groups import union_all

FANOUT = 3

_RUN_SCHEMA = "hash binary, count long"


class SortedRuns:
    """Track which hashes have occurred at least ``threshold`` times across all batches.

    Reopening a folder resumes from its committed state; partially written runs are ignored and rewritten. Settings
    are fixed when the folder is first used, and ``buckets`` defaults to the session's number of shuffle partitions.
    Runs superseded by compaction are no longer read and may be deleted, except for the level 0 ``_SUCCESS`` files,
    which are needed to count batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int,
        fanout: int = FANOUT,
        buckets: int | None = None,
    ):
        if threshold < 1 or fanout < 2:
            raise ValueError("threshold must be at least 1 and fanout at least 2")
        self._spark = spark
        self._folder = folder
        self._threshold = threshold
        self._fanout = fanout
        path = f"{folder}/settings.json"
        requested = {"threshold": threshold, "fanout": fanout} | (
            {"buckets": buckets} if buckets else {}
        )
        if not exists(spark, path):
            defaults = {"buckets": int(spark.conf.get("spark.sql.shuffle.partitions"))}
            write_file(spark, path, json.dumps(defaults | requested).encode())
        settings = json.loads(read_file(spark, path))
        if settings | requested != settings:
            raise ValueError(f"{folder} was started with other settings: {settings}")
        self._buckets = settings["buckets"]

    def batch_count(self) -> int:
        """Return the number of committed batches, using binary search instead of a directory listing."""
        return count_consecutive(lambda run_id: self._is_written(0, run_id))

    def live_runs(self) -> list[tuple[int, int]]:
        """Return ``(level, run_id)`` for the runs that together cover every batch exactly once, oldest first."""
        runs = []
        covered = 0
        num_batches = self.batch_count()
        for level in reversed(range(num_batches.bit_length())):
            batches_per_run = self._fanout**level
            while covered + batches_per_run <= num_batches and self._is_written(
                level, covered // batches_per_run
            ):
                runs.append((level, covered // batches_per_run))
                covered += batches_per_run
        return runs

    def unsettled(self, counts: DataFrame) -> DataFrame:
        """Sort-merge anti-join distinct hashes with each run, dropping those that reach the threshold in any one."""
        is_frequent = F.col("hash") == F.col("settled")
        if "count" in counts.columns:
            # Always true, but referencing the count stops the optimizer from pushing the join below the aggregation,
            # where all occurrences of a common line would be shuffled to one task.
            is_frequent &= F.col("count") > 0
        for run in self.live_runs():
            frequent_hashes = (
                self._read(*run)
                .filter(F.col("count") >= self._threshold)
                .selectExpr("hash AS settled")
            )
            counts = counts.join(
                frequent_hashes.hint("merge"), is_frequent, "left_anti"
            )
        return counts

    def add(self, hashes: DataFrame) -> None:
        """Append row counts per ``hash`` as a new batch, skipping hashes that reach the threshold in any one run."""
        self._write(
            self.unsettled(hashes.groupBy("hash").count()), 0, self.batch_count()
        )
        while compactable := [
            (level, run_id)
            for level, run_id in self.live_runs()
            if (run_id + 1) % self._fanout == 0
        ]:
            level, last_run_id = compactable[0]
            input_runs = [
                (level, last_run_id - offset) for offset in range(self._fanout)
            ]
            self._write(
                self._totals(input_runs), level + 1, last_run_id // self._fanout
            )

    def frequent(self) -> DataFrame:
        """Return every ``hash`` whose total count across the live runs reaches the threshold."""
        return (
            self._totals(self.live_runs())
            .filter(F.col("count") >= self._threshold)
            .select("hash")
        )

    def _totals(self, runs: list[tuple[int, int]]) -> DataFrame:
        # The no-op filter prevents a columnar union of the scans. In Spark 4.1 that union assumes the buckets are
        # aligned without aligning them, so counts for the same hash would not be summed.
        tables = [self._read(*run).filter("count > 0") for run in runs] or [
            self._spark.createDataFrame([], _RUN_SCHEMA)
        ]
        return union_all(tables).groupBy("hash").agg(F.sum("count").alias("count"))

    def _path(self, level: int, run_id: int) -> str:
        return f"{self._folder}/level-{level}/run-{run_id}"

    def _is_written(self, level: int, run_id: int) -> bool:
        return get_commit_timestamp(self._spark, self._path(level, run_id)) is not None

    # Spark keeps bucketing metadata only in the catalog, so a run is registered just while it is opened or written.

    def _write(self, counts: DataFrame, level: int, run_id: int) -> None:
        table_name = f"run_{uuid.uuid4().hex}"
        writer = (
            counts.repartition(self._buckets, "hash")
            .write.bucketBy(self._buckets, "hash")
            .sortBy("hash")
        )
        writer.saveAsTable(
            table_name,
            format="parquet",
            mode="overwrite",
            path=self._path(level, run_id),
        )
        self._spark.sql(f"DROP TABLE {table_name}")

    def _read(self, level: int, run_id: int) -> DataFrame:
        table_name = f"run_{uuid.uuid4().hex}"
        bucket_spec = (
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._buckets} BUCKETS"
        )
        statement = f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION :path"
        self._spark.sql(statement, {"path": self._path(level, run_id)})
        run = self._spark.table(table_name).select("hash", "count")
        self._spark.sql(f"DROP TABLE {table_name}")
        return run
