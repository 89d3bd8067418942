"""Parquet tables that are updated in numbered batches.

Each batch is written to a new folder and becomes visible only once the write commits. Files are never modified
in place, so readers always see complete batches, an interrupted job leaves the table unchanged, and a replayed
batch is detected and skipped.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.filesystem import (
    get_commit_timestamp,
    committed_children,
    escape_glob,
    glob,
)
from courtside.scaling.groups import union_all
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.sieve import bloom_anti_join
from courtside.sources.schemas import Schema, ddl, empty_table
from courtside.sources.snapshots import Snapshot, SnapshotLog

# Batch number of a table's initial load. Incremental batches are numbered from 1.
INITIAL_BATCH = 0


class ReusedBatchNumber(ValueError):
    """Raised when the number of an already applied batch is reused with different content."""


@dataclass(frozen=True)
class BatchFolders:
    """A table stored as one Parquet folder per batch under ``path``."""

    spark: SparkSession
    path: str
    schema: Schema

    def _folder(self, batch: int) -> str:
        return f"{self.path}/{batch:010d}"

    def has(self, batch: int) -> bool:
        return get_commit_timestamp(self.spark, self._folder(batch)) is not None

    def numbers(self, through: float = math.inf) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(
            batch
            for batch in map(int, committed_children(self.spark, self.path))
            if batch <= through
        )

    def write(self, batch: int, rows: DataFrame) -> None:
        """Write a batch unless it is already committed, overwriting any partial output of a failed attempt."""
        if not self.has(batch):
            rows.select(*self.schema).write.parquet(
                self._folder(batch), mode="overwrite"
            )

    def read(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches into one DataFrame."""
        if not batches:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(ddl(self.schema)).parquet(
            *map(self._folder, batches)
        )

    def latest(self, through: float = math.inf) -> DataFrame:
        """Read the latest committed batch. Intended for tables that are fully rewritten in each batch."""
        is_committed = through < math.inf and self.has(through)
        return self.read([through] if is_committed else self.numbers(through)[-1:])


class KeyedTable:
    """A merge-on-read table with upserts and deletes by key, whose write cost depends on the batch.

    Rows are bucketed by the first key column, so a lookup for one game reads only that game's bucket.
    Changes are appended to a log that is merged with the base on read: for each key, the change with the highest
    ``version`` columns wins, with ties going to the latest batch. Deletes are kept as versioned tombstones, so
    changes may arrive out of order. Every ``compact_every`` batches the log is compacted into the affected buckets.

    The number of ``buckets`` is fixed by the first write and defaults to that write's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        version: Sequence[str] = (),
        compact_every: int = 32,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._path = path
        self._compact_every = compact_every
        self._bucket_count = buckets
        self._columns = list(schema)
        self._key = list(key)
        self._version = list(version)
        # Each change is stored as a tombstone for its key, with a hash of the source record, plus any new rows.
        self._stored = schema | {
            "_batch": "bigint",
            "_removal": "boolean",
            "_cause": "bigint",
        }
        self._snapshots = SnapshotLog(spark, f"{path}/snapshots")

    def start_from(self, rows: DataFrame) -> None:
        """Write the initial load if the table is new. These rows are unversioned, so any change supersedes them."""
        if self._snapshots.at() is None:
            snapshot = self._empty_snapshot(rows.sparkSession)
            null_columns = {
                name: F.lit(None).cast(self._stored[name])
                for name in (*self._version, "_cause")
            }
            base_df = rows.withColumns(
                null_columns
                | {
                    "_batch": F.lit(INITIAL_BATCH).cast("bigint"),
                    "_removal": F.lit(False),
                }
            )
            self._snapshots.append(
                snapshot._replace(base=self._write("base", snapshot, base_df))
            )

    def last_batch(self) -> int | None:
        """Return the latest batch number: ``INITIAL_BATCH`` for the initial load, ``None`` for a new table."""
        latest_snapshot = self._snapshots.at()
        return latest_snapshot and latest_snapshot.batch

    def batches(self, after: int = INITIAL_BATCH) -> list[int]:
        """Return the numbers of the batches applied after the given one, in ascending order."""
        return [snapshot.batch for snapshot in self._snapshots.after(after)]

    def replace(self, batch: int, keys: DataFrame, rows: DataFrame) -> None:
        """Replace all rows of ``keys`` with ``rows``, deleting keys that have none. Both need the version columns.

        A replayed batch is skipped if ``keys`` matches the original in every column, and rejected otherwise.
        """
        source_hash = F.xxhash64(*keys.columns).alias("_cause")
        tombstones = keys.select(
            *self._key, *self._version, F.lit(True).alias("_removal"), source_hash
        )
        latest_snapshot = self._snapshots.at() or self._empty_snapshot(
            keys.sparkSession
        )
        if batch <= latest_snapshot.batch:
            self._check_replay(batch, latest_snapshot.batch, tombstones)
            return
        changes = rows.withColumn("_removal", F.lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        )
        snapshot = latest_snapshot._replace(batch=batch)
        new_folders = self._write(
            "log", snapshot, changes.withColumn("_batch", F.lit(batch).cast("bigint"))
        )
        snapshot = snapshot._replace(log=[*snapshot.log, *new_folders])
        should_compact = (
            len({log_batch for log_batch, _ in snapshot.log}) >= self._compact_every
        )
        self._snapshots.append(self._compact(snapshot) if should_compact else snapshot)

    def read(
        self, through: float = math.inf, within: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of a batch, optionally filtered to rows matching ``within`` on the first key column."""
        snapshot = self._snapshots.at(through) or self._empty_snapshot(self._spark)
        buckets = (
            set(range(snapshot.bucket_count))
            if within is None
            else self._buckets_of(within, snapshot)
        )
        dirty_buckets = buckets & {bucket for _, bucket in snapshot.log}
        dfs = (
            self._open(snapshot, buckets - dirty_buckets, within)
            if buckets != dirty_buckets or not dirty_buckets
            else ()
        )
        if dirty_buckets:
            dfs += self._merge(snapshot, dirty_buckets, within)
        return union_all(dfs).filter("NOT _removal").select(self._columns)

    def compare(self, batch: int) -> DataFrame:
        """Return rows matching a batch on the first key column, flagged as present ``before`` and ``after`` it."""
        before = self._snapshots.at(batch - 1) or self._empty_snapshot(self._spark)
        log_folders = self._folders("log", batch)
        after = before._replace(log=[*before.log, *log_folders])
        base_df, log_df = self._open(
            after, {bucket for _, bucket in log_folders}, self.changed_keys(batch)
        )

        flagged_log_df = log_df.withColumns(
            {"before": self._is_newest(batch - 1), "after": self._is_newest(batch)}
        )
        superseded_keys = log_df.groupBy(*self._key).agg(
            F.min("_batch").alias("_since")
        )
        is_unchanged = F.col("_since").isNull()
        flags = {
            "before": is_unchanged | (F.col("_since") == batch),
            "after": is_unchanged,
        }
        base_df = (
            skew_safe_join(base_df, superseded_keys, self._key, "left")
            .withColumns(flags)
            .drop("_since")
        )
        return (
            flagged_log_df.unionByName(base_df)
            .filter("NOT _removal")
            .select(*self._columns, *flags)
        )

    def changed_keys(self, batch: int) -> DataFrame:
        """Return the keys that a batch upserted or deleted."""
        return self._removals(batch).select(self._key)

    def _empty_snapshot(self, session: SparkSession) -> Snapshot:
        return Snapshot(
            INITIAL_BATCH,
            self._bucket_count or int(session.conf.get("spark.sql.shuffle.partitions")),
        )

    def _bucket(self, snapshot: Snapshot) -> Column:
        return F.pmod(F.xxhash64(self._key[0]), F.lit(snapshot.bucket_count))

    def _buckets_of(self, rows: DataFrame, snapshot: Snapshot) -> set[int]:
        return {
            bucket
            for (bucket,) in rows.select(self._bucket(snapshot)).distinct().collect()
        }

    def _folder(self, layer: str, batch: int) -> str:
        return f"{self._path}/{layer}/{batch:010d}"

    def _folders(self, layer: str, batch: int) -> list[tuple[int, int]]:
        paths = glob(
            self._spark, f"{escape_glob(self._folder(layer, batch))}/bucket_no=*"
        )
        return [(batch, int(path.rpartition("=")[2])) for path in paths]

    def _write(
        self, layer: str, snapshot: Snapshot, rows: DataFrame
    ) -> list[tuple[int, int]]:
        """Write rows partitioned by bucket, overwriting any failed attempt, and return the (batch, bucket) pairs."""
        bucketed = rows.select(
            *self._stored, self._bucket(snapshot).alias("bucket_no")
        ).hint("rebalance", "bucket_no")
        writer = bucketed.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self._folder(layer, snapshot.batch),
            mode="overwrite",
            partitionBy="bucket_no",
        )
        return self._folders(layer, snapshot.batch)

    def _scan(
        self,
        buckets: Collection[int] | None = None,
        **folders_by_layer: Sequence[Sequence[int]],
    ) -> DataFrame:
        paths = [
            f"{escape_glob(self._folder(layer, batch))}/bucket_no={bucket}"
            for layer, folders in folders_by_layer.items()
            for batch, bucket in folders
            if buckets is None or bucket in buckets
        ]
        reader = self._spark.read.schema(ddl(self._stored))
        return (
            reader.parquet(*paths) if paths else empty_table(self._spark, self._stored)
        )

    def _open(
        self, snapshot: Snapshot, buckets: set[int], within: DataFrame | None = None
    ) -> tuple[DataFrame, ...]:
        """Scan the buckets' base rows and changes separately, so the planner can see that the changes are small."""
        dfs = self._scan(buckets, base=snapshot.base), self._scan(
            buckets, settled=snapshot.settled, log=snapshot.log
        )
        if within is None:
            return dfs
        filter_keys = within.select(self._key[0]).distinct()
        return tuple(
            skew_safe_join(df, filter_keys, filter_keys.columns, "left_semi")
            for df in dfs
        )

    def _removals(self, batch: int) -> DataFrame:
        return self._scan(log=self._folders("log", batch)).filter("_removal")

    def _check_replay(self, batch: int, last_batch: int, tombstones: DataFrame) -> None:
        snapshot = self._snapshots.at(batch)
        if batch == INITIAL_BATCH or snapshot is None or snapshot.batch != batch:
            raise ValueError(
                f"batch {batch} is new, so its number must be above {last_batch}"
            )
        checksum = F.count("*"), F.sum(F.col("_cause").cast("decimal(38, 0)"))
        if (
            tombstones.agg(*checksum).first()
            != self._removals(batch).agg(*checksum).first()
        ):
            raise ReusedBatchNumber(
                f"{self._path} has had another batch {batch}; the next is {last_batch + 1}"
            )

    def _is_newest(self, through: float = math.inf) -> Column:
        """Return whether a log row belongs to the latest version of its key as of the given batch."""
        sort_key = F.when(
            F.col("_batch") <= through, F.struct(*self._version, "_batch")
        )
        return (
            sort_key == F.max(sort_key).over(Window.partitionBy(*self._key))
        ).eqNullSafe(True)

    def _merge(
        self, snapshot: Snapshot, buckets: set[int], within: DataFrame | None = None
    ) -> tuple[DataFrame, ...]:
        """Return the base rows of unchanged keys and the latest version of each changed key."""
        base_df, log_df = self._open(snapshot, buckets, within)
        latest_df = (
            log_df.withColumn("_newest", self._is_newest())
            .filter("_newest")
            .drop("_newest")
        )
        if within is None:
            return (
                bloom_anti_join(base_df, log_df.filter("_removal"), self._key),
                latest_df,
            )
        return (
            skew_safe_join(base_df, log_df.filter("_removal"), self._key, "left_anti"),
            latest_df,
        )

    def _compact(self, snapshot: Snapshot) -> Snapshot:
        dirty_buckets = {bucket for _, bucket in snapshot.log}
        base_df, latest_df = self._merge(snapshot, dirty_buckets)

        def rewrite(layer: str, rows: DataFrame) -> list[Sequence[int]]:
            unchanged = [
                (batch, bucket)
                for batch, bucket in getattr(snapshot, layer)
                if bucket not in dirty_buckets
            ]
            return unchanged + self._write(layer, snapshot, rows)

        return snapshot._replace(
            base=rewrite("base", base_df), settled=rewrite("settled", latest_df), log=[]
        )
