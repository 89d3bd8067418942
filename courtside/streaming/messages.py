"""Feed ingestion, deduplication and lag monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.arithmetic import sums
from courtside.operators.cleaning import fill_margin
from courtside.operators.feed import (
    DELETE_OP,
    MICROSECONDS_PER_SECOND,
    is_late,
    is_usable,
    lag_microseconds,
    standardize_messages,
)
from courtside.sources.batches import BatchFolders, KeyedTable
from courtside.sources.schemas import CLEAN_PLAYS, ENVELOPE
from courtside.streaming.jobs import FeedJob

_MESSAGE_KEY_SCHEMA = {"sent_day": "bigint", "message_id": "bigint"}

# Lags are stored as exact microseconds, so their mean does not depend on arrival order.
_HOURLY_TOTALS_SCHEMA = {
    "window_start": "timestamp",
    "messages": "bigint",
    "deletes": "bigint",
    "late_messages": "bigint",
    "total_lag": "decimal(38, 0)",
    "max_lag": "bigint",
}


class SeenMessages:
    """Tracks all message IDs for deduplication. Duplicates share a send time, so IDs are looked up by send day."""

    def __init__(self, spark: SparkSession, folder: str):
        self._ids = KeyedTable(
            spark,
            f"{folder}/seen_messages",
            _MESSAGE_KEY_SCHEMA,
            list(_MESSAGE_KEY_SCHEMA),
        )

    def first_deliveries(self, messages: DataFrame, batch: int) -> DataFrame:
        """Record a batch's IDs and return its messages, deduplicated within the batch and against all earlier ones."""
        sent_day = F.floor(F.unix_seconds("sent_at") / 86_400).alias("sent_day")
        message_keys = messages.select(sent_day, "message_id").distinct()
        self._ids.replace(batch, message_keys, message_keys)
        seen_keys = self._ids.read(batch - 1, within=self._ids.changed_keys(batch))
        return messages.dropDuplicates(["message_id"]).join(
            seen_keys, "message_id", "left_anti"
        )


class FeedIngest(FeedJob):
    """Ingests deduplicated, cleaned messages with ``usable`` and ``late`` flags. Each batch appends a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = SeenMessages(spark, folder)
        schema = ENVELOPE | CLEAN_PLAYS | {"usable": "boolean", "late": "boolean"}
        self._table = BatchFolders(spark, f"{folder}/table", schema)

    def apply(self, messages: DataFrame, batch: int) -> None:
        new_messages = fill_margin(
            standardize_messages(self._seen.first_deliveries(messages, batch))
        )
        self._table.write(
            batch, new_messages.withColumns({"usable": is_usable(), "late": is_late()})
        )

    def read(self) -> DataFrame:
        return self._table.read(self._table.numbers())


class FeedLag(FeedJob):
    """Reports volume and lag per UTC hour of send time. With one row per hour, each batch rewrites the full report."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = SeenMessages(spark, folder)
        self._totals = BatchFolders(
            spark, f"{folder}/hourly_totals", _HOURLY_TOTALS_SCHEMA
        )

    def apply(self, messages: DataFrame, batch: int) -> None:
        batch_metrics = self._seen.first_deliveries(messages, batch).select(
            F.window("sent_at", "1 hour")["start"].alias("window_start"),
            F.lit(1).alias("messages"),
            (F.col("op") == DELETE_OP).cast("int").alias("deletes"),
            is_late().cast("int").alias("late_messages"),
            lag_microseconds().alias("total_lag"),
            lag_microseconds().alias("max_lag"),
        )
        grouped_by_hour = (
            self._totals.latest(batch - 1)
            .unionByName(batch_metrics)
            .groupBy("window_start")
        )
        sum_exprs = sums("messages", "deletes", "late_messages", "total_lag")
        self._totals.write(
            batch, grouped_by_hour.agg(*sum_exprs, F.max("max_lag").alias("max_lag"))
        )

    def read(self) -> DataFrame:
        return self._totals.latest().select(
            "window_start",
            "messages",
            "deletes",
            "late_messages",
            (
                F.col("total_lag").cast("double")
                / F.col("messages")
                / MICROSECONDS_PER_SECOND
            ).alias("mean_lag"),
            (F.col("max_lag") / MICROSECONDS_PER_SECOND).alias("max_lag"),
        )
