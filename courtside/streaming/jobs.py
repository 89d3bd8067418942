"""Streaming reader for the feed and the base class for jobs that consume it."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtside.session import temporary_settings
from courtside.sources import schemas
from courtside.sources.batches import INITIAL_BATCH


def read_feed(
    spark: SparkSession, landing_path: str, max_files_per_batch: int = 1_000
) -> DataFrame:
    """Stream messages from the Parquet files that arrive in a landing folder."""
    reader = spark.readStream.schema(schemas.ddl(schemas.FEED))
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(
        landing_path
    )


class FeedJob(ABC):
    """Base class for feed jobs, which keep their tables and checkpoint under ``folder`` on shared storage.

    State lives in the job's tables rather than Spark's state store, and each batch reads only the affected buckets.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, messages: DataFrame, batch: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, as the batch is replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its last committed batch."""

    def start(
        self,
        feed: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``10 seconds``; without one, process available data and stop.

        ``partitions`` overrides the session's shuffle partition count. On the job's first run, it also sets the
        number of buckets in its tables.
        """
        writer = feed.writeStream.foreachBatch(
            lambda df, batch_id: self.apply(df, INITIAL_BATCH + 1 + batch_id)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        conf_overrides = (
            {"spark.sql.shuffle.partitions": partitions} if partitions else {}
        )
        with temporary_settings(self.spark, conf_overrides):
            return writer.start()

    def catch_up(self, feed: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, blocking until the query terminates."""
        self.start(feed, partitions=partitions).awaitTermination()
