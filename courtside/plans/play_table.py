"""The stored play table, updated incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import feed
from courtside.scaling.scratch import Workspace
from courtside.sources.batches import BatchFolders, KeyedTable
from courtside.sources.schemas import CLEAN_PLAYS, ENVELOPE, PLAY_KEY


class PlayTable:
    """Cleaned plays stored under ``folder``, with inserts, updates and deletes merged one batch at a time.

    Merges are idempotent: the result is independent of batch boundaries, message order and duplicate messages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._plays = KeyedTable(
            spark,
            f"{folder}/plays",
            CLEAN_PLAYS | feed.VERSION_SCHEMA,
            PLAY_KEY,
            list(feed.VERSION_SCHEMA),
        )
        self._unusable = BatchFolders(
            spark, f"{folder}/unusable_messages", ENVELOPE | CLEAN_PLAYS
        )

    def start_from(self, plays: DataFrame) -> None:
        """Initialize the table with the cleaned archive plays, unless it is already initialized."""
        self._plays.start_from(plays)

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Merge one batch of raw messages and quarantine those with a missing play key or an unknown operation."""
        with Workspace(messages.sparkSession) as workspace:
            latest_messages = workspace.save(feed.get_latest_messages(messages))
            self._plays.replace(
                batch_id, latest_messages, feed.extract_upserted_plays(latest_messages)
            )
        self._unusable.write(
            batch_id, feed.standardize_messages(messages).filter(~feed.is_usable())
        )

    def read(self) -> DataFrame:
        """Return the current plays with their source ``message_id``, which is null for plays from the archive."""
        return self._plays.read().select(*CLEAN_PLAYS, "message_id")

    def unusable_messages(self) -> DataFrame:
        """Return all quarantined messages."""
        return self._unusable.read(self._unusable.numbers())
