"""Process change messages from the live feed. Upserts, deletes and redeliveries may arrive in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.cleaning import fill_margin, standardize_plays
from courtside.scaling.ranks import top_k_per_group
from courtside.scaling.scratch import materialize
from courtside.scaling.sieve import bloom_anti_join
from courtside.sources.schemas import ENVELOPE, PLAY_KEY, Schema

UPSERT = "upsert"
DELETE_OP = "delete"

# Messages for the same play are ordered by these columns; the highest version takes precedence.
VERSION_SCHEMA: Schema = {name: ENVELOPE[name] for name in ("sent_at", "message_id")}

MICROSECONDS_PER_SECOND = 1_000_000
LATE_AFTER_SECONDS = 600


def standardize_messages(feed: DataFrame) -> DataFrame:
    """Return each message's envelope and 13 standardized play columns, leaving missing margins null."""
    return standardize_plays(feed, *ENVELOPE)


def is_usable() -> Column:
    """Return whether a standardized message has a non-null play key and a supported operation."""
    return (
        F.col("game_id").isNotNull()
        & F.col("eventnum").isNotNull()
        & F.col("op").isin(UPSERT, DELETE_OP)
    )


def lag_microseconds() -> Column:
    """Return the delivery latency of a message, which can be negative if the sender's clock is ahead."""
    return F.unix_micros("received_at") - F.unix_micros("sent_at")


def is_late() -> Column:
    return lag_microseconds() > LATE_AFTER_SECONDS * MICROSECONDS_PER_SECOND


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Standardize the feed and return the latest valid message for each play."""
    valid_messages = standardize_messages(feed).filter(is_usable())
    return top_k_per_group(
        valid_messages, PLAY_KEY, [F.desc(name) for name in VERSION_SCHEMA], 1
    ).drop("place")


def filter_upserts(messages: DataFrame) -> DataFrame:
    """Return only the upsert messages."""
    return messages.filter(F.col("op") == UPSERT)


def extract_upserted_plays(messages: DataFrame) -> DataFrame:
    """Extract upserted plays from standardized messages, using the same cleaning rules as the archive."""
    return fill_margin(filter_upserts(messages))


def apply_feed_to_plays(plays: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge an entire feed into cleaned plays. The latest message per key replaces or deletes all matching rows."""
    latest_messages = materialize(get_latest_messages(feed))
    unchanged_plays = bloom_anti_join(plays, latest_messages, PLAY_KEY)
    return unchanged_plays.unionByName(
        extract_upserted_plays(latest_messages).select(plays.columns)
    )


def split_by_arrival_time(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a recorded feed into batches covering equal arrival-time intervals, oldest first."""
    min_ts, max_ts = feed.agg(
        F.unix_micros(F.min("received_at")), F.unix_micros(F.max("received_at"))
    ).first()
    if min_ts is None:
        return [feed]
    bounds = [
        F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * i // num_batches))
        for i in range(num_batches + 1)
    ]
    received_at = F.col("received_at")
    return [
        feed.filter((received_at >= start) & (received_at < end))
        for start, end in zip(bounds, bounds[1:])
    ]
