"""Shared column expressions and joins for document DataFrames."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.sieve import join_with_bloom_filter
from courtside.scaling.scratch import materialize


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII texts use Spark's much faster ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def sha256(value: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of a UTF-8 string or binary value."""
    return F.sha2(value, 256)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), func)[0]


def row_key(docs: DataFrame) -> Column:
    """Build a composite row key from the document id and a text hash, since ids may be null or duplicated.

    Unlike a generated row number, the key is stable across task retries. Duplicate rows share a key, and keys sort
    by id, nulls first.
    """
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``row_key`` and ``text``, replacing null text with an empty string."""
    return docs.select(row_key(docs).alias("row_key"), text_or_empty().alias("text"))


def select_keyed_documents(docs: DataFrame) -> DataFrame:
    """Select each document's ``row_key`` and nest all its columns in a ``document`` struct to avoid name collisions."""
    return docs.select(row_key(docs).alias("row_key"), F.struct("*").alias("document"))


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join the documents with ``keys`` on ``row_key``, preserving all document columns.

    Documents ruled out by a Bloom filter of the keys are not shuffled.
    """
    return join_with_bloom_filter(
        select_keyed_documents(docs), materialize(keys.select("row_key")), how
    ).select("document.*")
