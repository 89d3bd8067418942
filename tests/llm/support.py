"""Helpers and test data for building small document DataFrames, including edge cases."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string", "lang": "string"}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}

# Column names the operators also use, added to inputs to test for name collisions.
COLLIDING_COLUMNS = (
    "row_key score label count hash fingerprint document n_lines dropped kept host path rule position _tag ids"
).split()

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a reproducible string of random synthetic words."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


LONG_TEXT = random_text(0, 150_000)

EDGE_CASE_DOCUMENTS = [
    (1, None, None),
    (2, "", "en"),
    (3, " \t\r\n", "en"),
    (4, LONG_TEXT, "en"),
    (5, "Twice the SAME row", "de"),
    (5, "Twice the SAME row", "de"),
    (6, "one id, this text", "de"),
    (6, "one id, another text", None),
    (None, "no id at all", "fr"),
    (None, "No id at ALL", "fr"),
    (-7, "Ünïcode İ ß K 漢字 🫨 \x00 nul\u00a0nbsp ▁mark <|endoftext|> <s>", "fr"),
]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' columns."""
    return with_colliding_columns(make_dataframe(spark, DOCUMENTS_SCHEMA, rows))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order returned by ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
