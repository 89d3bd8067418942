"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from courtside.definitions import build_sql_definition
from courtside.sources import schemas
from courtside.sources.archive import SOURCE_SCHEMAS, Sources

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

FEED_START = datetime(2024, 1, 1, tzinfo=UTC)


def play(
    eventnum, code=1, clock="1:00", player=1, margin=None, text=None, **other
) -> dict:
    """Build a play record, by default for a home player in the fourth period of game 1."""
    return {
        "game_id": "1",
        "eventnum": eventnum,
        "eventmsgtype": code,
        "period": 4,
        "pctimestring": clock,
        "scoremargin": margin,
        "homedescription": text,
        "person1type": 4,
        "player1_id": player,
        "player2_id": 0,
        "player3_id": 0,
    } | other


def game(game_id="1", season_id="22014", **other) -> dict:
    """Build a game record, by default a home win for team 10 against team 20."""
    default_result = {
        "team_id_home": 10,
        "team_id_away": 20,
        "pts_home": 100,
        "pts_away": 90,
    }
    return (
        {"game_id": game_id, "season_id": season_id, "game_date": date(2015, 1, 1)}
        | default_result
        | other
    )


def make_player(person_id, name) -> dict:
    return {"person_id": person_id, "display_first_last": name}


def make_message(message_id, offset_seconds, payload, op="upsert", lag=1.0) -> dict:
    """Build a feed message sent ``offset_seconds`` after ``FEED_START``."""
    sent_at = FEED_START + timedelta(seconds=offset_seconds)
    received_at = sent_at + timedelta(seconds=lag)
    return {
        "message_id": message_id,
        "sent_at": sent_at,
        "received_at": received_at,
        "op": op,
    } | payload


def make_delete_message(message_id, offset_seconds, eventnum, game_id="1") -> dict:
    return make_message(
        message_id,
        offset_seconds,
        {"game_id": game_id, "eventnum": eventnum},
        op="delete",
    )


def make_arrow_table(schema: schemas.Schema, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
        ),
    )


def make_dataframe(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from the rows, filling omitted columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_sources(spark: SparkSession, plays, games=(game(),), players=()) -> Sources:
    return Sources(
        make_dataframe(spark, schemas.PLAYS, plays),
        make_dataframe(spark, schemas.GAMES, games),
        make_dataframe(spark, schemas.PLAYERS, players),
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SOURCE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    return run_sql(build_sql_definition(name), data_dir)


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a 1e-9 tolerance for floats."""
    actual = actual_df.toArrow()
    np.testing.assert_equal(actual.column_names, expected.column_names)
    np.testing.assert_equal(actual.schema.types, expected.schema.types)
    np.testing.assert_equal(actual.num_rows, expected.num_rows)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        np.testing.assert_array_equal(
            actual[name].is_null(), expected[name].is_null(), err_msg=name
        )
        actual_values, expected_values = (
            table[name].drop_null().to_numpy() for table in (actual, expected)
        )
        if name in float_columns:
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=1e-9,
                atol=1e-9,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def track_scratch_row_counts(monkeypatch, module) -> list[int]:
    """Patch ``module.materialize`` to append each scratch table's row count to the returned list."""
    row_counts = []
    original_materialize = module.materialize

    def materialize_and_count(df: DataFrame) -> DataFrame:
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(module, "materialize", materialize_and_count)
    return row_counts


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
