"""Tests that queries expressible in SQL return exactly the same rows as their SQL definitions."""

import duckdb
import pytest

from courtside.definitions import build_sql_definition
from courtside.llm import queries
from courtside.llm.__main__ import main
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.url_verdicts,
        queries.common_line_removal,
        queries.exact_duplicates,
    ],
)
def test_query_matches_sql_definition(spark, small_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(build_sql_definition(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, small_dir), expected)


def test_cli_writes_query_result(spark, tiny_dir, tmp_path):
    main(["page_main_text", tiny_dir, f"{tmp_path}/out"])
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == queries.read_table(spark, tiny_dir, "pages").count()
    )
