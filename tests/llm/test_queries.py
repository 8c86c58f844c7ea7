"""Tests for the corpus queries against their SQL definitions and on empty tables."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest

from offerlens.catalog import get_module_queries
from offerlens.definitions import load_sql_definitions
from offerlens.llm import queries
from offerlens.llm.__main__ import main
from offerlens.sources.stored import StoredTable
from tests.support import assert_same_rows, get_physical_plan

TABLES = ("documents", "pages", "labels", "benchmark")
SQL = load_sql_definitions()
QUERIES = get_module_queries(queries)


def run_sql(folder, query_name):
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "3GB"}
    ) as connection:
        for table_name in TABLES:
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        return connection.sql(SQL[query_name]).to_arrow_table()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL])
def test_query_matches_sql_definition(spark, data_root, name):
    result_df = QUERIES[name](spark, str(data_root / "sf0.01"))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_physical_plan(result_df)
    )
    assert_same_rows(result_df, run_sql(data_root / "sf0.01", name))


def test_quality_metrics_match_sql_definition(spark, data_root):
    expected = run_sql(data_root / "sf0.01", "quality_figures")
    result_df = queries.quality_verdicts(spark, str(data_root / "sf0.01"))
    assert_same_rows(result_df.select(*expected.column_names), expected)
    assert result_df.where("kept = base_failed").isEmpty()


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, data_root, tmp_path, name):
    for table_name in TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{table_name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table_name}.parquet")
    assert QUERIES[name](spark, str(tmp_path)).collect() == []


def test_cli_saves_query_result(spark, data_root, tmp_path):
    main(["benchmark_overlap", str(data_root / "sf0.001"), "--save", str(tmp_path)])
    assert StoredTable(spark, str(tmp_path)).read().count() == 200
