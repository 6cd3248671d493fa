"""Test each named query against its SQL specification and on empty tables."""

import re

import pytest
from gridtally.queries import QUERIES
from gridtally.specification import specification_sql, specified_queries
from gridtally.storage import table
from tests.support import assert_same_rows, to_pandas, write_warehouse

QUERIES_WITH_JOIN_SIZE_CHECK = [
    "annual_report_text",
    "annual_report_csv",
    "csv_to_parquet_ingest",
    "csv_header_audit",
    "country_percentiles",
    "feed_upsert_readings",
]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_warehouse(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", specified_queries())
def test_query_matches_sql_specification(warehouse, name):
    expected = warehouse.execute(specification_sql(name))
    assert len(expected)
    assert_same_rows(warehouse.query(name), expected, exact_types=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_avoids_slow_operators_and_returns_no_rows_for_empty_tables(
    empty, name, capsys
):
    result_df = QUERIES[name](empty.spark, empty.path)

    result_df.explain()

    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )
    assert to_pandas(result_df).empty
