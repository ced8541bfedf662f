"""Tests that queries with DuckDB reference SQL return the same results as that SQL."""

import pytest

from placeloom.queries import all_queries, duckdb_sql
from placeloom.runtime.session import session_conf
from tests.comparing import assert_matches_sql, explain_plan

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if duckdb_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_duckdb_on_sample_tables(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    plan = explain_plan(result_df)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert_matches_sql(result_df, duckdb_sql(query), sample_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_large_input_code_paths_match_duckdb_on_edge_cases(
    spark, odd_dir, as_if_large, query
):
    with session_conf(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        assert_matches_sql(query(spark, odd_dir), duckdb_sql(query), odd_dir)
