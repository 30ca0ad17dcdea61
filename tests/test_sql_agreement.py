"""Tests that every query with a reference SQL statement matches DuckDB's result for that statement."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from coppice.plans.catalog import QUERIES
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows, run_sql


def get_sql_statement(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_sql_statement(name)]


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, get_sql_statement(name))
    assert result.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(result), collect_sorted_rows(expected))

    plan = executed_plan(result)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
