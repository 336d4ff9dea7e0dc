"""Compare every query expressible in SQL with its reference SQL, executed in DuckDB."""

import re
from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_sql
from tillscope.errors import EmptyInputError
from tillscope.plans.catalogue import all_queries

QUERIES_REJECTING_EMPTY_INPUT = (
    "segmentation_clean_lines",
    "rfm_table",
    "rfm_standardized",
)
STATEMENTS = {
    name: statement
    for name, query in all_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(run, name, tables):
    if tables == "empty" and name in QUERIES_REJECTING_EMPTY_INPUT:
        assert isinstance(run.outcome.exception(), EmptyInputError)
    else:
        expected = run_sql(run.folder, STATEMENTS[name])
        assert run.result.column_names == expected.column_names
        assert_same_rows(run.result, expected)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", all_queries())
def test_plans_avoid_cross_joins_and_row_at_a_time_udfs(run):
    slow_nodes = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    assert run.plans and not [
        node for plan in run.plans for node in slow_nodes if node in plan
    ]


@pytest.mark.parametrize("tables", ["sample"])
@pytest.mark.parametrize(
    ("name", "table"),
    [("market_basket_job", "clean_lines"), ("association_rules", "invoice_lines")],
)
def test_itemset_mining_scans_source_table_twice(run, table):
    assert (
        sum(len(re.findall(f"Location: .*/{table}", plan)) for plan in run.plans) == 2
    )
