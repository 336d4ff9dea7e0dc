"""Fixtures that run the catalogue queries for the tests in this package.

A test selects its query with the ``name`` parameter and requests the ``run`` fixture. Unless it overrides
``tables``, it runs against the sample tables, the edge-case tables (using the large-data code paths) and empty tables.
"""

from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pytest

from tests.support import physical_plan, recorded_actions, run_sql
from tillscope.plans.catalogue import all_queries


@dataclass(frozen=True)
class QueryRun:
    """A single execution of a query against a data directory."""

    folder: str
    outcome: Future

    @property
    def result(self):
        return self.outcome.result()[0]

    @property
    def plans(self):
        """Physical plans of all Spark actions the query triggered, across all threads."""
        return self.outcome.result()[1]

    def frame(self, *order):
        """Return the result as a pandas DataFrame sorted by the given columns."""
        return self.result.sort_by(
            [(column, "ascending") for column in order]
        ).to_pandas()

    def sql(self, statement):
        """Run DuckDB SQL against the same tables and return a pandas DataFrame."""
        return run_sql(self.folder, statement).to_pandas()


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="package")
def runs(request, spark, large_spark, data_dir, odd_dir, empty_dir):
    """Run the queries for the selected tests concurrently, since planning time dominates small queries."""
    query_args = {
        "sample": (spark, data_dir),
        "odd": (large_spark, odd_dir),
        "empty": (spark, empty_dir),
    }
    plans, sc = defaultdict(list), spark.sparkContext

    def record_plan(df):
        if case := sc.getLocalProperty("tests.case"):
            plans[case].append(physical_plan(df))

    def execute_query(name, tables):
        sc.setLocalProperty("tests.case", case := f"{name} on {tables}")
        return all_queries()[name](*query_args[tables]).toArrow(), plans[case]

    selected_params = (
        test.callspec.params
        for test in request.session.items
        if "run" in test.fixturenames
    )
    cases = dict.fromkeys(
        (params["name"], params["tables"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(6)
    with recorded_actions(record_plan):
        yield {
            (name, tables): QueryRun(
                query_args[tables][1], pool.submit(execute_query, name, tables)
            )
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(runs, name, tables):
    return runs[name, tables]
