"""Helpers for building input tables and comparing results."""

import math
from contextlib import ExitStack, contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.session import create_local_dataframe
from tillscope.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
at = datetime.fromisoformat


def line(
    invoice_no=1,
    description="a",
    customer_id=1,
    when="2025-01-01",
    quantity=1,
    unit_price=1.0,
    **overrides,
):
    """Build an invoice line record with valid defaults and optional column overrides."""
    invoice_date = when and at(when)
    return {
        "invoice_no": invoice_no,
        "stock_code": "S1",
        "description": description,
        "quantity": quantity,
        "invoice_date": invoice_date,
        "unit_price": unit_price,
        "customer_id": customer_id,
        "country": "Norte",
        "loaded_at": invoice_date or at("2025-01-01"),
    } | overrides


def basket_rows(baskets, **overrides):
    """Build one invoice line per product in each basket, using the basket index as the invoice number."""
    return [
        line(invoice_no, product, **overrides)
        for invoice_no, basket in enumerate(baskets)
        for product in basket
    ]


def frame(spark, name, records):
    """Create a DataFrame with the schema of the standard table ``name``. Missing columns default to null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_local_dataframe(
        spark,
        ([record.get(column) for column in columns] for record in records),
        SCHEMAS[name],
    )


def add_file(data_dir, name, records):
    """Append records or an Arrow table to a standard table's directory as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(records, pa.Table):
        records = pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
    pq.write_table(
        records, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(data_dir)


def write_text(directory, name, *lines):
    """Write a text file and return its path."""
    path = Path(directory) / name
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return str(path)


class SimulatedCrash(Exception):
    """Raised by fault injection to simulate a crash."""


@contextmanager
def stopping(owner, name, when=lambda *args, **kwargs: True):
    """Patch ``name`` on ``owner`` to fail if its arguments satisfy ``when``, and assert the block raises that error."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def run_sql(data_dir, sql):
    """Run a DuckDB query against the standard tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(table):
    """Return the rows of a DataFrame, Arrow table or list as deterministically sorted tuples."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(map(tuple, table), key=_row_sort_key)


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        float(f"{value:.9g}")
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]


def _close(found, wanted):
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def assert_same_rows(found, wanted):
    """Assert both inputs have the same rows, including duplicates, in any order. Floats use a 1e-9 tolerance."""
    found, wanted = rows_of(found), rows_of(wanted)
    for actual_row, expected_row in zip(found, wanted, strict=False):
        assert _close(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(found) == len(wanted), f"found {len(found)} rows, wanted {len(wanted)}"


def physical_plan(df):
    """Return the formatted ``explain`` output, without truncating filters or schemas."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def recorded_actions(record):
    """Patch Spark actions and writes to call ``record`` with each DataFrame before it is computed."""

    def wrap_action(action, get_df):
        def wrapper(self, *args, **kwargs):
            record(get_df(self))
            return action(self, *args, **kwargs)

        return wrapper

    actions = [
        (DataFrame, name, lambda df: df)
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow")
    ]
    actions += [
        (DataFrameWriter, name, lambda writer: writer._df)
        for name in ("csv", "parquet", "save")
    ]
    with ExitStack() as patches:
        for owner, name, get_df in actions:
            patches.enter_context(
                patch.object(owner, name, wrap_action(getattr(owner, name), get_df))
            )
        yield


def count_scanned_rows(df):
    """Execute a filtered scan and return the number of rows read from the source files."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .longMetric("numOutputRows")
        .value()
    )
