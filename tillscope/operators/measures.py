"""Resolve the four store measures by column alias in tables and sheets with varying headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.csv_text import header_index
from tillscope.functions.names import find_alias_index
from tillscope.functions.text import parse_id, parse_number
from tillscope.operators.sheets import parse_sheet_lines
from tillscope.operators.statistics import describe

# Lower-case header aliases for each measure, in priority order.
MEASURE_ALIASES = {
    "delivery_time": (
        "deliverytime",
        "tiempodeentrega",
        "tiempos_entrega",
        "tiempo_entrega",
        "delivery_time",
        "delivery",
    ),
    "advertising": ("publicidad", "ad", "ads", "advertising"),
    "takings": ("ventas", "sales"),
    "age": ("edad", "age", "edades"),
}


def resolve_measures(columns: Sequence[str]) -> dict[str, int]:
    """Map each measure to its index in ``columns``, omitting measures with no matching alias."""
    indices = {
        measure: find_alias_index(columns, aliases)
        for measure, aliases in MEASURE_ALIASES.items()
    }
    return {measure: index for measure, index in indices.items() if index is not None}


def _extract_measure_text(files_df: DataFrame) -> DataFrame:
    """Extract the raw text of every measure on each line, with its source header name as ``<measure>_column``."""
    header_names = F.transform("header", F.lower)
    index_exprs = {
        f"{measure}_at": header_index(header_names, *aliases)
        for measure, aliases in MEASURE_ALIASES.items()
    }
    return parse_sheet_lines(files_df, **index_exprs).selectExpr(
        "file_id",
        "line_no",
        *(f"get(fields, {measure}_at) AS {measure}" for measure in MEASURE_ALIASES),
        *(
            f"get(header, {measure}_at) AS {measure}_column"
            for measure in MEASURE_ALIASES
        ),
    )


def extract_measures(files_df: DataFrame) -> DataFrame:
    """Parse the measures on each sheet line, dropping lines where all are null. Ages are whole years."""
    value_exprs = {name: parse_number(F.col(name)) for name in MEASURE_ALIASES} | {
        "age": parse_id(F.col("age"))
    }
    parsed_df = _extract_measure_text(files_df).withColumns(value_exprs)
    # The inline generator blocks predicate pushdown, so the filter does not parse the values a second time.
    measures_df = parsed_df.select(
        "file_id", "line_no", F.inline(F.array(F.struct(*value_exprs)))
    )
    return measures_df.dropna("all", subset=list(value_exprs))


def describe_sheets(files_df: DataFrame) -> DataFrame:
    """Return ``describe`` statistics for each sheet and measure, along with the measure's ``source_column``."""
    value_exprs = {name: parse_number(F.col(name)) for name in MEASURE_ALIASES}
    value_exprs["age"] = F.coalesce(
        parse_id(F.col("age")).cast("double"), value_exprs["age"]
    )
    structs = (
        f"struct('{name}' AS measure, {name}_column AS source_column, {name} AS value)"
        for name in value_exprs
    )
    long_df = (
        _extract_measure_text(files_df)
        .withColumns(value_exprs)
        .select("file_id", F.inline(F.array(*map(F.expr, structs))))
    )
    return describe(long_df, "value", ["file_id", "measure", "source_column"])
