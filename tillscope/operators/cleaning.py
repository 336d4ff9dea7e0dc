"""Validation rules for invoice lines, and parsing of manually entered text into typed columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.errors import require_columns
from tillscope.functions.numeric import finite_or_null
from tillscope.functions.text import (
    is_unparseable,
    parse_date,
    parse_id,
    parse_number,
    parse_text,
)

SALES_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
IDENTITY_COLUMNS = ("invoice_no", "invoice_date", "customer_id")

# A rule set maps each failure reason to the condition that a valid line must meet, in evaluation order.
# "< infinity" also rejects NaN, which Spark orders above every number.
IDENTITY_RULES = {
    "no_date": "invoice_date IS NOT NULL",
    "no_invoice": "invoice_no IS NOT NULL",
    "no_customer": "customer_id IS NOT NULL",
}
PRICE_RULES = {
    "bad_quantity": "quantity > 0 AND quantity < double('infinity')",
    "bad_price": "unit_price >= 0 AND unit_price < double('infinity')",
}
SEGMENTATION_RULES = IDENTITY_RULES | PRICE_RULES
PAID_RULES = {
    "no_customer": IDENTITY_RULES["no_customer"],
    "bad_quantity": PRICE_RULES["bad_quantity"],
    "bad_price": "unit_price > 0 AND unit_price < double('infinity')",
}
BASKET_RULES = PAID_RULES | {
    "no_invoice": IDENTITY_RULES["no_invoice"],
    "no_description": "description IS NOT NULL",
}

TYPED_FIELD_PARSERS = {
    "invoice_date": parse_date,
    "quantity": parse_number,
    "unit_price": parse_number,
    "customer_id": parse_id,
}
_TEXT_FIELD_PARSERS = {
    "invoice_no": lambda text: F.trim(parse_text(text)),
    "stock_code": parse_text,
    "description": parse_text,
    "country": parse_text,
}


def passes_rules(rules: Mapping[str, str]) -> Column:
    """Return a predicate for lines that pass every rule, in a form that can be pushed down to the scan."""
    return F.expr(" AND ".join(rules.values()))


def first_failed_rule(rules: Mapping[str, str]) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes them all."""
    cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{rule_name}'"
        for rule_name, condition in rules.items()
    )
    return F.expr(f"CASE {cases} END")


def line_total() -> Column:
    """Return quantity times unit price, unrounded."""
    return F.col("quantity") * F.col("unit_price").cast("double")


def get_segmentation_rules(lines: DataFrame) -> Mapping[str, str]:
    """Return the segmentation rules, checking quantity and price only if both columns exist."""
    return (
        SEGMENTATION_RULES
        if {"quantity", "unit_price"} <= set(lines.columns)
        else IDENTITY_RULES
    )


def lacks_amount_columns(lines: DataFrame) -> bool:
    """Return whether ``lines`` has neither ``total_price`` nor the columns needed to compute it."""
    return (
        get_segmentation_rules(lines) is IDENTITY_RULES
        and "total_price" not in lines.columns
    )


def clean_segmentation_lines(lines: DataFrame) -> DataFrame:
    """Return dated sales to known customers, including free items, with their ``total_price``.

    If ``quantity`` or ``unit_price`` is missing, the existing total is used, with null as 0. If that column is
    missing too, each total defaults to 1.0, so that monetary value still measures activity.
    """
    rules = get_segmentation_rules(require_columns(lines, IDENTITY_COLUMNS))
    valid_df = lines.where(passes_rules(rules))
    if rules is SEGMENTATION_RULES:
        return valid_df.withColumn("total_price", line_total())
    total = (
        F.lit(1.0)
        if lacks_amount_columns(lines)
        else F.zeroifnull(finite_or_null(F.col("total_price").cast("double")))
    )
    default_cols = {
        name: F.lit(1.0)
        for name in ("quantity", "unit_price")
        if name not in lines.columns
    }
    return valid_df.withColumns(default_cols | {"total_price": total})


def paid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that a known customer paid for, with their ``total_price``."""
    require_columns(lines, ("customer_id", "quantity", "unit_price"))
    return lines.where(passes_rules(PAID_RULES)).withColumn("total_price", line_total())


def filter_basket_lines(lines: DataFrame) -> DataFrame:
    """Return the paid lines that have both an invoice number and a product description, for basket analysis."""
    require_columns(
        lines, ("invoice_no", "description", "customer_id", "quantity", "unit_price")
    )
    return lines.where(passes_rules(BASKET_RULES))


def build_cleaning_funnel(
    lines: DataFrame, rule_sets: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """For each rule set, return the count (``lines``) and ``share`` of lines rejected by each rule or ``kept``."""
    outcomes = [
        F.coalesce(first_failed_rule(rules), F.lit("kept")).alias(name)
        for name, rules in rule_sets.items()
    ]
    count_structs = ", ".join(
        f"struct('{name}' AS rule_set, '{outcome}' AS outcome, "
        f"coalesce(sum(count) FILTER (WHERE {name} = '{outcome}'), 0) AS lines)"
        for name, rules in rule_sets.items()
        for outcome in (*rules, "kept")
    )
    return (
        lines.groupBy(*outcomes)
        .count()
        .agg(
            F.expr(f"array({count_structs})").alias("tallies"),
            F.sum("count").alias("total"),
        )
        .select(F.inline("tallies"), "total")
        .select(
            "rule_set",
            "outcome",
            "lines",
            F.try_divide("lines", "total").alias("share"),
        )
    )


def typed_sales_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Return a parse expression for each sales column in ``columns``. Missing and unparseable text becomes null."""
    return {
        name: parse(F.col(name))
        for name, parse in (TYPED_FIELD_PARSERS | _TEXT_FIELD_PARSERS).items()
        if name in columns
    }


def parse_sales_text(raw_df: DataFrame) -> DataFrame:
    """Parse the sales columns and add ``unreadable``, a map from each field that failed to parse to its raw text."""
    typed_cols = typed_sales_columns(raw_df.columns)
    raw_cols = {
        name: f"_{name}_text"
        for name in sorted(TYPED_FIELD_PARSERS)
        if name in typed_cols
    }
    parse_errors = [
        F.when(
            is_unparseable(F.col(raw_col), F.col(name)),
            F.create_map(F.lit(name), raw_col),
        ).otherwise(F.create_map())
        for name, raw_col in raw_cols.items()
    ]
    parsed_df = raw_df.withColumns(
        typed_cols | {raw_col: F.col(name) for name, raw_col in raw_cols.items()}
    )
    return parsed_df.withColumn("unreadable", F.map_concat(*parse_errors)).drop(
        *raw_cols.values()
    )


def summarize_parse_errors(parsed_df: DataFrame, key: str) -> DataFrame:
    """Return each field's distinct unparseable values, with their count and the ``key`` of their first occurrence."""
    # With a plain explode, Spark would infer a filter and parse every value a second time to evaluate it.
    return (
        parsed_df.select(key, F.explode_outer("unreadable").alias("field", "bad_text"))
        .where("field IS NOT NULL")
        .groupBy("field", "bad_text")
        .agg(F.count("*").alias("occurrences"), F.min(key).alias(f"first_{key}"))
    )
