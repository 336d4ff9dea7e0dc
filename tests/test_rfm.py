"""Tests for cleaning rules and RFM metrics, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from tests.support import NAN, assert_same_rows, frame, line, physical_plan
from tillscope.errors import MissingColumnsError
from tillscope.operators.cleaning import paid_lines, clean_segmentation_lines
from tillscope.operators.rfm import aggregate_customer_totals, rfm, rfm_snapshots
from tillscope.operators.scores import quantile_scores
from tillscope.plans.views import valid_sales
from tillscope.session import create_local_dataframe


def sales(spark, *lines):
    return clean_segmentation_lines(frame(spark, "invoice_lines", lines))


def test_zero_price_lines_are_valid_for_segmentation_but_not_baskets(spark):
    price_cases = [
        line(i, unit_price=price) for i, price in enumerate([2.0, 0.0, -1.0, NAN, None])
    ]
    lines_df = frame(
        spark,
        "invoice_lines",
        [*price_cases, line(5, quantity=0), line(6, quantity=-1), line(7, when=None)],
    )
    assert_same_rows(
        clean_segmentation_lines(lines_df).select("invoice_no"), [[0], [1]]
    )
    assert_same_rows(paid_lines(lines_df).select("invoice_no"), [[0], [7]])


def test_cleaning_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="customer_id, unit_price"):
        paid_lines(frame(spark, "invoice_lines", []).drop("customer_id", "unit_price"))


def test_missing_price_column_uses_line_count_as_monetary_and_skips_quantity_filter(
    spark,
):
    lines_df = frame(
        spark, "invoice_lines", [line(quantity=5), line(quantity=-5)]
    ).drop("unit_price")
    assert_same_rows(rfm(clean_segmentation_lines(lines_df)), [(1, 1, 1, 2.0)])


def test_computes_rfm_metrics(spark):
    duplicate_line = line(
        1, customer_id=1, when="2025-03-09 23:00", quantity=2, unit_price=5.0
    )
    lines_df = sales(
        spark,
        duplicate_line,
        duplicate_line,
        line(1, customer_id=2, when="2025-03-09 01:00", unit_price=0.0),
        line(2, customer_id=3, when="2025-03-10 01:00"),
        line(3, customer_id=3, when="2025-01-01"),
        line(4, customer_id=4, when="2030-01-01", quantity=-1),
    )
    assert_same_rows(rfm(lines_df), [(1, 1, 1, 20.0), (2, 2, 1, 0.0), (3, 1, 2, 2.0)])


def test_snapshots_increase_recency_of_inactive_customers_and_count_split_invoice_once(
    spark,
):
    split_invoice = line(1, when="2025-01-31"), line(1, when="2025-05-01")
    lines_df = sales(spark, *split_invoice, line(2, customer_id=2, when="2025-02-10"))
    january, february, may = (date(2025, month, 1) for month in (1, 2, 5))
    customer_1_rows = [
        (january, 1, 1, 1, 1.0),
        (february, 1, 11, 1, 1.0),
        (may, 1, 1, 1, 2.0),
    ]
    assert_same_rows(
        rfm_snapshots(lines_df, "month"),
        [*customer_1_rows, (february, 2, 1, 1, 1.0), (may, 2, 81, 1, 1.0)],
    )


def test_quantile_scores_are_equal_for_ties_and_start_at_one(spark):
    customers = [
        (1, 50, 1, 0.1 + 0.2),
        (2, 40, 1, 0.3),
        (3, 30, 1, 5.0),
        (4, 20, 1, 6.0),
        (5, 10, 9, 7.0),
    ]
    rfm_df = create_local_dataframe(
        spark,
        customers,
        "customer_id bigint, recency bigint, frequency bigint, monetary double",
    )
    codes_df = quantile_scores(rfm_df).select("customer_id", "rfm_code")
    assert_same_rows(codes_df, enumerate(["111", "211", "313", "414", "555"], start=1))


def test_scan_prunes_to_five_columns_and_pushes_down_cleaning_filters(spark, small_dir):
    plan = physical_plan(
        aggregate_customer_totals(valid_sales(spark, small_dir))
    ).splitlines()
    filters, schema = (
        next(text for text in plan if text.startswith(key))
        for key in ("PushedFilters", "ReadSchema")
    )
    assert all(
        expr in filters
        for expr in (
            "IsNotNull(customer_id)",
            "GreaterThan(quantity,0)",
            "(unit_price,0.0)",
        )
    )
    assert schema.count(":") == 1 + 5
