"""Tests for queries on small tables with hand-computed expected results."""

from datetime import date

import pytest

from tests.support import INF, NAN, add_file, assert_same_rows, line
from tillscope.jobs.market_basket import run_market_basket
from tillscope.plans import baskets, customers, features, preprocessing, segments

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
AUGUST = date(2025, 8, 1)


@pytest.fixture
def shop(tmp_path):
    """Write eight baskets, one per customer: ab, ab, a, c in January (Norte) and ab, b, c, c in August (Sur)."""
    sales = [(products, "2025-01-10", "Norte") for products in ("ab", "ab", "a", "c")]
    sales += [(products, "2025-08-10", "Sur") for products in ("ab", "b", "c", "c")]
    lines = [
        line(i, item, i, day, country=country)
        for i, (items, day, country) in enumerate(sales)
        for item in items
    ]
    return add_file(tmp_path, "invoice_lines", lines + lines[:1])


def test_recommends_only_to_customers_with_antecedent_but_not_consequent(spark, shop):
    assert_same_rows(
        baskets.rule_recommendations(spark, shop),
        [(2, 1, "b", 3 / 4), (5, 1, "a", 3 / 4)],
    )


def test_january_rules_are_validated_on_august_holdout(spark, shop):
    expected = [
        ("a", "b", 1 / 2, 2 / 3, 4 / 3, 1 / 4, 1.0, 2.0, True),
        ("b", "a", 1 / 2, 1.0, 4 / 3, 1 / 4, 0.5, 2.0, True),
    ]
    assert_same_rows(baskets.rule_holdout_check(spark, shop), expected)


def test_rule_metrics_are_computed_per_month(spark, shop):
    expected = [
        (["a"], ["b"], JANUARY, 2, 1 / 2, 2 / 3, 4 / 3),
        (["a"], ["b"], AUGUST, 1, 1 / 4, 1.0, 2.0),
    ]
    expected += [
        (["b"], ["a"], JANUARY, 2, 1 / 2, 1.0, 4 / 3),
        (["b"], ["a"], AUGUST, 1, 1 / 4, 1 / 2, 2.0),
    ]
    assert_same_rows(baskets.rule_monthly_trend(spark, shop), expected)


def test_threshold_sweep_excludes_rules_below_min_lift(spark, shop):
    sweep_df = baskets.rule_threshold_sweep(spark, shop).select(
        "min_lift", "itemsets", "rules"
    )
    assert_same_rows(sweep_df, [(1.0, 4, 2), (2.0, 4, 0), (10.0, 4, 0)] * 12)


def test_chi_squared_scores_products_against_even_country_split(spark, shop):
    expected = [("a", 4, 1.0, True), ("b", 4, 0.0, False), ("c", 3, 1 / 3, True)]
    assert_same_rows(features.chi2_products_by_country(spark, shop, keep=2), expected)


@pytest.fixture
def clientele(tmp_path):
    """In June, customers 1 and 2 are regular and 3 is occasional. By December, 2 and 3 drop a segment and 4 is new."""
    lines = [
        line(10 * customer + i, "a", customer, "2025-06-30", unit_price=1000.0)
        for customer in (1, 2)
        for i in range(6)
    ]
    lines += [
        line(30, "a", 3, "2024-10-01"),
        line(16, "a", 1, "2025-12-31"),
        line(40, "a", 4, "2025-07-01"),
    ]
    lines += [line(26, "a", 2, "2025-12-31", quantity=-1)]
    return add_file(tmp_path, "invoice_lines", lines)


def test_inactive_customers_migrate_to_lower_segment(spark, clientele):
    expected = [(1, 1, 1, 0.5), (1, 2, 1, 0.5), (2, 3, 1, 1.0), (-1, 2, 1, 1.0)]
    assert_same_rows(segments.segment_migration(spark, clientele), expected)


def test_segment_demographics_use_latest_form_per_customer(spark, clientele):
    forms = [
        (1, 20.0, 100.0),
        (1, 30.0, 1500.0),
        (2, 50.0, 800.0),
        (4, NAN, 1.0),
        (9, 70.0, 2000.0),
    ]
    people = [
        dict(zip(("person_id", "customer_id", "edad", "ingresos"), (i, *form)))
        for i, form in enumerate(forms)
    ]
    expected = [
        (1, "Medio", 1, 30.0, 6001.0),
        (2, "Bajo", 2, 50.0, 3000.5),
        (3, "none", 1, None, 1.0),
    ]
    assert_same_rows(
        segments.segment_demographics(spark, add_file(clientele, "people", people)),
        expected,
    )


def test_imputes_store_mean_with_fallback_to_global_mean(spark, tmp_path):
    rows = [
        (1, 7, 10.0, 1.0),
        (1, 7, 10.0, 1.0),
        (2, 7, 20.0, NAN),
        (3, 7, None, 2.0),
        (4, 8, 60.0, INF),
    ]
    records = [
        dict(zip(("record_id", "store_id", "tiempo_entrega", "ads"), row))
        for row in [*rows, (5, None, None, 6.0)]
    ]
    expected = [
        (1, 7, 10.0, 1.0, 0),
        (2, 7, 20.0, 1.5, 1),
        (3, 7, 15.0, 2.0, 1),
        (4, 8, 60.0, 3.0, 1),
    ]
    imputed_df = preprocessing.impute_store_means(
        spark, add_file(tmp_path, "store_metrics", records)
    )
    assert_same_rows(
        imputed_df.where("ventas IS NULL").drop("ventas"),
        [*expected, (5, None, 30.0, 6.0, 1)],
    )


def test_sequential_rules_count_only_strictly_later_purchases(spark, tmp_path):
    purchases = [
        (1, "printer", 1),
        (1, "ink", 2),
        (1, "ink", 3),
        (2, "printer", 1),
        (2, "ink", 1),
        (3, "desk", 1),
    ]
    lines = [
        line(day, item, customer, f"2025-01-0{day}")
        for customer, item, day in [*purchases, (4, "desk", 2), (5, "desk", 2)]
    ]
    rules_df = baskets.later_purchase_rules(
        spark, add_file(tmp_path, "invoice_lines", lines * 2)
    )
    assert_same_rows(
        rules_df,
        [
            (antecedent, "ink", 1, 1 / 5, 1 / 2, 5 / 4)
            for antecedent in ("printer", "ink")
        ],
    )


def test_cohort_retention_handles_reactivation_after_inactive_month(spark, tmp_path):
    sales = [
        (1, "2025-01-31", 10.0),
        (2, "2025-01-01", 30.0),
        (1, "2025-03-01", 20.0),
        (3, "2025-02-28", 0.0),
    ]
    lines = [
        line(1, "a", customer, day, unit_price=price) for customer, day, price in sales
    ]
    expected = [
        (JANUARY, 0, 2, 2, 1.0, 40.0, 20.0),
        (JANUARY, 1, 2, 0, 0.0, 0.0, 20.0),
        (JANUARY, 2, 2, 1, 0.5, 20.0, 30.0),
    ]
    expected += [(FEBRUARY, 0, 1, 1, 1.0, 0.0, 0.0), (FEBRUARY, 1, 1, 0, 0.0, 0.0, 0.0)]
    assert_same_rows(
        customers.cohort_retention(spark, add_file(tmp_path, "invoice_lines", lines)),
        expected,
    )


def test_catalogue_repair_is_idempotent_and_output_feeds_market_basket_job(
    spark, tmp_path, output
):
    products = [
        ("1", "tv"),
        ("1", "tv"),
        ("1", "TV"),
        *[("1", None)] * 3,
        ("2", "x"),
        ("2", "tv"),
        ("3", None),
        (None, "y"),
    ]
    lines = [
        line(i, description, stock_code=code)
        for i, (code, description) in enumerate(products)
    ]
    catalogue_df = baskets.product_catalogue_job(
        spark, add_file(tmp_path, "invoice_lines", lines), output
    )
    assert_same_rows(
        catalogue_df,
        [
            ("1", "tv", 6, 2, 1, 3, True),
            ("2", "tv", 2, 2, 1, 0, True),
            ("3", None, 1, 0, 0, 0, False),
        ],
    )

    repaired_lines = spark.read.parquet(f"{output}/repaired_lines").toArrow()
    rerun_df = baskets.product_catalogue_job(
        spark, add_file(tmp_path / "again", "invoice_lines", repaired_lines)
    )
    assert_same_rows(
        rerun_df.select("description", "renamed_lines", "filled_lines"),
        [("tv", 0, 0)] * 2 + [(None, 0, 0)],
    )
    assert (
        run_market_basket(spark, f"{output}/repaired_lines", f"{output}/rules").report[
            "products"
        ]
        == 2
    )
