"""Tests for descriptive statistics and feature scores against hand-computed values."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support import INF, NAN, assert_same_rows
from tillscope.operators.moments import compute_correlations
from tillscope.operators.selection import class_totals, rank_features
from tillscope.operators.sketches import find_heavy_hitters
from tillscope.operators.statistics import (
    box_summary,
    describe,
    frequency_table,
    fit_linear_trend,
    outliers,
)
from tillscope.session import create_local_dataframe

# Sample delivery times in minutes, and sample ages in years.
DELIVERY_TIMES = [20, 22, 23, 25, 25, 26, 27, 28, 30, 40, 50]
AGES = [18, 20, 22, 23, 25, 25, 26, 28, 29, 30, 31, 32, 34, 35, 36, 37, 38, 40, 42, 45]


def make_values_df(spark, values):
    return create_local_dataframe(
        spark, ([value] for value in [*values, None, NAN, INF]), "x double"
    )


def test_box_summary_and_outliers(spark):
    delivery_times_df = make_values_df(spark, DELIVERY_TIMES)
    assert_same_rows(
        box_summary(delivery_times_df, "x"), [(11, 24.0, 26.0, 29.0, 20.0, 30.0, 2)]
    )
    assert_same_rows(
        outliers(delivery_times_df, "x"), [(40.0, "high", 36.5), (50.0, "high", 36.5)]
    )


def test_whiskers_never_end_inside_interquartile_range(spark):
    assert_same_rows(
        box_summary(make_values_df(spark, [0, 0, 0, 100]), "x"),
        [(4, 0.0, 0.0, 25.0, 0.0, 25.0, 1)],
    )


def test_quartiles_are_exact_for_group_spanning_many_partitions(large_spark):
    df = large_spark.range(90_001).selectExpr(
        "IF(id % 3 = 0, 0, id % 11) AS store", "sqrt(id) * sin(id) AS x"
    )
    actual_df = box_summary(df, "x", ["store"]).select("store", "q1", "median", "q3")
    by_store = df.toArrow().to_pandas().groupby("store").x
    assert_same_rows(
        actual_df,
        [(store, *np.quantile(x, [0.25, 0.5, 0.75]).tolist()) for store, x in by_store],
    )


def test_summary_statistics(spark):
    assert_same_rows(
        describe(make_values_df(spark, AGES), "x"),
        [(20, 30.8, 30.5, 25.0, 56.8, 56.8**0.5)],
    )
    assert_same_rows(
        describe(make_values_df(spark, [7]), "x"), [(1, 7.0, 7.0, 7.0, None, None)]
    )


def test_mode_breaks_ties_by_smallest_value_and_variance_is_numerically_stable(spark):
    stats = describe(
        make_values_df(spark, [1e12 + delta for delta in (3, 3, 1, 1, 2)]), "x"
    ).first()
    assert (stats.mode, stats.variance) == (1e12 + 1, pytest.approx(1))


def test_frequency_table_keeps_empty_bins_and_rounds_half_to_even(spark):
    actual_df = frequency_table(
        make_values_df(spark, [-1, -0.5, -0.5, 4.9] + [10] * 28), "x"
    )
    expected = [
        (-5, "-5–-1", 1, 3.12, 1),
        (0, "0–4", 3, 9.38, 4),
        (5, "5–9", 0, 0.0, 4),
        (10, "10–14", 28, 87.5, 32),
    ]
    assert_same_rows(actual_df, expected)


def test_frequency_table_error_reports_out_of_range_value(spark):
    with pytest.raises(PySparkException, match=r"holds x 1\.0E19"):
        frequency_table(make_values_df(spark, [20, 1e19]), "x").collect()


def test_linear_trend_handles_constant_columns(spark):
    rows = [(1, x, 7 - 2 * x) for x in (1.0, 2.0, 4.0)] + [
        (2, 0.1, y) for y in (1.0, 2.0, 3.0)
    ]
    rows += [(3, x, 0.7) for x in (1.0, 2.0, 3.0)] + [(3, NAN, 9.0), (4, 1.0, None)]
    actual_df = fit_linear_trend(
        create_local_dataframe(spark, rows, "store int, x double, y double"),
        "x",
        "y",
        ["store"],
    )
    assert_same_rows(
        actual_df,
        [(1, 3, -1.0, -2.0, 7.0), (2, 3, None, None, None), (3, 3, None, 0.0, 0.7)],
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    item_expr = "CASE WHEN id % 100 = 0 THEN 'just in' WHEN id % 130 = 1 THEN 'just out' ELSE string(id) END"
    df = spark.range(400_000).selectExpr("1 AS shop", f"{item_expr} AS item")
    (row,) = find_heavy_hitters(df, "item", ["shop"], share=0.01, error=0.002).collect()
    assert (row.item, row.estimate, row.total) == (
        "just in",
        pytest.approx(4000, abs=400),
        400_000,
    )


def test_chi_squared_treats_values_as_counts_and_ranks_later_feature_first_on_ties(
    spark,
):
    rows = [(1, 1, 10, 0, 5, 0), (1, 1, 10, 0, 5, 0), (4, 4, 40, 0, 5, 1)]
    df = create_local_dataframe(
        spark, rows, "a int, twin int, tenfold int, zero int, flat int, label int"
    )
    features = df.columns[:-1]
    ranked_df = rank_features(class_totals(df, features, "label"), features).drop("n")
    scores = {"tenfold": 30.0, "twin": 3.0, "a": 3.0, "flat": 0.0, "zero": None}
    assert_same_rows(
        ranked_df,
        [
            (*entry, rank, rank <= 2)
            for rank, entry in enumerate(scores.items(), start=1)
        ],
    )


def test_chi_squared_scores_are_exactly_zero_for_single_class(spark):
    df = spark.range(49).selectExpr(
        "int(id = 0) AS a", "1 AS b", "2 AS c", "0 AS label"
    )
    features = ["a", "b", "c"]
    ranked_df = rank_features(class_totals(df, features, "label"), features).select(
        "feature", "score", "rank"
    )
    assert sorted(ranked_df.collect()) == [("a", 0, 3), ("b", 0, 2), ("c", 0, 1)]


def test_correlations_are_numerically_stable_with_large_offset(spark):
    df = create_local_dataframe(
        spark, [(10**14 + i, -i, 5) for i in range(3)], "a bigint, b bigint, c bigint"
    )
    actual_df = (
        compute_correlations(df, df.columns)
        .where("feature_a = 'a'")
        .drop("feature_a", "n")
    )
    assert_same_rows(actual_df, [("a", 1.0, 1.0), ("b", -1.0, -1.0), ("c", 0.0, None)])
