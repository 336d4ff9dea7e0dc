"""Tests for frequent itemsets, association rules, product co-occurrence and PCA on synthetic baskets."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    INF,
    assert_same_rows,
    basket_rows,
    frame,
    line,
    physical_plan,
    recorded_actions,
)
from tillscope.errors import ConvergenceError
from tillscope.operators.basket_components import basket_components
from tillscope.operators.baskets import basket_items, incidence
from tillscope.operators.cleaning import filter_basket_lines
from tillscope.operators.closures import mine_closed_itemsets
from tillscope.operators.itemsets import (
    required_sample_size,
    mine_frequent_itemsets,
    mine_sampled_itemsets,
)
from tillscope.operators.partners import top_cooccurring_products
from tillscope.operators.rules import RuleThresholds, association_rules

TOY_BASKETS = ["abc", "ab", "ac", "b", "abc"]


def make_invoice_lines(spark, baskets):
    return frame(spark, "invoice_lines", basket_rows(baskets))


@pytest.mark.parametrize(
    ("grouped", "wanted"),
    [
        (basket_items, ("a",)),
        (lambda items: incidence(items, ["b", "a"])[0], (False, True, 0)),
    ],
    ids=["items", "incidence"],
)
def test_partition_size_stays_bounded_as_invoice_count_grows(
    spark, monkeypatch, grouped, wanted
):
    monkeypatch.setattr("tillscope.session._ROWS_PER_TASK", 500, raising=False)
    for invoices_per_core in (1000, 4000):
        num_invoices = invoices_per_core * spark.sparkContext.defaultParallelism
        result_df = grouped(
            spark.range(num_invoices).selectExpr(
                "id AS invoice_no", "IF(id < 0, 'b', 'a') AS description"
            )
        )
        plan_nodes = re.findall(r"\(\d+\) (\w+)", physical_plan(result_df))
        assert plan_nodes.count("Exchange") == 1 and plan_nodes.index(
            "Exchange"
        ) < plan_nodes.index("HashAggregate")
        assert (
            max(
                row_count
                for _, row_count in result_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 750
        )
        assert_same_rows(
            result_df, [(invoice, *wanted) for invoice in range(num_invoices)]
        )


@pytest.mark.parametrize("few_subsets", [0, 1000], ids=["size by size", "in one step"])
def test_finds_frequent_itemsets_of_every_size(spark, monkeypatch, few_subsets):
    monkeypatch.setattr("tillscope.operators.itemsets._FEW_SUBSETS", few_subsets)
    monkeypatch.setattr("tillscope.operators.itemsets._SPREAD_BASKET", 4)
    rng = random.Random(3)
    baskets = [rng.sample("abcdefghijkl", rng.randint(1, 8)) for _ in range(200)] + [
        list("uvwxyz")
    ] * 11
    expected = brute_force.itemset_counts(baskets, 0.05)
    assert max(map(len, expected)) == 6
    result_df = mine_frequent_itemsets(
        make_invoice_lines(spark, [basket + basket[:1] for basket in baskets]), 0.05
    )
    assert_same_rows(
        result_df.select("itemset", "baskets"),
        [(list(itemset), n) for itemset, n in expected.items()],
    )


def test_large_invoice_is_counted_once_without_enumerating_subsets(spark):
    large_invoice_df = spark.range(300_000).selectExpr(
        "-1L AS invoice_no", "concat('spare ', id % 100000) AS description"
    )
    lines = (
        make_invoice_lines(spark, ["ab"] * 9 + [["a", "spare 7"]])
        .select(*large_invoice_df.columns)
        .union(large_invoice_df)
    )
    expected = [(["a"], 10), (["b"], 9), (["a", "b"], 9), (["spare 7"], 2)]
    assert_same_rows(
        mine_frequent_itemsets(lines, 0.1).select("itemset", "baskets"), expected
    )


def test_rejects_zero_min_support(spark):
    with pytest.raises(ValueError, match="min_support"):
        mine_frequent_itemsets(make_invoice_lines(spark, TOY_BASKETS), 0)


@pytest.mark.parametrize("splits_at_once", [4, 4096])
def test_rules_allow_multiple_consequents(spark, monkeypatch, splits_at_once):
    monkeypatch.setattr("tillscope.operators.rules._SPLITS_AT_ONCE", splits_at_once)
    rules = association_rules(
        mine_frequent_itemsets(make_invoice_lines(spark, TOY_BASKETS), 0.4),
        RuleThresholds(0.4, 0, 0),
    ).collect()
    metrics = {
        ("".join(rule.antecedents), "".join(rule.consequents)): rule[2:]
        for rule in rules
    }
    assert len(metrics) == 12
    assert metrics["a", "bc"] == pytest.approx((0.8, 0.4, 0.4, 0.5, 1.25, 0.08, 1.2))
    assert metrics["c", "a"] == pytest.approx((0.6, 0.8, 0.6, 1, 1.25, 0.12, INF))


def test_thresholds_are_inclusive_for_support_and_confidence_but_exclusive_for_lift(
    spark,
):
    itemsets = mine_frequent_itemsets(
        make_invoice_lines(spark, ["abz"] * 7 + ["az"] * 63 + ["z"] * 30),
        0.07,
        max_size=2,
    )
    rules = association_rules(itemsets, RuleThresholds(0.07, 0.1, 1)).select(
        "antecedents", "consequents", "confidence"
    )
    assert_same_rows(rules, [(["a"], ["b"], 0.1), (["b"], ["a"], 1.0)])


def test_closed_and_maximal_itemsets(spark):
    closed_itemsets = mine_closed_itemsets(make_invoice_lines(spark, TOY_BASKETS), 0.4)
    expected = [("a", False), ("b", False), ("ab", False), ("ac", False), ("abc", True)]
    assert_same_rows(
        closed_itemsets.select(F.array_join("itemset", ""), "maximal"), expected
    )


def test_mines_large_closed_itemsets_without_enumerating_subsets(spark):
    bundle = [f"part {i:02d}" for i in range(60)]
    baskets = (
        [["bag", *bundle]] * 3
        + [["bag", "cable", *bundle]] * 2
        + [["bag", "cable", bundle[0]], ["bag", "spare"]]
    )
    expected = [
        (["bag"], 7, False),
        (["bag", bundle[0]], 6, False),
        (["bag", *bundle], 5, False),
    ]
    expected += [
        (["bag", "cable", bundle[0]], 3, False),
        (["bag", "cable", *bundle], 2, True),
    ]
    assert_same_rows(
        mine_closed_itemsets(make_invoice_lines(spark, baskets), 0.25).drop("support"),
        expected,
    )


def test_sampled_support_is_within_error_margin(spark):
    product_conditions = {
        "a": "id % 2 = 0",
        "b": "id % 4 = 0",
        "c": "id % 8 = 1",
        "d": "id % 16 = 3",
        "e": "true",
    }
    products_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in product_conditions.items()
    )
    lines = (
        spark.range(400_000)
        .selectExpr(
            "id AS invoice_no", f"explode(array({products_sql})) AS description"
        )
        .dropna()
    )
    result_rows = mine_sampled_itemsets(lines, 0.1, margin=0.02).collect()
    assert required_sample_size(0.02, 0.05) <= result_rows[0].total_baskets < 100_000
    support_without_e = {"a": 0.5, "b": 0.25, "ab": 0.25, "c": 0.125}
    expected = (
        support_without_e
        | {"e": 1}
        | {f"{itemset}e": support for itemset, support in support_without_e.items()}
    )
    assert {"".join(row.itemset): row.support for row in result_rows} == pytest.approx(
        expected, abs=0.02
    )


@pytest.mark.parametrize("long_basket", [0, 6, 1000])
def test_cooccurrence_is_independent_of_long_basket_threshold(spark, long_basket):
    rng = random.Random(4)
    products = [f"p{i:02d}" for i in range(90)]
    baskets = [rng.sample(products[:20], rng.randint(1, 4)) for _ in range(60)]
    baskets += [rng.sample(products, size) for size in (70, 70, 30, 8)] + [["alone"]]
    product_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for product in product_counts:
        ranked = sorted(
            (-count, product_counts[other], other)
            for (first, other), count in pair_counts.items()
            if first == product
        )
        expected += [
            (product, rank, other, -count)
            for rank, (count, _, other) in enumerate(ranked[:5], start=1)
        ]
    result_df = top_cooccurring_products(
        make_invoice_lines(spark, baskets), long_basket=long_basket
    )
    assert_same_rows(
        result_df.select("description", "rank", "partner", "baskets"), expected
    )


def test_cooccurrence_uses_single_parquet_scan(spark):
    result_df = top_cooccurring_products(make_invoice_lines(spark, TOY_BASKETS))
    assert len(result_df.collect()) == 6
    assert (
        physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )


@pytest.mark.parametrize(("session", "steps"), [("spark", 4), ("large_spark", 7)])
def test_cooccurrence_limits_actions_that_scan_baskets(request, session, steps):
    lines = make_invoice_lines(request.getfixturevalue(session), TOY_BASKETS)
    files_per_action = []
    with recorded_actions(lambda df: files_per_action.append(df.inputFiles())):
        result_rows = (
            top_cooccurring_products(lines, long_basket=2)
            .select("description", "rank", "partner", "baskets")
            .collect()
        )
    # One action each for products, basket sizes, long baskets and short baskets. Disabling broadcast joins adds
    # one for encoding and two for key counts.
    assert (
        sum(
            any(re.search("/basket_(items|cells)/", file) for file in files)
            for files in files_per_action
        )
        == steps
    )
    expected = {
        "a": [("c", 3), ("b", 3)],
        "b": [("a", 3), ("c", 2)],
        "c": [("a", 3), ("b", 2)],
    }
    assert_same_rows(
        result_rows,
        [
            (name, rank, *row)
            for name, rows in expected.items()
            for rank, row in enumerate(rows, 1)
        ],
    )


@pytest.mark.parametrize("long_basket", [1, 1000])
def test_cooccurrence_ignores_null_and_duplicate_lines(spark, long_basket):
    lines = [
        *basket_rows([["a", "a", ""], ["a"]]),
        line(None, "a"),
        line(0, None),
        line(1, "b", None),
    ]
    result_df = top_cooccurring_products(
        filter_basket_lines(frame(spark, "invoice_lines", lines)),
        long_basket=long_basket,
    )
    assert_same_rows(result_df, [("", 1, "a", 1, 1.0, 1.0), ("a", 1, "", 1, 0.5, 1.0)])


def test_cooccurrence_scales_linearly_for_large_invoice(spark):
    large_invoice_df = spark.range(100_000).selectExpr(
        "1L AS invoice_no", "format_string('%06d', id) AS description"
    )
    partner_counts = (
        top_cooccurring_products(large_invoice_df).groupBy("partner").count()
    )
    assert_same_rows(
        partner_counts, [(f"{i:06d}", 99_999) for i in range(5)] + [("000005", 5)]
    )


def test_cooccurrence_scales_linearly_for_overlapping_large_invoices(spark):
    lines = spark.range(150_000).selectExpr(
        "id DIV 50000 AS invoice_no", "id % 50000 + id DIV 50000 * 20000 AS product"
    )
    result_df = top_cooccurring_products(
        lines.selectExpr("invoice_no", "format_string('%05d', product) AS description")
    )
    # The product ranges starting at 0, 20000, 40000, 50000 and 70000 appear in invoices {0}, {0, 1}, {0, 1, 2},
    # {1, 2} and {2}, respectively.
    product_ranges = {
        0: (1, 20_000),
        20_000: (2, 20_000),
        40_000: (3, 10_000),
        50_000: (2, 20_000),
        70_000: (1, 20_000),
    }
    expected = [
        (f"{start + offset:05d}", basket_count, size - 1 if offset < 5 else 5)
        for start, (basket_count, size) in product_ranges.items()
        for offset in range(6)
    ]
    assert_same_rows(result_df.groupBy("partner", "baskets").count(), expected)


def test_basket_components_raise_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        basket_components(make_invoice_lines(spark, TOY_BASKETS), max_iterations=1)


def _random_baskets():
    rng = random.Random(5)
    return [
        set(rng.choices(range(60), [1 / rank for rank in range(1, 61)], k=3))
        for _ in range(3000)
    ]


@pytest.mark.parametrize(
    "baskets",
    [
        pytest.param(
            [*_random_baskets(), range(100, 520)], id="a component among rare products"
        ),
        pytest.param(
            [*_random_baskets()[:600], range(800)],
            id="one invoice with a third of the cells",
        ),
        pytest.param(
            [[0, 1, 2], [0, 1, 2], [3], [3], [3], [3]],
            id="fewer directions than components",
        ),
        pytest.param([[0, 1]] * 4, id="no variance"),
    ],
)
def test_basket_components_match_the_dense_matrix(spark, baskets):
    products = sorted({product for basket in baskets for product in basket})
    covariance = np.cov(
        [[product in basket for basket in baskets] for product in products]
    )
    result = basket_components(
        make_invoice_lines(
            spark, [[f"{product:03d}" for product in basket] for basket in baskets]
        )
    )
    variances = result.variances.orderBy("component").toArrow()["variance"].to_numpy()
    assert_allclose(
        variances, np.linalg.eigvalsh(covariance)[::-1][:5], rtol=0.005, atol=1e-9
    )
    pc1 = (
        result.loadings.where("component = 1")
        .orderBy("description")
        .toArrow()["loading"]
        .to_numpy()
    )
    assert (pc1 @ pc1, pc1 @ covariance @ pc1) == pytest.approx(
        (1, variances[0]), rel=0.005
    )


@pytest.mark.parametrize("common_products", [1, 10])
@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_basket_components_are_independent_of_common_product_limit(
    request, monkeypatch, session, common_products
):
    monkeypatch.setattr(
        "tillscope.operators.basket_components._COMMON_ENTRIES", 20 * common_products
    )
    baskets = [*_random_baskets()[:600], range(800)]
    test_basket_components_match_the_dense_matrix(
        request.getfixturevalue(session), baskets
    )


def test_pca_iterations_avoid_invoice_shuffle_for_common_products(spark):
    plans = []
    with recorded_actions(lambda df: plans.append(physical_plan(df))):
        basket_components(make_invoice_lines(spark, TOY_BASKETS))
    iteration_plans = [plan for plan in plans if "images" in plan]
    assert len(iteration_plans) >= 3
    assert not [
        plan for plan in iteration_plans if "hashpartitioning(invoice_no" in plan
    ]
