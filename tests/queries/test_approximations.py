"""Check that approximate queries stay within their documented error bounds of the exact results."""

import pytest

from tillscope.plans.baskets_sql import FREQUENT_ITEMSETS
from tillscope.plans.shared_sql import PURCHASES_CTE, VALID_SALES_CTE


@pytest.mark.parametrize("name", ["approx_box_summary"])
def test_quartiles_are_within_rank_error_and_other_stats_are_exact(run):
    sales = run.sql(
        f"WITH {VALID_SALES_CTE} SELECT unnest([strftime(invoice_date, '%Y-%m'), 'all']) period, * FROM sales"
    )
    boxes = run.frame("period").itertuples()
    for box, (period, totals) in zip(
        boxes, sales.groupby("period").total_price, strict=True
    ):
        assert (box.period, box.n, box.minimum, box.maximum) == (
            period,
            len(totals),
            totals.min(),
            totals.max(),
        )
        for estimate, quantile in ((box.q1, 0.25), (box.median, 0.5), (box.q3, 0.75)):
            assert (totals < estimate).sum() <= (quantile + 0.002) * box.n + 1
            assert (totals <= estimate).sum() >= (quantile - 0.002) * box.n - 1
        iqr_margin = 1.5 * (box.q3 - box.q1) + 1e-9
        assert (
            box.outliers
            == (~totals.between(box.q1 - iqr_margin, box.q3 + iqr_margin)).sum()
        )


@pytest.mark.parametrize("name", ["approx_top_products"])
def test_top_products_include_all_heavy_hitters_and_exclude_rare_items(run):
    exact = run.sql(f"""
        WITH {PURCHASES_CTE}
        SELECT country, description, count(*) AS exact, (sum(exact) OVER (PARTITION BY country))::BIGINT AS total
        FROM purchases WHERE country IS NOT NULL GROUP BY 1, 2""")
    joined = exact.merge(run.frame("country"), how="left")
    matched = joined[joined.lines.notna()]
    unmatched = joined[joined.lines.isna()]
    assert len(matched) == len(run.result)
    assert (unmatched.exact < 0.01 * unmatched.total).all()
    assert (matched.exact >= 0.008 * matched.total).all()
    assert (abs(matched.lines - matched.exact) <= 0.001 * matched.total).all()
    assert (matched.country_lines == matched.total).all()


@pytest.mark.parametrize("name", ["approx_distinct_rollup"])
def test_distinct_counts_roll_up_without_double_counting(run):
    exact = run.sql(f"""
        WITH {VALID_SALES_CTE}
        SELECT ['country_month', 'country', 'month', 'all'][1 + grouping(country, month)] AS level, country, month,
               count(*) AS lines, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices
        FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM sales WHERE country IS NOT NULL)
        GROUP BY CUBE (country, month) HAVING lines > 0 ORDER BY 1, 2, 3""")
    actual = run.frame("level", "country", "month")
    exact_cols = ["level", "country", "month", "lines"]
    assert actual[exact_cols].equals(exact[exact_cols])
    for column in ("customers", "invoices"):
        assert (
            abs(actual[column] - exact[column]) <= (0.03 * exact[column]).clip(2)
        ).all()


@pytest.mark.parametrize("name", ["approx_frequent_itemsets"])
def test_frequent_itemsets_are_exact_without_sampling(run):
    actual, exact = (
        dict(zip(map(tuple, df.itemset), df.support, strict=True))
        for df in (run.frame("support"), run.sql(FREQUENT_ITEMSETS))
    )
    assert actual == pytest.approx(exact)
