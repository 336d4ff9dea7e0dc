"""Evaluation of association rules over time. A basket is dated by its earliest line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.dates import timestamp_literal, period_start
from tillscope.operators.baskets import count_baskets
from tillscope.operators.itemsets import (
    CodedBaskets,
    encode_baskets,
    count_by_period,
    mine_itemsets,
)
from tillscope.operators.joins import Lookup, with_summary
from tillscope.operators.rules import (
    DEFAULT_THRESHOLDS,
    RuleThresholds,
    has_confidence,
    has_lift,
    measures,
    generate_rules_with_counts,
)
from tillscope.session import checkpoint

_COUNT_COLUMN_BY_SIDE = {
    "itemset": "baskets",
    "antecedents": "antecedent_baskets",
    "consequents": "consequent_baskets",
}


def compute_monthly_trend(
    lines: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine rules over all baskets, then compute their measures for every ``month`` that has a basket."""
    encoded = encode_baskets(
        lines,
        thresholds.min_support,
        period=period_start(F.min("invoice_date"), "month"),
    )
    itemsets = checkpoint(mine_itemsets(encoded))
    rules = generate_rules_with_counts(itemsets, thresholds).select(
        *_COUNT_COLUMN_BY_SIDE
    )
    return (
        _count_rules_by_period(rules, itemsets, encoded.where("period IS NOT NULL"))
        .where("period IS NOT NULL")
        .select(
            "antecedents",
            "consequents",
            F.col("period").alias("month"),
            "baskets",
            *measures(),
        )
    )


def evaluate_on_holdout(
    lines: DataFrame, cutoff: str, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine product-to-product rules from the baskets before ``cutoff`` and evaluate them on the rest.

    ``holds`` is true if a rule still meets the confidence and lift thresholds on the holdout set.
    """
    encoded = encode_baskets(
        lines,
        thresholds.min_support,
        period=F.min("invoice_date") >= timestamp_literal(cutoff),
        totals=count_baskets(
            lines.where(F.col("invoice_date") < timestamp_literal(cutoff))
        ),
    )
    train_baskets = encoded.where("NOT period")
    test_baskets = encoded.where("period")
    itemsets = checkpoint(mine_itemsets(train_baskets, max_size=2))
    rules = generate_rules_with_counts(itemsets, thresholds).select(
        *_COUNT_COLUMN_BY_SIDE, *measures("train_")
    )
    return _count_rules_by_period(rules, itemsets, test_baskets).select(
        F.expr("antecedents[0] AS antecedent"),
        F.expr("consequents[0] AS consequent"),
        "train_support",
        "train_confidence",
        "train_lift",
        *measures("test_"),
        (has_confidence(thresholds.min_conf) & has_lift(thresholds.min_lift)).alias(
            "holds"
        ),
    )


def _count_rules_by_period(
    rules: DataFrame, itemsets: DataFrame, encoded: CodedBaskets
) -> DataFrame:
    """Return one row per rule and ``period`` of ``encoded``, with that period's four basket counts.

    If there are no periods, each rule gets one row of zeros. Collected maps and arrays hold one entry per period.
    """
    counts_by_period = F.map_from_entries(
        F.collect_list(F.struct("period", "baskets"))
    ).alias("history")
    history_lookup = Lookup.of(
        count_by_period(encoded, itemsets).groupBy("itemset").agg(counts_by_period)
    )
    for side in _COUNT_COLUMN_BY_SIDE:
        side_lookup = history_lookup.select(
            F.col("itemset").alias(side), F.col("history").alias(f"{side}_history")
        )
        rules = side_lookup.attach(rules, [side], "left")
    period_totals = encoded.baskets.groupBy("period").agg(
        F.sum("weight").alias("total_baskets")
    )
    calendar = period_totals.agg(
        F.collect_list(F.struct("period", "total_baskets")).alias("calendar")
    )
    counts = {
        name: F.expr(f"try_element_at({side}_history, period)")
        for side, name in _COUNT_COLUMN_BY_SIDE.items()
    }
    return (
        with_summary(rules, calendar)
        .select(*rules.columns, F.inline_outer("calendar"))
        .withColumns(counts)
        .fillna(0, [*counts, "total_baskets"])
    )
