"""Association rules: every split of a frequent itemset into antecedents and consequents.

Spark's built-in rules have a single consequent; these may have several. Thresholds are compared using
integer counts, so rounding error never affects a rule that is exactly on a threshold.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.numeric import compare_ratio, to_wide_decimal
from tillscope.operators.itemsets import mine_frequent_itemsets
from tillscope.operators.joins import Lookup, lookup_join
from tillscope.operators.ranking import top_per_group
from tillscope.session import (
    checkpoint,
    run_concurrently,
    create_local_dataframe,
    shuffle_partitions,
)


@dataclass(frozen=True)
class RuleThresholds:
    """Lower bounds for a rule's support (inclusive), confidence (inclusive) and lift (exclusive)."""

    min_support: float = 0.002
    min_conf: float = 0.1
    min_lift: float = 1.0


DEFAULT_THRESHOLDS = RuleThresholds()
# Chart bubble area for a rule with a support of 1.
BUBBLE_SCALE = 2000
# Batch size for distributing the splits of a large itemset across tasks.
_SPLITS_AT_ONCE = 4096


# The expressions below read a rule's four counts: ``baskets`` containing both sides, ``antecedent_baskets``,
# ``consequent_baskets`` and ``total_baskets``.
def measures(prefix: str = "") -> list[Column]:
    """Return the ``support``, ``confidence`` and ``lift`` columns, each null where it is undefined."""
    confidence = "try_divide(baskets, antecedent_baskets)"
    return [
        F.expr(f"try_divide(baskets, total_baskets) AS {prefix}support"),
        F.expr(f"{confidence} AS {prefix}confidence"),
        F.expr(
            f"try_divide({confidence} * total_baskets, consequent_baskets) AS {prefix}lift"
        ),
    ]


def has_support(minimum: float) -> Column:
    """Check whether support is at least ``minimum``."""
    return compare_ratio(F.col("baskets"), F.col("total_baskets"), minimum) >= 0


def has_confidence(minimum: float) -> Column:
    """Check whether confidence is at least ``minimum``."""
    return compare_ratio(F.col("baskets"), F.col("antecedent_baskets"), minimum) >= 0


def has_lift(bound: float) -> Column:
    """Check whether lift is strictly greater than ``bound``."""
    numerator = to_wide_decimal(F.col("baskets")) * F.col("total_baskets")
    return (
        compare_ratio(
            numerator,
            to_wide_decimal(F.col("antecedent_baskets")) * F.col("consequent_baskets"),
            bound,
        )
        > 0
    )


def generate_rules_with_counts(
    itemsets: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Split frequent itemsets into rules that meet the confidence and lift thresholds, with their four counts."""
    itemset_lookup = Lookup.of(
        itemsets.select(*by, "itemset", "baskets", "total_baskets"),
        longest=F.max(F.size("itemset")),
    )
    rules = _enumerate_splits(
        itemset_lookup.table.where("size(itemset) > 1"),
        itemset_lookup.summary["longest"] or 0,
    )
    for side in ("antecedent", "consequent"):
        counts = itemset_lookup.select(
            *by,
            F.col("itemset").alias(f"{side}s"),
            F.col("baskets").alias(f"{side}_baskets"),
        )
        rules = counts.attach(rules, [*by, f"{side}s"])
    return rules.where(
        has_confidence(thresholds.min_conf) & has_lift(thresholds.min_lift)
    )


def _enumerate_splits(itemsets: DataFrame, max_size: int) -> DataFrame:
    """Enumerate all splits of each itemset into ``antecedents`` and ``consequents``, using one bitmask per split."""
    max_mask = "shiftleft(1L, size(itemset)) - 2"
    batches = itemsets.withColumn(
        "first", F.expr(f"explode(sequence(1L, {max_mask}, {_SPLITS_AT_ONCE}))")
    )
    if 2**max_size > _SPLITS_AT_ONCE:
        batches = batches.repartition(
            shuffle_partitions(itemsets.sparkSession), "itemset", "first"
        )
    return (
        batches.withColumn(
            "split",
            F.expr(
                f"explode(sequence(first, least(first + {_SPLITS_AT_ONCE} - 1, {max_mask})))"
            ),
        )
        .withColumn(
            "antecedents",
            F.expr("filter(itemset, (product, at) -> bit_get(split, at) = 1)"),
        )
        .withColumn("consequents", F.array_except("itemset", "antecedents"))
        .drop("first", "split")
    )


def association_rules(
    itemsets: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Generate rules with all their measures. Conviction is infinite when confidence is 1."""
    return (
        generate_rules_with_counts(itemsets, thresholds)
        .select(
            "antecedents",
            "consequents",
            F.expr("antecedent_baskets / total_baskets AS antecedent_support"),
            F.expr("consequent_baskets / total_baskets AS consequent_support"),
            *measures(),
        )
        .selectExpr(
            "*",
            "support - antecedent_support * consequent_support AS leverage",
            "coalesce(try_divide(1 - consequent_support, 1 - confidence), double('infinity')) AS conviction",
        )
    )


def pair_rules(
    itemsets: DataFrame,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Generate rules from one ``antecedent`` product to one ``consequent``, with ``baskets`` and ``measures``."""
    sides = F.expr("antecedents[0] AS antecedent"), F.expr(
        "consequents[0] AS consequent"
    )
    return generate_rules_with_counts(
        itemsets.where("size(itemset) <= 2"), thresholds, by
    ).select(*by, *sides, "baskets", *measures())


def mine_pair_rules(
    lines: DataFrame,
    by: Sequence[str],
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    min_baskets: int = 3,
) -> DataFrame:
    """Mine ``pair_rules`` within each group of ``filter_basket_lines`` output.

    In a small group any chance pair meets the support threshold, so a pair must also reach ``min_baskets``.
    """
    return pair_rules(
        mine_frequent_itemsets(lines, thresholds.min_support, by, 2, min_baskets),
        thresholds,
        by,
    )


def top_rules(rules: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` association rules ranked by support, with a ``label`` and ``bubble_size`` for charting."""
    sort_keys = [
        -F.col("support"),
        -F.col("confidence"),
        -F.col("lift"),
        "antecedents",
        "consequents",
    ]
    rule_struct = F.struct(
        "antecedents", "consequents", "support", "confidence", "lift"
    ).alias("rule")
    return (
        rules.orderBy(*sort_keys)
        .limit(top_n)
        .agg(
            F.sort_array(F.collect_list(F.struct(*sort_keys, rule_struct))).alias(
                "best"
            )
        )
        .select(F.posexplode("best.rule").alias("place", "rule"))
        .selectExpr(
            "place + 1 AS rank",
            "rule.*",
            "concat(array_join(rule.antecedents, ', '), ' → ', array_join(rule.consequents, ', ')) AS label",
            f"rule.support * {BUBBLE_SCALE} AS bubble_size",
        )
    )


def sweep_thresholds(
    lines: DataFrame,
    supports: Sequence[float],
    confidences: Sequence[float],
    lifts: Sequence[float],
) -> DataFrame:
    """Count the ``itemsets`` and ``rules`` for every combination of thresholds, from one mining run."""
    min_thresholds = RuleThresholds(min(supports), min(confidences), min(lifts))
    itemsets = checkpoint(mine_frequent_itemsets(lines, min_thresholds.min_support))
    support_level = _highest_threshold_met(has_support, supports)
    levels = (
        support_level,
        _highest_threshold_met(has_confidence, confidences),
        _highest_threshold_met(has_lift, lifts),
    )
    # Safe to collect: each result has at most one row per combination of thresholds.
    itemset_counts, rule_counts = run_concurrently(
        lines.sparkSession,
        itemsets.groupBy(support_level).count().collect,
        lambda: generate_rules_with_counts(itemsets, min_thresholds)
        .groupBy(*levels)
        .count()
        .collect(),
    )

    def count_passing(
        level_counts: Sequence[Sequence], thresholds: Sequence[float]
    ) -> int:
        return sum(
            count
            for *levels_met, count in level_counts
            if all(map(operator.ge, levels_met, thresholds))
        )

    rows = [
        (
            *map(float, thresholds),
            count_passing(itemset_counts, thresholds[:1]),
            count_passing(rule_counts, thresholds),
        )
        for thresholds in product(supports, confidences, lifts)
    ]
    schema = "min_support double, min_conf double, min_lift double, itemsets bigint, rules bigint"
    return create_local_dataframe(lines.sparkSession, rows, schema)


def _highest_threshold_met(
    predicate: Callable[[float], Column], levels: Sequence[float]
) -> Column:
    return F.coalesce(
        *(
            F.when(predicate(level), float(level))
            for level in sorted(levels, reverse=True)
        )
    )


def recommend(lines: DataFrame, rules: DataFrame, top_n: int = 3) -> DataFrame:
    """Recommend the ``top_n`` products each customer has not bought, ranked by confidence.

    A rule applies to a customer who has bought all its antecedents. Only products that occur in a rule
    are collected per customer, so the array stays small even for a marketplace account.
    """
    rule_lookup = Lookup.of(
        rules.select(
            "antecedents", F.explode("consequents").alias("description"), "confidence"
        )
        .groupBy("antecedents", "description")
        .agg(F.max("confidence").alias("confidence"))
        .withColumn("trigger", F.get("antecedents", 0))
    )
    rule_products = rule_lookup.table.select(
        F.explode(F.array_append("antecedents", F.col("description"))).alias(
            "description"
        )
    )
    customer_products = (
        lookup_join(
            lines.select("customer_id", "description"),
            rule_products.distinct(),
            ["description"],
            "left_semi",
        )
        .groupBy("customer_id")
        .agg(F.collect_set("description").alias("owned"))
    )
    candidates = (
        rule_lookup.attach(
            customer_products.withColumn("trigger", F.explode("owned")), ["trigger"]
        )
        .where("NOT array_contains(owned, description)")
        # This cheap check on the last antecedent filters out most rules before the full subset check.
        .where("array_contains(owned, element_at(antecedents, -1))")
        .where("size(antecedents) <= 2 OR size(array_except(antecedents, owned)) = 0")
        .groupBy("customer_id", "description")
        .agg(F.max("confidence").alias("confidence"))
    )
    recommendations = top_per_group(
        candidates, ["customer_id"], [F.desc("confidence"), "description"], top_n
    )
    return recommendations.select("customer_id", "rank", "description", "confidence")
