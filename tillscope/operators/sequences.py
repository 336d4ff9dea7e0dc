"""Sequential rule mining over each customer's time-ordered purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.numeric import min_count_for_share
from tillscope.operators.joins import Lookup, find_hot_keys, salted_join
from tillscope.operators.rules import (
    DEFAULT_THRESHOLDS,
    RuleThresholds,
    has_confidence,
    has_lift,
    measures,
)
from tillscope.session import stage


def mine_sequence_rules(
    lines: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the ``customers`` who bought a ``consequent`` strictly after an ``antecedent``, with the rule's measures.

    The two may be the same product. Only a customer's first and last purchase of each product matter, and only
    frequent products are paired. The cost per customer is therefore at most quadratic in the number of frequent
    products, regardless of history length. Customers who bought most of them are salted across tasks.
    """
    spans = stage(
        lines.where("invoice_date IS NOT NULL")
        .groupBy("customer_id", "description")
        .agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")),
        "purchase_spans",
    )
    total_customers = spans.select("customer_id").distinct().count()
    is_frequent = F.col("count") >= min_count_for_share(
        F.lit(total_customers), thresholds.min_support
    )
    frequent_products = spans.groupBy("description").count().where(is_frequent)
    product_lookup = Lookup.of(
        frequent_products.withColumn("code", F.monotonically_increasing_id())
    )
    encoded = product_lookup.select("description", "code").attach(
        spans, ["description"]
    )

    pair_counts = encoded.groupBy("customer_id").agg(
        F.pow(F.count("*"), 2).alias("work")
    )
    antecedents = encoded.selectExpr("customer_id", "code AS antecedent_code", "first")
    consequents = encoded.selectExpr("customer_id", "code AS consequent_code", "last")
    # Each customer counts as one basket in the rule measures.
    rules = (
        salted_join(
            antecedents,
            consequents,
            ["customer_id"],
            find_hot_keys(pair_counts, ["customer_id"]),
        )
        .where("first < last")
        .groupBy("antecedent_code", "consequent_code")
        .count()
        .where(is_frequent)
        .withColumnRenamed("count", "baskets")
        .withColumn("total_baskets", F.lit(total_customers))
    )
    for side in ("antecedent", "consequent"):
        side_columns = map(
            F.expr,
            (
                f"code AS {side}_code",
                f"description AS {side}",
                f"count AS {side}_baskets",
            ),
        )
        rules = product_lookup.select(*side_columns).attach(rules, [f"{side}_code"])
    strong_rules = rules.where(
        has_confidence(thresholds.min_conf) & has_lift(thresholds.min_lift)
    )
    return strong_rules.select(
        "antecedent", "consequent", F.col("baskets").alias("customers"), *measures()
    )
