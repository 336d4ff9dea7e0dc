"""Incrementally maintained pairwise association rules that are exact after every batch.

Pairs are counted only among *tracked* products. A product is tracked from when it reaches the minimum
support until it falls below half of it. At most 2 * (mean basket size) / ``min_support`` products are tracked,
which bounds the pair table and the cost of a basket regardless of its size. When a product becomes tracked, its
pair counts are backfilled from the stored baskets between its first and last invoice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.numeric import min_count_for_share
from tillscope.incremental.pairs import measure_baskets, with_stored_items
from tillscope.operators.joins import Lookup, lookup_join
from tillscope.operators.rules import (
    DEFAULT_THRESHOLDS,
    RuleThresholds,
    has_support,
    pair_rules,
)
from tillscope.session import run_concurrently
from tillscope.sources.state import BatchStore, KeyedTable, SortedTable

RULES = "rules"
ITEMS = SortedTable("basket_items", "invoice_no")
# A self-pair holds the basket count of a single product.
PAIRS = KeyedTable("pairs", ["first_product", "second_product"], {"baskets": F.sum})
_PRODUCTS = KeyedTable(
    "products",
    ["description"],
    {"baskets": F.sum, "first_invoice": F.min, "last_invoice": F.max},
)


def merge_rules(
    store: BatchStore,
    lines: DataFrame,
    batch: int,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Merge one batch from ``filter_basket_lines`` and overwrite ``RULES``. No-op if the batch is already committed."""
    if batch <= store.last_batch:
        return
    items, staged_items = with_stored_items(
        store, ITEMS, lines.select("invoice_no", "description")
    )
    new_items = items.where("is_new").drop("is_new")
    product_deltas = new_items.selectExpr(
        "description",
        "1L AS baskets",
        "invoice_no AS first_invoice",
        "invoice_no AS last_invoice",
    )
    staged_products, (_, metrics) = run_concurrently(
        store.spark,
        lambda: store.stage(_PRODUCTS, _PRODUCTS.fold(product_deltas)),
        lambda: measure_baskets(items),
    )
    total_baskets = store.facts.get("total_baskets", 0) + metrics["opened"]
    tracked = _tracked_products(
        store, store.preview(staged_products), total_baskets, thresholds.min_support
    )
    staged_pairs = store.stage(
        PAIRS, _tracked_pairs(store, items, tracked), replaces=True
    )
    staged_rules = store.stage(
        RULES,
        _derive_rules(store.preview(staged_pairs), total_baskets, thresholds),
        replaces=True,
    )
    store.commit(
        batch,
        staged_items,
        staged_products,
        staged_pairs,
        staged_rules,
        total_baskets=total_baskets,
    )


def _tracked_products(
    store: BatchStore, products: DataFrame, total_baskets: int, min_support: float
) -> Lookup:
    """Return the products to track after this batch, flagging newly tracked ones as ``promoted``."""
    min_count = min_count_for_share(F.lit(total_baskets), min_support)
    tracked = products.where(F.col("baskets") >= min_count).withColumn(
        "promoted", F.lit(True)
    )
    if store.has(PAIRS):
        prev_tracked = (
            store.read(PAIRS)
            .where("first_product = second_product")
            .selectExpr("first_product AS description")
        )
        retained = products.where(2 * F.col("baskets") >= min_count).join(
            prev_tracked, "description"
        )
        tracked = tracked.unionByName(retained.withColumn("promoted", F.lit(False)))
        tracked = tracked.groupBy(*products.columns).agg(
            F.bool_and("promoted").alias("promoted")
        )
    return Lookup.of(
        tracked,
        first=F.min(F.when(F.col("promoted"), F.col("first_invoice"))),
        last=F.max(F.when(F.col("promoted"), F.col("last_invoice"))),
    ).select("description", "promoted")


def _tracked_pairs(store: BatchStore, items: DataFrame, tracked: Lookup) -> DataFrame:
    """Return the full pair table after a batch. ``items`` holds both the new and the stored items of its baskets."""
    if not store.has(PAIRS):
        return PAIRS.fold(_pair_count_deltas(items, tracked))
    if tracked.summary["first"] is not None:
        stored = store.read(ITEMS).where(
            F.col("invoice_no").between(
                tracked.summary["first"], tracked.summary["last"]
            )
        )
        backfill_invoices = (
            tracked.where("promoted")
            .attach(stored, ["description"], "left_semi")
            .select("invoice_no")
            .distinct()
        )
        backfill_items = lookup_join(
            stored, backfill_invoices, ["invoice_no"], "left_semi"
        )
        items = items.unionByName(backfill_items.withColumn("is_new", F.lit(False)))
    retained_pairs = store.read(PAIRS)
    for key in PAIRS.keys:
        retained_pairs = tracked.select(F.col("description").alias(key)).attach(
            retained_pairs, [key], "left_semi"
        )
    return PAIRS.fold(retained_pairs.unionByName(_pair_count_deltas(items, tracked)))


def _pair_count_deltas(items: DataFrame, tracked: Lookup) -> DataFrame:
    """For each basket, emit +1 for its current pairs and -1 to retract the pairs previously counted."""
    already_counted = "NOT is_new AND NOT promoted"
    return (
        tracked.attach(items, ["description"])
        .groupBy("invoice_no")
        .agg(
            F.expr("sort_array(collect_set(description)) AS now"),
            F.expr(
                f"sort_array(collect_set(description) FILTER (WHERE {already_counted})) AS before"
            ),
        )
        .selectExpr("stack(2, now, 1L, before, -1L) AS (products, baskets)")
        .selectExpr("*", "posexplode(products) AS (at, first_product)")
        .selectExpr(
            "first_product",
            "explode(slice(products, at + 1, size(products))) AS second_product",
            "baskets",
        )
    )


def _derive_rules(
    pairs: DataFrame, total_baskets: int, thresholds: RuleThresholds
) -> DataFrame:
    itemset = F.array_distinct(F.array("first_product", "second_product")).alias(
        "itemset"
    )
    itemsets = pairs.select(
        itemset, "baskets", F.lit(total_baskets).cast("long").alias("total_baskets")
    )
    return pair_rules(itemsets.where(has_support(thresholds.min_support)), thresholds)
