"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.incremental.loads import merge_monthly_loads
from tillscope.incremental.pairs import (
    basket_cells,
    merge_all_pairs,
    stored_pair_counts,
)
from tillscope.jobs.catalogue import run_catalogue
from tillscope.jobs.market_basket import run_market_basket
from tillscope.operators import baskets, closures, itemsets, rule_history, rules
from tillscope.operators.cleaning import filter_basket_lines
from tillscope.operators.joins import Lookup
from tillscope.operators.partners import top_cooccurring_products
from tillscope.operators.rules import DEFAULT_THRESHOLDS
from tillscope.operators.sequences import mine_sequence_rules
from tillscope.plans.views import purchases, segmented_customers, valid_sales
from tillscope.session import run_concurrently, resolve_output_dir, stage
from tillscope.sources.state import BatchStore
from tillscope.sources.storage import write_table
from tillscope.sources.tables import table_path


def _mine_default_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.mine_frequent_itemsets(
        purchases(spark, data_dir), DEFAULT_THRESHOLDS.min_support
    )


def market_basket_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full market basket job and return the top ten rules by support, ready to chart."""
    output_dir = resolve_output_dir(spark, output, "market-basket")
    return run_market_basket(
        spark, table_path(data_dir, "invoice_lines"), output_dir
    ).top_rules


def basket_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity of each product on each invoice."""
    return baskets.aggregate_quantities(purchases(spark, data_dir))


def invoice_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each invoice's set of products to the ``baskets`` table."""
    return write_table(
        baskets.baskets(purchases(spark, data_dir)),
        resolve_output_dir(spark, output, "baskets"),
        "baskets",
    )


def incidence_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None, width: int = 20
) -> DataFrame:
    """Flag the top products on each invoice, writing a wide ``incidence`` table and its ``legend``."""
    output_dir = resolve_output_dir(spark, output, "incidence")
    items_df = stage(baskets.basket_items(purchases(spark, data_dir)), "basket_items")
    matrix_df, legend_df = baskets.incidence(
        items_df, baskets.get_top_products(items_df, width)
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: write_table(matrix_df, output_dir, "incidence"),
        lambda: write_table(legend_df, output_dir, "legend"),
    )
    flags = F.array(*stored_df.drop("invoice_no", "other_products").columns).cast(
        "array<boolean>"
    )
    return stored_df.select("invoice_no", flags.alias("flags"), "other_products")


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets that appear on at least 0.2% of invoices."""
    return _mine_default_itemsets(spark, data_dir).select(
        "itemset", F.size("itemset").alias("itemset_size"), "baskets", "support"
    )


def approx_frequent_itemsets(
    spark: SparkSession, data_dir: str, margin: float | None = None
) -> DataFrame:
    """Return frequent itemsets and their support, from all baskets or from a sample if an error ``margin`` is set."""
    lines_df = purchases(spark, data_dir)
    min_support = DEFAULT_THRESHOLDS.min_support
    itemsets_df = (
        _mine_default_itemsets(spark, data_dir)
        if margin is None
        else itemsets.mine_sampled_itemsets(lines_df, min_support, margin)
    )
    return itemsets_df.select("itemset", "support")


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent itemsets, flagging the maximal ones."""
    return closures.mine_closed_itemsets(
        purchases(spark, data_dir), DEFAULT_THRESHOLDS.min_support
    )


def association_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all association rules and their metrics to the ``rules`` table."""
    rules_df = rules.association_rules(_mine_default_itemsets(spark, data_dir))
    return write_table(rules_df, resolve_output_dir(spark, output, "rules"), "rules")


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the itemsets and rules that meet each combination of thresholds."""
    return rules.sweep_thresholds(
        purchases(spark, data_dir),
        supports=(0.002, 0.005, 0.01, 0.02),
        confidences=(0.1, 0.3, 0.5),
        lifts=(1, 2, 10),
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-occurring products for every product, with no minimum support."""
    return top_cooccurring_products(purchases(spark, data_dir))


def pair_counts_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge unprocessed files month by month and return the stored product and pair counts."""
    store = BatchStore(spark, resolve_output_dir(spark, output, "pair-counts"))
    merge_monthly_loads(store, data_dir, basket_cells, merge_all_pairs)
    return stored_pair_counts(store)


def pair_rules_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product-to-product rules within each country."""
    return rules.mine_pair_rules(
        purchases(spark, data_dir).where("country IS NOT NULL"), ["country"]
    )


def pair_rules_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product-to-product rules within each customer segment."""
    customers_df = segmented_customers(spark, data_dir)
    lookup = Lookup.of(
        customers_df.selectExpr("customer_id", "segment", "frequency AS work")
    )
    lines_df = filter_basket_lines(valid_sales(spark, data_dir)).select(
        "customer_id", "invoice_no", "description"
    )
    segmented_df = lookup.attach(lines_df, ["customer_id"], work=lookup.table).drop(
        "customer_id", "work"
    )
    # Mining reads the lines twice, and only a broadcast join is cheap enough to repeat.
    return rules.mine_pair_rules(
        segmented_df if lookup.fits_broadcast else stage(segmented_df, "lines"),
        ["segment"],
    )


def rule_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics for each association rule."""
    return rule_history.compute_monthly_trend(purchases(spark, data_dir))


def rule_holdout_check(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-07-01"
) -> DataFrame:
    """Evaluate the rules mined before ``cutoff`` on a holdout set of later invoices."""
    return rule_history.evaluate_on_holdout(purchases(spark, data_dir), cutoff)


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three products to each customer."""
    return rules.recommend(
        purchases(spark, data_dir),
        rules.association_rules(_mine_default_itemsets(spark, data_dir)),
    )


def later_purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential rules linking a product to what the same customer buys on any later invoice."""
    return mine_sequence_rules(purchases(spark, data_dir))


def product_catalogue_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one canonical description per stock code to ``catalogue`` and apply it in ``repaired_lines``."""
    output_dir = resolve_output_dir(spark, output, "catalogue")
    return run_catalogue(
        spark, table_path(data_dir, "invoice_lines"), output_dir
    ).catalogue
