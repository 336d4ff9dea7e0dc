"""Level-wise mining of frequent itemsets of any size, using joins and aggregations.

``pyspark.ml``'s FP-growth keeps each product's conditional baskets in one task's heap, and supports
neither weights nor groups. Here every step is a map-side aggregation that can spill:

1. Potentially frequent products are encoded as numeric codes. A group has at most
   (its mean basket size) / ``min_support`` of them, regardless of its basket count.
2. Baskets are pruned to those codes, which bounds their size, and identical baskets are merged.
3. Each frequent itemset is extended by the codes that follow it in the baskets containing it.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.numeric import min_count_for_share, uniform_hash
from tillscope.operators.joins import Lookup, lookup_join
from tillscope.session import checkpoint_with_metrics, shuffle_partitions, stage

# These thresholds only select between exact strategies, so they never affect the results.
# A basket with more codes than this triggers stricter pruning before pairs are generated.
_LONG_BASKET_THRESHOLD = 2000
# A basket with more codes than this has its pair generation split across tasks by product.
_SPREAD_BASKET = 500
# All remaining itemset sizes are counted in one step once basket suffixes (the codes that can still extend an
# itemset) are within both limits: the maximum length and the average number of subsets.
_SHORT_SUFFIX_THRESHOLD = 16
_FEW_SUBSETS = 16


@dataclass(frozen=True)
class CodedBaskets:
    """Encoded baskets, pruned to the potentially frequent products.

    ``catalogue`` maps each such ``description`` in each ``by`` group to a unique ``code``, rarest
    products first. ``baskets`` has sorted ``codes``, the group's minimum support count (``needed``),
    a ``period``, and the number of baskets identical in these (``weight``). ``overall`` counts the
    ``baskets`` and ``products`` before pruning, and ``longest`` is the maximum number of codes in a basket.
    """

    catalogue: Lookup
    baskets: DataFrame
    by: Sequence[str]
    overall: Mapping[str, int]
    longest: int

    def where(self, condition: str) -> "CodedBaskets":
        """Filter the baskets by ``condition``, keeping the same encoding."""
        return replace(self, baskets=self.baskets.where(condition))

    def spread(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition rows with a long ``rest`` array by ``key``, so that no single task generates all of a basket's pairs."""
        if self.longest <= _SPREAD_BASKET:
            return df
        is_long = F.size("rest") > _SPREAD_BASKET
        num_partitions = shuffle_partitions(df.sparkSession)
        return df.where(~is_long).union(
            df.where(is_long).repartition(num_partitions, key)
        )

    def decode(self, itemsets_df: DataFrame) -> DataFrame:
        """Decode rows of distinct ``codes``, adding the sorted ``itemset``, its group and the group's ``total_baskets``."""
        return (
            self.catalogue.attach(
                itemsets_df.withColumn("code", F.explode("codes")), ["code"]
            )
            .groupBy(*self.by, *itemsets_df.columns, "total_baskets")
            .agg(F.sort_array(F.collect_list("description")).alias("itemset"))
        )


def encode_baskets(
    lines: DataFrame,
    min_support: float,
    group_cols: Sequence[str] = (),
    min_baskets: int = 1,
    period: Column | None = None,
    totals: DataFrame | None = None,
) -> CodedBaskets:
    """Encode the output of ``filter_basket_lines`` for mining. Only codes are shuffled by invoice, never descriptions.

    ``period`` is an aggregate expression over an invoice's lines, used to filter or group baskets later.
    ``totals`` overrides the ``count_baskets`` totals when only a subset of the baskets will be mined.
    """
    if not 0 < min_support <= 1:
        raise ValueError(f"min_support must lie in (0, 1], not {min_support}")
    # One scan counts both lines per product and baskets per group (the rows with a null description).
    counts_df = lines.groupingSets(
        [[*group_cols, "description"], [*group_cols, "invoice_no"]],
        *group_cols,
        "description",
        "invoice_no",
    ).count()
    is_total = F.isnull("description")
    summary_df, overall_counts = checkpoint_with_metrics(
        counts_df.groupBy(*group_cols, "description").agg(
            F.sum("count").alias("occurrences"), F.count("*").alias("total_baskets")
        ),
        products=F.count("description"),
        baskets=F.zeroifnull(F.sum(F.when(is_total, F.col("total_baskets")))),
    )
    totals = (
        summary_df.where(is_total).select(*group_cols, "total_baskets")
        if totals is None
        else totals
    )
    min_count = F.greatest(
        min_count_for_share(F.col("total_baskets"), min_support), F.lit(min_baskets)
    )
    # A product's line count is an upper bound on its basket count and avoids shuffling the lines. Fall back to
    # exact basket counts only if a long basket survives pruning, as a heavily duplicated invoice would.
    exact_counts_df = lines.groupBy(*group_cols, "description").agg(
        F.count_distinct("invoice_no").alias("occurrences")
    )
    for products_df in (
        summary_df.where(~is_total).drop("total_baskets"),
        exact_counts_df,
    ):
        catalogue = _build_product_lookup(
            products_df, totals.withColumn("needed", min_count), group_cols
        )
        baskets_df, metrics = checkpoint_with_metrics(
            _merge_identical_baskets(lines, catalogue, group_cols, period),
            longest=F.max(F.size("codes")),
        )
        if (metrics["longest"] or 0) <= _LONG_BASKET_THRESHOLD:
            break
    return CodedBaskets(
        catalogue, baskets_df, group_cols, overall_counts, metrics["longest"] or 0
    )


def _build_product_lookup(
    products_df: DataFrame, thresholds_df: DataFrame, group_cols: Sequence[str]
) -> Lookup:
    candidates_df = lookup_join(products_df, thresholds_df, group_cols).where(
        "occurrences >= needed"
    )
    sorted_df = candidates_df.orderBy("occurrences", *group_cols, "description")
    return Lookup.of(sorted_df.withColumn("code", F.monotonically_increasing_id()))


def _merge_identical_baskets(
    lines: DataFrame,
    catalogue: Lookup,
    group_cols: Sequence[str],
    period: Column | None,
) -> DataFrame:
    """Merge identical baskets into weighted rows. With a ``period``, baskets with no codes are kept for its total."""
    join_keys = [*group_cols, "description"]
    encoded_df = catalogue.select(*join_keys, "code", "needed").attach(
        lines, join_keys, "inner" if period is None else "left"
    )
    baskets_df = encoded_df.groupBy(*group_cols, "invoice_no").agg(
        F.sort_array(F.collect_set("code")).alias("codes"),
        F.max("needed").alias("needed"),
        (F.lit(True) if period is None else period).alias("period"),
    )
    return baskets_df.groupBy("codes", "needed", "period").agg(
        F.count("*").alias("weight")
    )


def mine_itemsets(encoded: CodedBaskets, max_size: int | None = None) -> DataFrame:
    """Return each frequent ``itemset``, sorted, with its ``baskets``, its group's ``total_baskets`` and its ``codes``."""
    frequent_df = reduce(
        DataFrame.union, _mine_frequent_codes(encoded, max_size or math.inf)
    )
    return encoded.decode(
        frequent_df.where(F.size("codes") <= max_size) if max_size else frequent_df
    )


def _mine_frequent_codes(encoded: CodedBaskets, max_size: float) -> Iterator[DataFrame]:
    """Yield the frequent ``codes`` and their ``baskets`` counts, one or more itemset sizes at a time.

    A candidate row represents ``weight`` baskets that contain the prefix ``codes`` followed by the suffix ``rest``.
    """
    singletons_df = _extend_by_one_item(
        encoded.baskets.selectExpr(
            "slice(codes, 1, 0) AS codes", "codes AS rest", "needed", "weight"
        )
    )
    yield _filter_by_min_support(singletons_df)
    candidates_df = _extend_by_one_item(encoded.spread(singletons_df, "codes"))
    size = 2
    while size < max_size:
        frequent_lookup = Lookup.of(
            _with_siblings(_filter_by_min_support(candidates_df))
        )
        yield frequent_lookup.table.drop("siblings")
        frontier_df, metrics = checkpoint_with_metrics(
            _next_frontier(candidates_df, frequent_lookup),
            longest=F.max(F.size("rest")),
            subsets=F.avg(F.pow(2, F.size("rest"))),
        )
        if (metrics["longest"] or 0) <= _SHORT_SUFFIX_THRESHOLD and (
            metrics["subsets"] or 0
        ) <= _FEW_SUBSETS:
            yield _filter_by_min_support(_extend_by_all_subsets(frontier_df))
            return
        candidates_df = _extend_by_one_item(frontier_df)
        size = size + 1
    yield _filter_by_min_support(candidates_df)


def _extend_by_one_item(df: DataFrame) -> DataFrame:
    """Emit one row per code in ``rest``, appending it to ``codes``; the codes after it become the new ``rest``."""
    return df.selectExpr("*", "posexplode(rest) AS (at, code)").selectExpr(
        "array_append(codes, code) AS codes",
        "slice(rest, at + 2, size(rest)) AS rest",
        "needed",
        "weight",
    )


def _extend_by_all_subsets(df: DataFrame) -> DataFrame:
    """Emit one row per non-empty subset of ``rest``, appending it to ``codes``."""
    return df.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size(rest)) - 1)) AS subset"
    ).selectExpr(
        "concat(codes, filter(rest, (code, at) -> bit_get(subset, at) = 1)) AS codes",
        "needed",
        "weight",
    )


def _filter_by_min_support(candidates_df: DataFrame) -> DataFrame:
    counts_df = candidates_df.groupBy("codes", "needed").agg(
        F.sum("weight").alias("baskets")
    )
    return counts_df.where("baskets >= needed").drop("needed")


def _with_siblings(itemsets_df: DataFrame) -> DataFrame:
    """Add ``siblings``, the higher last codes of itemsets with the same prefix. Only those can extend an itemset."""
    prefix_window = Window.partitionBy(
        F.expr("slice(codes, 1, size(codes) - 1)")
    ).orderBy("codes")
    following_window = prefix_window.rowsBetween(1, Window.unboundedFollowing)
    return itemsets_df.withColumn(
        "siblings", F.collect_list(F.element_at("codes", -1)).over(following_window)
    )


def _next_frontier(candidates_df: DataFrame, frequent_lookup: Lookup) -> DataFrame:
    """Return the candidates whose ``codes`` are frequent and can still be extended, merging identical rows."""
    extensible_df = frequent_lookup.where("size(siblings) > 0").attach(
        candidates_df, ["codes"]
    )
    remaining_codes = F.array_intersect("rest", "siblings").alias("rest")
    return (
        extensible_df.groupBy("codes", remaining_codes, "needed")
        .agg(F.sum("weight").alias("weight"))
        .where("size(rest) > 0")
    )


def mine_frequent_itemsets(
    lines: DataFrame,
    min_support: float,
    group_cols: Sequence[str] = (),
    max_size: int | None = None,
    min_baskets: int = 1,
) -> DataFrame:
    """Return the itemsets that occur in at least ``min_support`` of a group's baskets, using an exact comparison.

    Each row has the sorted ``itemset``, its ``baskets`` count, the group's ``total_baskets`` and its ``support``.
    """
    itemsets_df = mine_itemsets(
        encode_baskets(lines, min_support, group_cols, min_baskets), max_size
    )
    return itemsets_df.select(
        *group_cols,
        "itemset",
        "baskets",
        "total_baskets",
        F.expr("baskets / total_baskets AS support"),
    )


def required_sample_size(
    margin: float, relative_margin: float, failure_probability: float = 1e-9
) -> int:
    """Return the sample size needed to estimate support within the larger of the absolute and relative margins.

    By Bernstein's inequality, the worst case is the support at which the two margins are equal.
    """
    worst_case_support = margin / relative_margin
    return math.ceil(
        2
        * (worst_case_support + margin / 3)
        * math.log(2 / failure_probability)
        / margin**2
    )


def mine_sampled_itemsets(
    lines: DataFrame,
    min_support: float,
    margin: float,
    relative_margin: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Run ``mine_frequent_itemsets`` on a random sample of whole baskets, sized to meet the error margins.

    An input with at most ``required_sample_size`` baskets is mined in full. For larger inputs, only the
    cost of the scans keeps growing.
    """
    # The invoice count is an estimate within a few percent, so oversample by 10% to compensate.
    sample_size = 1.1 * required_sample_size(margin, relative_margin)
    approx_count = F.hll_sketch_estimate(F.hll_sketch_agg("invoice_no", 14))
    num_invoices = lines.agg(approx_count).first()[0]
    if num_invoices > sample_size:
        is_sampled = (
            uniform_hash(F.col("invoice_no"), F.lit(seed)) < sample_size / num_invoices
        )
        lines = stage(
            lines.where(is_sampled).select("invoice_no", "description"), "sampled_lines"
        )
    return mine_frequent_itemsets(lines, min_support)


def count_by_period(encoded: CodedBaskets, itemsets_df: DataFrame) -> DataFrame:
    """Count the ``baskets`` containing each mined ``itemset`` per ``period``, omitting zero counts.

    A basket is checked only against the itemsets whose rarest product it contains.
    """
    targets_df = itemsets_df.select(
        F.array_min("codes").alias("rarest"), F.col("codes").alias("wanted"), "itemset"
    )
    basket_items_df = encoded.baskets.select(
        "codes", "period", "weight", F.explode("codes").alias("rarest")
    )
    return (
        lookup_join(basket_items_df, targets_df, ["rarest"])
        .where("size(wanted) = 1 OR size(array_except(wanted, codes)) = 0")
        .groupBy("itemset", "period")
        .agg(F.sum("weight").alias("baskets"))
    )
