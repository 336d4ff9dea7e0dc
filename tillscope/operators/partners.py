"""Find each product's top co-occurring products (partners), with no minimum support threshold.

Only short baskets are expanded into all product pairs, using product codes and map-side aggregation. In long baskets,
products that appear in exactly the same set of baskets form a *group*, and only one representative per group is paired.
This keeps the cost of very large invoices roughly linear in their line count, however much they overlap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.baskets import build_basket_matrix
from tillscope.operators.joins import Lookup, find_hot_keys, lookup_join, salted_join
from tillscope.operators.ranking import top_per_group
from tillscope.session import checkpoint, run_concurrently, shuffle_partitions, stage

# Baskets above this size are not expanded into all pairs. This affects performance only, not the result.
_LONG_BASKET_THRESHOLD = 256


def top_cooccurring_products(
    lines_df: DataFrame, top_n: int = 5, long_basket: int = _LONG_BASKET_THRESHOLD
) -> DataFrame:
    """For each product, return the ``top_n`` products sharing the most baskets with it. Ties go to the rarer one."""
    matrix = build_basket_matrix(lines_df, many_passes=False)
    long_invoices = Lookup.of(matrix.sizes.where(F.col("size") > long_basket))
    short_pairs_df = _generate_pairs(
        long_invoices.attach(matrix.cells, ["invoice_no"], "left_anti"), hot=None
    ).where("code < partner_code")
    if long_invoices.rows:
        long_items_df = stage(
            long_invoices.attach(matrix.cells, ["invoice_no"], "left_semi"),
            "long_basket_cells",
        )
        counts_df = _add_long_basket_counts(short_pairs_df, long_items_df, top_n)
    else:
        counts_df = _sum_pair_counts(short_pairs_df)
    symmetric_df = counts_df.selectExpr(
        "stack(2, code, partner_code, partner_code, code) AS (code, partner_code)",
        "shared",
    )
    top_df = top_per_group(
        symmetric_df, ["code"], [F.desc("shared"), "partner_code"], top_n
    )
    partner_cols = map(
        F.expr,
        (
            "code AS partner_code",
            "description AS partner",
            "baskets AS partner_baskets",
        ),
    )
    enriched_df = matrix.products.select(*partner_cols).attach(
        matrix.products.attach(top_df, ["code"]), ["partner_code"]
    )
    return enriched_df.selectExpr(
        "description",
        "rank",
        "partner",
        "shared AS baskets",
        "shared / baskets AS confidence",
        f"shared / baskets * {matrix.baskets} / partner_baskets AS lift",
    )


def _generate_pairs(items_df: DataFrame, hot: DataFrame | None) -> DataFrame:
    if hot is None:
        # Co-partition both sides of the self-join so that they share one scan and one shuffle.
        items_df = items_df.repartition(
            shuffle_partitions(items_df.sparkSession), "invoice_no"
        )
    pairs_df = salted_join(
        items_df,
        items_df.withColumnRenamed("code", "partner_code"),
        ["invoice_no"],
        hot,
    )
    return pairs_df.selectExpr("code", "partner_code", "1L AS shared")


def _sum_pair_counts(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("code", "partner_code").agg(F.sum("shared").alias("shared"))


def _add_long_basket_counts(
    short_pairs_df: DataFrame, long_items_df: DataFrame, top_n: int
) -> DataFrame:
    """Return counts over short and long baskets for ``short_pairs_df`` and any other pair that could make the top N.

    A partner that co-occurs only in long baskets has the same count as its group. Each group therefore needs only its
    top ``top_n`` + 1 such partners (one may be the product itself), which are the rarest products of their groups.
    Each pair appears once, with the lower code first.
    """
    # Identify each product's set of invoices by a 128-bit hash.
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "invoice_no")) for seed in (0, 1))
    ).alias("baskets")
    products_df = checkpoint(long_items_df.groupBy("code").agg(fingerprint))
    rarest = Lookup.of(top_per_group(products_df, ["baskets"], ["code"], top_n + 1))
    representatives = rarest.where("rank = 1").select(
        "baskets", F.col("code").alias("group")
    )

    def compute_overlaps() -> Lookup:
        group_items_df = rarest.where("rank = 1").attach(
            long_items_df, ["code"], "left_semi"
        )
        hot_keys_df = find_hot_keys(
            group_items_df.groupBy("invoice_no").agg(
                F.pow(F.count("*"), 2).alias("work")
            ),
            ["invoice_no"],
        )
        group_counts_df = _sum_pair_counts(
            _generate_pairs(group_items_df, hot_keys_df).where("code <= partner_code")
        )
        # Emit each pair in both directions, but emit self-pairs only once.
        symmetric_expr = "stack(2, code, partner_code, nullif(partner_code, code), code) AS (group, partner_group)"
        return Lookup.of(
            group_counts_df.selectExpr(symmetric_expr, "shared AS overlap").dropna(
                subset="group"
            )
        )

    overlaps, groups = run_concurrently(
        long_items_df.sparkSession,
        compute_overlaps,
        lambda: Lookup.of(
            representatives.attach(products_df, ["baskets"]).drop("baskets")
        ),
    )
    partner_groups = groups.select(
        F.col("code").alias("partner_code"), F.col("group").alias("partner_group")
    )
    eligible_df = partner_groups.attach(
        rarest.table.select(F.col("code").alias("partner_code")), ["partner_code"]
    )
    top_partners_df = top_per_group(
        overlaps.table.join(eligible_df, "partner_group"),
        ["group"],
        [F.desc("overlap"), "partner_code"],
        top_n + 1,
    )
    long_pairs_df = lookup_join(groups.table, top_partners_df, ["group"]).where(
        "code != partner_code"
    )
    candidates_df = _sum_pair_counts(
        short_pairs_df.union(
            long_pairs_df.selectExpr(
                "least(code, partner_code)", "greatest(code, partner_code)", "0L"
            )
        )
    )
    if not (groups.fits_broadcast and overlaps.fits_broadcast):
        # Non-broadcast joins count their keys first, so stage the input to avoid recomputing the short-basket pairs.
        candidates_df = stage(candidates_df, "candidate_pairs")
    with_groups_df = partner_groups.attach(
        groups.attach(candidates_df, ["code"], "left"), ["partner_code"], "left"
    )
    with_overlaps_df = overlaps.attach(
        with_groups_df, ["group", "partner_group"], "left"
    )
    return with_overlaps_df.selectExpr(
        "code", "partner_code", "shared + zeroifnull(overlap) AS shared"
    )
