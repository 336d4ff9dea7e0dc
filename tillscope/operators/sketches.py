"""Sketches with bounded size and known error, for datasets too large to aggregate exactly."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.names import quoted
from tillscope.functions.numeric import is_finite
from tillscope.operators.joins import lookup_join
from tillscope.operators.statistics import QUARTILES, fence_side, with_fences

# 2**15 HyperLogLog registers give a relative standard error of 0.6%.
_REGISTER_BITS = 15
# A frequent-items sketch's maximum count error is this factor * row count / number of tracked items.
_FREQUENT_ITEMS_ERROR = 3.5


def find_heavy_hitters(
    df: DataFrame, item_col: str, by: Sequence[str], share: float, error: float
) -> DataFrame:
    """Return items in at least ``share`` of a group's rows, with a count ``estimate`` and the exact group ``total``.

    Estimates are off by at most ``total * error / 2``, so no item below ``share - error`` is returned.
    Each task shuffles one sketch per group, regardless of the number of rare items.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    num_tracked = math.ceil(2 * _FREQUENT_ITEMS_ERROR / error)
    k = math.ceil(1 / (share - error))
    top_k = F.expr(f"approx_top_k({quoted(item_col)}, {k}, {max(num_tracked, k)})")
    return (
        df.groupBy(*by)
        .agg(top_k.alias("top"), F.count("*").alias("total"))
        .select(*by, F.inline("top").alias(item_col, "estimate"), "total")
        .where(F.col("estimate") >= (share - error / 2) * F.col("total"))
    )


def build_distinct_sketches(
    df: DataFrame, by: Sequence[str], sketch_cols: Mapping[str, str]
) -> DataFrame:
    """Count ``lines`` and build mergeable HLL sketches per group. ``sketch_cols`` maps output to source columns."""
    sketches = [
        F.hll_sketch_agg(source, _REGISTER_BITS).alias(name)
        for name, source in sketch_cols.items()
    ]
    return df.groupBy(*by).agg(F.count("*").alias("lines"), *sketches)


def roll_up_sketches(
    sketches_df: DataFrame, by: Sequence[str], sketch_cols: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts for every subset of ``by``, using only the output of ``build_distinct_sketches``.

    ``level`` concatenates the names of a row's grouping keys, or is ``all`` for the grand total.
    """
    grouping_level = F.concat_ws(
        "_", *(F.when(F.grouping(key) == 0, key) for key in by)
    )
    return (
        sketches_df.cube(*by)
        .agg(
            F.when(grouping_level == "", "all")
            .otherwise(grouping_level)
            .alias("level"),
            F.sum("lines").alias("lines"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ),
        )
        .select("level", *by, "lines", *sketch_cols)
    )


def approximate_box_summary(
    df: DataFrame, value_col: str, by: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Compute box plot statistics with quartile ranks accurate to ``rank_error``, without shuffling raw values.

    ``n``, ``minimum`` and ``maximum`` are exact, and so is ``outliers`` for the quartiles returned.
    """
    values_df = df.where(is_finite(F.col(value_col))).select(
        *by, F.col(value_col).cast("double").alias("value")
    )
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    quartiles_df = values_df.groupBy(*by).agg(
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES))
    )
    return (
        lookup_join(values_df, with_fences(quartiles_df), by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("minimum"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.max("value").alias("maximum"),
            F.count(fence_side(F.col("value"))).alias("outliers"),
        )
    )
