"""Direct closed itemset mining: products that always sell together produce one row instead of one per subset.

A closed itemset is extended by one higher code, then replaced by its closure: every code common to all its baskets. If the
closure adds a lower code, the same itemset is reachable by another path, so the duplicate is pruned. See Uno et al.,
"An Efficient Algorithm for Enumerating Closed Patterns in Transaction Databases" (2004).
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.itemsets import CodedBaskets, encode_baskets
from tillscope.operators.joins import Lookup
from tillscope.session import checkpoint

# A candidate is a closed or empty itemset extended by one code.
_CANDIDATE_KEYS = ["parent", "added"]


def mine_closed_itemsets(lines: DataFrame, min_support: float) -> DataFrame:
    """Return each closed frequent ``itemset`` in the output of ``filter_basket_lines``, with its ``support``.

    An itemset is closed if no superset has the same ``baskets`` count, and ``maximal`` if no superset is frequent.
    """
    encoded = encode_baskets(lines, min_support)
    closed_df = encoded.decode(reduce(DataFrame.union, _mine_closed_codes(encoded)))
    return closed_df.select(
        "itemset", "baskets", F.expr("baskets / total_baskets AS support"), "maximal"
    )


def _mine_closed_codes(encoded: CodedBaskets) -> Iterator[DataFrame]:
    """Yield closed itemsets level by level. A frontier row represents ``weight`` baskets with ``parent`` and ``rest``."""
    frontier_df = encoded.baskets.selectExpr(
        "slice(codes, 1, 0) AS parent", "codes AS rest", "needed", "weight"
    )
    frontier_df = encoded.spread(
        frontier_df.withColumn("added", F.explode("rest")), "added"
    )
    can_extend = F.array_max("optional") > F.col("added")
    while True:
        closures = Lookup.of(
            _compute_closures(frontier_df), growing=F.count_if(can_extend)
        )
        yield closures.table.selectExpr(
            "codes", "baskets", "size(optional) = 0 AS maximal"
        )
        if not closures.summary["growing"]:
            return
        remaining_codes = F.array_intersect("rest", "optional").alias("rest")
        grouped = (
            closures.where(can_extend)
            .attach(frontier_df, _CANDIDATE_KEYS)
            .groupBy("codes", "added", remaining_codes, "needed")
        )
        frontier_df = checkpoint(
            grouped.agg(F.sum("weight").alias("weight"))
        ).selectExpr(
            "codes AS parent",
            "rest",
            "needed",
            "weight",
            "explode(filter(rest, code -> code > added)) AS added",
        )


def _compute_closures(frontier_df: DataFrame) -> DataFrame:
    """Return each frequent candidate's closure as ``codes``, and its frequent one-code extensions as ``optional``."""
    return (
        frontier_df.withColumn("code", F.explode("rest"))
        .groupBy(*_CANDIDATE_KEYS, "needed", "code")
        .agg(F.sum("weight").alias("together"))
        .where("together >= needed")
        .groupBy(*_CANDIDATE_KEYS)
        .agg(
            F.max("together").alias("baskets"),
            F.collect_list(F.struct("code", "together")).alias("met"),
        )
        .withColumn(
            "implied", F.expr("filter(met, other -> other.together = baskets).code")
        )
        .where("array_min(implied) = added")
        .withColumn("codes", F.sort_array(F.concat("parent", "implied")))
        .select(
            *_CANDIDATE_KEYS,
            "codes",
            "baskets",
            F.array_except("met.code", "implied").alias("optional")
        )
    )
