"""Allocate blocks from multiple sources to shards as a full random shuffle would, using only block counts.

Each tree node is a range of shards with a block count per source. Its lower half samples its share of the blocks
without replacement. This multivariate hypergeometric sample is computed by recursively bisecting the source range.
See Sanders et al., "Efficient Parallel Random Sampling" (2018).

All randomness comes from hashing the seed with the position in the shard and source trees. Each source can therefore
reproduce its samples from the totals of its enclosing ranges, and no row or task needs to hold all sources.
Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.expressions import let
from tillscope.llm.hypergeometric import hypergeometric
from tillscope.llm.tables import stage_with_shuffle_cleanup
from tillscope.session import checkpoint, shuffle_partitions

# Repartition after this many tree levels, since each level can double the number of nodes.
_LEVELS_PER_TASK = 8


def allocate_shard_quotas(
    quotas: DataFrame, num_sources: int, num_shards: int, seed: int
) -> DataFrame:
    """Return the number of ``blocks`` per ``shard`` and source, and their start offset (``first``) in that source.

    ``quotas`` holds the ``quota`` for each ``source_number``, which must be less than ``num_sources``. Every quota is
    met exactly, the shards' offset ranges are disjoint, and shard sizes differ by at most one block.
    """
    root_columns = {
        "shard": F.lit(0),
        "shards": F.lit(num_shards),
        "first": F.lit(0).cast("long"),
    }
    nodes = _with_range_totals(quotas.where("quota > 0"), num_sources).withColumns(
        root_columns
    )
    children = F.inline(_split_node(seed))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select("source_number", children)
        if level % _LEVELS_PER_TASK == 0:
            nodes = checkpoint(
                nodes.repartition(
                    shuffle_partitions(quotas.sparkSession), "shard", "source_number"
                )
            )
    return nodes.select(
        "shard", "source_number", "first", _own(F.col("held")).alias("blocks")
    )


def _with_range_totals(quotas: DataFrame, num_sources: int) -> DataFrame:
    """Return ``held`` per source: the block totals of its enclosing ranges, from all sources down to itself."""
    ranges = quotas.withColumn(
        "height",
        F.explode(F.sequence(F.lit(0), F.lit(max(num_sources - 1, 1).bit_length()))),
    )
    ranges = ranges.withColumn("range", F.expr("shiftright(source_number, height)"))
    totals = stage_with_shuffle_cleanup(
        ranges.groupBy("height", "range").agg(F.sum("quota").alias("blocks")),
        "source_ranges",
    )
    range_totals = F.sort_array(F.collect_list("blocks"), asc=False)
    return (
        ranges.join(totals, ["height", "range"])
        .groupBy("source_number")
        .agg(range_totals.alias("held"))
    )


def _split_node(seed: int) -> Column:
    """Split a node, keeping children with blocks from the row's source. A leaf passes through as the upper child."""
    shard, num_shards, range_totals, start_offset = map(
        F.col, ("shard", "shards", "held", "first")
    )
    num_lower_shards = F.shiftright(num_shards, 1)

    def make_node(**fields: Column) -> Column:
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def make_children(lower_totals: Column) -> Column:
        upper_totals = F.zip_with(
            range_totals, lower_totals, lambda total, sampled: total - sampled
        )
        return F.array(
            make_node(
                shard=shard,
                shards=num_lower_shards,
                held=lower_totals,
                first=start_offset,
            ),
            make_node(
                shard=shard + num_lower_shards,
                shards=num_shards - num_lower_shards,
                held=upper_totals,
                first=start_offset + _own(lower_totals),
            ),
        )

    lower_capacity = F.call_function(
        "div", range_totals[0] * num_lower_shards, num_shards
    )
    lower_totals = _sample_hypergeometric(
        range_totals, lower_capacity, F.xxhash64(F.lit(seed), shard, num_shards)
    )
    return F.filter(
        let(lower_totals, make_children), lambda child: _own(child["held"]) > 0
    )


def _sample_hypergeometric(
    range_totals: Column, num_draws: Column, rng_key: Column
) -> Column:
    """Sample ``num_draws`` blocks without replacement and return the count drawn per range in ``range_totals``."""

    def sample_level(acc: Column, depth: Column) -> Column:
        range_id = F.call_function(
            "shiftright", F.col("source_number"), F.size(range_totals) - 1 - depth
        )
        is_lower = range_id % 2 == 0
        parent_total = range_totals[depth - 1]
        parent_draws = acc[depth - 1]
        lower_total = F.when(is_lower, range_totals[depth]).otherwise(
            parent_total - range_totals[depth]
        )
        lower_draws = hypergeometric(
            parent_total,
            lower_total,
            parent_draws,
            F.xxhash64(rng_key, depth, F.shiftright(range_id, 1)),
        )
        return F.array_append(
            acc,
            let(
                lower_draws,
                lambda count: F.when(is_lower, count).otherwise(parent_draws - count),
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.size(range_totals) - 1), F.array(num_draws), sample_level
    )


def _own(range_totals: Column) -> Column:
    return F.element_at(range_totals, -1)
