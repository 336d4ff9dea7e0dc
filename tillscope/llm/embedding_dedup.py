"""Near-duplicate vector detection by counting collisions on random projections (see ``projections``)."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.names import column
from tillscope.llm.components import connected_components
from tillscope.llm.projections import MATCHES_SCHEMA, MAX_DEPTH, Projections
from tillscope.llm.tables import stage_with_shuffle_cleanup
from tillscope.operators.joins import Lookup, lookup_join
from tillscope.session import shuffle_partitions

_CELL_KEYS = ("label", "width", "tree", "cell")
_TILE_KEYS = (*_CELL_KEYS, "low_block", "high_block")


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    projections: int = 48,
    block_size: int = 1024,
    seed: int = 42,
    trees_per_pass: int = 2,
) -> DataFrame:
    """Return one row per vector: its id, ``n_links``, ``component_id`` (the smallest connected id) and ``kept``.

    Vectors with the same label and dimension match if their double-precision cosine similarity is at least
    ``threshold``. There are no false positives. A pair at the threshold is found with probability at least ``recall``,
    and exact duplicates are always found. Matches are counted within tiles of about ``block_size`` vectors per side
    and never materialized as rows, so a large group of near-duplicates costs time across many tasks but no extra
    memory, and exact duplicates cost no more than one vector. Larger label groups need more trees. These are searched
    ``trees_per_pass`` at a time, which bounds the copies of each vector on local disk without affecting the result.

    A vector never matches if it is null, empty or zero, has a null or non-finite element, or has a null label.
    Without a ``label_column`` all vectors are compared. Rows with a null id are dropped, and duplicate ids keep the
    smallest (label, vector) pair. Empty input gives an empty result, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < projections < 256):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1), and projections between 1 and 255"
        )
    if min(block_size, trees_per_pass) < 1:
        raise ValueError("block_size and trees_per_pass must be 1 or more")
    search = Projections(threshold, recall, projections, seed)
    label = column(label_column) if label_column else F.lit(0)
    members_df, distinct_df = _deduplicate_vectors(
        vectors.select(
            column(id_column).cast("long"), label, column(vector_column)
        ).toDF("id", "label", "vector")
    )
    matches_df = _search_trees(distinct_df, search, block_size, trees_per_pass)

    match_counts_df = matches_df.groupBy(F.col("id").alias("first")).agg(
        F.sum("links").alias("links")
    )
    components_df = connected_components(
        matches_df.select("id", "root")
    ).withColumnRenamed("node", "first")
    matched_vectors_df = stage_with_shuffle_cleanup(
        match_counts_df.join(components_df, "first"), "linked_vectors"
    )
    component_id = F.coalesce("component", "first")
    return members_df.join(matched_vectors_df, "first", "left").select(
        F.col("id").alias(id_column),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each id with its exact-duplicate group's ``first`` id and size, and the distinct valid vectors."""
    one_per_id_df = (
        df.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("own"))
    )
    vectors_df = stage_with_shuffle_cleanup(
        one_per_id_df.select("id", "own.*"), "vectors"
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_df = vectors_df.where(
        F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    grouped_df = valid_df.groupBy("label", "vector").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    distinct_df = stage_with_shuffle_cleanup(grouped_df, "distinct_vectors")
    members_df = vectors_df.join(
        distinct_df.where("copies > 1"), ["label", "vector"], "left"
    ).select(
        "id",
        F.coalesce("first", "id").alias("first"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )
    return members_df, distinct_df.withColumnRenamed("first", "id").withColumn(
        "width", F.size("vector")
    )


def _search_trees(
    vectors: DataFrame, search: Projections, block_size: int, trees_per_pass: int
) -> DataFrame:
    """Return the matches from all tiles of all trees. Each pass skips groups with no trees left to search."""
    group_keys = ["label", "width"]
    depth = F.least(
        F.greatest(F.ceil(F.log2(F.count("*") / block_size)), F.lit(0)),
        F.lit(MAX_DEPTH),
    )
    depth_lookup = Lookup.of(
        vectors.groupBy(*group_keys).agg(depth.cast("int").alias("depth")),
        deepest=F.max("depth"),
    )
    with_depth_df = depth_lookup.attach(vectors, group_keys)
    if not depth_lookup.fits_broadcast:
        with_depth_df = stage_with_shuffle_cleanup(with_depth_df, "sized_vectors")
    num_trees_by_depth = [
        search.trees(tree_depth)
        for tree_depth in range((depth_lookup.summary["deepest"] or 0) + 1)
    ]

    def find_matches(trees: range) -> DataFrame:
        pending_df = with_depth_df.where(
            F.lit(num_trees_by_depth)[F.col("depth")] > trees.start
        )
        schema = f"{with_depth_df.schema.toDDL()}, cells array<bigint>"
        with_cells_df = pending_df.mapInArrow(
            partial(search.with_cells, trees=trees), schema
        )
        exploded_df = with_cells_df.select(
            "*", F.posexplode("cells").alias("tree", "cell")
        )
        tiles_df = _assign_tiles(
            exploded_df.withColumn("tree", F.col("tree") + trees.start), block_size
        )
        repartitioned_df = tiles_df.repartition(
            shuffle_partitions(vectors.sparkSession), *_TILE_KEYS
        )
        return stage_with_shuffle_cleanup(
            repartitioned_df.groupBy(*_TILE_KEYS).applyInArrow(
                lambda tile: search.link(tile), MATCHES_SCHEMA
            ),
            "vector_links",
        )

    passes = (
        range(start, start + trees_per_pass)
        for start in range(0, num_trees_by_depth[-1], trees_per_pass)
    )
    return reduce(DataFrame.union, map(find_matches, passes))


def _assign_tiles(vectors: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector to its tiles. Oversized cells are split into blocks, with one tile per pair of blocks."""
    oversized_cells_df = (
        vectors.groupBy(*_CELL_KEYS)
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .where("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        lookup_join(vectors, oversized_cells_df, _CELL_KEYS, "left")
        .withColumn("block", F.pmod(F.xxhash64("id"), num_blocks))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            *_CELL_KEYS,
            F.least("block", "facing").alias("low_block"),
            F.greatest("block", "facing").alias("high_block"),
            *("block", "depth", "id", "copies", "vector"),
        )
    )
