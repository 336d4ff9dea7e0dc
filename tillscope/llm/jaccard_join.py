"""Exact Jaccard self-join on word shingles, by partitioning the universe of shingles (see ``set_segments``).

1. Deduplicate identical sets.
2. Count segment signatures and prune every set with more unique segments than a match could differ in.
   This eliminates most of a corpus, leaving only the *candidate* sets.
3. Build an inverted index of their segments and one-deletion neighbourhoods. For each set, use the actual posting
   list lengths to select the cheapest probes that are still guaranteed to find all its matches.
4. Verify each set against one *anchor*, the most central set that it found. This merges a group of near duplicates
   of any size into one component with one comparison per member.
5. Verify all remaining candidate pairs that span different components, in tiles of bounded size.

Candidate pairs are never materialized as rows, and posting lists are never truncated.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.names import column
from tillscope.llm.batches import make_text_udf
from tillscope.llm.components import connected_components
from tillscope.llm.expressions import document_key, temp_column_names
from tillscope.llm.set_segments import (
    SIGNATURE_OWNER_SCHEMA,
    INDEX_ENTRY_SCHEMA,
    EDGE_SCHEMA,
    PROFILE_SCHEMA,
    Segmentation,
)
from tillscope.llm.tables import stage_with_shuffle_cleanup
from tillscope.operators.joins import lookup_join


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 2**20,
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``threshold``, compared
    using integer arithmetic. Every edge is found and verified on the actual words; only identical sets are matched by
    hash. ``block_bytes`` is the approximate maximum text size on each side of a tile and does not affect the result.

    Null texts and texts without words have no shingles and match nothing. Long texts are not truncated. Ids must be
    integers. Rows with a null id are dropped, and rows with the same id are treated as one document, using the text
    with the lowest hash. Empty input gives an empty result, and other columns are ignored.
    """
    if not 0.1 <= threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie between 0.1 and 1, and shingle_words be 1 or more"
        )
    segmentation = Segmentation(
        Fraction(threshold).limit_denominator(10**6), shingle_words
    )
    texts = (
        docs.select(
            column(id_column).cast("long").alias("doc"),
            column(text_column).cast("string").alias("text"),
        )
        .where("doc IS NOT NULL")
        .withColumn("text_hash", F.xxhash64("text"))
    )
    profiles = _group_identical_sets(texts, segmentation)
    candidates = _filter_candidates(texts, profiles, segmentation)
    index = _build_inverted_index(candidates, segmentation)
    probes = stage_with_shuffle_cleanup(
        _select_cheapest_probes(_candidate_probes(index)), "probes"
    )

    def verify_candidates(routed_sets: DataFrame) -> DataFrame:
        tiles = _assign_tiles(routed_sets, candidates, block_bytes).groupBy(
            "site", "tile_row", "tile_column"
        )
        return tiles.applyInArrow(lambda tile: segmentation.verify(tile), EDGE_SCHEMA)

    anchor_components = connected_components(
        verify_candidates(_route_to_anchors(probes))
    )
    remaining_edges = verify_candidates(
        _route_unresolved_buckets(index, probes, anchor_components)
    )
    components = connected_components(
        remaining_edges.union(anchor_components)
    ).withColumnRenamed("node", "first")
    return profiles.join(components, "first", "left").select(
        F.col("doc").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``jaccard_components``, preserving all columns.

    Rows with a null id and documents without words match nothing, so they are all kept. Rows with the same id are
    deduplicated to the one with the lowest text hash.
    """
    (key_column,) = temp_column_names(docs, "doc")
    keyed_docs = docs.withColumn(key_column, column(id_column).cast("long"))
    components = jaccard_components(
        keyed_docs, threshold, shingle_words, key_column, text_column
    )
    drop_ids = components.where(F.col(key_column) != F.col("component_id")).select(
        key_column
    )
    repeated_ids = stage_with_shuffle_cleanup(
        keyed_docs.groupBy(key_column)
        .count()
        .where(F.col(key_column).isNotNull() & (F.col("count") > 1)),
        "repeated_ids",
    )
    unique_rows = lookup_join(
        keyed_docs,
        drop_ids.union(repeated_ids.select(key_column)),
        [key_column],
        "anti",
    ).select(*map(column, docs.columns))
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_groups = lookup_join(
        keyed_docs,
        repeated_ids.select(key_column).subtract(drop_ids),
        [key_column],
        "semi",
    ).groupBy(key_column)
    deduplicated = repeated_groups.agg(
        F.min_by(
            F.struct(*map(column, docs.columns)), document_key(id_column, text_column)
        ).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _group_identical_sets(texts: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Return each document's profile and ``first``, the smallest id with the same set (its own if the set is empty)."""
    profiled = texts.select(
        "doc",
        "text_hash",
        make_text_udf(segmentation.profiles, PROFILE_SCHEMA)("text").alias("profile"),
    )
    deduplicated = profiled.groupBy("doc").agg(
        F.min(F.struct("text_hash", "profile")).alias("own")
    )
    profiles = stage_with_shuffle_cleanup(
        deduplicated.select("doc", "own.text_hash", "own.profile.*"), "set_profiles"
    )
    groups = (
        profiles.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc").alias("first"), F.count("*").alias("sets"))
    )
    canonical_ids = stage_with_shuffle_cleanup(
        groups.where("sets > 1").drop("sets"), "equal_sets"
    )
    return profiles.join(canonical_ids, "digest", "left").withColumn(
        "first", F.coalesce("first", "doc")
    )


def _filter_candidates(
    texts: DataFrame, profiles: DataFrame, segmentation: Segmentation
) -> DataFrame:
    """Return the texts of the sets that pass the unique-segment filter, with their remaining bands in ``visits``.

    A low ``rank`` indicates a central set, meaning one with few unique segments.
    """
    unique_counts = (
        texts.select("text_hash", "text")
        .mapInArrow(segmentation.census, SIGNATURE_OWNER_SCHEMA)
        .groupBy("signature")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .where("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("alone"))
    )
    rank = F.shiftleft(
        F.expr("zeroifnull(alone) * 1024 DIV (slack + 1)"), 32
    ) + F.shiftrightunsigned("text_hash", 32)
    candidate_bands = (
        profiles.where("doc = first")
        .select("doc", "text_hash", F.inline("bands"))
        .withColumn("owner", F.col("text_hash").bitwiseXOR(F.col("guest").cast("long")))
        .join(unique_counts, "owner", "left")
        .where("zeroifnull(alone) <= slack")
        .groupBy("doc", "text_hash")
        .agg(F.collect_list(F.struct("guest", rank.alias("rank"))).alias("visits"))
    )
    candidates = lookup_join(
        texts,
        stage_with_shuffle_cleanup(candidate_bands, "unclear_sets"),
        ["doc", "text_hash"],
    ).dropDuplicates(["doc"])
    return stage_with_shuffle_cleanup(
        candidates.select(
            "doc", "visits", "text", F.octet_length("text").alias("bytes")
        ),
        "contested_sets",
    )


def _build_inverted_index(
    candidates: DataFrame, segmentation: Segmentation
) -> DataFrame:
    """Return the index entries that share a signature, each with the lengths of that signature's two posting lists.

    For a host (an indexed set), a whole segment uses its signature as the ``bucket`` key, and a one-deletion variant
    uses the signature's bitwise complement. Variants never need to be compared with each other, so those that match
    no whole segment are dropped. The ``pivot`` is the most central host in either posting list.
    """
    candidate_bands = candidates.select("doc", F.inline("visits"), "text")
    segments = candidate_bands.mapInArrow(
        partial(segmentation.entries, deletions=False), INDEX_ENTRY_SCHEMA
    )
    whole_signatures = stage_with_shuffle_cleanup(
        segments.select("signature").distinct(), "whole_segments"
    )
    all_entries = candidate_bands.mapInArrow(
        partial(segmentation.entries, deletions=True), INDEX_ENTRY_SCHEMA
    )
    entries = stage_with_shuffle_cleanup(
        all_entries.join(whole_signatures.hint("shuffle_hash"), "signature", "semi"),
        "segment_entries",
    )

    is_whole = F.col("whole")
    is_host = ~F.col("guest")
    signature = F.col("signature")
    posting_stats = entries.groupBy("signature").agg(
        F.count("*").alias("entries"),
        F.count_if(is_host & is_whole).alias("whole_hosts"),
        F.count_if(is_host & ~is_whole).alias("near_hosts"),
        F.min_by("doc", F.when(is_host, F.col("rank"))).alias("pivot"),
    )
    shared_signatures = stage_with_shuffle_cleanup(
        posting_stats.where("entries > 1 AND pivot IS NOT NULL").drop("entries"),
        "segment_lists",
    )
    bucket = F.when(is_whole, signature).otherwise(F.bitwise_not(signature))
    return stage_with_shuffle_cleanup(
        entries.join(shared_signatures, "signature"), "segment_index"
    ).withColumn("bucket", bucket)


def _candidate_probes(index: DataFrame) -> DataFrame:
    """Return every ``bucket`` in which a set could find a match, with the probe's ``step`` and ``cost``.

    Step 1 looks up a segment among the whole segments. Step 2 looks it up among the one-deletion variants, and looks
    up its own variants among the whole segments.
    """
    is_whole = F.col("whole")
    common_columns = ["doc", "guest", "segment", "spare", "pivot"]
    whole_probes = index.select(
        *common_columns,
        F.when(is_whole, 1).otherwise(2).alias("step"),
        F.col("signature").alias("bucket"),
        (F.col("whole_hosts") - (is_whole & ~F.col("guest")).cast("long")).alias(
            "cost"
        ),
    )
    deletion_probes = index.where(is_whole).select(
        *common_columns, F.lit(2), F.bitwise_not("signature"), "near_hosts"
    )
    return whole_probes.union(deletion_probes).where("cost > 0")


def _select_cheapest_probes(probes: DataFrame) -> DataFrame:
    """Drop each set's ``spare`` most expensive steps and return the probes of the remaining steps.

    A segment's second step depends on its first. If the second is cheaper, both are assigned their mean cost so that
    they sort together. Steps with no possible matches have no rows here and count as selected at zero cost.
    """
    step1_cost, step2_cost = (
        F.sum(F.when(F.col("step") == step, F.col("cost")).otherwise(0))
        for step in (1, 2)
    )
    costs = {
        1: F.least(2 * step1_cost, step1_cost + step2_cost),
        2: F.greatest(2 * step2_cost, step1_cost + step2_cost),
    }
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            cost.alias("price"),
            F.collect_list(
                F.when(F.col("step") == step, F.struct("bucket", "pivot"))
            ).alias("lookups"),
        )
        for step, cost in costs.items()
    ]
    cost_desc_window = Window.partitionBy("doc", "guest").orderBy(
        F.desc("price"), "segment", F.desc("step")
    )
    return (
        probes.repartition("doc", "guest")
        .groupBy("doc", "guest", "segment", "spare")
        .agg(F.array(*steps).alias("steps"))
        .select("doc", "guest", "segment", "spare", F.inline("steps"))
        .withColumn("place", F.row_number().over(cost_desc_window))
        .where("place > spare")
        .select("doc", F.inline("lookups"))
    )


def _route_to_anchors(probes: DataFrame) -> DataFrame:
    """Assign each set and its anchor, the most frequent pivot in its probes, to the same ``site`` grouping key."""
    anchors = (
        probes.where("doc != pivot")
        .groupBy("doc")
        .agg(F.mode("pivot", deterministic=True).alias("site"))
    )
    routed_sets = anchors.select(
        "site", F.explode(F.array("doc", "site")).alias("doc")
    ).distinct()
    return routed_sets.selectExpr(
        "site",
        "doc",
        "doc != site AS probing",
        "doc AS class",
        "array(site) AS buckets",
    )


def _route_unresolved_buckets(
    index: DataFrame, probes: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign the hosts and probing sets of each bucket that still spans multiple components to one ``site``.

    Buckets whose most central hosts are in the same component share a site, so a text is shuffled there only once.
    """
    hosts = index.where("NOT guest").select(
        "bucket", "doc", "rank", F.lit(False).alias("probing")
    )
    hits = hosts.union(probes.select("bucket", "doc", F.lit(None), F.lit(True)))
    labelled = hits.join(components.toDF("doc", "class"), "doc", "left").withColumn(
        "class", F.coalesce("class", "doc")
    )
    labelled = stage_with_shuffle_cleanup(labelled, "labelled_hits")
    is_unresolved = F.bool_or("probing") & (F.min("class") != F.max("class"))
    buckets = labelled.groupBy("bucket").agg(
        F.min_by("class", "rank").alias("site"), is_unresolved.alias("open")
    )
    routed_sets = labelled.join(
        stage_with_shuffle_cleanup(buckets.where("open"), "open_buckets"), "bucket"
    )
    return routed_sets.groupBy("site", "doc", "probing", "class").agg(
        F.collect_list("bucket").alias("buckets")
    )


def _assign_tiles(
    routed_sets: DataFrame, candidates: DataFrame, block_bytes: int
) -> DataFrame:
    """Split each site's probing sets and hosts into blocks, and replicate their texts across their tile row or column.

    Sets in the site's own component get negative block ids. No tile is created for two negative blocks, since their
    sets are already connected.
    """
    sized_sets = stage_with_shuffle_cleanup(
        routed_sets.join(candidates.select("doc", "bytes"), "doc"), "site_visitors"
    )
    is_probe = F.col("probing")
    in_site_component = F.col("class") == F.col("site")
    conditions = {
        "rows_in": is_probe & in_site_component,
        "rows_out": is_probe & ~in_site_component,
        "cols_in": ~is_probe & in_site_component,
        "cols_out": ~is_probe & ~in_site_component,
    }
    block_counts = sized_sets.groupBy("site").agg(
        *(
            F.ceil(F.sum(cond.cast("long") * F.col("bytes")) / block_bytes).alias(name)
            for name, cond in conditions.items()
        )
    )
    block_index = F.pmod(
        F.xxhash64("doc"),
        F.coalesce(*(F.when(cond, F.col(name)) for name, cond in conditions.items())),
    )
    block_id = F.when(in_site_component, -1 - block_index).otherwise(block_index)
    opposite_start = (
        F.when(in_site_component, 0)
        .when(is_probe, -F.col("cols_in"))
        .otherwise(-F.col("rows_in"))
    )
    opposite_stop = F.when(is_probe, F.col("cols_out")).otherwise(F.col("rows_out"))
    return (
        sized_sets.join(stage_with_shuffle_cleanup(block_counts, "site_blocks"), "site")
        .where(opposite_start < opposite_stop)
        .withColumn("facing", F.explode(F.sequence(opposite_start, opposite_stop - 1)))
        .select(
            "site",
            F.when(is_probe, block_id).otherwise(F.col("facing")).alias("tile_row"),
            F.when(is_probe, F.col("facing")).otherwise(block_id).alias("tile_column"),
            *("doc", "probing", "class", "buckets"),
        )
        .join(candidates.select("doc", "text"), "doc")
    )
