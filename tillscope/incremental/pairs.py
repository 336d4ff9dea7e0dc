"""Incrementally maintained basket counts for every product and product pair, with no support threshold.

Each invoice's products are also persisted, so that late-arriving lines can be joined to their basket and redelivered
lines deduplicated. Products are paired and stored as 64-bit hashes, then mapped back to descriptions at read time.
"""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.cleaning import filter_basket_lines
from tillscope.operators.joins import Lookup, find_hot_keys, salted_join
from tillscope.session import checkpoint, run_concurrently, stage, stage_with_metrics
from tillscope.sources.state import BatchStore, KeyedTable, SortedTable, StagedWrite

# A self-pair holds the basket count of a single product.
_PAIRS = KeyedTable("coded_pairs", ["code", "partner"], {"baskets": F.sum})
_ITEMS = SortedTable("coded_items", "invoice_no")
# The min and max description per code, which differ only on a hash collision.
_TEXTS = KeyedTable("product_texts", ["code"], {"text": F.min, "last_text": F.max})


def basket_cells(lines: DataFrame) -> DataFrame:
    """Apply ``filter_basket_lines`` and select the columns needed for pair counting."""
    return filter_basket_lines(lines).select("invoice_no", "description", "loaded_at")


def merge_all_pairs(
    store: BatchStore, lines: DataFrame, batch: int, **facts: Any
) -> None:
    """Upsert pair counts from one batch of ``basket_cells``. No-op if the batch is already committed."""
    if batch <= store.last_batch:
        return
    hashed_lines = lines.withColumn("code", F.xxhash64("description"))
    # Spark uses a sort-based aggregate for the min of a string column, so deduplicate to one row per product first.
    # The repartition stops the optimizer from removing the ``distinct`` as redundant.
    products = hashed_lines.select("code", "description").distinct().repartition("code")
    descriptions = _TEXTS.fold(
        products.selectExpr("code", "description AS text", "description AS last_text")
    )
    # No batch reads these tables. Staging by name is append-only, so a backlog compacts them once, in its last batch.
    pair_table, text_table = (
        (_PAIRS.name, _TEXTS.name) if facts.get("months_due") else (_PAIRS, _TEXTS)
    )
    (items, staged_items), staged_texts = run_concurrently(
        store.spark,
        lambda: with_stored_items(
            store, _ITEMS, hashed_lines.select("invoice_no", "code")
        ),
        lambda: store.stage(text_table, descriptions),
    )
    basket_costs, metrics = measure_baskets(items)
    hot_keys = find_hot_keys(
        basket_costs, ["invoice_no"], measured=(metrics["total"], metrics["highest"])
    )
    staged_pairs = store.stage(pair_table, _pair_count_deltas(items, hot_keys))
    total_baskets = store.facts.get("total_baskets", 0) + metrics["opened"]
    store.commit(
        batch,
        staged_items,
        staged_pairs,
        staged_texts,
        total_baskets=total_baskets,
        **facts
    )


def stored_pair_counts(store: BatchStore) -> DataFrame:
    """Return ``baskets`` and ``support`` for every stored pair. Fails on a hash collision instead of miscounting."""
    collision_error = F.raise_error(
        F.concat_ws(" ", F.lit("two products have one code:"), "text", "last_text")
    )
    validated_text = F.when(
        F.col("text") == F.col("last_text"), F.col("text")
    ).otherwise(collision_error)
    text_lookup = Lookup.of(
        store.read(_TEXTS).select("code", validated_text.alias("text"))
    )
    partner_lookup = text_lookup.select(
        F.col("code").alias("partner"), F.col("text").alias("partner_text")
    )
    # Non-broadcast joins first count each side's keys, so materialize to avoid re-aggregating the stored batches.
    pairs = (
        store.read(_PAIRS)
        if text_lookup.fits_broadcast
        else stage(store.read(_PAIRS), "pair_counts")
    )
    key_counts = pairs.groupBy("partner").agg(F.count("*").alias("work"))
    return partner_lookup.attach(
        text_lookup.attach(pairs, ["code"]), ["partner"], work=key_counts
    ).select(
        F.least("text", "partner_text").alias("first_product"),
        F.greatest("text", "partner_text").alias("second_product"),
        "baskets",
        (F.col("baskets") / store.facts["total_baskets"]).alias("support"),
    )


def with_stored_items(
    store: BatchStore, table: SortedTable, incoming: DataFrame
) -> tuple[DataFrame, StagedWrite]:
    """Return the full, deduplicated baskets of the invoices in ``incoming``, with an ``is_new`` flag on each item.

    New items are written only once, as a staged write. It is also returned, and committing it adds them to ``table``.
    """
    existing = incoming.limit(0)
    if store.has(table):
        invoices = incoming.select("invoice_no").distinct()
        existing = checkpoint(
            store.read_near(table, incoming).join(invoices, "invoice_no", "semi")
        )

    def union_with_existing(items: DataFrame) -> DataFrame:
        return items.withColumn("is_new", F.lit(True)).unionByName(
            existing.withColumn("is_new", F.lit(False))
        )

    merged = (
        union_with_existing(incoming)
        .groupBy(*incoming.columns)
        .agg(F.bool_and("is_new").alias("is_new"))
    )
    staged_items = store.stage(table, merged.where("is_new").drop("is_new"))
    return union_with_existing(store.rows_of(staged_items)), staged_items


def measure_baskets(items: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    """Estimate the join cost (``work``) of pairing the new items in each basket from ``with_stored_items``.

    The same pass collects the ``total`` and ``highest`` cost and the number of new baskets (``opened``) as metrics.
    """
    sizes = items.groupBy("invoice_no").agg(
        F.count("*").alias("size"), F.count_if("is_new").alias("new_items")
    )
    costs = sizes.withColumn("work", F.col("new_items").cast("double") * F.col("size"))
    return stage_with_metrics(
        costs,
        "basket_work",
        total=F.sum("work"),
        highest=F.max("work"),
        opened=count_new_baskets(sizes),
    )


def count_new_baskets(sizes: DataFrame) -> Column:
    """Return an aggregate expression that counts the baskets containing only new items."""
    return F.count_if(sizes["new_items"] == sizes["size"])


def _pair_count_deltas(items: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Compute how much the new items add to each pair's ``baskets`` count.

    No pairs are pruned, so the output is quadratic in basket size. A basket is never collected in one
    place: ``hot_keys`` are salted across tasks, and their pairs are aggregated map-side.
    """
    other_items = items.selectExpr(
        "invoice_no", "code AS other", "is_new AS other_is_new"
    )
    return (
        salted_join(items.where("is_new"), other_items, ["invoice_no"], hot_keys)
        .where("NOT other_is_new OR other <= code")
        .groupBy(
            F.least("code", "other").alias("code"),
            F.greatest("code", "other").alias("partner"),
        )
        .agg(F.count("*").alias("baskets"))
    )
