"""Build the invoice-product matrix from ``filter_basket_lines`` output. A basket is an invoice's distinct products."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.joins import Lookup
from tillscope.operators.ranking import with_row_index
from tillscope.session import (
    checkpoint_with_metrics,
    run_concurrently,
    repartition_by_row_count,
    create_local_dataframe,
    stage,
    stage_with_metrics,
)


@dataclass(frozen=True)
class BasketMatrix:
    """Sparse binary matrix whose nonzero ``cells`` are stored as (``invoice_no``, product ``code``) pairs.

    ``products`` holds each code's ``description`` and ``baskets`` count, and ``sizes`` holds each invoice's ``size``.
    Codes are assigned in ascending order of basket count, then description.
    """

    cells: DataFrame
    products: Lookup
    sizes: DataFrame
    baskets: int


def basket_items(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate lines to one row per invoice and product, giving the nonzero entries of the matrix."""
    keys = [*by, "invoice_no", "description"]
    return repartition_by_row_count(lines.select(*keys), *keys).distinct()


def count_baskets(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the baskets in each group as ``total_baskets``."""
    return lines.groupBy(*by).agg(F.count_distinct("invoice_no").alias("total_baskets"))


def count_baskets_per_product(items: DataFrame) -> DataFrame:
    """Count the ``baskets`` containing each product, given the output of ``basket_items``."""
    return items.groupBy("description").agg(F.count("*").alias("baskets"))


def build_basket_matrix(lines: DataFrame, many_passes: bool = True) -> BasketMatrix:
    """Build the matrix with integer-encoded products so that later passes do not shuffle descriptions.

    Unless ``many_passes`` is set, the encoded cells are only worth staging if the products are too many to broadcast.
    """
    items, item_metrics = stage_with_metrics(
        basket_items(lines), "basket_items", rows=F.count("*")
    )
    by_invoice = repartition_by_row_count(
        items.select("invoice_no"), "invoice_no", rows=item_metrics["rows"]
    ).groupBy("invoice_no")
    products, (sizes, basket_metrics) = run_concurrently(
        lines.sparkSession,
        lambda: Lookup.of(
            with_row_index(
                count_baskets_per_product(items), ["baskets", "description"], "code"
            )
        ),
        lambda: checkpoint_with_metrics(
            by_invoice.agg(F.count("*").alias("size")), baskets=F.count("*")
        ),
    )
    encoded_items = products.attach(
        items, ["description"], work=products.table.withColumnRenamed("baskets", "work")
    )
    cells = encoded_items.select("invoice_no", "code")
    if many_passes or not products.fits_broadcast:
        cells = stage(cells, "basket_cells")
    return BasketMatrix(cells, products, sizes, basket_metrics["baskets"])


def aggregate_quantities(lines: DataFrame) -> DataFrame:
    """Return the total ``quantity`` and number of ``lines`` per invoice and product."""
    return lines.groupBy("invoice_no", "description").agg(
        F.sum("quantity").alias("quantity"), F.count("*").alias("lines")
    )


def baskets(lines: DataFrame) -> DataFrame:
    """Return one row per invoice with its sorted ``products`` and ``basket_size``.

    This is the only operator that materializes a full basket, because its output requires it. Products are
    deduplicated map-side, so the cost per invoice scales with its distinct products rather than its lines.
    """
    products = F.sort_array(F.collect_set("description"))
    return (
        lines.groupBy("invoice_no")
        .agg(products.alias("products"))
        .withColumn("basket_size", F.size("products"))
    )


def get_top_products(items: DataFrame, limit: int) -> list[str]:
    """Return the top ``limit`` products by descending basket count, breaking ties by description."""
    return [
        row.description
        for row in count_baskets_per_product(items)
        .orderBy(F.desc("baskets"), "description")
        .take(limit)
    ]


def incidence(items: DataFrame, products: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Pivot ``basket_items`` into a boolean matrix for a short product list, and return it with its column mapping.

    Columns are named ``product_1`` and so on, since descriptions can contain arbitrary text.
    ``other_products`` counts the products in each basket that are not in the list.
    """
    column_names = [f"product_{position}" for position in range(1, len(products) + 1)]
    position = F.array_position(
        F.lit(list(products)).cast("array<string>"), F.col("description")
    )
    flags = [
        F.expr(f"bool_or(place = {index}) AS {name}")
        for index, name in enumerate(column_names, start=1)
    ]
    matrix = (
        repartition_by_row_count(
            items.select("invoice_no", position.alias("place")), "invoice_no"
        )
        .groupBy("invoice_no")
        .agg(
            *flags, F.count_if(F.col("place") == 0).cast("int").alias("other_products")
        )
    )
    column_mapping = create_local_dataframe(
        items.sparkSession,
        zip(column_names, products, strict=True),
        "column string, description string",
    )
    return matrix, column_mapping
