"""Choose a canonical description per stock code so that misspellings and nulls do not create duplicate products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.joins import lookup_join
from tillscope.session import checkpoint


def build_product_catalogue(lines: DataFrame) -> DataFrame:
    """Return each stock code's most frequent ``description`` (null if none), breaking ties lexicographically.

    Also includes counts of ``lines`` and distinct ``spellings``, the ``renamed_lines`` and ``filled_lines`` that
    ``repair_descriptions`` would change, and ``shared_name``, which is true if another code has the same description.
    """
    description_counts = (
        lines.where("stock_code IS NOT NULL")
        .groupBy("stock_code", "description")
        .count()
    )
    non_null_count = F.when(F.col("description").isNotNull(), F.col("count"))
    products = checkpoint(
        description_counts.groupBy("stock_code").agg(
            F.min(F.when(non_null_count > 0, F.struct(-non_null_count, "description")))[
                "description"
            ].alias("description"),
            F.sum("count").alias("lines"),
            F.count("description").alias("spellings"),
            F.zeroifnull(F.sum(non_null_count) - F.max(non_null_count)).alias(
                "renamed_lines"
            ),
            F.zeroifnull(F.sum("count") - F.sum(non_null_count)).alias("filled_lines"),
        )
    )
    duplicate_descriptions = products.groupBy("description").count().where("count > 1")
    joined = lookup_join(products, duplicate_descriptions, ["description"], "left")
    return joined.select(
        *products.columns, F.col("count").isNotNull().alias("shared_name")
    )


def repair_descriptions(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Set each line's description from the catalogue. Lines with a null or unknown stock code are unchanged."""
    joined = lookup_join(
        lines,
        catalogue.selectExpr("stock_code", "description AS _chosen"),
        ["stock_code"],
        "left",
    )
    return joined.withColumn(
        "description", F.coalesce("_chosen", "description")
    ).select(*lines.columns)
