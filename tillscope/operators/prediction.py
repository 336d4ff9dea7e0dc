"""Nearest-centroid classification, as a simple measure of how predictive a set of features is."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.kernels import as_matrix, nearest_anchors
from tillscope.session import checkpoint_with_metrics, stage


def predict_by_nearest_class(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    block_size: int = 65_536,
) -> DataFrame:
    """Add the ``predicted`` class to ``test_df``: the one with the nearest training mean. Ties go to the lowest label.

    Supports any number of classes. The means are broadcast in blocks of about ``block_size``, and each row keeps its
    best match across blocks. The test rows are never shuffled.
    """
    means_df = train_df.groupBy(F.col(label_col).alias("label")).agg(
        F.array(*map(F.avg, features)).alias("mean")
    )
    means_df, metrics = checkpoint_with_metrics(means_df, classes=F.count("*"))
    num_blocks = -(-metrics["classes"] // block_size)
    match_type = f"struct<distance: double, label: {means_df.schema['label'].dataType.simpleString()}>"
    scored_df = test_df.withColumn("_best", F.lit(None).cast(match_type))
    for block in range(num_blocks):
        match = _nearest_mean(
            F.array(*features),
            means_df.where(F.pmod(F.hash("label"), num_blocks) == block),
            match_type,
        )
        scored_df = (stage(scored_df, "scored") if block else scored_df).withColumn(
            "_best", F.least("_best", match)
        )
    return scored_df.select(*test_df.columns, F.col("_best.label").alias("predicted"))


def _nearest_mean(point: Column, means_df: DataFrame, match_type: str) -> Column:
    broadcast_means = means_df.sparkSession.sparkContext.broadcast(
        means_df.toArrow().sort_by("label")
    )

    @F.arrow_udf(match_type)
    def find_nearest(points: pa.Array) -> pa.Array:
        indices, sq_dists = nearest_anchors(
            as_matrix(points), as_matrix(broadcast_means.value["mean"])
        )
        labels = broadcast_means.value["label"].take(indices).combine_chunks()
        return pa.StructArray.from_arrays([sq_dists, labels], ["distance", "label"])

    return find_nearest(point) if len(broadcast_means.value) else F.lit(None)


def confusion(predictions_df: DataFrame, label_col: str) -> DataFrame:
    """Return the confusion matrix as a count of ``rows`` for each pair of true and ``predicted`` classes."""
    return predictions_df.groupBy(label_col, "predicted").agg(
        F.count("*").alias("rows")
    )


def accuracy(confusion_df: DataFrame, label_col: str) -> DataFrame:
    """Aggregate a ``confusion`` table into a single row with the total ``rows`` and overall ``accuracy``."""
    num_correct = F.sum(
        F.when(F.col(label_col) == F.col("predicted"), F.col("rows")).otherwise(0)
    )
    return confusion_df.agg(
        F.sum("rows").alias("rows"),
        F.try_divide(num_correct, F.sum("rows")).alias("accuracy"),
    )
