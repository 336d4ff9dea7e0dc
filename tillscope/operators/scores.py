"""RFM scores: each measure binned into quantiles across customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.ranking import with_running_totals


def quantile_scores(rfm: DataFrame, num_bins: int = 5) -> DataFrame:
    """Compute ``r_score``, ``f_score`` and ``m_score`` from 1 (worst) to ``num_bins``, and their ``rfm_code``.

    A score is 1 plus the floor of ``num_bins`` times the fraction of customers that are strictly
    worse, so ties get the same score. Only each score's lower bound is collected to the driver.
    """
    sort_keys = {
        "r_score": -F.col("recency").cast("double"),
        "f_score": F.col("frequency").cast("double"),
        "m_score": F.round("monetary", 2),
    }
    customers = rfm.select(
        "customer_id", *(sort_key.alias(name) for name, sort_key in sort_keys.items())
    )
    counts = (
        customers.unpivot([], list(sort_keys), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    thresholds = (
        with_running_totals(counts, ["merit"], ["count"], ["measure"])
        .groupBy(
            "measure",
            F.expr(f"1 + {num_bins} * count_before DIV count_total").alias("score"),
        )
        .agg(F.min("merit").alias("begins_at"))
        .collect()
    )
    scores = dict.fromkeys(sort_keys, F.lit(1))
    for measure, score, lower_bound in sorted(thresholds):
        scores[measure] = F.when(F.col(measure) >= lower_bound, score).otherwise(
            scores[measure]
        )
    return customers.withColumns(scores).withColumn(
        "rfm_code", F.concat_ws("", *sort_keys)
    )
