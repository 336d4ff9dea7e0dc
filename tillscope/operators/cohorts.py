"""Cohort retention analysis, grouping customers by the month of their first purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.dates import period_start
from tillscope.session import checkpoint_with_metrics


def retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention per ``cohort``, up to the last sale in the output of ``clean_segmentation_lines``.

    ``value_per_customer`` is the cohort's cumulative spend divided by its size. Lines are aggregated by customer and
    month first, so no window partition holds more than one row per month.
    """
    month = period_start(F.col("invoice_date"), "month").alias("month")
    activity_df, metrics = checkpoint_with_metrics(
        lines.groupBy("customer_id", month)
        .agg(F.sum("total_price").alias("monetary"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"), F.sum("monetary").alias("monetary")
        ),
        last=F.max("month").cast("string"),
    )
    month_offsets = F.sequence(
        F.lit(0),
        F.round(F.months_between(F.lit(metrics["last"]).cast("date"), "cohort")).cast(
            "int"
        ),
    )
    cumulative_spend = F.sum("monetary").over(
        Window.partitionBy("cohort").orderBy("months_since")
    )
    return (
        activity_df.where("month = cohort")
        .select(
            "cohort",
            F.explode(month_offsets).alias("months_since"),
            F.col("active_customers").alias("cohort_size"),
        )
        .withColumn("month", F.add_months("cohort", "months_since"))
        .join(activity_df, ["cohort", "month"], "left")
        .withColumns(
            {name: F.zeroifnull(name) for name in ("active_customers", "monetary")}
        )
        .select(
            *("cohort", "months_since", "cohort_size", "active_customers"),
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "monetary",
            (cumulative_spend / F.col("cohort_size")).alias("value_per_customer"),
        )
    )
