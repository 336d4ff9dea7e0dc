"""Feature selection by chi-squared scores that treat feature values as counts.

A feature's score is the sum over classes of (O - E)^2 / E, where O is its total in the class and E its
overall total times the class's share of rows. Spark's built-in selector instead tests the contingency
table of distinct values, and selects different features.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillscope.errors import require_columns
from tillscope.functions.names import column, quoted
from tillscope.operators.joins import Lookup, lookup_join
from tillscope.session import checkpoint, checkpoint_with_metrics

# Scores within this tolerance of the lowest selected score count as ties.
_TIE_TOLERANCE = 1e-6


def has_nonnegative_features(features: Sequence[str]) -> Column:
    """Check whether every feature is finite and non-negative."""
    return F.expr(
        " AND ".join(
            f"{name} >= 0 AND {name} < double('infinity')"
            for name in map(quoted, features)
        )
    )


def is_usable(features: Sequence[str], label: str) -> Column:
    """Check whether a row has a non-null label and satisfies ``has_nonnegative_features``."""
    return column(label).isNotNull() & has_nonnegative_features(features)


def filter_usable_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return the rows that are valid for fitting feature selection and principal components."""
    return require_columns(df, [*features, label]).where(is_usable(features, label))


def with_validation_errors(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Add ``null_columns`` and ``negative_columns``: comma-separated names of the columns that fail each check."""
    return df.withColumns(
        {
            "null_columns": F.concat_ws(
                ",",
                *(F.when(column(name).isNull(), name) for name in (*features, label)),
            ),
            "negative_columns": F.concat_ws(
                ",", *(F.when(column(name) < 0, name) for name in features)
            ),
        }
    )


def summarize_validation_errors(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return the ``responses`` count, ``share`` and ``usable`` flag for each combination of validation errors."""
    error_groups = with_validation_errors(df, features, label).groupBy(
        "null_columns", "negative_columns"
    )
    counts, metrics = checkpoint_with_metrics(
        error_groups.agg(F.count("*").alias("responses")), total=F.sum("responses")
    )
    return counts.withColumns(
        {
            "share": F.col("responses") / F.lit(metrics["total"]),
            "usable": F.concat("null_columns", "negative_columns") == "",
        }
    )


def class_totals(
    valid_df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``rows`` and each feature's total per class: the sufficient statistics for the scores."""
    totals = [F.sum(column(name).cast("double")).alias(name) for name in features]
    return valid_df.groupBy(*by, label).agg(F.count("*").alias("rows"), *totals)


def rank_features(
    totals: DataFrame, features: Sequence[str], top_n: int = 2, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and each feature's ``score``, ``rank`` and ``selected`` flag from ``class_totals``.

    An all-zero feature has a null score and ranks last. Ties are broken in favour of the later feature.
    """
    classes = checkpoint(
        totals.select(*by, "rows", F.array(*map(column, features)).alias("observed"))
    )
    indices = range(len(features))
    feature_totals = F.array(
        *(F.expr(f"sum(observed[{index}])") for index in indices)
    ).alias("overall")

    def build_score_struct(index: int) -> Column:
        # Compare O and E scaled by n, before any division, so rounding error cannot break a tie at zero.
        expected = f"overall[{index}] * rows"
        terms = f"try_divide(pow(observed[{index}] * all_rows - {expected}, 2), {expected} * all_rows)"
        return F.expr(f"struct(sum({terms}) AS score, {index} AS place)")

    ranking = F.sort_array(F.array(*map(build_score_struct, indices)), asc=False)
    return (
        lookup_join(
            classes,
            classes.groupBy(*by).agg(feature_totals, F.sum("rows").alias("all_rows")),
            by,
        )
        .groupBy(*by)
        .agg(F.expr("coalesce(sum(rows), 0) AS n"), ranking.alias("ranking"))
        .select(*by, "n", F.posexplode("ranking").alias("ahead", "entry"))
        .withColumn("feature", F.get(F.lit(list(features)), F.col("entry.place")))
        .selectExpr(
            *by,
            "feature",
            "n",
            "entry.score",
            "ahead + 1 AS rank",
            f"ahead < {top_n} AS selected",
        )
    )


def score_features(
    valid_df: DataFrame, features: Sequence[str], label: str, top_n: int = 2
) -> list[Row]:
    """Return each feature's ``n``, ``score`` and ``selected`` in column order. Supports arbitrary column names."""
    aliases = [f"feature_{index}" for index in range(len(features))]
    aliased_df = valid_df.select(*map(column, (label, *features))).toDF(
        "label", *aliases
    )
    ranked = rank_features(
        class_totals(aliased_df, aliases, "label"), aliases, top_n
    ).collect()
    return sorted(ranked, key=lambda row: aliases.index(row.feature))


def score_sparse_features(
    observed_counts: DataFrame,
    class_counts: DataFrame,
    feature: str,
    label: str,
    top_n: int,
) -> DataFrame:
    """Score any number of binary features given in long format.

    ``observed_counts`` has the non-zero ``observed`` row count per feature and class, and ``class_counts``
    has each class's ``rows``. The score equals the sum of O^2 / E minus the feature's total, so zero counts
    can be omitted. The result has each feature's ``total``, ``score`` and ``selected``, ties included.
    """
    class_lookup = Lookup.of(class_counts, all_rows=F.sum("rows"))
    weighted_sum_squares = F.expr(
        "sum(pow(observed, 2) / rows) / sum(observed)"
    ) * F.lit(class_lookup.summary["all_rows"])
    scores = checkpoint(
        class_lookup.attach(observed_counts, [label])
        .groupBy(feature)
        .agg(
            F.sum("observed").alias("total"),
            F.greatest(weighted_sum_squares - F.sum("observed"), F.lit(0.0)).alias(
                "score"
            ),
        )
    )
    cutoff_score = (
        scores.select("score")
        .orderBy(F.desc("score"))
        .limit(top_n)
        .agg(F.min("score"))
        .scalar()
    )
    return scores.withColumn(
        "selected", F.col("score") >= cutoff_score - _TIE_TOLERANCE
    )
