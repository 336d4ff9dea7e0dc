"""Feature reduction for labelled questionnaires: chi-squared feature selection and PCA."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillscope.errors import require_columns
from tillscope.functions.dates import timestamp_literal
from tillscope.functions.names import normalize_name, column
from tillscope.functions.text import parse_number
from tillscope.operators.components import (
    ComponentModel,
    component_names,
    fit_components,
    project,
)
from tillscope.operators.prediction import accuracy, confusion, predict_by_nearest_class
from tillscope.operators.selection import (
    has_nonnegative_features,
    is_usable,
    score_features,
    filter_usable_rows,
    with_validation_errors,
)
from tillscope.session import run_concurrently, create_local_dataframe
from tillscope.sources.inputs import (
    Source,
    open_source,
    infer_numeric_types,
    with_row_id,
)
from tillscope.sources.models import load_model, save_model
from tillscope.sources.storage import write_json, write_table
from tillscope.sources.tables import HEALTH_FEATURES, HEALTH_LABEL

_log = logging.getLogger(__name__)

KEY = "response_id"


@dataclass(frozen=True)
class ReductionResult:
    """Persisted outputs of ``run_reduction``. ``report`` holds the selected features, variance ratios and a preview.

    ``features`` holds each feature's score and loadings, and is empty if no input row was valid.
    """

    reduced: DataFrame
    features: DataFrame
    quarantine: DataFrame
    report: dict


def run_reduction(
    spark: SparkSession,
    source: Source,
    output: str,
    label: str = HEALTH_LABEL,
    keep: int = 2,
    components: int = 2,
    features: Sequence[str] | None = None,
    keys: Sequence[str] | None = None,
    text_label: bool = False,
) -> ReductionResult:
    """Select the top ``keep`` features for ``label`` and project all features onto ``components`` principal axes.

    ``features`` defaults to all numeric columns except ``keys`` and the label. Without keys, rows are identified by
    ``response_id``, or by read order. Numeric labels in CSV files are parsed as numbers unless ``text_label`` is set.

    Writes ``reduced``, ``features``, ``quarantine`` (rows with a null or negative feature or no label),
    ``components.json`` and ``report.json`` under ``output``.
    """
    df = _align_column_names(
        open_source(spark, source), [*(keys or [KEY]), label, *(features or ())]
    )
    df = infer_numeric_types(
        require_columns(df, [*(keys or ()), *(features or ()), label]),
        [label] * text_label,
    )
    df, keys = (df, keys) if keys else (with_row_id(df, KEY), [KEY])
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    features = [
        name for name in features or numeric_columns if name not in (*keys, label)
    ]
    if not (1 <= keep <= len(features) and 1 <= components <= len(features)):
        raise ValueError(f"keep and components must lie between 1 and {len(features)}")

    parsed_columns = {
        name: parse_number(column(name).cast("string"))
        for name in features
        if name not in numeric_columns
    }
    parsed_df = df.select(*map(column, (*keys, *features, label))).withColumns(
        parsed_columns
    )
    valid_df = filter_usable_rows(parsed_df, features, label)
    invalid_df = with_validation_errors(
        parsed_df.where(~is_usable(features, label).eqNullSafe(True)), features, label
    )
    scores, model, quarantine_df = run_concurrently(
        spark,
        lambda: score_features(valid_df, features, label, keep),
        lambda: fit_components(valid_df, features),
        lambda: write_table(invalid_df, output, "quarantine"),
    )

    selected_features = [
        name for name, row in zip(features, scores, strict=True) if row.selected
    ]
    component_columns = component_names(components)
    selected_columns = F.lit(selected_features).alias("kept_features"), F.array(
        *map(column, selected_features)
    ).alias("kept_values")
    projected_df = project(valid_df, features, model, components).select(
        *map(column, (*keys, label)), *selected_columns, *component_columns
    )
    reduced_df, features_df = run_concurrently(
        spark,
        lambda: write_table(projected_df, output, "reduced"),
        lambda: write_table(
            _feature_table(spark, features, scores, model, components),
            output,
            "features",
        ),
    )
    preview_rows = (
        reduced_df.select(*map(column, keys), *component_columns)
        .orderBy(*map(column, keys))
        .take(2)
    )
    report = {
        "kept_features": selected_features,
        "variance_ratios": model.variance_ratios[:components],
        "preview": [row.asDict() for row in preview_rows],
    }
    _log.info(
        "kept %(kept_features)s; the components explain %(variance_ratios)s; first rows: %(preview)s",
        report,
    )
    save_model(spark, model, f"{output}/components.json")
    write_json(spark, f"{output}/report.json", report)
    return ReductionResult(reduced_df, features_df, quarantine_df, report)


def _align_column_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns to the spelling used in ``names``, matching on normalized names."""
    columns_by_normalized_name = {
        normalize_name(name): name for name in reversed(df.columns)
    }
    target_names = (
        name
        for name in names
        if name not in df.columns and normalize_name(name) in columns_by_normalized_name
    )
    return df.withColumnsRenamed(
        {
            columns_by_normalized_name[normalize_name(name)]: name
            for name in target_names
        }
    )


def _feature_table(
    spark: SparkSession,
    features: Sequence[str],
    scores: Sequence[Row],
    model: ComponentModel,
    components: int,
) -> DataFrame:
    ratios = model.variance_ratios[:components] or [None] * components
    rows = [
        (name, row.n, row.score, row.selected, *loadings, *ratios)
        for name, row, *loadings in zip(
            features, scores, *model.axes[:components], strict=True
        )
        if row.n
    ]
    component_fields = (
        f"{prefix}{number} double"
        for prefix in ("loading", "ratio")
        for number in range(1, components + 1)
    )
    schema = f"feature string, n bigint, score double, selected boolean, {', '.join(component_fields)}"
    return create_local_dataframe(spark, rows, schema).coalesce(1)


def score_unlabelled(
    responses: DataFrame,
    model_path: str,
    components: int = 2,
    features: Sequence[str] = HEALTH_FEATURES,
    label: str = HEALTH_LABEL,
) -> DataFrame:
    """Project unlabelled responses with valid features using the PCA model saved at ``model_path``."""
    model = load_model(responses.sparkSession, ComponentModel, model_path)
    unlabelled_df = responses.where(
        F.isnull(label) & has_nonnegative_features(features)
    )
    return project(unlabelled_df, features, model, components).select(
        KEY, *component_names(components), "residual"
    )


def run_holdout(
    responses: DataFrame,
    cutoff: str,
    output: str,
    components: int = 2,
    features: Sequence[str] = HEALTH_FEATURES,
    label: str = HEALTH_LABEL,
) -> DataFrame:
    """Evaluate how well the components predict the label, using a time-based train/test split at ``cutoff``.

    Writes and returns ``predictions``. Also writes the confusion matrix to ``confusion`` and
    the accuracy to ``report.json``.
    """
    valid_df = filter_usable_rows(responses, features, label)
    is_before_cutoff = F.col("submitted_at") < timestamp_literal(cutoff)
    projected_df = project(
        valid_df,
        features,
        fit_components(valid_df.where(is_before_cutoff), features),
        components,
    )
    train_df = projected_df.where(is_before_cutoff)
    test_df = projected_df.where(~is_before_cutoff)
    scored_df = predict_by_nearest_class(
        train_df, test_df, component_names(components), label
    )
    predictions_df = write_table(
        scored_df.select(KEY, label, "predicted"), output, "predictions"
    )
    report = (
        accuracy(
            write_table(confusion(predictions_df, label), output, "confusion"), label
        )
        .first()
        .asDict()
    )
    _log.info("accuracy %(accuracy)s on %(rows)s later responses", report)
    write_json(responses.sparkSession, f"{output}/report.json", report)
    return predictions_df
