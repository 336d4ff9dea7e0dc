"""Preprocessing queries for imputation, categorical encoding, binning and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.dates import timestamp_literal
from tillscope.jobs.preprocessing import (
    NUMERIC,
    SCALED,
    Preprocessor,
    compare_scalings,
    run_preprocessing,
    with_income_bands,
)
from tillscope.operators.cleaning import PAID_RULES
from tillscope.operators.encoding import (
    apply_label_encoding,
    one_hot_encode,
    fit_label_encoding,
    one_hot,
)
from tillscope.operators.scaling import (
    fill_with_group_means,
    fill_with_means,
    fit_scales,
    fit_group_scales,
    normalize,
    scale_by_group,
    standardize,
)
from tillscope.session import resolve_output_dir
from tillscope.sources.storage import write_table
from tillscope.sources.tables import HEALTH_FEATURES, read_table, table_path


def people_preprocessing_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the preprocessing job and return the imputed, encoded, binned and scaled ``people`` records."""
    output_dir = resolve_output_dir(spark, output, "preprocessing")
    return run_preprocessing(spark, table_path(data_dir, "people"), output_dir).people


def impute_survey_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing health survey answers with the column mean."""
    responses_df = read_table(spark, data_dir, "health_survey").drop("submitted_at")
    return fill_with_means(responses_df, fit_scales(responses_df, HEALTH_FEATURES))


def impute_store_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate store records and impute missing values with the store mean, falling back to the global mean."""
    metric_cols = ["tiempo_entrega", "ads", "ventas"]
    metrics_df = read_table(spark, data_dir, "store_metrics").select(
        "record_id", "store_id", *metric_cols
    )
    return fill_with_group_means(
        metrics_df.dropDuplicates(["record_id"]), metric_cols, ["store_id"]
    )


def one_hot_gender(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode gender, returning the boolean ``dummies`` and the active column's name.

    Also writes the wide-format encoding to ``people_one_hot``.
    """
    people_df = read_table(spark, data_dir, "people")
    codes_df = fit_label_encoding(people_df, "genero")
    encoded_df = apply_label_encoding(people_df, codes_df, "genero", "genero_code")
    gender_code = F.col("genero_code")
    one_hot_df = one_hot(encoded_df, codes_df, "genero", "genero_code")
    write_table(
        one_hot_df, resolve_output_dir(spark, output, "one-hot"), "people_one_hot"
    )
    hot_column = F.when(gender_code > 0, F.concat(F.lit("genero_"), "genero"))
    return encoded_df.select(
        "person_id",
        one_hot_encode(gender_code, codes_df.count()).alias("dummies"),
        hot_column.alias("hot_column"),
    )


def label_encode_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label-encode descriptions as consecutive integers and write the ``codes`` and ``coded_lines`` tables."""
    output_dir = resolve_output_dir(spark, output, "product-codes")
    lines_df = read_table(spark, data_dir, "invoice_lines")
    codes_df = write_table(
        fit_label_encoding(lines_df, "description"), output_dir, "codes"
    )
    write_table(
        apply_label_encoding(lines_df, codes_df, "description", "code"),
        output_dir,
        "coded_lines",
    )
    return codes_df.withColumnRenamed("rows", "lines")


def income_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate people by old and new income band."""
    people_df = read_table(spark, data_dir, "people")
    return (
        with_income_bands(
            fill_with_means(people_df, fit_scales(people_df, ["ingresos"]))
        )
        .groupBy("band", "new_band", "segmento", "nuevo_segmento")
        .agg(F.count("*").alias("persons"), F.sum("filled_cells").alias("imputed"))
    )


def scaling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's unscaled, min-max scaled and standardized income, with a row index."""
    people_df = read_table(spark, data_dir, "people")
    scaling_stats = fit_scales(people_df, ["ingresos"])
    scaled_df = standardize(
        normalize(fill_with_means(people_df, scaling_stats), scaling_stats),
        scaling_stats,
        "_std",
    )
    return compare_scalings(scaled_df, ("ingresos", "ingresos_norm", "ingresos_std"))


def price_scaling_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale and standardize each distinct selling price within its product."""
    valid_sale_filter = f"description IS NOT NULL AND {PAID_RULES['bad_quantity']} AND {PAID_RULES['bad_price']}"
    lines_df = read_table(spark, data_dir, "invoice_lines").where(valid_sale_filter)
    prices_df = lines_df.groupBy("description", "unit_price").agg(
        F.count("*").alias("lines")
    )
    scaling_stats = fit_group_scales(lines_df, ["unit_price"], ["description"])
    scaled_df = scale_by_group(
        prices_df, scaling_stats, ["unit_price"], ["description"]
    )
    return scaled_df.withColumnsRenamed(
        {"unit_price_norm": "price_norm", "unit_price_z": "price_z"}
    )


def preprocess_fit_apply(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2025-01-01",
) -> DataFrame:
    """Fit and save a preprocessor on people registered before ``cutoff``, then load it to transform the rest."""
    output_dir = resolve_output_dir(spark, output, "preprocessor")
    people_df = read_table(spark, data_dir, "people")
    is_before_cutoff = F.col("registered_at") < timestamp_literal(cutoff)
    Preprocessor.fit(people_df.where(is_before_cutoff)).save(output_dir)
    holdout_df = people_df.where(~is_before_cutoff | F.isnull("registered_at"))
    return (
        Preprocessor.load(spark, output_dir)
        .transform(holdout_df)
        .select("person_id", *NUMERIC, *SCALED, "genero_code")
    )
