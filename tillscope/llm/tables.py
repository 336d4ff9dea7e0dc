"""Read the standard corpus tables and stage the operators' intermediate tables."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.session import stage
from tillscope.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Applied while staging: clean up shuffle files after the write, and send long texts to Python in small Arrow batches.
_STAGING_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stage_with_shuffle_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Stage ``df`` on shared storage and have Spark delete its shuffle files as soon as the write completes.

    A chain of staged steps then only needs enough local disk for its largest step. Per-key aggregates are also staged
    before being joined back to their rows; otherwise Spark's skew join cannot split a hot key across tasks.
    """
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _STAGING_CONFIG}
    try:
        for key, value in _STAGING_CONFIG.items():
            conf.set(key, value)
        return stage(df, label)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)
