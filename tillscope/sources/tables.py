"""Schemas and readers for the standard tables, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.sources.storage import escape_glob, qualify_path

# The health survey's feature columns, in schema order, and its label column.
HEALTH_FEATURES = (
    "edad",
    "ingresos",
    "gasto_salud",
    "horas_trabajo",
    "horas_estudio",
    "actividad_fisica",
    "consumo_frutas",
    "consumo_alcohol",
)
HEALTH_LABEL = "diagnostico"
EMBEDDING_WIDTH = 64

_FILES = "file_id bigint, file_name string, arrived_at timestamp_ntz, content string"

SCHEMAS = {
    "invoice_lines": (
        "invoice_no bigint, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
        "unit_price double, customer_id bigint, country string, loaded_at timestamp_ntz"
    ),
    "invoice_uploads": (
        "upload_id bigint, invoice_no string, stock_code string, description string, quantity string, "
        "invoice_date string, unit_price string, customer_id string, country string"
    ),
    "invoice_files": _FILES,
    "metric_files": _FILES,
    "people": (
        "person_id bigint, customer_id bigint, nombre string, edad double, genero string, ingresos double, "
        "registered_at timestamp_ntz"
    ),
    "health_survey": (
        f"response_id bigint, {', '.join(f'{name} bigint' for name in HEALTH_FEATURES)}, "
        f"{HEALTH_LABEL} bigint, submitted_at timestamp_ntz"
    ),
    "store_metrics": (
        "record_id bigint, store_id bigint, recorded_at timestamp_ntz, delivery double, tiempo_entrega double, "
        "ads double, ventas double, age double, edad double"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string"
    ),
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "part": "p_partkey bigint, p_retailprice double",
}

_TRIGGER_BYTES_PER_CORE = 512 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a table's data files as ``file`` (path relative to ``data_dir``) and ``bytes``, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path(data_dir, name))
    )
    relative_path = F.substr("path", F.lit(len(qualify_path(spark, str(data_dir))) + 2))
    return files_df.select(relative_path.alias("file"), F.col("length").alias("bytes"))


def read_files(
    spark: SparkSession, data_dir: str, name: str, files: Sequence[str]
) -> DataFrame:
    """Read the given files of a standard table, using paths returned by ``list_table_files``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        *(f"{data_dir}/{escape_glob(file)}" for file in files)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a standard table as a file stream, oldest file first.

    A backlog is split into micro-batches of up to ``files_per_batch`` files or, by default, a byte limit scaled
    to the cluster. The path is passed as a glob because the file source rejects a literal path to a single file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _TRIGGER_BYTES_PER_CORE,
        )
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
