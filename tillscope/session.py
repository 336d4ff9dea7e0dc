"""Recommended SparkSession configuration, and helpers for partitioning, checkpointing and staging."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.sources.storage import qualify_path, create_temp_dir, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# An aggregation with this many groups uses a few hundred megabytes. This value does not affect results.
_ROWS_PER_TASK = 1_000_000

# These settings do not affect results. The last three reduce planning and compilation time in iterative jobs.
_RECOMMENDED_SETTINGS = {
    "spark.app.name": "tillscope",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session for the CLI or tests. The caller configures the master and resources."""
    return SparkSession.builder.config(
        map={**_RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(
    table: DataFrame, *keys: str, rows: int | None = None
) -> DataFrame:
    """Repartition ``table`` by ``keys``, scaling the partition count with the row count to limit task size.

    Use this before grouping by high-cardinality keys. Otherwise Spark partially aggregates each input split, which
    barely reduces the data and holds it all in memory. Pass ``rows``, if known, to skip the count.
    """
    rows = table.count() if rows is None else rows
    num_partitions = max(
        table.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows / _ROWS_PER_TASK),
    )
    return table.repartition(num_partitions, *keys)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Without that setting it is a new folder in the session's warehouse that lasts as long as the application.
    A cluster whose warehouse lies on a local disk is refused.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or qualify_path(
            spark, f"{current_dir}/.."
        ) != qualify_path(spark, configured_dir):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        warehouse_dir = qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
        if warehouse_dir.startswith("file:") and sc.master.split("[")[0] not in (
            "local",
            "local-cluster",
        ):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(create_temp_dir(spark, warehouse_dir))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output`` if given, otherwise a unique directory path on shared storage named with ``prefix``."""
    return output or f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to shared storage so that it survives executor loss."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


def stage(table: DataFrame, table_name: str) -> DataFrame:
    """Materialize a large ``table`` as Parquet on shared storage so that later reads can prune columns."""
    return write_table(
        table, resolve_output_dir(table.sparkSession, None, "staged"), table_name
    )


def checkpoint_with_metrics(
    table: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``table`` and compute global ``aggregates`` in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(table.observe(observation, *metrics)), observation.get


def stage_with_metrics(
    table: DataFrame, table_name: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a large ``table`` with ``stage`` and compute global ``aggregates`` in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return stage(table.observe(observation, *metrics), table_name), observation.get


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model parameters.

    Converting through Arrow produces a local relation, so reading it does not start a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
