"""I/O helpers for output tables and small JSON records on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def write_table(
    table: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    **options: Any,
) -> DataFrame:
    """Overwrite ``folder/name`` as Parquet using the given writer ``options``, and read the table back."""
    return _overwrite(table, f"{folder}/{name}", partition_by, "static", **options)


def overwrite_partitions(
    table: DataFrame, folder: str, name: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions of ``folder/name`` present in ``table``, and read the full table back."""
    return _overwrite(table, f"{folder}/{name}", partition_by, "dynamic")


def _overwrite(
    table: DataFrame, path: str, partition_by: Sequence[str], reach: str, **options: Any
) -> DataFrame:
    writer = table.write.mode("overwrite").options(
        partitionOverwriteMode=reach, **options
    )
    writer.partitionBy(*partition_by).parquet(path)
    stored_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return stored_df.select(*table.columns) if partition_by else stored_df


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def resolve_input_glob(spark: SparkSession, path: str) -> str:
    """Return ``path`` escaped if it exists literally, otherwise unchanged as a glob. Raise if neither matches."""
    for pattern in (escape_glob(path), path):
        if exists(spark, pattern):
            return pattern
    raise FileNotFoundError(f"input not found: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including scheme and host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/tillscope-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the files and folders that match a path or glob."""
    return sorted(status.getPath().getName() for status in _glob(spark, pattern))


def last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the last glob match in sort order, or ``None`` if nothing matches."""
    statuses = _glob(spark, pattern)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob."""
    return bool(_glob(spark, pattern))


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def iter_text_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the lines of a text file, decompressing it if needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        yield from iter(
            getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine, None
        )
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a record written by ``write_json`` or ``commit_json``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, record: Any) -> None:
    """Write a small record, such as a fitted model, as one line of JSON."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record, default=str).encode() + b"\n")
    finally:
        stream.close()


def commit_json(spark: SparkSession, path: str, record: Any) -> None:
    """Write a JSON record atomically by renaming a temporary file. Raise if ``path`` already exists."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, record)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    """Return the Hadoop ``FileStatus`` objects that match a glob, sorted by path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
