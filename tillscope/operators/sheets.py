"""Parse CSV files stored whole in a ``content`` column, each with its own schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.csv_text import split_fields, split_lines
from tillscope.functions.text import is_missing, parse_number, parse_integer
from tillscope.session import shuffle_partitions

_LINES_PER_CHUNK = 1000


def parse_sheet_lines(files_df: DataFrame, **header_exprs: Column) -> DataFrame:
    """Return one row per data line: ``file_id``, ``header``, 1-based ``line_no``, ``line`` and ``fields``.

    ``fields`` is null for a malformed line: one with invalid quoting or a different field count than the
    header. A file without data lines keeps one row with a null ``line_no``, so per-file reports
    need no join. Its ``header`` is also null if the file is empty.

    ``header_exprs`` adds columns that depend only on ``header``, without evaluating them for every line.
    """
    # A generator's output is computed once, whereas a plain column is recomputed by each filter on it.
    fields_generator = F.explode(F.array(split_fields(F.col("line"))))
    return (
        _pieces(files_df)
        .select("*", *(expr.alias(name) for name, expr in header_exprs.items()))
        .selectExpr("* EXCEPT (piece)", "posexplode_outer(piece) AS (index, line)")
        .withColumn("split", fields_generator)
        .selectExpr(
            "file_id",
            "header",
            *header_exprs,
            "skipped + index + 1 AS line_no",
            "line",
            "IF(array_size(split) = array_size(header), split, NULL) AS fields",
        )
    )


def _pieces(files_df: DataFrame) -> DataFrame:
    """Split each file's data lines into chunks and repartition them, so that large files do not cause skew."""
    lines = F.col("lines")
    header = F.when(
        F.size(lines) > 0, F.coalesce(split_fields(F.get(lines, 0)), F.array())
    )
    offsets = F.sequence(
        F.lit(0), F.greatest(F.size(lines) - 2, F.lit(0)), F.lit(_LINES_PER_CHUNK)
    )
    chunks = F.transform(
        offsets,
        lambda pos: F.struct(
            pos.alias("skipped"),
            F.slice(lines, pos + 2, _LINES_PER_CHUNK).alias("piece"),
        ),
    )
    return (
        files_df.select("file_id", split_lines(F.col("content")).alias("lines"))
        .select("file_id", header.alias("header"), chunks.alias("pieces"))
        .select("file_id", "header", F.inline_outer("pieces"))
        .repartition(shuffle_partitions(files_df.sparkSession), "file_id", "skipped")
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the type that each column of each file would get when read without a schema.

    A column is ``long`` only if it has no missing values; otherwise integers are widened to ``double``.
    """
    # With a plain posexplode, Spark would infer a filter on the header and split each file again to evaluate it.
    cells_df = (
        parse_sheet_lines(files_df)
        .selectExpr(
            "file_id", "fields", "posexplode_outer(header) AS (index, column_name)"
        )
        .where("index IS NOT NULL")
        .selectExpr(
            "file_id",
            "index + 1 AS position",
            "column_name",
            "get(fields, index) AS cell",
        )
    )
    cell = F.col("cell")
    value_count = F.count(cell)
    missing_count = F.count_if(cell.isNotNull() & is_missing(cell))
    inferred_type = (
        F.when(value_count == 0, "string")
        .when(F.count(parse_integer(cell)) == value_count, "long")
        .when(F.count(parse_number(cell)) + missing_count == value_count, "double")
        .otherwise("string")
    )
    return cells_df.groupBy("file_id", "position", "column_name").agg(
        inferred_type.alias("inferred_type"), missing_count.alias("missing_values")
    )


def fingerprint_files(files_df: DataFrame) -> DataFrame:
    """Deduplicate files by ``file_name`` and content ``digest``, keeping the lowest ``file_id``."""
    digest = F.coalesce(F.sha2("content", 256), F.lit("")).alias("digest")
    return files_df.groupBy("file_name", digest).agg(F.min("file_id").alias("file_id"))
