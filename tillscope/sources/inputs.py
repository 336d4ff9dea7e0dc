"""Read job inputs from a DataFrame, catalog table, or CSV or Parquet files, and conform them to a schema."""

import hashlib
from collections.abc import Collection, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillscope.errors import (
    MalformedRecordError,
    MissingColumnsError,
    UnparseableValueError,
)
from tillscope.functions.names import normalize_name, column
from tillscope.functions.text import (
    day_first_vote,
    is_unparseable,
    parse_any_date,
    parse_date,
    parse_id,
    parse_number,
)
from tillscope.session import stage
from tillscope.sources.csv_files import FAULT, FILE, RECORD, CsvFiles
from tillscope.sources.storage import exists, resolve_input_glob, get_modification_time

Source = DataFrame | CsvFiles | str

SALES_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity double, invoice_date timestamp_ntz, "
    "unit_price double, customer_id bigint, country string, loaded_at timestamp_ntz, total_price double"
)

_TABLE_PREFIX = "table:"


def open_source(
    spark: SparkSession, source: Source, schema: str | None = None
) -> DataFrame:
    """Load a source given as a DataFrame, ``table:<name>``, or a path or glob of CSV or Parquet files.

    Schemas are merged across files, with nulls for missing columns. If ``schema`` is given, Parquet reads are pruned
    to its columns. CSV columns are read as strings, with an added ``FILE`` column, and a record with the wrong number
    of fields raises ``MalformedRecordError``.
    """
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, CsvFiles):
        records = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            source.layouts(spark),
        )
        return fail_on_malformed_records(records).drop(FAULT, RECORD)
    if source.startswith(_TABLE_PREFIX):
        return spark.table(source.removeprefix(_TABLE_PREFIX))
    path = resolve_input_glob(spark, source)
    if source.lower().endswith((".csv", ".csv.gz")) or exists(spark, f"{path}/*.csv*"):
        return open_source(spark, CsvFiles(source))
    df = spark.read.option("mergeSchema", True).parquet(path)
    return (
        spark.read.schema(
            StructType(list(_match_columns(df, schema).values()))
        ).parquet(path)
        if schema
        else df
    )


def fail_on_malformed_records(records: DataFrame) -> DataFrame:
    """Return the CSV ``records`` unchanged, or raise an error identifying one with the wrong number of fields."""
    if (
        malformed_row := records.where(F.col(FAULT).isNotNull())
        .select(FILE, FAULT, F.left(RECORD, F.lit(200)))
        .first()
    ):
        file, error, record = malformed_row
        raise MalformedRecordError(
            f"{unquote(file)} has a record with {error.replace('_', ' ')}: {record!r}"
        )
    return records


def source_fingerprint(source: Source, df: DataFrame) -> str:
    """Return a hash that lets a resumed run check that ``df``, read from ``source``, is the same input as before.

    A rewritten directory is detected by its file names, and a single file by its modification time. A DataFrame
    source's hash may be stable only within its own session, in which case a new session starts from scratch.
    """
    files = sorted(df.inputFiles())
    source_id = source.semanticHash() if isinstance(source, DataFrame) else source
    modified_at = (
        get_modification_time(df.sparkSession, unquote(files[0]))
        if len(files) == 1
        else None
    )
    return hashlib.sha256(repr((source_id, files, modified_at)).encode()).hexdigest()


def conform_to_schema(
    df: DataFrame,
    schema: str,
    required: Collection[str] = (),
    strict: Collection[str] = (),
    date_format: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select, rename and cast columns to match ``schema``, passing the ``carry`` columns through unchanged.

    Name matching ignores case, spaces and underscores, so ``InvoiceNo`` matches ``invoice_no``.
    Strings are parsed; unparseable values become null, or raise an error in a ``strict`` column.
    Numeric columns keep their type unless declared as IDs (bigint). Missing columns are omitted,
    or raise an error if they are ``required``.

    Without a ``date_format``, any common date format is accepted. Dates ending in the year are parsed month-first,
    except in files where most of the unambiguous dates are day-first.
    """
    matched_fields = _match_columns(df, schema)
    if missing := [
        name
        for name in required
        if name not in (field.name for field in matched_fields)
    ]:
        raise MissingColumnsError(missing)
    typed_cols = {}
    for field, source_field in matched_fields.items():
        source_col = column(source_field.name)
        is_string = isinstance(source_field.dataType, StringType)
        if not (is_string and isinstance(field.dataType, TimestampNTZType)):
            typed_cols[field] = _cast_column(
                source_field, field.dataType.simpleString()
            )
        elif date_format:
            typed_cols[field] = parse_date(source_col, date_format)
        else:
            typed_cols[field] = parse_any_date(
                source_col, _is_day_first(df, source_col)
            )
        if is_string and field.name in strict:
            if (
                invalid_row := df.where(is_unparseable(source_col, typed_cols[field]))
                .select(source_col)
                .first()
            ):
                raise UnparseableValueError(
                    f"unreadable {field.name}: {invalid_row[0]!r}"
                )
    return df.select(
        *(value.alias(field.name) for field, value in typed_cols.items()), *carry
    )


def _match_columns(df: DataFrame, schema: str) -> dict[StructField, StructField]:
    """Map each field in ``schema`` to the field of ``df`` with the same normalized name, if there is one."""
    source_fields = {
        normalize_name(field.name): field for field in reversed(df.schema.fields)
    }
    target_schema = StructType.fromDDL(schema)
    return {
        field: source_fields[normalize_name(field.name)]
        for field in target_schema
        if normalize_name(field.name) in source_fields
    }


def _is_day_first(df: DataFrame, date_col: Column) -> Column:
    """Return whether each row's source file uses day-first dates. Only those file names are collected to the driver."""
    file_col = F.col(FILE) if FILE in df.columns else F.lit("")
    votes = df.groupBy(file_col.alias("file")).agg(
        F.sum(day_first_vote(date_col)).alias("votes")
    )
    return file_col.isin([row.file for row in votes.where("votes > 0").collect()])


def _cast_column(source_field: StructField, target_type: str) -> Column:
    parsers = {"double": parse_number, "bigint": parse_id}
    if isinstance(source_field.dataType, StringType) and target_type in parsers:
        return parsers[target_type](column(source_field.name))
    if isinstance(source_field.dataType, NumericType) and target_type in (
        "double",
        "string",
    ):
        return column(source_field.name)
    return column(source_field.name).try_cast(target_type)


def infer_numeric_types(df: DataFrame, string_cols: Collection[str] = ()) -> DataFrame:
    """Infer numeric column types for a CSV source loaded without a schema. Other sources are already typed.

    A mostly numeric column becomes bigint if all its numbers are integers, otherwise double, so ``0`` and ``0.0`` are
    the same value. Unparseable values become null. Other columns, and those in ``string_cols``, remain strings.
    """
    if FILE not in df.columns:
        return df
    df, parsers = df.drop(FILE), {"bigint": parse_id, "double": parse_number}
    names = [name for name in df.columns if name not in string_cols]

    def infer_dtype(text: Column) -> Column:
        number = parse_number(text)
        all_integers = F.bool_and((number % 1 == 0) & (F.abs(number) < 2.0**63))
        return F.when(
            2 * F.count(number) > F.count(text),
            F.when(all_integers, "bigint").otherwise("double"),
        )

    (dtypes,) = df.agg(F.array(*(infer_dtype(column(name)) for name in names))).first()
    return df.withColumns(
        {
            name: parsers[dtype](column(name))
            for name, dtype in zip(names, dtypes)
            if dtype
        }
    )


def read_sales(
    spark: SparkSession,
    source: Source,
    strict: Collection[str] = (),
    date_format: str | None = None,
) -> DataFrame:
    """Read invoice lines. String invoice numbers remain strings because refund numbers contain a letter."""
    lines = conform_to_schema(
        open_source(spark, source, SALES_SCHEMA),
        SALES_SCHEMA,
        strict=strict,
        date_format=date_format,
    )
    if ("invoice_no", "string") in lines.dtypes:
        return lines.withColumn("invoice_no", F.trim("invoice_no"))
    return lines


def with_row_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a surrogate key ``id_col``, increasing in read order, to a freshly read DataFrame that lacks it.

    The generated IDs depend on how the input was partitioned, so the result is materialized to keep them stable.
    """
    if id_col in df.columns:
        return df
    return stage(
        df.select(F.monotonically_increasing_id().alias(id_col), "*"), "keyed_rows"
    )
