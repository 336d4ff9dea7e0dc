"""Read and write CSV files with a header row and standard quoting."""

import csv
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillscope.errors import EmptyInputError
from tillscope.functions.names import normalize_name, column, make_unique_names
from tillscope.functions.text import parse_text
from tillscope.sources.storage import resolve_input_glob, escape_glob, iter_text_lines

# Metadata columns added by ``CsvFiles``: the source file and, for malformed records, the error type and raw text.
FILE, FAULT, RECORD = "_file", "_fault", "_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 1_000_000
_MAX_CONCURRENT_HEADER_READS = 16


def write_csv(df: DataFrame, output_dir: str, name: str) -> str:
    """Write ``df`` as CSV to ``output_dir/name``, overwriting existing data, and return the path.

    Null and NaN are written as empty fields and empty strings as ``""``, so ``read_csv`` can distinguish them.
    Nested values are serialized as JSON.
    """
    path = f"{output_dir}/{name}"
    csv_df = df.select(
        *(
            _format_csv_column(col_name, dtype).alias(col_name)
            for col_name, dtype in df.dtypes
        )
    )
    csv_df.write.mode("overwrite").options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)
    return path


def _format_csv_column(name: str, dtype: str) -> Column:
    value = column(name)
    if dtype in ("double", "float"):
        return F.when(~F.isnan(value), value)
    if dtype == "timestamp_ntz":
        return value.cast("string")
    if dtype.startswith(("array", "map", "struct")):
        return F.to_json(value)
    return value


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``write_csv`` losslessly, failing on any malformed record."""
    # Spark reads any field equal to nullValue as null, even if quoted, so use a sentinel that is not in the data.
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)


@dataclass(frozen=True)
class CsvFiles:
    """A CSV source (a file, directory or glob) in which each file has its own header.

    Quoted fields may contain line breaks, so by default each file is read by a single task. Set ``one_line_records``
    for large files without multiline records so that Spark can split them.
    """

    path: str
    one_line_records: bool = False

    def layouts(self, spark: SparkSession) -> list[DataFrame]:
        """Return one DataFrame per distinct header, with string columns plus ``FILE``, ``FAULT`` and ``RECORD``.

        Missing-value markers become null. Column names that differ only in case, spaces and underscores use the
        spelling from the first file. If a header has duplicate names, the leftmost column keeps its name. Empty files
        are skipped.
        """
        files_df = spark.read.load(
            resolve_input_glob(spark, self.path), "binaryFile", recursiveFileLookup=True
        )
        files = sorted(path for (path,) in files_df.select("path").collect())
        files_by_header = defaultdict(list)
        with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
            for file, header in zip(
                files, pool.map(partial(_read_header, spark), files), strict=True
            ):
                files_by_header[header].append(file)
        files_by_header.pop((), None)
        if not files_by_header:
            raise EmptyInputError(f"no file of {self.path} has a header")

        canonical_names, scans = {}, []
        for header, files in files_by_header.items():
            names = make_unique_names(
                (canonical_names.get(normalize_name(name), name) for name in header),
                [FILE, FAULT, RECORD, ""],
            )
            canonical_names = {
                normalize_name(name): name for name in reversed(names)
            } | canonical_names
            scans.append(self._scan(spark, names, files))
        return scans

    def _scan(
        self, spark: SparkSession, names: list[str], files: list[str]
    ) -> DataFrame:
        schema = StructType(
            [StructField(name, StringType()) for name in (*names, RECORD)]
        )
        options = {
            "multiLine": not self.one_line_records,
            "columnNameOfCorruptRecord": RECORD,
        }
        records = (
            spark.read.schema(schema)
            .options(**_CSV_OPTIONS, **options)
            .csv([escape_glob(file) for file in files])
        )

        # Reference every column to prevent pruning: Spark only checks the field count when it parses all columns.
        is_malformed = F.col(RECORD).isNotNull() & (
            F.octet_length(F.concat_ws("", *map(column, names))) >= 0
        )
        comma_count = F.regexp_count(
            F.regexp_replace(RECORD, r'(?<![^,])"(?:[^"]++|"")*+"?', ""), F.lit(",")
        )
        error = F.when(
            is_malformed,
            F.when(comma_count >= len(names), "too_many_fields").otherwise(
                "too_few_fields"
            ),
        )
        parsed_cols = (parse_text(column(name)).alias(name) for name in names)
        return records.select(
            *parsed_cols,
            F.col("_metadata.file_path").alias(FILE),
            error.alias(FAULT),
            RECORD,
        )


def _read_header(spark: SparkSession, file: str) -> tuple[str, ...]:
    with closing(iter_text_lines(spark, file)) as lines:
        lines_without_bom = (line.removeprefix("\N{BYTE ORDER MARK}") for line in lines)
        return tuple(next(csv.reader(filter(str.strip, lines_without_bom)), ()))
