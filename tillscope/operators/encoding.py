"""Label and one-hot encoding. Categories are compared as exact strings and ordered by code point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.names import make_unique_names, quoted
from tillscope.operators.joins import Lookup, lookup_join
from tillscope.operators.ranking import with_row_index

UNSEEN_CODE = -1
# A value is common if it occurs in more than 1 / _COMMON_VALUES of the rows, so this also bounds their number.
_COMMON_VALUES = 200_000


def fit_label_encoding(df: DataFrame, category_col: str) -> DataFrame:
    """Return each distinct non-null value with its zero-based ``code`` in sorted order and its count in ``rows``.

    The vocabulary stays distributed, so it may be of any size.
    """
    counts_df = (
        df.where(F.col(category_col).isNotNull())
        .groupBy(category_col)
        .agg(F.count("*").alias("rows"))
    )
    return with_row_index(counts_df, [category_col], "code").select(
        category_col, "code", "rows"
    )


def apply_label_encoding(
    df: DataFrame, vocabulary_df: DataFrame, category_col: str, output_col: str
) -> DataFrame:
    """Add codes from ``fit_label_encoding`` as ``output_col``. Nulls stay null, and unseen values get ``UNSEEN_CODE``.

    If the vocabulary is too large to broadcast, its common values still are, so only rows with rare values are shuffled.
    """
    lookup_cols = category_col, F.col("code").alias(output_col)
    vocabulary = Lookup.of(vocabulary_df, total=F.sum("rows"))
    if vocabulary.fits_broadcast or not vocabulary.rows:
        encoded_df = vocabulary.select(*lookup_cols).attach(df, [category_col], "left")
    else:
        common_df = vocabulary.table.where(
            F.col("rows") > vocabulary.summary["total"] / _COMMON_VALUES
        )
        partly_encoded_df = lookup_join(
            df, common_df.select(*lookup_cols), [category_col], "left"
        )
        is_rare = F.col(category_col).isNotNull() & F.isnull(output_col)
        rare_df = vocabulary.select(*lookup_cols).attach(
            partly_encoded_df.where(is_rare).drop(output_col), [category_col], "left"
        )
        encoded_df = partly_encoded_df.where(~is_rare).unionByName(rare_df)
    code = F.when(
        F.col(category_col).isNotNull(), F.coalesce(output_col, F.lit(UNSEEN_CODE))
    )
    return encoded_df.select(*df.columns, code.alias(output_col))


def one_hot_encode(code: Column, num_categories: int) -> Column:
    """One-hot encode ``code`` as a boolean array, dropping the first category. Null encodes as all false."""
    entries = F.array_repeat(F.lit(False), max(num_categories - 1, 0))
    return F.transform(entries, lambda _, index: code.eqNullSafe(index + 1))


def one_hot(
    encoded_df: DataFrame,
    vocabulary_df: DataFrame,
    category_col: str,
    code_col: str,
    drop_first: bool = True,
) -> DataFrame:
    """Replace ``category_col`` and its code from ``apply_label_encoding`` with boolean ``<category_col>_<value>`` columns.

    The new columns are appended in code order, and null encodes as all false. Names that differ only in case are numbered
    to make them unique. Only the values needed for the output schema are collected to the driver.
    """
    other_cols = encoded_df.drop(category_col, code_col).columns
    values = (
        vocabulary_df.where(F.col("code") >= int(drop_first))
        .orderBy("code")
        .select(category_col)
        .collect()
    )
    names = make_unique_names(
        (f"{category_col}_{value}" for (value,) in values), other_cols
    )
    indicator_exprs = [
        f"{quoted(code_col)} <=> {code} AS {quoted(name)}"
        for code, name in enumerate(names, int(drop_first))
    ]
    return encoded_df.selectExpr(*map(quoted, other_cols), *indicator_exprs)
