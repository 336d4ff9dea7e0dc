"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.names import column, make_unique_names

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD))).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document key that handles duplicate or null ids. It sorts by id, nulls first, and joins null-safely."""
    return F.struct(
        column(id_column).alias("id"),
        F.xxhash64(column(text_column)).alias("text_hash"),
    )


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    return make_unique_names(base_names, df.columns)
