"""Expressions for parsing manually entered text as numbers, IDs and dates.

Leading and trailing spaces are ignored. A value is *missing* if it is null or one of ``NULL_TOKENS``,
and *unparseable* if it is present but invalid for the target type. Both parse to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.functions.dates import timestamp_literal
from tillscope.functions.numeric import finite_or_null

# Strings that represent null in manually entered data and spreadsheet exports.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null", "None")

_INTEGER = r"\A[+-]?[0-9]++\z"
_PLAIN_DECIMAL = r"\A[+-]?[0-9]++(?:\.[0-9]*+)?\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_TIME = r"((?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?)\z"
_YEAR_FIRST = rf"\A(?!0000)([0-9]{{4}})[-/.]([0-9]{{1,2}})[-/.]([0-9]{{1,2}}){_TIME}"
_YEAR_LAST = rf"\A([0-9]{{1,2}})[-/.]([0-9]{{1,2}})[-/.](?!0000)([0-9]{{4}}){_TIME}"
# Matches each mantissa digit beyond the 19 significant digits of a 64-bit integer; group 1 captures its prefix.
_SURPLUS_DIGIT = r"(\A[+-]?[0.]*+(?:[0-9]\.?+){19}|\G(?!\A)\.?)[0-9]"


def is_missing(text: Column) -> Column:
    """Return whether ``text`` is null or one of ``NULL_TOKENS``. Never returns null."""
    return text.isNull() | F.trim(text).isin(*NULL_TOKENS)


def is_unparseable(text: Column, parsed: Column) -> Column:
    """Return true where ``text`` is not missing but its ``parsed`` value is null."""
    return parsed.isNull() & ~is_missing(text)


def parse_text(text: Column) -> Column:
    """Return ``text`` untrimmed, or null if it is missing."""
    return F.when(~is_missing(text), text)


def parse_number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    trimmed = F.trim(text)
    return finite_or_null(F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, accepting only digits and an optional sign."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast("long"))


def parse_id(text: Column) -> Column:
    """Parse an ID as a 64-bit integer, truncating toward zero: '0077', '77.7' and '7.7e1' all give 77.

    Avoids converting through a double, which would lose precision above 2**53. Scientific notation is parsed
    as a decimal, after zeroing excess digits that could cause it to round up.
    """
    trimmed = F.trim(text)
    decimal = F.regexp_replace(trimmed, _SURPLUS_DIGIT, r"$1\0").try_cast(
        "decimal(38,19)"
    )
    scientific_id = F.when(F.abs(trimmed.try_cast("double")) < 0.5, 0).otherwise(
        decimal.try_cast("long")
    )
    plain_id = F.substring_index(trimmed, ".", 1).try_cast("long")
    return F.when(trimmed.rlike(_PLAIN_DECIMAL), plain_id).when(
        trimmed.rlike(_NUMBER), scientific_id
    )


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a valid date as ``timestamp_ntz`` using a Spark ``pattern``, or ``yyyy-MM-dd[ HH:mm:ss]`` by default."""
    trimmed = F.trim(text)
    if pattern is None:
        return F.when(trimmed.rlike(_DATE), trimmed.try_cast("timestamp_ntz"))
    # Spark's lenient parser returns instants. Parse as UTC to avoid DST shifts from the session time zone.
    instant = F.try_to_timestamp(F.concat(trimmed, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_literal("1970-01-01")
    )


def parse_any_date(text: Column, day_first: Column) -> Column:
    """Parse a valid date with a leading or trailing four-digit year as ``timestamp_ntz``.

    Accepts hyphens, slashes or dots as separators. A time, with optional seconds, may follow a space or T.
    Year-last dates are parsed month-first unless ``day_first`` is true.
    """
    trimmed = F.trim(text)
    replacement = F.when(day_first, "$3-$2-$1$4").otherwise("$3-$1-$2$4")
    return (
        F.when(
            trimmed.rlike(_YEAR_FIRST),
            F.regexp_replace(trimmed, _YEAR_FIRST, "$1-$2-$3$4"),
        )
        .when(
            trimmed.rlike(_YEAR_LAST),
            F.regexp_replace(trimmed, _YEAR_LAST, replacement),
        )
        .try_cast("timestamp_ntz")
    )


def day_first_vote(text: Column) -> Column:
    """Infer the field order of a year-last date: 1 for day-first, -1 for month-first, 0 if undetermined."""
    trimmed = F.trim(text)
    first, second = (
        F.regexp_extract(trimmed, _YEAR_LAST, group).try_cast("int") for group in (1, 2)
    )
    # Guard the casts against non-matching strings: each failed cast throws a costly exception inside Spark.
    return F.when(
        trimmed.rlike(_YEAR_LAST), (first > 12).cast("int") - (second > 12).cast("int")
    )
