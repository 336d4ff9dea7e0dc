"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(text: str | None) -> Column:
    """Return ``text`` as a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def day(value: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000, which occur in mistyped dates."""
    return F.lit(value.isoformat()).cast("date")


def whole_days(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods between two timestamps. For example, 23:00 to 01:00 the next day gives 0."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the fractional days between two timestamps, with one-second precision."""
    return (end - start).cast("long") / 86400


def period_start(timestamp: Column, unit: str) -> Column:
    """Truncate ``timestamp`` to the first day of its ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return F.trunc(timestamp.cast("date"), unit)


def month_label(month: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(month, "yyyy-MM")
