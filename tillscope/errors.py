"""Exception types and input validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InvalidInputError(ValueError):
    """Base class for errors caused by invalid job input."""


class MissingColumnsError(InvalidInputError):
    """The input is missing required columns."""

    def __init__(self, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(f"missing required columns: {', '.join(self.columns)}")


class EmptyInputError(InvalidInputError):
    """The input has no rows left to process."""


class UnparseableValueError(InvalidInputError):
    """A column read in strict mode contains a non-missing value that cannot be parsed as its type."""


class MalformedRecordError(InvalidInputError):
    """A CSV record has more or fewer fields than its header."""


class ConvergenceError(RuntimeError):
    """An iterative fit reached its iteration limit without converging to within tolerance."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` listing all missing columns. Does not trigger a Spark job."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
    return df


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return ``df``, or raise ``EmptyInputError`` with ``message`` if it is empty. Fetches at most one row."""
    if df.isEmpty():
        raise EmptyInputError(message)
    return df
