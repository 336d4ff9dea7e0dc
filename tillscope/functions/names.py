"""Helpers for column names derived from data, which may contain dots, spaces or backticks."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, treating special characters literally."""
    return F.col(quoted(name))


def find_alias_index(names: Sequence[str], aliases: Iterable[str]) -> int | None:
    """Return the index of the first alias found in lowercased ``names`` (leftmost if duplicated), or None."""
    lowercase_names = [name.lower() for name in names]
    return next(
        (lowercase_names.index(alias) for alias in aliases if alias in lowercase_names),
        None,
    )


def make_unique_names(
    candidates: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Add a numeric suffix to names that collide with an earlier or reserved name, ignoring case as Spark does."""
    seen = {name.casefold() for name in reserved}
    names = []
    for base in candidates:
        name, suffix = base, 1
        while name.casefold() in seen:
            suffix += 1
            name = f"{base}__{suffix}"
        seen.add(name.casefold())
        names.append(name)
    return names


def normalize_name(name: str) -> str:
    """Lowercase and remove underscores and spaces, so ``InvoiceNo``, ``invoice_no`` and ``Invoice No`` match."""
    return name.lower().replace("_", "").replace(" ", "")
