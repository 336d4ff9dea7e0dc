"""Expressions for parsing CSV text stored in a column.

``from_csv`` requires a single schema for all rows and tolerates stray quotes. Use these expressions
when the schema varies between rows and malformed lines must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted or unquoted field. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
_WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF, dropping empty lines and any leading byte order mark."""
    text = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), "")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, or return null if its quoting is malformed."""
    # Lines never contain a line feed, so it is safe to use as a temporary field delimiter.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), f",{_FIELD}", "\n$1$2")
    unquoted = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_QUOTED), F.split(unquoted, "\n")
    )


def header_index(header: Column, *names: str) -> Column:
    """Return the zero-based index in ``header`` of the first of ``names`` present, or null if none match."""
    return (
        F.coalesce(
            *(F.nullifzero(F.array_position(header, name)) for name in names)
        ).cast("int")
        - 1
    )
