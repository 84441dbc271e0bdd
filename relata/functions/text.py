"""Text fields and declared-width checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(c: str | Column, delimiter: str, n: int) -> Column:
    """The ``n``-th (1-based) field of ``c`` cut at the literal ``delimiter``.

    A field past the end is empty text; NULL stays NULL.
    """
    return F.split_part(_col(c), F.lit(delimiter), F.lit(n))


def trimmed_field(c: str | Column, delimiter: str, n: int) -> Column:
    """:func:`field` with leading and trailing spaces (not tabs) removed."""
    return F.trim(field(c, delimiter, n))


def trimmed_length(c: str | Column) -> Column:
    """Length in characters once trailing spaces are removed."""
    return F.length(F.rtrim(_col(c)))


def over_width(c: str | Column, width: int) -> Column:
    """True when the text does not fit a ``varchar(width)``: trailing spaces are
    tolerated, NULL always fits."""
    return F.coalesce(trimmed_length(c) > F.lit(width), F.lit(False))
