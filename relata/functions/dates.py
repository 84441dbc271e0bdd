"""Standardization of long-form English dates such as ``April 9, 2013``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Month name, one- or two-digit day, comma, space, four-digit year.
LONG_DATE_SHAPE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"
LONG_DATE_PATTERN = "MMMM d, yyyy"


def normalize_spaces(c: Column) -> Column:
    """Trim spaces at both ends and collapse inner runs of spaces to one."""
    return F.regexp_replace(F.trim(c), " +", " ")


def parse_long_date(c: str | Column) -> Column:
    """Parse a long-form date to ``DateType``.

    Month names match in any case; impossible dates (``February 30, 2016``),
    other shapes (ISO text, empty text) and NULL give NULL.
    """
    text = normalize_spaces(F.col(c) if isinstance(c, str) else c)
    return F.when(text.rlike(LONG_DATE_SHAPE), F.try_to_date(text, LONG_DATE_PATTERN))


def iso_date_text(d: Column) -> Column:
    """A date rendered as ``yyyy-MM-dd`` text."""
    return F.date_format(d, "yyyy-MM-dd")
