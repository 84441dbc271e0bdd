"""Ratios and percentages that never fail on a zero divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(a: Column, b: Column) -> Column:
    """``a / b``; NULL when either side is NULL or ``b`` is zero."""
    return F.try_divide(a, b)


def percentage(a: Column, b: Column) -> Column:
    """``(a / b) * 100``, in that order; NULL for a zero or NULL divisor."""
    return ratio(a, b) * F.lit(100)


#: Whole-number amount text: plain digits, or digits grouped by thousands with
#: commas; either form may start with a dollar sign.
AMOUNT_TEXT_SHAPE = r"^\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$"


def parse_amount(c: Column) -> Column:
    """Parse ``123456``, ``$123,456`` or ``123,456`` (after trimming spaces) to a
    bigint; any other text, and NULL, gives NULL."""
    text = F.trim(c)
    digits = F.regexp_replace(text, r"[$,]", "")
    return F.when(text.rlike(AMOUNT_TEXT_SHAPE), digits.try_cast("bigint"))
