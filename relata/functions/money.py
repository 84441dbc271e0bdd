"""Exact decimal arithmetic for order lines.

With ``price decimal(10,2)``, ``quantity int`` and ``discount decimal(5,4)``:

* amount     = price * quantity * (1 - discount)  -> decimal(28,6)
* tax_amount = amount * tax * 0.01                -> decimal(36,10)
* commission = amount * 0.20                      -> decimal(31,8)

Multiplying by decimal literals (rather than dividing by 100 or multiplying by
a Python float) keeps every step exact and the result types small enough that
sums over billions of lines still fit in 38 digits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Share of a sale paid to the sales rep.
COMMISSION_RATE = Decimal("0.20")
_PERCENT = Decimal("0.01")


def line_amount(price: Column, quantity: Column, discount: Column) -> Column:
    """Amount after discount; a NULL discount counts as zero."""
    no_discount = F.lit(Decimal("0")).cast("decimal(5,4)")
    return (price * quantity * (F.lit(1) - F.coalesce(discount, no_discount))).cast("decimal(28,6)")


def tax_amount(amount: Column, tax_percent: Column) -> Column:
    """Sales tax of a line; ``tax_percent`` is a percentage."""
    return (amount * tax_percent * F.lit(_PERCENT)).cast("decimal(36,10)")


def commission(amount: Column, rate: Decimal = COMMISSION_RATE) -> Column:
    """Commission on a line; exact, typed by the rate's digits (decimal(31,8) at 0.20)."""
    return amount * F.lit(rate)
