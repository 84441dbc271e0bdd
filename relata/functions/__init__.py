"""Column expressions built only from Spark built-ins (JVM-side, code-generated)."""

from relata.functions.dates import iso_date_text, parse_long_date
from relata.functions.money import (
    COMMISSION_RATE, commission, line_amount, tax_amount,
)
from relata.functions.numeric import percentage, ratio
from relata.functions.text import field, over_width, trimmed_field, trimmed_length

__all__ = [
    "iso_date_text", "parse_long_date", "COMMISSION_RATE", "commission", "line_amount",
    "tax_amount", "percentage", "ratio", "field", "over_width", "trimmed_field",
    "trimmed_length",
]
