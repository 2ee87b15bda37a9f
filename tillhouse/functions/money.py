"""Exact money arithmetic. Amounts stay decimal; only ratios become doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

AMOUNT_TYPE = "decimal(14,4)"
TOTAL_TYPE = "decimal(24,4)"

# The smallest amount that overflows AMOUNT_TYPE.
AMOUNT_LIMIT = 10**10


def line_amount(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Return quantity times unit price."""
    return (col(quantity) * col(unit_price)).cast(AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce_amount(F.sum(amount))


def coalesce_amount(amount: Column | str) -> Column:
    """Cast the amount to `TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if `denominator` is 0."""
    numerator, denominator = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
