"""Exact decimal arithmetic. Monetary amounts are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paychron.schemas import AMOUNT, TOTAL

_DECIMAL_PATTERN = (
    r"\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)

# Zero or underflowing literals that the cast rejects or takes minutes on, e.g. 0e99, 1e-999999999.
_ZERO_OR_UNDERFLOW_PATTERN = r"\A[+-]?(?:[0.]++[eE].*|[0-9.]++[eE]-0*+[0-9]{5,})\z"


def parse_amount(column_name: str) -> Column:
    """Parse an ASCII decimal string, rounding half-up to four places; null if invalid or too large."""
    number = F.regexp_extract(column_name, _DECIMAL_PATTERN, 1)
    return F.regexp_replace(number, _ZERO_OR_UNDERFLOW_PATTERN, "0").try_cast(AMOUNT)


def converted(amount: Column, rate: Column) -> Column:
    """Convert `amount` at `rate`, rounding the exact product half-up to four decimal places."""
    return F.round(amount * rate, 4)


def sum_amounts(amount: Column | str) -> Column:
    return F.sum(amount).cast(TOTAL)
