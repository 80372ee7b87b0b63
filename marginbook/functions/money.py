"""Monetary types, totals, and parsing of fee strings into exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

CENTS = "decimal(18,2)"
CENTS_TOTAL = "decimal(28,2)"
LINE_AMOUNT = "decimal(20,6)"
SHORT_LINE_AMOUNT = "decimal(18,6)"
LINE_TOTAL = "decimal(30,6)"

# Intermediate fees use twice the decimal scale of a book line, so that each line is rounded only once.
FEE = "decimal(28,12)"

# Optional surrounding spaces, an optional sign, ASCII digits with an optional decimal point, and an optional exponent.
_NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_fee(column: str, dtype: str = FEE) -> str:
    """Return SQL that parses a fee string, yielding null if it is null, malformed or overflows ``dtype``.

    Near-zero values are detected with a cast to double first, because a decimal cast would expand an
    exponent such as ``1e-999999999`` digit by digit.
    """
    return f"""CASE WHEN {column} RLIKE r'{_NUMBER_PATTERN}'
                    THEN try_cast(IF(abs(double({column})) < 1e-20, '0', {column}) AS {dtype}) END"""


def total(value: Column | str, dtype: str = CENTS_TOTAL) -> Column:
    """Sum a column or SQL expression, ignoring nulls and returning 0 if there are no non-null values."""
    return coalesce(
        F.sum(expr(value) if isinstance(value, str) else value), lit(0)
    ).cast(dtype)


def size_band(amount: str, buckets_per_log_unit: int) -> str:
    """Return SQL for an amount's bucket index on a natural log scale. Negative amounts get negative indexes."""
    return (
        f"int(floor(signum({amount}) * log1p(abs({amount})) * {buckets_per_log_unit}))"
    )
