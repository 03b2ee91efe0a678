"""Numeric parsing, and decimal arithmetic that avoids double rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    lit,
    nanvl,
    nullif,
    try_divide,
    when,
)

# A plain decimal number. Spark's cast alone would also accept 'NaN', 'inf', '1d' and '0x1p3'.
NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def parse_number(cell: Column) -> Column:
    """Parse a finite double; return null for anything else, such as '$5', '1,200' or '1e999'."""
    # Modulo infinity preserves finite values and turns the rest into NaN. A comparison would
    # reference the expression twice, making Spark parse the cell twice.
    return nanvl(_parse_double(cell) % math.inf, lit(None))


def null_unless_above(number: Column, floor: float = 0) -> Column:
    """Return the number if it exceeds `floor`, otherwise null."""
    return when(number > floor, number)


def whole_number(cell: Column, floor: int = 0) -> Column:
    """Parse a number above `floor` and truncate it to an int; null if invalid or out of range."""
    return when(_parse_double(cell) > floor, cell.cast("double").try_cast("int"))


def parse_money(cell: Column, decimal_type: str, floor: int = 0) -> Column:
    """Parse an amount above `floor` as `decimal_type`; null if invalid or out of range.

    Rounding uses the original digits, so '1.005' becomes 1.01 even though its double is below 1.005.
    """
    return when(parse_number(cell) > floor, cell.try_cast(decimal_type))


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null for a zero divisor."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def rounded_quotient(dividend: Column, divisor: Column, scale: int = 0) -> Column:
    """Divide integers or decimals, rounding half away from zero; null for a zero divisor.

    Spark's decimal division already rounds, so rounding again can be off by one in the last digit.
    Truncating after one guard digit avoids this.
    """
    scale_factor = 10 ** (scale + 1)
    scaled = call_function("div", dividend * scale_factor, nullif(divisor, lit(0)))
    return F.round(scaled.cast("decimal(19,0)") / scale_factor, scale).cast(
        f"decimal(18,{scale})"
    )


def rounded_mean(amount: Column) -> Column:
    """Return the exact mean of a group's non-null amounts, rounded to a whole number."""
    return rounded_quotient(F.sum(amount), count(amount))


def sum_money(amount: Column | str) -> Column:
    """Sum a group's amounts and cast to the decimal type that all reports use for totals."""
    return F.sum(amount).cast("decimal(22,2)")


def _parse_double(cell: Column) -> Column:
    return when(cell.rlike(NUMBER_PATTERN), cell).cast("double")
