"""Display formatting. Reports sort and limit on numeric values before formatting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    format_number,
    least,
    left,
    lit,
    reflect,
    regexp_replace,
    when,
)

from lotline.functions.numbers import rounded_quotient

# At or above this magnitude, a double's shortest representation is not accurate to the cent.
EXACT_FORMAT_THRESHOLD = 1e13


def thousands(number: Column) -> Column:
    """Round half away from zero and add thousands separators: 1234.50 becomes '1,235'."""
    return format_number(F.round(number, 0), 0)


def dollars(number: Column, missing: str = "nan") -> Column:
    """Format a double like '$12,000.00' or '$-5.00', rounding its exact value half to even."""
    exact_digits = reflect(lit("scala.math.BigDecimal"), lit("exact"), number)
    large_amount = coalesce(
        format_number(exact_digits.try_cast("decimal(38,10)"), 2),
        concat(regexp_replace(exact_digits, r"(\d)(?=(?:\d{3})+$)", "$1,"), lit(".00")),
    )
    amount = (
        when(number.isNull(), missing)
        .when(F.abs(number) < EXACT_FORMAT_THRESHOLD, format_number(number, 2))
        .otherwise(large_amount)
    )
    return concat(lit("$"), amount)


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate string literals and column values; return null if any value is null."""
    return concat(*(lit(part).cast("string") for part in parts))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage like '99.7%'; return null if the denominator is zero."""
    return concat_parts(rounded_quotient(numerator * 100, denominator, 1), "%")


def truncate_text(text: Column, length: int) -> Column:
    """Truncate text to `length` code points to fit a printed report column."""
    return left(text, lit(length))


def location(city: Column, state: Column) -> Column:
    return concat_parts(city, ", ", state)


def format_bed_bath(bedrooms: Column, bathrooms: Column) -> Column:
    return concat_parts(bedrooms, "bed/", bathrooms, "bath")


def decade(year: Column, first: int = 1970, last: int = 2020) -> Column:
    """Return a label like '1990s', with open-ended buckets before `first` and from `last` on."""
    decade_start = least(floor(year / 10) * 10, lit(last))
    label = when(year < first, f"Pre-{first}s").otherwise(
        concat_parts(decade_start, "s")
    )
    return when(year.isNull(), "Unknown").otherwise(label)
