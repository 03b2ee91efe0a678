"""Column expressions that clean feed values, cast them to stored types and check size limits."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lit, octet_length, when

from lotline.functions.numbers import parse_money, parse_number, whole_number
from lotline.functions.text import clean_text, null_if_missing
from lotline.model.feed import FeedColumn, ColumnKind

# Any nine-digit number fits in a 32-bit int.
INT_DIGITS = 9


@cache
def cleaned(column: FeedColumn) -> Column:
    """Return the value as text or a double, without range checks; null if missing or unparseable."""
    raw_value = col(column.name)
    if column.numeric:
        return parse_number(raw_value)
    return (
        clean_text(raw_value)
        if column.kind is ColumnKind.TEXT
        else null_if_missing(raw_value)
    )


@cache
def stored(column: FeedColumn) -> Column:
    """Cast the value to its stored type. Numbers are checked against `floor` before rounding."""
    if column.kind is ColumnKind.WHOLE:
        return whole_number(col(column.name), column.floor)
    if column.kind is ColumnKind.MONEY:
        return parse_money(col(column.name), column.stored.type, column.floor)
    return cleaned(column)


@cache
def oversize(column: FeedColumn) -> Column:
    """Return true if the value exceeds its stored length, range or precision, else false or null.

    A cheap pre-check on the raw length avoids cleaning nearly all values for this test.
    """
    raw_value = col(column.name)
    if column.numeric:
        has_exponent = raw_value.contains("e") | raw_value.contains("E")
        needs_check = (
            octet_length(raw_value) > _max_integer_digits(column)
        ) | has_exponent
        exceeds_limit = (cleaned(column) > column.floor) & stored(column).isNull()
    elif (max_length := column.stored.max_length) is not None:
        needs_check = octet_length(raw_value) > max_length
        exceeds_limit = length(cleaned(column)) > max_length
    else:
        return lit(False)
    return when(needs_check, exceeds_limit)


def _max_integer_digits(column: FeedColumn) -> int:
    """Return the number of integer digits guaranteed to fit in the stored type."""
    if column.kind is ColumnKind.WHOLE:
        return INT_DIGITS
    precision, scale = (
        column.stored.type.removeprefix("decimal(").removesuffix(")").split(",")
    )
    return int(precision) - int(scale)
