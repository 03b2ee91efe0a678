"""Literal expressions for query plans."""

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, expr, lit, split


def timestamp(value: datetime) -> Column:
    """Build a UTC literal independent of session and system time zones. Naive times are UTC."""
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build a numeric or temporal array literal of any length, sent to Spark as one string."""
    elements = array_remove(split(lit(",".join(map(str, values))), ","), "")
    return elements.cast(f"array<{element_type}>")


def isin_literals(column: str, values: Iterable[object], value_type: str) -> Column:
    """Build an IN filter on numeric or temporal values that allows Parquet predicate pushdown."""
    literals = ", ".join(f"CAST('{value}' AS {value_type})" for value in values)
    return expr(f"{column} IN ({literals})") if literals else lit(False)
