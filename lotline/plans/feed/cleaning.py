"""Feed cleaning and row-level validation.

A feed is a DataFrame of string columns named after the lowercased headers, plus a unique
`source_row` that defines row order. None of these transformations trigger a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    inline,
    lit,
    struct,
    when,
)

from lotline.model.feed import SOURCE_ROW_COLUMN, TITLE, USED_COLUMNS, FeedColumn
from lotline.plans.feed.cells import cleaned, oversize

MALFORMED = "malformed"
UNTITLED = "untitled"
OVERSIZE = "oversize"


def filter_titled_rows(feed: DataFrame) -> DataFrame:
    """Keep rows that have a title. Titles are keys, so they are never trimmed."""
    return feed.filter(cleaned(TITLE).isNotNull())


def clean_feed(
    feed: DataFrame, columns: Sequence[FeedColumn] = USED_COLUMNS
) -> DataFrame:
    """Return rows that have a title, with text trimmed and numbers parsed.

    Placeholders and unparseable values become null.
    """
    cleaned_columns = (cleaned(column).alias(column.name) for column in columns)
    return filter_titled_rows(feed).select(SOURCE_ROW_COLUMN, *cleaned_columns)


def reject_reason(
    feed: DataFrame, columns: Sequence[FeedColumn] = USED_COLUMNS
) -> Column:
    """Return the rejection reason ('malformed', 'untitled' or 'oversize'), or null for valid rows.

    Only feeds read from CSV have the `malformed` flag.
    """
    is_malformed = col(MALFORMED) if MALFORMED in feed.columns else lit(False)
    # Codegen would fuse a chain of ORs into one method that is too large for the JVM to
    # compile. With a higher-order function, Spark generates a short method per expression.
    any_oversize = exists(
        array(*map(oversize, columns)), lambda is_oversize: is_oversize
    )
    is_untitled = cleaned(TITLE).isNull()
    return (
        when(is_malformed, MALFORMED)
        .when(is_untitled, UNTITLED)
        .when(any_oversize, OVERSIZE)
    )


def filter_loadable_rows(feed: DataFrame) -> DataFrame:
    """Keep well-formed rows that have a title and fit the target schema, without cleaning them."""
    return feed.filter(reject_reason(feed).isNull())


def find_domain_violations(feed: DataFrame) -> DataFrame:
    """Find values that exceed their target column's limits in well-formed rows with a title."""
    violations = [
        when(
            oversize(column),
            struct(
                lit(column.name).alias("column_name"),
                TITLE.name,
                col(column.name).alias("raw_value"),
                lit("out_of_range" if column.numeric else "too_long").alias("problem"),
            ),
        )
        for column in USED_COLUMNS
    ]
    oversize_rows = feed.filter(reject_reason(feed) == OVERSIZE)
    return oversize_rows.select(
        SOURCE_ROW_COLUMN, inline(array_compact(array(*violations)))
    )
