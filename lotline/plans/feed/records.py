"""Conversion of feed rows to records, which use the target schema's column names and types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from lotline.model.feed import (
    ATTRIBUTE_COLUMNS,
    DEFAULT_FREQUENCY,
    HOA,
    HOA_FLAG,
    SOURCE_ROW_COLUMN,
    PRICE_COLUMNS,
    REHAB_COLUMNS,
    TITLE,
)
from lotline.model.tables import ATTRIBUTES, PROPERTY_KEY
from lotline.operators.reshape import first_per_key
from lotline.plans.feed.cells import cleaned, stored
from lotline.plans.feed.cleaning import filter_loadable_rows, reject_reason

REASON_COLUMN = "reason"


def build_loadable_records(feed: DataFrame) -> DataFrame:
    """Convert loadable rows to records. Money columns are null unless the amount is positive."""
    return filter_loadable_rows(feed).select(*_record_columns())


def validate_feed(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert every row to a record; rejected rows also get a `reason` and their `raw` values.

    A load reuses this DataFrame for all its outputs, so the feed is read and cleaned only
    once. The feed columns in `keep` are passed through unchanged.
    """
    raw_row = struct(*feed.columns).alias("raw")
    validated = feed.select(
        *_record_columns(), *keep, reject_reason(feed).alias(REASON_COLUMN), raw_row
    )
    return validated.withColumn("raw", when(isnotnull(REASON_COLUMN), col("raw")))


def get_accepted_records(validated: DataFrame) -> DataFrame:
    return validated.filter(col(REASON_COLUMN).isNull()).drop(REASON_COLUMN, "raw")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values and rejection `reason`."""
    return validated.filter(col(REASON_COLUMN).isNotNull()).select(
        "raw.*", REASON_COLUMN
    )


def first_records(
    records: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Deduplicate by property, keeping the first record's attributes, including nulls."""
    return first_per_key(
        records.select(SOURCE_ROW_COLUMN, PROPERTY_KEY, *attributes),
        [PROPERTY_KEY],
        SOURCE_ROW_COLUMN,
    )


def _record_columns() -> list[Column]:
    return [
        col(SOURCE_ROW_COLUMN),
        *(
            stored(column).alias(column.stored.name)
            for column in (TITLE, *ATTRIBUTE_COLUMNS, HOA, *REHAB_COLUMNS)
        ),
        coalesce(stored(HOA_FLAG), lit(DEFAULT_FREQUENCY)).alias(HOA_FLAG.stored.name),
        *(stored(column).alias(column.name) for column in PRICE_COLUMNS),
        # An estimate's scope text needs both amounts unrounded, even if zero or negative.
        *(cleaned(column).alias(column.name) for column in REHAB_COLUMNS),
    ]
