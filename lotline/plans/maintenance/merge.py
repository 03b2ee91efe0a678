"""Merge a feed or a change log into the properties table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from lotline.functions.literals import timestamp
from lotline.model.feed import SOURCE_ROW_COLUMN
from lotline.model.tables import ATTRIBUTES, PROPERTY_KEY, PROPERTIES
from lotline.operators.numbering import assign_sequential_ids
from lotline.operators.ranges import Ranges
from lotline.operators.reshape import last_per_key
from lotline.plans.feed.records import first_records, build_loadable_records
from lotline.plans.loading.normalize import conform_to_table
from lotline.sources.scratch import materialize
from lotline.sources.warehouse import Draft, Layout

CHANGE_ORDER = ("changed_at", "change_id")


def compute_refresh_diff(feed: DataFrame, properties: DataFrame) -> DataFrame:
    """Return the properties that a full load would add, remove or change, with the changed columns."""
    column_diffs = (
        when(~col(name).eqNullSafe(col("offered")[name]), name) for name in ATTRIBUTES
    )
    diff_type = (
        when(isnull("id"), "added")
        .when(isnull("offered"), "removed")
        .when(_is_modified(), "changed")
    )
    changed_columns = when(
        col("difference") == "changed", concat_ws(",", *column_diffs)
    )
    return (
        properties.join(_build_merge_source(feed), PROPERTY_KEY, "full")
        .withColumn("difference", diff_type)
        .dropna(subset="difference")
        .select(PROPERTY_KEY, "difference", changed_columns.alias("changed_columns"))
    )


def upsert_properties(
    feed: DataFrame, properties: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert a feed and return all properties, each marked 'inserted', 'updated' or 'unchanged'.

    Existing rows keep their ID, creation time and manually maintained columns. New rows get
    sequential IDs in feed order, starting after the highest existing ID.
    """
    return upsert_records(
        first_records(build_loadable_records(feed)), properties, run_time
    )


def upsert_records(
    records: DataFrame, properties: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert records that are already deduplicated by title. See `upsert_properties`."""
    joined_df = materialize(
        properties.join(
            records.select(
                PROPERTY_KEY, SOURCE_ROW_COLUMN, _source_attributes_struct()
            ),
            PROPERTY_KEY,
            "full",
        )
    )
    existing_df = _update_changed_rows(joined_df.dropna(subset="id"), run_time)
    outcome = when(col("modified"), "updated").otherwise("unchanged").alias("outcome")

    new_df = joined_df.filter(isnull("id")).select(
        SOURCE_ROW_COLUMN, PROPERTY_KEY, "offered.*"
    )
    (order,) = Ranges.measure(new_df, SOURCE_ROW_COLUMN)
    inserted_df = conform_to_table(
        assign_sequential_ids(new_df, order, next_id(properties)).rows,
        PROPERTIES,
        run_time,
    )
    return existing_df.select(*PROPERTIES.columns, outcome).unionByName(
        inserted_df.withColumn("outcome", lit("inserted"))
    )


def apply_updates(
    properties: DataFrame, changes: DataFrame, run_time: datetime
) -> DataFrame:
    """Return all properties with their latest 'update' applied; `modified` flags changed rows."""
    updates = changes.filter("change_type = 'update'").select(
        PROPERTY_KEY, *CHANGE_ORDER, _source_attributes_struct()
    )
    latest_updates = last_per_key(updates, [PROPERTY_KEY], CHANGE_ORDER)
    return _update_changed_rows(
        properties.join(latest_updates, PROPERTY_KEY, "left"), run_time
    )


def publish_properties(merged_df: DataFrame, draft: Draft) -> DataFrame:
    """Publish merged rows as the properties table and read them back.

    Merge metadata columns remain in the data files and the returned DataFrame, but are excluded
    from the published table's schema.
    """
    draft.replace(PROPERTIES.name, merged_df)
    written_df = draft.table(PROPERTIES.name)
    draft.declare(PROPERTIES.name, Layout(PROPERTIES.schema))
    draft.publish()
    return written_df


def next_id(df: DataFrame) -> int:
    """Return the smallest positive ID greater than all existing IDs."""
    return df.agg(greatest(F.max("id"), lit(0))).first()[0] + 1


def _source_attributes_struct() -> Column:
    return struct(*ATTRIBUTES).alias("offered")


def _build_merge_source(feed: DataFrame) -> DataFrame:
    return first_records(build_loadable_records(feed)).select(
        PROPERTY_KEY, SOURCE_ROW_COLUMN, _source_attributes_struct()
    )


def _is_modified() -> Column:
    """Check whether a source row exists and differs from the target. Struct fields compare null-safely."""
    return coalesce(col("offered") != struct(*ATTRIBUTES), lit(False))


def _update_changed_rows(joined_df: DataFrame, run_time: datetime) -> DataFrame:
    """Update the attributes and `updated_at` only where the source differs from the target."""
    new_values = {name: col("offered")[name] for name in ATTRIBUTES}
    new_values["updated_at"] = timestamp(run_time)
    update_exprs = {
        name: when(col("modified"), value).otherwise(col(name))
        for name, value in new_values.items()
    }
    flagged_df = joined_df.withColumn("modified", _is_modified())
    return flagged_df.withColumns(update_exprs).select(*PROPERTIES.columns, "modified")
