"""Streaming jobs that load properties from the feed and apply the change log."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotline.model.feed import FEED_SCHEMA, SOURCE_ROW_COLUMN
from lotline.model.tables import (
    ATTRIBUTES,
    CHANGE_TYPES,
    PROPERTY_KEY,
    PROPERTIES,
    PROPERTY_CHANGES,
    TABLES,
    VALUATIONS,
)
from lotline.operators.ranges import Ranges
from lotline.operators.reshape import last_per_key
from lotline.plans.feed import records
from lotline.plans.loading.normalize import (
    RECORD_BUILDERS,
    Normalizer,
    conform_to_table,
)
from lotline.plans.loading.refresh import QUARANTINE
from lotline.plans.maintenance.merge import CHANGE_ORDER
from lotline.session import cached
from lotline.sources.warehouse import Draft, Layout
from lotline.streaming.runner import StreamJob

CURRENT_PROPERTIES = "current_properties"
NEXT_VALUATION_ID = "next_valuation_id"


def feed_load(run_time: datetime | None = None) -> StreamJob:
    """Build a job that loads incoming feed rows into the four tables and the quarantine.

    `source_row` is used as the id, so each title's property comes from its earliest row, even if
    that row arrives last. If `run_time` is omitted, each batch is stamped with its load time.
    """
    outputs = {table.name: Layout(table.schema) for table in TABLES}
    outputs[PROPERTIES.name] = Layout(
        PROPERTIES.schema, key=[PROPERTY_KEY], precedence=["~id"]
    )
    outputs[QUARANTINE] = Layout(f"{FEED_SCHEMA}, {records.REASON_COLUMN} string")
    return StreamJob(
        "feed_load", FEED_SCHEMA, outputs, partial(_load_batch, run_time=run_time)
    )


def property_changes(properties_df: DataFrame) -> StreamJob:
    """Build a job that upserts each property's latest change into `current_properties`.

    The table is seeded from `properties_df`. Deletes are kept as hidden tombstones so that an
    older update arriving late cannot restore the row.
    """
    layout = Layout(
        PROPERTY_CHANGES.schema,
        key=[PROPERTY_KEY],
        precedence=CHANGE_ORDER,
        live="change_type IS DISTINCT FROM 'delete'",
    )

    def upsert_changes(batch: DataFrame, draft: Draft) -> None:
        changes_df = batch.filter(col("change_type").isin(*CHANGE_TYPES))
        draft.append(
            CURRENT_PROPERTIES, last_per_key(changes_df, [PROPERTY_KEY], CHANGE_ORDER)
        )

    initial_tables = {
        CURRENT_PROPERTIES: properties_df.select(PROPERTY_KEY, *ATTRIBUTES)
    }
    outputs = {CURRENT_PROPERTIES: layout}
    return StreamJob(
        "property_changes",
        layout.schema,
        outputs,
        upsert_changes,
        initial=initial_tables,
    )


def _load_batch(batch: DataFrame, draft: Draft, run_time: datetime | None) -> None:
    load_time = run_time or datetime.now().astimezone()
    with cached(records.validate_feed(batch)) as validated_df:
        (row_ranges,) = Ranges.measure(validated_df, SOURCE_ROW_COLUMN)
        accepted_df = records.get_accepted_records(validated_df)
        new_rows = {
            table.name: conform_to_table(
                build_records(accepted_df).withColumnRenamed(SOURCE_ROW_COLUMN, "id"),
                table,
                load_time,
            )
            for table, build_records in RECORD_BUILDERS.items()
        }
        first_id = draft.counters.get(NEXT_VALUATION_ID, 1)
        valuations = Normalizer(accepted_df, row_ranges, load_time).valuations(first_id)
        draft.append_all(
            {
                **new_rows,
                VALUATIONS.name: valuations.rows,
                QUARANTINE: records.get_rejected_rows(validated_df),
            }
        )
        draft.counters[NEXT_VALUATION_ID] = valuations.next_id
