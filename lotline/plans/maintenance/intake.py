"""Incrementally ingest CSV deliveries into the four tables, loading each delivery once.

`delivery_ledger` records every processed file as 'loaded', 'skipped' (same name and content as an
earlier file) or 'refused' (no title column). `delivery_origins` tracks the delivery that last
set each property, so a late-arriving delivery cannot overwrite a newer one.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, when

from lotline.model.feed import SOURCE_ROW_COLUMN
from lotline.model.tables import ATTRIBUTES, CHILD_TABLES, PROPERTY_KEY, PROPERTIES
from lotline.operators.ranges import Ranges
from lotline.operators.reshape import last_per_key, union_all
from lotline.operators.skew import lookup_join
from lotline.plans.feed import records
from lotline.plans.loading.normalize import Normalizer
from lotline.plans.maintenance.merge import next_id, upsert_records
from lotline.sources import deliveries
from lotline.sources.scratch import materialize
from lotline.sources.warehouse import Layout, Release, Warehouse

LEDGER_TABLE = "delivery_ledger"
ORIGINS_TABLE = "delivery_origins"
QUARANTINE_TABLE = "delivery_quarantine"

DELIVERY_ORDER = ("delivered_at", "file_id")
DELIVERY_KEY_SCHEMA = "delivered_at timestamp_ntz, file_id bigint"


def ingest_deliveries(
    files: DataFrame, warehouse: Warehouse, run_time: datetime
) -> Release:
    """Ingest files that are not yet in the ledger, and publish the tables and ledger together.

    Within a file, the first record per title sets all attributes. Every record appends its dues,
    estimate and prices; prices use the delivery date. Nothing is written if there are no new files.
    """
    draft = warehouse.draft()
    draft.declare(
        LEDGER_TABLE,
        Layout(
            f"{DELIVERY_KEY_SCHEMA}, file_name string, digest string, outcome string"
        ),
    )
    draft.declare(
        ORIGINS_TABLE,
        Layout(
            f"{PROPERTY_KEY} string, {DELIVERY_KEY_SCHEMA}",
            [PROPERTY_KEY],
            DELIVERY_ORDER,
        ),
    )
    new_files = files.join(draft.table(LEDGER_TABLE), "file_id", "left_anti")
    if new_files.isEmpty() and LEDGER_TABLE in warehouse.current().layouts:
        return warehouse.current()

    entries = draft.append(
        LEDGER_TABLE, _build_ledger_entries(new_files, draft.table(LEDGER_TABLE))
    )
    files_to_load = entries.filter("outcome = 'loaded'").select(*DELIVERY_ORDER)
    feed = deliveries.combine_into_feed(
        files.join(files_to_load, "file_id", "left_semi")
    ).join(files_to_load, "file_id")
    validated_df = materialize(records.validate_feed(feed, keep=DELIVERY_ORDER))
    accepted_df = records.get_accepted_records(validated_df)
    rejected_df = records.get_rejected_rows(validated_df)

    source_df = accepted_df.select(
        PROPERTY_KEY, *DELIVERY_ORDER, SOURCE_ROW_COLUMN, *ATTRIBUTES
    )
    candidates = union_all(
        [
            source_df,
            draft.table(ORIGINS_TABLE, only=source_df.select(PROPERTY_KEY).distinct()),
        ]
    )
    latest_df = last_per_key(
        candidates, [PROPERTY_KEY], [*DELIVERY_ORDER, -col(SOURCE_ROW_COLUMN)]
    )
    upserts = draft.append(ORIGINS_TABLE, latest_df.dropna(subset=SOURCE_ROW_COLUMN))
    merged_df = upsert_records(upserts, draft.table(PROPERTIES.name), run_time)
    draft.replace(PROPERTIES.name, merged_df.select(*PROPERTIES.columns))

    (order,) = Ranges.measure(accepted_df, SOURCE_ROW_COLUMN)
    dated_df = accepted_df.withColumn(
        "valuation_date", col("delivered_at").cast("date")
    )
    normalizer = Normalizer(dated_df, order, run_time)
    new_child_rows = {
        child.name: normalizer.table(child, next_id(draft.table(child.name)))
        for child in CHILD_TABLES
    }
    draft.declare(QUARANTINE_TABLE, Layout(rejected_df.schema.toDDL()))
    draft.append_all({**new_child_rows, QUARANTINE_TABLE: rejected_df})
    return draft.publish()


def _build_ledger_entries(new_files: DataFrame, ledger: DataFrame) -> DataFrame:
    dedup_keys = ["file_name", "digest"]
    sort_key = struct("is_fresh", *DELIVERY_ORDER)
    title_flags = deliveries.profile_files(new_files).select("file_id", "has_title")
    file_hashes = new_files.select(
        *DELIVERY_ORDER, "file_name", sha2("csv_text", 256).alias("digest")
    )
    entries = materialize(
        file_hashes.join(title_flags, "file_id").withColumn("is_fresh", lit(True))
    )
    all_entries = union_all([entries, ledger.withColumn("is_fresh", lit(False))])
    first_occurrences = all_entries.groupBy(dedup_keys).agg(
        F.min(sort_key).alias("first")
    )
    outcome = when(sort_key != col("first"), "skipped").when(col("has_title"), "loaded")
    joined_df = lookup_join(
        entries, first_occurrences, dedup_keys, spread_by=["file_id"]
    )
    return joined_df.select(
        *DELIVERY_ORDER, *dedup_keys, outcome.otherwise("refused").alias("outcome")
    )
