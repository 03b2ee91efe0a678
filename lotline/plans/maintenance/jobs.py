"""Maintenance jobs for a dataset's stored tables.

The input dataset is never modified. Each job writes the updated tables under `target`, or to
scratch space if no target is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    percentile_approx,
    zeroifnull,
)

from lotline.functions.literals import timestamp
from lotline.functions.numbers import sum_money
from lotline.model.tables import (
    ATTRIBUTES,
    PROPERTY_KEY,
    VALUATION_NATURAL_KEY,
    VALUATIONS,
    Tables,
)
from lotline.operators.reshape import pin, union_all
from lotline.plans.loading.refresh import load_feed
from lotline.plans.loading.reset import resolve_database, reset_database
from lotline.plans.maintenance import deletes, intake, merge, repairs, valuations
from lotline.plans.maintenance.history import build_version_history
from lotline.plans.quality.totals import child_rows_per_property
from lotline.sources.catalog import SUMMARY_VIEW
from lotline.sources.dataset import RUN_TIME, Dataset
from lotline.sources.scratch import create_scratch_folder
from lotline.sources.warehouse import Warehouse

TIMESTAMP_COLUMNS = ("created_at", "updated_at")
CHILD_COUNT_COLUMNS = ("hoa_rows", "rehab_rows", "valuation_rows")
HISTORY_TABLE = "property_versions"
PRICE_TABLE = "summary_prices"


def feed_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a full load: return the properties that the feed would add, remove or change."""
    dataset = Dataset(spark, data_dir)
    return merge.compute_refresh_diff(dataset.feed, dataset.properties)


def feed_upsert_properties(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed into the properties table and return every property with its outcome."""
    dataset = Dataset(spark, data_dir)
    merged_df = merge.upsert_properties(dataset.feed, dataset.properties, RUN_TIME)
    published_df = merge.publish_properties(
        merged_df, Warehouse.at(spark, target).draft()
    )
    return published_df.select(
        PROPERTY_KEY, "id", *ATTRIBUTES, *TIMESTAMP_COLUMNS, "outcome"
    )


def touch_updated_at(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply pending updates, setting `updated_at` only on properties whose attributes change."""
    dataset = Dataset(spark, data_dir)
    updated_df = merge.apply_updates(dataset.properties, dataset.changes, RUN_TIME)
    published_df = merge.publish_properties(
        updated_df, Warehouse.at(spark, target).draft()
    )
    return published_df.select(
        "id", PROPERTY_KEY, *ATTRIBUTES, *TIMESTAMP_COLUMNS, "modified"
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply pending deletes to all four tables and return the deleted rows' keys."""
    dataset = Dataset(spark, data_dir)
    deletes_df = dataset.changes.filter("change_type = 'delete'")
    return deletes.cascade_delete(
        dataset.tables, deletes_df, Warehouse.at(spark, target).draft()
    )


def property_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the SCD Type 2 property history from the change log."""
    versions = build_version_history(Dataset(spark, data_dir).changes)
    return (
        Warehouse.at(spark, target)
        .replace({HISTORY_TABLE: versions})
        .table(HISTORY_TABLE)
    )


def feed_append_valuations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the feed's prices to the history as of the run date and return totals per type."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    if VALUATIONS.name not in warehouse.current().layouts:
        warehouse.replace({VALUATIONS.name: dataset.valuations})
    history = valuations.append_feed_prices(dataset.feed, warehouse, RUN_TIME)
    return valuations.compute_history_totals(history, RUN_TIME)


def valuation_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the valuations, write them partitioned by type and return the retained rows."""
    output_path = target or f"{create_scratch_folder(spark, 'compacted')}/valuations"
    valuations.write_compacted(Dataset(spark, data_dir).valuations, output_path)
    return valuations.read_compacted(spark, output_path).select(
        "id", *VALUATION_NATURAL_KEY, "copies"
    )


def summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Build the price table from the valuations before `since`, then refresh it with the rest."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    is_new = col("created_at") >= timestamp(since)
    initial_valuations = dataset.valuations.filter(~is_new | isnull("created_at"))
    initial_release = warehouse.replace(
        {
            PRICE_TABLE: valuations.build_price_table(
                dataset.properties, initial_valuations
            )
        }
    )
    refreshed_df = valuations.refresh_prices(
        initial_release.table(PRICE_TABLE), dataset.valuations.filter(is_new)
    )
    return warehouse.replace({PRICE_TABLE: refreshed_df}).table(PRICE_TABLE)


def summary_view_lifecycle(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Reset, populate, append, delete and reload, returning summary view totals after each step."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    database = resolve_database(warehouse, catalog)
    deletes_df = dataset.changes.filter("change_type = 'delete'")

    def apply_deletes() -> None:
        draft = warehouse.draft()
        deletes.cascade_delete(draft.tables, deletes_df, draft)

    steps = {
        "created": lambda: reset_database(warehouse, database),
        "filled": lambda: warehouse.replace(dataset.tables.by_name()),
        "appended": lambda: valuations.append_feed_prices(
            dataset.feed, warehouse, RUN_TIME
        ),
        "deleted": apply_deletes,
        "reloaded": lambda: load_feed(dataset.feed, warehouse, RUN_TIME),
    }
    step_metrics = []
    for step_no, (name, step) in enumerate(steps.items(), start=1):
        step()
        metrics_df = database.table(SUMMARY_VIEW).agg(
            lit(step_no).alias("step_no"),
            lit(name).alias("step"),
            count("*").alias("summary_rows"),
            count_distinct(PROPERTY_KEY).alias("properties"),
            sum_money("list_price").alias("list_price_total"),
            sum_money("expected_rent").alias("rent_total"),
            sum_money("hoa_dues").alias("dues_total"),
            sum_money("rehab_estimate").alias("rehab_total"),
        )
        step_metrics.append(pin(metrics_df))
    return union_all(step_metrics)


def valuation_outlier_screen(
    spark: SparkSession, data_dir: str, target: str | None = None, factor: int = 5
) -> DataFrame:
    """Quarantine and return valuations that are far from the median for their property and type."""
    valuations_df = Dataset(spark, data_dir).valuations
    draft = Warehouse.at(spark, target).draft()
    outliers = repairs.quarantine_outliers(valuations_df, draft, factor).table(
        repairs.OUTLIERS_TABLE
    )
    return outliers.select(
        "id", PROPERTY_KEY, "valuation_type", "estimated_value", "outlier.*"
    )


def orphan_relink(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Relink orphaned child rows by normalized key and return the outcome for every orphan."""
    tables = Dataset(spark, data_dir).tables
    draft = Warehouse.at(spark, target).draft()
    return repairs.relink_orphans(tables, draft).table(repairs.ORPHAN_OUTCOMES_TABLE)


def duplicate_property_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge duplicate properties and return the survivors with their merge and child row counts."""
    tables = Dataset(spark, data_dir).tables
    draft = Warehouse.at(spark, target).draft()
    release = repairs.merge_duplicates(tables, draft)
    duplicate_counts = (
        release.table(repairs.MERGED_KEYS_TABLE).groupBy(repairs.NEW_KEY).count()
    )
    survivors = _with_child_counts(release.tables).join(
        duplicate_counts.toDF(PROPERTY_KEY, "count"), PROPERTY_KEY, "left"
    )
    merged_count = zeroifnull("count").alias("merged_properties")
    return survivors.select(
        "id", PROPERTY_KEY, *ATTRIBUTES, merged_count, *CHILD_COUNT_COLUMNS
    )


def delivery_incremental_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the deliveries in two incremental batches and return the upserted properties."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    if not warehouse.current().layouts:
        warehouse.replace(dataset.tables.by_name())
    cutoff_row = dataset.deliveries.agg(
        percentile_approx("delivered_at", 0.5).cast("string")
    ).first()
    first_batch = dataset.deliveries.filter(
        col("delivered_at") <= lit(*cutoff_row).cast("timestamp_ntz")
    )
    intake.ingest_deliveries(first_batch, warehouse, RUN_TIME)
    release = intake.ingest_deliveries(dataset.deliveries, warehouse, RUN_TIME)

    existing_keys = dataset.properties.select(PROPERTY_KEY, lit(False).alias("is_new"))
    last_valued = F.max("valuation_date").alias("last_valued")
    last_valued_df = release.tables.valuations.groupBy(PROPERTY_KEY).agg(last_valued)
    return (
        release.table(intake.ORIGINS_TABLE)
        .join(_with_child_counts(release.tables), PROPERTY_KEY)
        .join(existing_keys, PROPERTY_KEY, "left")
        .join(last_valued_df, PROPERTY_KEY, "left")
        .fillna({"is_new": True})
        .select(
            PROPERTY_KEY,
            "is_new",
            "file_id",
            *ATTRIBUTES,
            *CHILD_COUNT_COLUMNS,
            "last_valued",
        )
    )


def _with_child_counts(tables: Tables) -> DataFrame:
    return tables.properties.join(
        child_rows_per_property(tables).select(PROPERTY_KEY, *CHILD_COUNT_COLUMNS),
        PROPERTY_KEY,
    )
