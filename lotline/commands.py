"""Handlers for the CLI subcommands."""

import logging
import os
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotline.errors import FeedError
from lotline.model.tables import PROPERTIES, Table
from lotline.plans.loading import field_config, refresh, transfer
from lotline.plans.loading.export import export_feed
from lotline.plans.loading.reset import reset_database
from lotline.plans.maintenance import merge
from lotline.plans.maintenance.deletes import cascade_delete
from lotline.plans.maintenance.valuations import append_feed_prices
from lotline.plans.reports.search import run_sql
from lotline.plans.reports.suite import verify_tables
from lotline.registry import discover_dataset_jobs
from lotline.sources import files
from lotline.sources.csv_feed import read_feed
from lotline.sources.database import Database
from lotline.sources.dataset import Dataset
from lotline.sources.deliveries import read_folder
from lotline.sources.scratch import materialize
from lotline.sources.warehouse import Release, Warehouse
from lotline.streaming import alerts, properties, valuations
from lotline.streaming.runner import StreamJob

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "LOTLINE_DB_PASSWORD"
MAX_DISPLAY_ROWS = 50

# Streaming job factories. Each takes a callable, so the properties table is read only if needed.
STREAMS: dict[str, Callable[[Callable[[], DataFrame]], StreamJob]] = {
    "feed-load": lambda read_properties: properties.feed_load(),
    "property-changes": lambda read_properties: properties.property_changes(
        read_properties()
    ),
    "valuation-intake": lambda read_properties: valuations.intake(read_properties()),
    "latest-valuations": lambda read_properties: valuations.build_latest_valuations_job(),
    "monthly-valuations": lambda read_properties: valuations.build_monthly_totals_job(
        read_properties()
    ),
    "price-cuts": lambda read_properties: alerts.build_price_cuts_job(),
}


def load(spark: SparkSession, given: Namespace) -> None:
    """Fully refresh the four tables from a CSV feed."""
    warehouse = Warehouse(spark, given.warehouse)
    result = refresh.load_csv(given.paths, warehouse, given.run_time, given.strict)
    if not result.published:
        raise FeedError("the feed was refused, and the old tables stay in service")
    _update_catalog(warehouse, given)


def load_deliveries(spark: SparkSession, given: Namespace) -> None:
    """Fully refresh the four tables from a folder of CSV files with different headers."""
    warehouse = Warehouse(spark, given.warehouse)
    refresh.load_deliveries(read_folder(spark, given.folder), warehouse, given.run_time)
    _update_catalog(warehouse, given)


def load_fields(spark: SparkSession, given: Namespace) -> None:
    """Split a CSV feed into the tables defined by a field configuration."""
    if given.fields:
        targets = field_config.parse_config(files.read_text(spark, given.fields))
    else:
        targets = field_config.load_default_config()
    feed = read_feed(spark, given.paths, field_config.get_feed_columns(targets))
    warehouse = Warehouse(spark, given.warehouse)
    release = field_config.load_configured_tables(
        feed.rows, targets, warehouse, given.run_time
    )
    _show_rows(field_config.build_completeness_report(release, targets))


def load_database(spark: SparkSession, given: Namespace) -> None:
    """Fully refresh the four tables of a relational database from a CSV feed."""
    feed_df = _read_feed_rows(spark, given)
    staging = Warehouse.at(spark, given.staging)
    _show_rows(
        transfer.load_database(
            feed_df, _open_database(spark, given), given.run_time, staging
        )
    )


def extract(spark: SparkSession, given: Namespace) -> None:
    """Copy the four tables of a relational database into a warehouse."""
    warehouse = Warehouse(spark, given.warehouse)
    _show_rows(transfer.extract_database(_open_database(spark, given), warehouse))
    _update_catalog(warehouse, given)


def upsert(spark: SparkSession, given: Namespace) -> None:
    """Upsert a CSV feed into the properties table, preserving ids and creation times."""
    warehouse = Warehouse(spark, given.warehouse)
    draft = warehouse.draft()
    existing_df = draft.table(PROPERTIES.name)
    merged = merge.upsert_properties(
        _read_feed_rows(spark, given), existing_df, given.run_time
    )
    _show_rows(merge.publish_properties(merged, draft).groupBy("outcome").count())
    _update_catalog(warehouse, given)


def append_prices(spark: SparkSession, given: Namespace) -> None:
    """Append a CSV feed's prices to the valuation history under the run date."""
    warehouse = Warehouse(spark, given.warehouse)
    append_feed_prices(
        materialize(_read_feed_rows(spark, given)), warehouse, given.run_time
    )
    _update_catalog(warehouse, given)


def delete(spark: SparkSession, given: Namespace) -> None:
    """Delete matching properties, cascading to their dues, estimates and valuations."""
    warehouse = Warehouse(spark, given.warehouse)
    draft = warehouse.draft()
    tables = draft.tables
    deleted_df = cascade_delete(tables, tables.properties.filter(given.where), draft)
    _show_rows(deleted_df.groupBy("table_name").count())
    _update_catalog(warehouse, given)


def reset(spark: SparkSession, given: Namespace) -> None:
    """Reset the database to four empty tables and the summary view."""
    warehouse = Warehouse(spark, given.warehouse)
    database = warehouse.database(given.catalog)
    reset_database(warehouse, database)
    _show_rows(database.columns())


def verify(spark: SparkSession, given: Namespace) -> None:
    """Write and print all standard reports."""
    source = _open_source(spark, given)
    report_warehouse = Warehouse(spark, given.reports)

    def resolve_location(table: Table) -> str:
        if isinstance(source, Release) and source.hides_rows(table.name):
            scratch_copy = Warehouse.at(spark).replace(
                {table.name: source.table(table.name)}
            )
            return scratch_copy.location(table)
        return source.location(table)

    report_sizes_df = verify_tables(resolve_location, report_warehouse)
    report_release = report_warehouse.current()
    for row in report_sizes_df.orderBy("position").collect():
        print(row.report)
        _show_rows(report_release.table(row.report))


def sql(spark: SparkSession, given: Namespace) -> None:
    """Run SQL on the four tables, property_summary and property_overview."""
    _write_or_show(
        run_sql(_open_source(spark, given).tables, given.text, dict(given.param)), given
    )


def show(spark: SparkSession, given: Namespace) -> None:
    """Print a warehouse table or write it to Parquet."""
    _write_or_show(
        Warehouse(spark, given.warehouse).current().table(given.table), given
    )


def obsolete(spark: SparkSession, given: Namespace) -> None:
    """List warehouse folders used only by older releases or failed jobs."""
    for folder in Warehouse(spark, given.warehouse).obsolete_folders(given.keep):
        print(folder)


def export(spark: SparkSession, given: Namespace) -> None:
    """Write the tables as a wide CSV feed with one current row per property."""
    export_feed(_open_source(spark, given).tables, given.folder)


def stream(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job that updates tables from incoming Parquet files."""
    properties_warehouse = Warehouse(spark, given.properties or given.warehouse)
    job = STREAMS[given.job](
        lambda: properties_warehouse.current().table(PROPERTIES.name)
    )
    warehouse = Warehouse(spark, given.warehouse)
    job.declare_outputs(warehouse)
    _update_catalog(warehouse, given)
    job.start(
        given.inbox, warehouse, given.files_per_batch, given.interval
    ).awaitTermination()


def run(spark: SparkSession, given: Namespace) -> None:
    """Run a named job on a dataset folder."""
    _write_or_show(discover_dataset_jobs()[given.job](spark, given.dataset), given)


def _read_feed_rows(spark: SparkSession, given: Namespace) -> DataFrame:
    return read_feed(spark, given.paths).rows


def _open_source(spark: SparkSession, given: Namespace) -> Dataset | Release:
    if given.dataset:
        return Dataset(spark, given.dataset)
    return Warehouse(spark, given.warehouse).current()


def _open_database(spark: SparkSession, given: Namespace) -> Database:
    password = os.environ.get(PASSWORD_ENV_VAR)
    return Database(spark, given.url, given.user, password, given.connections)


def _update_catalog(warehouse: Warehouse, given: Namespace) -> None:
    if given.catalog:
        warehouse.show_in(given.catalog)


def _write_or_show(df: DataFrame, given: Namespace) -> None:
    if given.output:
        df.write.parquet(given.output)
        log.info("wrote %s", given.output)
    else:
        _show_rows(df)


def _show_rows(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
