"""Data quality jobs for a dataset's stored tables."""

from pyspark.sql import DataFrame, SparkSession

from lotline.plans.quality import content, keys, totals
from lotline.sources.catalog import scratch_database
from lotline.sources.dataset import Dataset
from lotline.sources.warehouse import Warehouse


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the four catalog tables with their description, row count and size."""
    with scratch_database(spark) as database:
        database.register(Dataset(spark, data_dir).location)
        return database.overview()


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table, in descending order."""
    return totals.record_counts(Dataset(spark, data_dir).tables)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-table and total row counts, as reported by a load."""
    return totals.counts_with_total(Dataset(spark, data_dir).tables)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unique, not-null and foreign key violations per table."""
    return keys.key_audit(Dataset(spark, data_dir).tables)


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphans in each child table and properties without an address."""
    return keys.integrity_report(Dataset(spark, data_dir).tables)


def check_child_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine orphaned child rows and return them."""
    tables = Dataset(spark, data_dir).tables
    return keys.quarantine_orphans(tables, Warehouse.at(spark, target).draft())


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that exceed their column's declared maximum length."""
    return content.find_length_violations(Dataset(spark, data_dir).tables)


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report property coverage for valuations, HOA dues, rehab estimates and complete addresses."""
    return content.compute_completeness(Dataset(spark, data_dir).tables)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-sentence summary of the property, state and valuation counts."""
    return content.describe_dataset_size(Dataset(spark, data_dir).tables)


def valuation_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mapped summary column and invalid row counts per valuation type and source."""
    return content.audit_valuation_labels(Dataset(spark, data_dir).valuations)


def location_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill blank cities and states from the most frequent pair in the same ZIP code."""
    return content.backfill_locations(Dataset(spark, data_dir).properties)
