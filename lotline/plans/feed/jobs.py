"""Pre-load data quality checks on a dataset's feed and deliveries."""

from pyspark.sql import DataFrame, SparkSession

from lotline.plans.feed import audit, cleaning
from lotline.plans.feed.matching import match_titles
from lotline.sources import deliveries
from lotline.sources.dataset import Dataset
from lotline.sources.warehouse import Warehouse


def feed_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's rows and columns."""
    return audit.shape(Dataset(spark, data_dir).feed)


def feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with a title: trim text, parse numbers, null out placeholders and invalid values."""
    return cleaning.clean_feed(Dataset(spark, data_dir).feed)


def feed_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are too long or too large for their target columns."""
    return cleaning.find_domain_violations(Dataset(spark, data_dir).feed)


def feed_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate, changed, oversize and untitled rows per lead source."""
    return audit.count_row_outcomes(Dataset(spark, data_dir).feed)


def feed_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values lost to parse failures, range checks and truncation per numeric column."""
    return audit.audit_numeric_coercion(Dataset(spark, data_dir).feed)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: missing count, distinct count, length range and most frequent value."""
    return audit.profile_columns(Dataset(spark, data_dir).feed)


def feed_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate titles and count the distinct versions of their attributes."""
    return audit.find_duplicate_titles(Dataset(spark, data_dir).feed)


def feed_title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that differ only in case or accents."""
    return audit.find_title_collisions(Dataset(spark, data_dir).feed)


def feed_title_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match new titles that are likely misspellings to the closest existing title."""
    dataset = Dataset(spark, data_dir)
    return match_titles(dataset.feed, dataset.properties)


def feed_files_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, ragged records and missing columns of each delivered file."""
    return deliveries.profile_files(Dataset(spark, data_dir).deliveries)


def feed_files_scan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load well-formed records from all delivered files as text and quarantine malformed ones."""
    files = Dataset(spark, data_dir).deliveries.drop("delivered_at")
    records = deliveries.read_records(files).drop("has_title", "malformed")
    draft = Warehouse.at(spark, target).draft()
    draft.replace_apart("records", records, "raw_record", "quarantine")
    return draft.publish().table("records").drop("file_name")
