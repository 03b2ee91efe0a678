"""Read-only queries for the row-level violations counted in a dataset's quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotline.functions.text import fold_case_and_accents
from lotline.model.tables import PROPERTY_KEY, TABLES
from lotline.operators.constraints import (
    find_duplicate_keys,
    find_null_rows,
    find_orphans,
)
from lotline.operators.reshape import union_with_labels
from lotline.plans.quality.content import has_complete_address
from lotline.sources.dataset import Dataset


def case_blind_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that would be duplicates under a case- and accent-insensitive collation."""
    normalized_title = fold_case_and_accents(col(PROPERTY_KEY)).alias("folded_title")
    return find_duplicate_keys(Dataset(spark, data_dir).properties, [normalized_title])


def keyless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in any table with a null in a required column."""
    dataset = Dataset(spark, data_dir)
    violations = {
        table.name: find_null_rows(
            dataset.stored(table), [f.name for f in table.fields if f.required]
        )
        for table in TABLES
    }
    return union_with_labels(violations, "table_name").select(
        "table_name", "id", "created_at"
    )


def dangling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find child rows whose non-null foreign key matches no stored property."""
    tables = Dataset(spark, data_dir).tables
    orphans = {
        name: find_orphans(
            df.select("id", PROPERTY_KEY).dropna(), tables.properties, PROPERTY_KEY
        )
        for name, df in tables.children().items()
    }
    return union_with_labels(orphans, "table_name")


def orphan_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full valuation rows with no matching property, including those with a null key."""
    dataset = Dataset(spark, data_dir)
    return find_orphans(dataset.valuations, dataset.properties, PROPERTY_KEY)


def incomplete_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties that fail the completeness report's address check."""
    incomplete_df = Dataset(spark, data_dir).properties.filter(~has_complete_address())
    return incomplete_df.select(PROPERTY_KEY, "address", "city", "state")
