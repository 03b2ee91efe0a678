"""Export of the four tables, denormalized into the feed's wide format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotline.model.feed import (
    ATTRIBUTE_COLUMNS,
    HOA,
    HOA_FLAG,
    PRICE_COLUMNS,
    PRICES,
    REHAB_COLUMNS,
    TITLE,
)
from lotline.model.tables import PROPERTY_KEY, Tables
from lotline.plans.current import get_latest_rows, get_latest_values
from lotline.sources import dialect
from lotline.sources.csv_feed import write_csv

EXPORT_COLUMNS = (
    TITLE,
    *ATTRIBUTE_COLUMNS,
    HOA,
    HOA_FLAG,
    *REHAB_COLUMNS,
    *PRICE_COLUMNS,
)


def denormalize_tables(tables: Tables) -> DataFrame:
    """Join each property to its latest dues, estimate and prices, using the feed's column names."""
    dues = get_latest_rows(tables.hoa_details, "dues", "frequency")
    estimates = get_latest_rows(
        tables.rehab_estimates, "estimate_amount", "calculation_amount"
    )
    joined = (
        tables.properties.join(dues, PROPERTY_KEY, "left")
        .join(estimates, PROPERTY_KEY, "left")
        .join(get_latest_values(tables.valuations, *PRICES), PROPERTY_KEY, "left")
    )
    return joined.select(
        *(
            col(column.name if column in PRICE_COLUMNS else column.stored.name).alias(
                column.name
            )
            for column in EXPORT_COLUMNS
        )
    )


def export_feed(tables: Tables, export_dir: str) -> None:
    """Write the denormalized rows as CSV, one file per task. `export_dir` must not exist yet."""
    write_csv(denormalize_tables(tables), export_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export with its stored types, failing on a header mismatch or malformed record."""
    schema = ", ".join(
        f"{column.header} {column.stored.type}" for column in EXPORT_COLUMNS
    )
    reader = spark.read.options(
        **dialect.READ_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(export_dir, schema).toDF(
        *(column.name for column in EXPORT_COLUMNS)
    )
