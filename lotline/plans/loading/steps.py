"""Individual load steps, for debugging where a feed value was dropped or changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count

from lotline.functions.display import dollars
from lotline.functions.numbers import null_unless_above
from lotline.functions.text import null_if_missing, strip_whitespace
from lotline.model.feed import (
    ATTRIBUTE_COLUMNS,
    HEADERS,
    NUMERIC_COLUMNS,
    SOURCE_ROW_COLUMN,
    REHAB_COLUMNS,
    TEXT_COLUMNS,
    TITLE,
    USED_COLUMNS,
)
from lotline.model.tables import ATTRIBUTES, PROPERTY_KEY, PROPERTIES
from lotline.operators.numbering import assign_sequential_ids
from lotline.operators.ranges import Ranges
from lotline.operators.reshape import first_per_key
from lotline.plans.feed.cells import cleaned
from lotline.plans.feed.cleaning import (
    clean_feed,
    filter_loadable_rows,
    filter_titled_rows,
)
from lotline.plans.feed.records import first_records, build_loadable_records
from lotline.plans.loading.normalize import (
    conform_to_table,
    dues_records,
    unpivot_prices,
    rehab_records,
)
from lotline.sources.csv_feed import bind_columns, read_feed, write_feed
from lotline.sources.dataset import RUN_TIME, Dataset
from lotline.sources.scratch import materialize, create_scratch_folder


def scanned_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the used columns as read from CSV, null if missing, with `record_no` in file order."""
    csv_path = f"{create_scratch_folder(spark, 'feed')}/csv"
    write_feed(Dataset(spark, data_dir).feed, csv_path)
    cells = (
        null_if_missing(col(column.name)).alias(column.name) for column in USED_COLUMNS
    )
    scanned_df = materialize(
        read_feed(spark, [csv_path]).rows.select(SOURCE_ROW_COLUMN, *cells)
    )
    return (
        _numbered(scanned_df)
        .withColumnRenamed("id", "record_no")
        .drop(SOURCE_ROW_COLUMN)
    )


def conformed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw title and attribute columns, renamed to match the table schema."""
    feed = Dataset(spark, data_dir).feed
    columns = (TITLE, *ATTRIBUTE_COLUMNS)
    cells = array(*(header.lower() for header in HEADERS))
    bound_df = feed.select(SOURCE_ROW_COLUMN, *bind_columns(HEADERS, cells, columns))
    return bound_df.toDF(SOURCE_ROW_COLUMN, *(column.stored.name for column in columns))


def titled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source row number and title of each row that has a title."""
    return filter_titled_rows(Dataset(spark, data_dir).feed).select(
        SOURCE_ROW_COLUMN, TITLE.name
    )


def padded_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text values with leading or trailing whitespace, before and after stripping."""
    column_names = [column.name for column in TEXT_COLUMNS]
    cells_df = Dataset(spark, data_dir).feed.unpivot(
        SOURCE_ROW_COLUMN, column_names, "column_name", "raw_value"
    )
    stripped_df = cells_df.withColumn("stripped", strip_whitespace(col("raw_value")))
    return stripped_df.filter("stripped != raw_value")


def cleaned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text columns of rows with a title, stripped and with placeholders removed."""
    return clean_feed(Dataset(spark, data_dir).feed, TEXT_COLUMNS)


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric columns of rows with a title as doubles; invalid values become null."""
    return clean_feed(Dataset(spark, data_dir).feed, NUMERIC_COLUMNS)


def guarded_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns of rows with a title; out-of-range values become null."""
    numeric_exprs = (
        null_unless_above(cleaned(column), column.floor).alias(column.name)
        for column in NUMERIC_COLUMNS
    )
    return filter_titled_rows(Dataset(spark, data_dir).feed).select(
        SOURCE_ROW_COLUMN, *numeric_exprs
    )


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast loadable rows to the table types, truncating counts and rounding money to cents."""
    records = build_loadable_records(Dataset(spark, data_dir).feed)
    return records.drop(*(column.name for column in REHAB_COLUMNS))


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first loadable raw row per title, which supplies the property's attributes."""
    return first_per_key(
        filter_loadable_rows(Dataset(spark, data_dir).feed),
        [TITLE.name],
        SOURCE_ROW_COLUMN,
    )


def rows_with_dues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that have dues, with the default frequency filled in."""
    return dues_records(build_loadable_records(Dataset(spark, data_dir).feed))


def rows_with_rehab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where either rehab amount is positive."""
    return rehab_records(build_loadable_records(Dataset(spark, data_dir).feed)).drop(
        "scope"
    )


def rehab_amounts_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both rehab amounts for each row with a title, formatted as in `scope`."""
    amounts = (dollars(cleaned(column)).alias(column.name) for column in REHAB_COLUMNS)
    return filter_titled_rows(Dataset(spark, data_dir).feed).select(
        SOURCE_ROW_COLUMN, *amounts
    )


def numbered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadable rows with consecutive IDs in feed order, starting at 1."""
    return _numbered(
        filter_loadable_rows(Dataset(spark, data_dir).feed).select(
            SOURCE_ROW_COLUMN, TITLE.name
        )
    )


def stamped_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default values and audit timestamps that a load adds to each new property."""
    deduplicated_df = first_records(
        build_loadable_records(Dataset(spark, data_dir).feed)
    )
    return conform_to_table(deduplicated_df, PROPERTIES, RUN_TIME).drop(
        "id", *ATTRIBUTES
    )


def dated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's valuation count and their shared valuation date."""
    valuations = unpivot_prices(
        build_loadable_records(Dataset(spark, data_dir).feed), RUN_TIME
    )
    return valuations.groupBy(PROPERTY_KEY, "valuation_date").agg(
        count("*").alias("valuation_rows")
    )


def _numbered(df: DataFrame) -> DataFrame:
    (order,) = Ranges.measure(df, SOURCE_ROW_COLUMN)
    return assign_sequential_ids(df, order).rows.select("id", *df.columns)
