"""Dataset extracts: row-level detail and supplementary metrics for the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from lotline.functions.display import (
    format_bed_bath,
    decade,
    location,
    truncate_text,
    thousands,
)
from lotline.functions.numbers import sum_money, rounded_quotient
from lotline.model.feed import LIST_PRICE
from lotline.model.tables import ATTRIBUTES, PROPERTY_KEY, TABLES
from lotline.operators.reshape import first_n_rows, union_with_labels
from lotline.operators.skew import lookup_join
from lotline.plans.current import is_valuation_type
from lotline.plans.maintenance.valuations import build_price_table
from lotline.plans.quality.totals import AMOUNTS, child_rows_per_property
from lotline.plans.reports import breakdowns, listings
from lotline.plans.reports.search import run_sql
from lotline.plans.reports.summary import Summary
from lotline.sources.catalog import SUMMARY_VIEW
from lotline.sources.dataset import Dataset


def property_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every property with its attributes."""
    return Dataset(spark, data_dir).properties.select("id", PROPERTY_KEY, *ATTRIBUTES)


def property_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's location and bed/bath counts, formatted as in the listings."""
    return Dataset(spark, data_dir).properties.select(
        PROPERTY_KEY,
        location(col("city"), col("state")).alias("location"),
        format_bed_bath(col("bedrooms"), col("bathrooms")).alias("bed_bath"),
    )


def address_labels(spark: SparkSession, data_dir: str, width: int = 40) -> DataFrame:
    """Return each full address with a display label truncated to `width`."""
    label = truncate_text(col("address"), width).alias("label")
    return Dataset(spark, data_dir).properties.select(PROPERTY_KEY, "address", label)


def property_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property with its decade bucket."""
    decade_built = decade(col("year_built")).alias("decade")
    return Dataset(spark, data_dir).properties.select(
        PROPERTY_KEY, "year_built", decade_built
    )


def properties_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all properties ordered by year built, descending with nulls last."""
    properties = Dataset(spark, data_dir).properties
    return properties.select(PROPERTY_KEY, "year_built").orderBy(
        desc("year_built"), PROPERTY_KEY
    )


def largest_properties(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top properties by total square footage."""
    properties = Dataset(spark, data_dir).properties.select(
        PROPERTY_KEY, "property_type", "sqft_total"
    )
    return properties.orderBy(desc("sqft_total"), PROPERTY_KEY).limit(limit)


def distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the distinct counts of states, city names and ZIP codes."""
    location_cols = {"states": "state", "cities": "city", "zips": "zip_code"}
    counts = (
        count_distinct(column).alias(name) for name, column in location_cols.items()
    )
    return Dataset(spark, data_dir).properties.agg(*counts)


def state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's property count and percentage of all properties."""
    return breakdowns.compute_value_distribution(
        Dataset(spark, data_dir).properties, "state"
    )


def state_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count properties by state and decade built."""
    decade_built = decade(col("year_built")).alias("decade")
    groups = Dataset(spark, data_dir).properties.groupBy("state", decade_built)
    return groups.agg(count("*").alias("property_count"))


def state_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean price and rent for states that meet the market report's minimum row count."""
    return breakdowns.compute_state_means(Summary.of(Dataset(spark, data_dir).tables))


def child_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count HOA, rehab and valuation rows per property, including properties with none."""
    return child_rows_per_property(Dataset(spark, data_dir).tables)


def view_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table and the summary view, as queried through SQL."""
    names = [*(table.name for table in TABLES), SUMMARY_VIEW]
    queries = [f"SELECT '{name}', count(*) FROM {name}" for name in names]
    row_counts = run_sql(Dataset(spark, data_dir).tables, " UNION ALL ".join(queries))
    return row_counts.toDF("name", "row_count")


def amount_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the HOA, rehab and valuation line items that make up the control totals."""
    line_items = {
        name: df.select("id", PROPERTY_KEY, col(AMOUNTS[name]).alias("amount"))
        for name, df in Dataset(spark, data_dir).tables.children().items()
    }
    return union_with_labels(line_items, "table_name")


def property_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per property with the summary's five price columns."""
    dataset = Dataset(spark, data_dir)
    return build_price_table(dataset.properties, dataset.valuations)


def gross_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross rental yield of every property eligible for the yield ranking."""
    yields = listings.compute_rental_yields(Summary.of(Dataset(spark, data_dir).tables))
    return yields.select(
        PROPERTY_KEY, "list_price", "expected_rent", "annual_yield_pct"
    )


def suspiciously_low_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded list prices that are too low for a reliable yield calculation."""
    is_too_low = is_valuation_type(LIST_PRICE) & (
        col("estimated_value") <= listings.MIN_PRICE
    )
    low_prices = Dataset(spark, data_dir).valuations.filter(is_too_low)
    return low_prices.select("id", PROPERTY_KEY, "estimated_value", "valuation_date")


def located_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valuations with their property's city and state, dropping orphans."""
    dataset = Dataset(spark, data_dir)
    valuations = dataset.valuations.select(
        PROPERTY_KEY, "id", "valuation_type", "estimated_value"
    )
    return lookup_join(
        valuations,
        dataset.properties.select(PROPERTY_KEY, "city", "state"),
        [PROPERTY_KEY],
    )


def readable_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valuation amount, both raw and formatted as in the reports."""
    formatted = thousands(col("estimated_value")).alias("shown")
    return Dataset(spark, data_dir).valuations.select(
        "id", "estimated_value", formatted
    )


def sample_dues(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the first `limit` HOA dues records in load order."""
    sample_df = first_n_rows(Dataset(spark, data_dir).hoa_details, "id", limit)
    return sample_df.select(PROPERTY_KEY, "dues", "frequency")


def dues_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and range of HOA dues per payment frequency."""
    return (
        Dataset(spark, data_dir)
        .hoa_details.groupBy("frequency")
        .agg(
            count("*").alias("row_count"),
            rounded_quotient(F.sum("dues"), count("dues"), 2).alias("avg_dues"),
            F.min("dues").alias("min_dues"),
            F.max("dues").alias("max_dues"),
        )
    )


def calculated_rehab_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the count, mean and total of positive calculated rehab costs."""
    amount = col("calculation_amount")
    positive_df = Dataset(spark, data_dir).rehab_estimates.filter(amount > 0)
    return positive_df.agg(
        count("*").alias("row_count"),
        rounded_quotient(F.sum(amount), count("*"), 2).alias("avg_cost"),
        sum_money(amount).alias("total_cost"),
    )


def calculated_against_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calculated rehab cost as a percentage of the underwriter's (null if that is 0)."""
    percentage = rounded_quotient(
        col("calculation_amount") * 100, col("estimate_amount"), 1
    )
    estimates = Dataset(spark, data_dir).rehab_estimates
    return estimates.select("id", PROPERTY_KEY, percentage.alias("calculation_pct"))


def costly_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rehab estimates above the mean positive estimate (rounded to the cent)."""
    amount = col("estimate_amount")
    positive_df = Dataset(spark, data_dir).rehab_estimates.filter(amount > 0)
    mean = positive_df.agg(rounded_quotient(F.sum(amount), count("*"), 2)).scalar()
    return positive_df.filter(amount > mean).select("id", PROPERTY_KEY, amount)
