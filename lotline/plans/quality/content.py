"""Completeness and validity checks on stored values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from lotline.functions.display import format_percent
from lotline.functions.text import has_text, is_blank
from lotline.model.feed import PRICES
from lotline.model.tables import PROPERTY_KEY, TABLES, Table, Tables
from lotline.operators.reshape import (
    explode_records,
    combine_single_row_frames,
    union_with_labels,
)
from lotline.operators.skew import lookup_join
from lotline.plans.current import is_valuation_type


def find_length_violations(tables: Tables) -> DataFrame:
    """Return one row for each value that exceeds its column's declared maximum length."""

    def check_lengths(table: Table, df: DataFrame) -> DataFrame:
        lengths = explode_records(
            {
                "column_name": field.name,
                "max_length": field.max_length,
                "actual_length": length(field.name),
            }
            for field in table.fields
            if field.max_length
        )
        return df.select("id", lengths).filter("actual_length > max_length")

    violations = {
        table.name: check_lengths(table, df)
        for table, df in zip(TABLES, tables, strict=True)
    }
    return union_with_labels(violations, "table_name")


def has_complete_address() -> Column:
    """Return whether a property has a non-empty address and a non-null city and state."""
    return has_text(col("address")) & isnotnull("city") & isnotnull("state")


def compute_completeness(tables: Tables) -> DataFrame:
    """Compute five completeness metrics, each as a count and a percentage of all properties.

    The HOA and rehab metrics count rows, and the valuation metric counts distinct keys including
    unmatched ones, so a value above 100% indicates duplicate keys or orphans.
    """
    complete_address_count = count_if(has_complete_address()).alias("addressed")
    counts = combine_single_row_frames(
        tables.properties.agg(count("*").alias("total"), complete_address_count),
        tables.valuations.agg(count_distinct(PROPERTY_KEY).alias("valued")),
        tables.hoa_details.agg(count("*").alias("dues")),
        tables.rehab_estimates.agg(count("*").alias("estimates")),
    )
    metrics = {
        "Total Properties": "total",
        "Properties with Valuations": "valued",
        "Properties with HOA Data": "dues",
        "Properties with Rehab Data": "estimates",
        "Properties with Complete Address": "addressed",
    }
    metric_rows = explode_records(
        {
            "metric": metric,
            "count": col(name),
            "completeness": (
                "100%" if name == "total" else format_percent(col(name), col("total"))
            ),
        }
        for metric, name in metrics.items()
    )
    return counts.select(metric_rows)


def describe_dataset_size(tables: Tables) -> DataFrame:
    """Return a one-sentence summary of the property, state and valuation counts."""
    by_state = tables.properties.groupBy("state").count()
    counts = combine_single_row_frames(
        by_state.agg(
            F.sum("count").alias("properties"), count("state").alias("states")
        ),
        tables.valuations.agg(count("*").alias("valuations")),
    ).fillna(0)
    template = (
        "Database contains %d properties across %d states with %d total valuations"
    )
    return counts.select(format_string(template, *counts.columns).alias("summary_info"))


def audit_valuation_labels(valuations: DataFrame) -> DataFrame:
    """Report the mapped summary column, if any, and invalid row counts per type and source."""
    summary_column = coalesce(
        *(when(is_valuation_type(price), price.name) for price in PRICES)
    )
    return valuations.groupBy("valuation_type", "source").agg(
        summary_column.alias("summary_column"),
        count("*").alias("row_count"),
        (count("*") - count_if(col("estimated_value") > 0)).alias("bad_values"),
        count_if(isnull("valuation_date")).alias("undated"),
        count_if(~col("confidence_score").between(0, 1)).alias("bad_confidence"),
    )


def backfill_locations(properties: DataFrame) -> DataFrame:
    """Return properties with a blank city or state, filled from their ZIP's most frequent pair."""
    location_cols = ("city", "state")
    is_incomplete = is_blank(col("city")) | is_blank(col("state"))
    location_counts = (
        properties.filter(~is_incomplete & ~is_blank(col("zip_code")))
        .groupBy("zip_code", *location_cols)
        .count()
    )
    most_frequent = F.min(
        struct((-col("count")).alias("rarity"), *location_cols)
    ).alias("winner")
    zip_lookup = location_counts.groupBy("zip_code").agg(most_frequent)
    incomplete_df = properties.filter(is_incomplete).select(
        "id", PROPERTY_KEY, "zip_code", *location_cols
    )
    filled_cols = (
        when(is_blank(col(name)), col("winner")[name]).otherwise(col(name)).alias(name)
        for name in location_cols
    )
    return lookup_join(incomplete_df, zip_lookup, ["zip_code"], "left").select(
        PROPERTY_KEY,
        "zip_code",
        *filled_cols,
        coalesce(-col("winner.rarity"), lit(0)).alias("votes")
    )
