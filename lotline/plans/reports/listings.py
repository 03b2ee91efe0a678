"""Sample and top-N reports, with amounts formatted as strings for display."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from lotline.functions.display import (
    format_bed_bath,
    location,
    truncate_text,
    thousands,
)
from lotline.functions.numbers import rounded_quotient
from lotline.model.tables import PROPERTY_KEY
from lotline.operators.reshape import first_n_rows, pin, top_per_key
from lotline.operators.skew import join_materialized
from lotline.plans.current import MONTHS_PER_YEAR
from lotline.plans.reports.summary import DETAIL_COLUMNS, Summary, get_lowest_child_rows

# Lower prices and rents are treated as data errors that would otherwise dominate yield rankings.
MIN_PRICE, MIN_RENT = 50_000, 500


def get_first_addresses(properties: DataFrame, limit: int = 3) -> DataFrame:
    """Return the first properties in load order, with untruncated addresses."""
    return first_n_rows(properties, "id", limit).select(
        PROPERTY_KEY, "address", "city", "state"
    )


def get_first_properties(properties: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first properties in load order, with their main attributes."""
    detail_cols = [
        name for name in DETAIL_COLUMNS if name not in ("address", "zip_code")
    ]
    return first_n_rows(properties, "id", limit).select(
        PROPERTY_KEY, _truncate_address(40), *detail_cols
    )


def get_first_valuations(valuations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first valuations in load order."""
    sample_df = first_n_rows(valuations, "id", limit)
    amount_col = _format_amount("estimated_value")
    return sample_df.select(
        PROPERTY_KEY, "valuation_type", amount_col, "source", "valuation_date"
    )


def build_summary_listing(summary: Summary, limit: int = 8) -> DataFrame:
    """Build a detailed listing of the highest-priced summary rows that have an address."""
    top_df = summary.top_rows(
        summary.priced.filter("address IS NOT NULL"), "list_price", limit
    )
    return top_df.select(
        *_heading_columns(35),
        "property_type",
        "year_built",
        format_bed_bath(col("bedrooms"), col("bathrooms")).alias("bed_bath"),
        _format_amount("sqft_total", "sqft"),
        _format_amount("list_price"),
        _format_amount("expected_rent", "monthly_rent"),
        _format_amount("zestimate"),
        _format_amount("hoa_dues"),
        _format_amount("rehab_estimate", "rehab_cost"),
    )


def rank_by_list_price(summary: Summary, limit: int = 5) -> DataFrame:
    """Return the top summary rows by list price."""
    top_df = summary.top_rows(
        summary.priced.filter("list_price IS NOT NULL"), "list_price", limit
    )
    amount_cols = (
        _format_amount("list_price"),
        _format_amount("zestimate"),
        _format_amount("expected_rent", "monthly_rent"),
    )
    return top_df.select(*_heading_columns(30), *amount_cols)


def compute_rental_yields(
    summary: Summary, min_price: int = MIN_PRICE, min_rent: int = MIN_RENT
) -> DataFrame:
    """Compute annual rent as a percentage of list price for properties above both minimums."""
    price = col("list_price")
    rent = col("expected_rent")
    rentals_df = summary.priced.filter((price > min_price) & (rent > min_rent))
    gross_yield = rounded_quotient(rent * (100 * MONTHS_PER_YEAR), price, 2)
    return rentals_df.withColumn("annual_yield_pct", gross_yield)


def rank_by_rental_yield(
    summary: Summary,
    limit: int = 5,
    min_price: int = MIN_PRICE,
    min_rent: int = MIN_RENT,
) -> DataFrame:
    """Return the top summary rows by gross rental yield, ranked after rounding."""
    top_df = summary.top_rows(
        compute_rental_yields(summary, min_price, min_rent), "annual_yield_pct", limit
    )
    amount_cols = _format_amount("list_price"), _format_amount(
        "expected_rent", "monthly_rent"
    )
    return top_df.select(*_heading_columns(30), *amount_cols, "annual_yield_pct")


def rank_by_rehab_ratio(summary: Summary, limit: int = 5) -> DataFrame:
    """Return the top summary rows by ratio of rehab estimate to list price, ranked after rounding.

    A property's highest ratio comes from its max estimate, so that alone selects the top properties.
    """
    cost = col("rehab_estimate")
    price = col("list_price")
    sort_keys = [desc("rehab_pct"), PROPERTY_KEY, cost]

    def select_top_by_ratio(df: DataFrame) -> DataFrame:
        ratios_df = df.filter((cost > 0) & (price > 0))
        ratios_df = ratios_df.withColumn(
            "rehab_pct", rounded_quotient(cost * 100, price, 1)
        )
        return ratios_df.orderBy(*sort_keys).limit(limit)

    max_estimates_df = summary.estimates.groupBy(PROPERTY_KEY).agg(
        F.max(cost).alias("rehab_estimate")
    )
    top_properties_df = pin(
        select_top_by_ratio(summary.priced.join(max_estimates_df, PROPERTY_KEY)).drop(
            "rehab_estimate", "rehab_pct"
        )
    )
    matched_estimates_df = join_materialized(
        summary.estimates, top_properties_df, [PROPERTY_KEY], "left_semi"
    )
    top_df = (
        select_top_by_ratio(
            join_materialized(matched_estimates_df, top_properties_df, [PROPERTY_KEY])
        )
        .join(
            get_lowest_child_rows(summary.dues, top_properties_df, limit),
            PROPERTY_KEY,
            "left",
        )
        .orderBy(*sort_keys)
        .limit(limit)
    )
    amount_cols = _format_amount("list_price"), _format_amount(
        "rehab_estimate", "rehab_cost"
    )
    return top_df.select(*_heading_columns(25), *amount_cols, "rehab_pct")


def get_top_rehab_estimates(
    properties: DataFrame, rehab_estimates: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the largest estimates, excluding orphans. Only the top N per property are joined."""
    amount_desc = desc("estimate_amount")
    top_estimates_df = top_per_key(
        rehab_estimates.select(PROPERTY_KEY, "estimate_amount"),
        [PROPERTY_KEY],
        [amount_desc],
        limit,
    )
    ranked_df = (
        top_estimates_df.join(properties, PROPERTY_KEY)
        .orderBy(amount_desc, PROPERTY_KEY)
        .limit(limit)
    )
    return ranked_df.select("address", "city", "estimate_amount")


def _heading_columns(address_length: int) -> list[Column]:
    location_col = location(col("city"), col("state")).alias("location")
    return [col(PROPERTY_KEY), _truncate_address(address_length), location_col]


def _truncate_address(length: int) -> Column:
    return truncate_text(col("address"), length).alias("address")


def _format_amount(column_name: str, alias: str | None = None) -> Column:
    return thousands(col(column_name)).alias(alias or column_name)
