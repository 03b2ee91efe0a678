"""Investment metrics for resale and rental properties."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, try_divide, zeroifnull

from lotline.functions.numbers import ratio, rounded_quotient
from lotline.functions.text import has_text
from lotline.model.feed import ARV, EXPECTED_RENT, LIST_PRICE, REDFIN_VALUE, ZESTIMATE
from lotline.model.tables import PROPERTY_KEY, Tables
from lotline.operators.reshape import top_per_key
from lotline.operators.windows import BucketedWindow
from lotline.plans.current import (
    MONTHS_PER_YEAR,
    compute_annual_dues,
    get_latest_estimates,
    get_latest_values,
)
from lotline.plans.reports.listings import MIN_PRICE, MIN_RENT
from lotline.sources.scratch import materialize


def compute_flip_margins(tables: Tables) -> DataFrame:
    """Compute each property's profit from buying, renovating and reselling, ranked within its state."""
    total_cost = col("list_price") + col("rehab_cost")
    priced = tables.properties.join(
        get_latest_values(tables.valuations, LIST_PRICE, ARV).dropna(), PROPERTY_KEY
    )
    deals = _with_rehab_cost(priced, tables).select(
        "id",
        PROPERTY_KEY,
        "state",
        "list_price",
        "rehab_cost",
        "arv",
        (total_cost - col("arv")).alias("loss"),
    )
    profit_window = BucketedWindow(
        materialize(deals), ["state"], "loss", tie_break="id"
    )
    profit = (-col("loss")).cast("decimal(14,2)")
    return profit_window.with_columns(state_rank=profit_window.rank()).select(
        PROPERTY_KEY,
        "state",
        "list_price",
        "rehab_cost",
        "arv",
        profit.alias("profit"),
        ratio(profit * 100, total_cost).alias("return_pct"),
        "state_rank",
    )


def find_undervalued_properties(
    properties: DataFrame,
    valuations: DataFrame,
    max_price_ratio: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Find properties listed at or below `max_price_ratio` times their mean third-party estimate."""
    external_sources = (ZESTIMATE, REDFIN_VALUE)
    estimate_count = sum(
        isnotnull(source.name).cast("int") for source in external_sources
    )
    estimate_sum = sum(zeroifnull(source.name) for source in external_sources)
    market_value = col("market_value")
    list_price = col("list_price")
    undervalued = (
        get_latest_values(valuations, LIST_PRICE, *external_sources)
        .withColumn(
            "market_value",
            try_divide(estimate_sum, estimate_count).cast("decimal(13,3)"),
        )
        .filter(list_price <= market_value * max_price_ratio)
    )
    return properties.join(undervalued, PROPERTY_KEY).select(
        PROPERTY_KEY,
        "city",
        "state",
        list_price,
        market_value,
        estimate_count.alias("estimates"),
        ratio((market_value - list_price) * 100, market_value).alias("discount_pct"),
    )


def rank_by_net_yield(tables: Tables, limit: int = 10) -> DataFrame:
    """Return each state's top rentals by net yield: (annual rent - dues) / (price + rehab cost)."""
    price = col("list_price")
    rent = col("monthly_rent")
    rentals = (
        get_latest_values(tables.valuations, LIST_PRICE, EXPECTED_RENT)
        .withColumnRenamed(EXPECTED_RENT.name, "monthly_rent")
        .filter((price > MIN_PRICE) & (rent > MIN_RENT))
        .join(tables.properties.filter(has_text(col("state"))), PROPERTY_KEY)
        .join(compute_annual_dues(tables.hoa_details), PROPERTY_KEY, "left")
        .withColumn("annual_dues", zeroifnull("annual_dues"))
    )
    net_income = rent * MONTHS_PER_YEAR - col("annual_dues")
    with_yield = _with_rehab_cost(rentals, tables).withColumn(
        "net_yield_pct",
        rounded_quotient(net_income * 100, price + col("rehab_cost"), 2),
    )
    return top_per_key(
        with_yield, ["state"], [desc("net_yield_pct"), PROPERTY_KEY], limit
    ).select(
        "state",
        col("place").alias("state_rank"),
        PROPERTY_KEY,
        price,
        rent,
        "annual_dues",
        "rehab_cost",
        "net_yield_pct",
    )


def _with_rehab_cost(properties: DataFrame, tables: Tables) -> DataFrame:
    with_estimates = properties.join(
        get_latest_estimates(tables.rehab_estimates), PROPERTY_KEY, "left"
    )
    return with_estimates.withColumn("rehab_cost", zeroifnull("estimate_amount"))
