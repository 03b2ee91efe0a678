"""Entry points for analytics jobs on a dataset's stored tables."""

from pyspark.sql import DataFrame, SparkSession

from lotline.plans.analytics import (
    identity,
    investment,
    market,
    price_index,
    renovation,
    sketches,
    trends,
)
from lotline.plans.analytics.comparables import find_comparables
from lotline.sources.dataset import Dataset


def flip_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property's profit from buying, renovating and reselling, ranked within its state."""
    return investment.compute_flip_margins(Dataset(spark, data_dir).tables)


def undervalued_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties listed at least 10% below their mean third-party estimate."""
    dataset = Dataset(spark, data_dir)
    return investment.find_undervalued_properties(
        dataset.properties, dataset.valuations
    )


def net_yield_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten rentals by yield after HOA dues and renovation costs."""
    return investment.rank_by_net_yield(Dataset(spark, data_dir).tables)


def comparable_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each property's five priced comparables: same zip and type, closest in size."""
    dataset = Dataset(spark, data_dir)
    return find_comparables(dataset.properties, dataset.valuations)


def rehab_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each property's latest renovation estimate by state and property type."""
    dataset = Dataset(spark, data_dir)
    return renovation.compute_rehab_budget(dataset.properties, dataset.rehab_estimates)


def rehab_cost_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each revised renovation estimate has changed from its initial amount."""
    return renovation.track_estimate_revisions(Dataset(spark, data_dir).rehab_estimates)


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest list prices by zip, city and state, and for the whole market."""
    dataset = Dataset(spark, data_dir)
    return market.compute_market_rollup(dataset.properties, dataset.valuations)


def state_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's monthly median list price, with ratios to the prior month and year."""
    dataset = Dataset(spark, data_dir)
    return market.compute_state_price_trend(dataset.properties, dataset.valuations)


def clipped_state_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's mean price per square foot, excluding outliers."""
    dataset = Dataset(spark, data_dir)
    return market.compute_clipped_state_prices(dataset.properties, dataset.valuations)


def property_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value growth and maximum drawdown per property and valuation type."""
    return trends.compute_value_changes(Dataset(spark, data_dir).valuations)


def portfolio_value_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter-end portfolio value from 2022 to 2024, and how much of it is stale."""
    dataset = Dataset(spark, data_dir)
    return trends.compute_quarterly_portfolio_value(
        dataset.properties, dataset.valuations
    )


def valuation_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between valuation sources for the same property and date."""
    return trends.compute_source_agreement(Dataset(spark, data_dir).valuations)


def repeat_listing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index from properties that were listed more than once."""
    return price_index.compute_repeat_listing_index(Dataset(spark, data_dir).valuations)


def approx_valued_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct property count per valuation type, by month and overall."""
    return sketches.estimate_distinct_properties(Dataset(spark, data_dir).valuations)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles per state and valuation type."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_value_quantiles(dataset.properties, dataset.valuations)


def approx_frequent_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties that each account for at least 0.1% of all valuations."""
    return sketches.find_frequent_properties(Dataset(spark, data_dir).valuations)


def audit_sample_by_state(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Draw a reproducible 2% random sample of each state's properties for manual review."""
    return sketches.sample_by_state(Dataset(spark, data_dir).properties, seed=seed)


def property_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored records that refer to the same property under different titles."""
    return identity.cluster_duplicate_properties(Dataset(spark, data_dir).properties)


def address_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed and stored property addresses into standardized parts and a normalized key."""
    dataset = Dataset(spark, data_dir)
    return identity.build_standardized_addresses(dataset.feed, dataset.properties)
