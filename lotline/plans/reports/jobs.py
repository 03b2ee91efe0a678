"""Jobs that build a dataset's property summary and standard reports."""

from pyspark.sql import DataFrame, SparkSession

from lotline.model.feed import EXPECTED_RENT, LIST_PRICE, ZESTIMATE, Price
from lotline.plans.loading.refresh import load_feed
from lotline.plans.reports import breakdowns, listings, search
from lotline.plans.reports.suite import verify_tables
from lotline.plans.reports.summary import Summary, audit_fanout
from lotline.sources.catalog import SUMMARY_VIEW
from lotline.sources.dataset import RUN_TIME, Dataset
from lotline.sources.warehouse import Warehouse

PRICE_AND_RENT = (LIST_PRICE, EXPECTED_RENT)


def property_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `property_summary` view: properties with prices, HOA dues and rehab estimates."""
    return search.run_sql(Dataset(spark, data_dir).tables, f"TABLE {SUMMARY_VIEW}")


def summary_sql_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find affordable family homes with low dues using parameterised SQL on the summary view."""
    return search.run_buyer_search(Dataset(spark, data_dir).tables)


def summary_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return properties that fan out to multiple summary rows, with their row counts."""
    return audit_fanout(Summary.of(Dataset(spark, data_dir).tables))


def load_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three properties with their full addresses, as logged by a load."""
    return listings.get_first_addresses(Dataset(spark, data_dir).properties)


def sample_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five properties."""
    return listings.get_first_properties(Dataset(spark, data_dir).properties)


def sample_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten valuations with formatted amounts."""
    return listings.get_first_valuations(Dataset(spark, data_dir).valuations)


def summary_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight highest-priced summary rows that have an address."""
    return listings.build_summary_listing(
        _summary(spark, data_dir, *PRICE_AND_RENT, ZESTIMATE)
    )


def top_value_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five summary rows by list price."""
    return listings.rank_by_list_price(
        _summary(spark, data_dir, *PRICE_AND_RENT, ZESTIMATE)
    )


def best_rental_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five summary rows by gross rental yield."""
    return listings.rank_by_rental_yield(_summary(spark, data_dir, *PRICE_AND_RENT))


def high_rehab_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five summary rows by ratio of rehab cost to list price."""
    return listings.rank_by_rehab_ratio(_summary(spark, data_dir, LIST_PRICE))


def top_rehab_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest rehab estimates with their property addresses."""
    dataset = Dataset(spark, data_dir)
    return listings.get_top_rehab_estimates(dataset.properties, dataset.rehab_estimates)


def state_market(
    spark: SparkSession, data_dir: str, case_blind: bool = False
) -> DataFrame:
    """Return the top ten states by summary row count, with mean list price and rent."""
    summary = _summary(spark, data_dir, *PRICE_AND_RENT)
    return breakdowns.state_market(summary, case_blind=case_blind)


def property_type_share(
    spark: SparkSession, data_dir: str, case_blind: bool = False
) -> DataFrame:
    """Return each property type's count and percentage of all properties."""
    properties = Dataset(spark, data_dir).properties
    return breakdowns.compute_value_distribution(
        properties, "property_type", case_blind
    )


def case_blind_market_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market mix by state and by type, using case- and accent-insensitive grouping."""
    summary = _summary(spark, data_dir, *PRICE_AND_RENT)
    return breakdowns.compute_market_mix(summary, Dataset(spark, data_dir).properties)


def decade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count properties by decade built."""
    return breakdowns.compute_decade_distribution(Dataset(spark, data_dir).properties)


def valuation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and range of positive valuations per type."""
    return breakdowns.valuation_stats(Dataset(spark, data_dir).valuations)


def rehab_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and total of positive rehab estimates."""
    return breakdowns.compute_rehab_stats(Dataset(spark, data_dir).rehab_estimates)


def avg_price_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of all historical list prices per state."""
    dataset = Dataset(spark, data_dir)
    return breakdowns.avg_price_by_state(dataset.properties, dataset.valuations)


def verification_suite(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all sixteen standard reports and return the row count of each."""
    return verify_tables(Dataset(spark, data_dir).location, Warehouse.at(spark, target))


def feed_to_state_market(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the feed and rank state markets from the resulting tables."""
    result = load_feed(
        Dataset(spark, data_dir).feed, Warehouse.at(spark, target), RUN_TIME
    )
    return breakdowns.state_market(Summary.of(result.release.tables, PRICE_AND_RENT))


def _summary(spark: SparkSession, data_dir: str, *prices: Price) -> Summary:
    """Build the summary with only the given `prices`, so the scan skips other valuation types."""
    return Summary.of(Dataset(spark, data_dir).tables, prices)
