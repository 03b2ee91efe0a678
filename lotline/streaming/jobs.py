"""Entry points that replay a dataset table through each streaming job in batches, with a restart.

Outputs are written to the warehouse at `target`, or to a scratch warehouse if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lotline.functions.numbers import sum_money
from lotline.model.feed import LIST_PRICE
from lotline.model.tables import ATTRIBUTES, PROPERTY_KEY
from lotline.plans.quality.totals import child_rows_per_property
from lotline.plans.reports.summary import get_max_prices
from lotline.sources.dataset import RUN_TIME, Dataset
from lotline.sources.warehouse import Warehouse
from lotline.streaming import alerts, properties, valuations
from lotline.streaming.replay import replay


def stream_feed_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed and return each property with its child row counts and list price."""
    feed_df = Dataset(spark, data_dir).feed
    tables = replay(
        feed_df, properties.feed_load(RUN_TIME), Warehouse.at(spark, target)
    ).tables
    prices_df = get_max_prices(tables.valuations, [LIST_PRICE])
    return child_rows_per_property(tables).join(prices_df, PROPERTY_KEY, "left")


def stream_property_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the change log and return the current properties, each with its latest change."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    release = replay(
        dataset.changes, properties.property_changes(dataset.properties), warehouse
    )
    current_df = release.table(properties.CURRENT_PROPERTIES)
    return current_df.select(PROPERTY_KEY, *ATTRIBUTES, "change_id", "changed_at")


def stream_valuation_intake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Accept or quarantine streamed valuations and return totals per outcome and type."""
    dataset = Dataset(spark, data_dir)
    job = valuations.intake(dataset.properties)
    release = replay(dataset.valuations, job, Warehouse.at(spark, target))
    accepted_df = release.table(valuations.ACCEPTED).withColumn(
        "outcome", lit("accepted")
    )
    return (
        accepted_df.unionByName(release.table(valuations.REJECTED))
        .groupBy("outcome", "valuation_type")
        .agg(
            count("*").alias("row_count"),
            sum_money("estimated_value").alias("total_value"),
        )
    )


def stream_latest_valuations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream valuations and return the latest one per property and type."""
    valuations_df = Dataset(spark, data_dir).valuations
    release = replay(
        valuations_df,
        valuations.build_latest_valuations_job(),
        Warehouse.at(spark, target),
    )
    return release.table(valuations.LATEST)


def stream_monthly_valuations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream valuations and return totals per month, state and type."""
    dataset = Dataset(spark, data_dir)
    job = valuations.build_monthly_totals_job(dataset.properties)
    return replay(dataset.valuations, job, Warehouse.at(spark, target)).table(
        valuations.MONTHLY
    )


def stream_price_cuts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the list price cuts of 5% or more that remain valid after all rows have arrived."""
    valuations_df = Dataset(spark, data_dir).valuations
    release = replay(
        valuations_df, alerts.build_price_cuts_job(), Warehouse.at(spark, target)
    )
    return release.table(alerts.PRICE_CUTS).select(*alerts.ALERT_COLUMNS)
