"""Append to and compact the valuation history, and refresh the prices derived from it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    left,
    lit,
    md5,
    min_by,
    regexp_replace,
    struct,
    when,
)

from lotline.functions.literals import timestamp
from lotline.functions.numbers import sum_money
from lotline.model.feed import SUMMARY_PRICES
from lotline.model.tables import PROPERTY_KEY, VALUATION_NATURAL_KEY, VALUATIONS
from lotline.operators.reshape import rebalance_by_keys
from lotline.plans.loading.normalize import Normalizer
from lotline.plans.maintenance.merge import next_id
from lotline.plans.reports.summary import get_max_prices
from lotline.sources.warehouse import Warehouse

TYPE_PARTITION_COLUMN = "type_folder"


def append_feed_prices(
    feed: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Append a feed's prices as valuations for the run date and return the full history.

    Existing rows for that date are replaced, so reruns are idempotent. Only directories containing
    those rows are rewritten, so the cost of a daily run scales with the feed, not the history.
    """
    draft = warehouse.draft()
    draft.drop_rows(VALUATIONS.name, _is_on_run_date(run_time))
    first_id = next_id(draft.table(VALUATIONS.name))
    draft.append(
        VALUATIONS.name, Normalizer.of(feed, run_time).valuations(first_id).rows
    )
    return draft.publish().table(VALUATIONS.name)


def compute_history_totals(history: DataFrame, run_time: datetime) -> DataFrame:
    """Return retained and run-date row counts, distinct properties and total value per type."""
    added_count = count_if(_is_on_run_date(run_time))
    projected_df = history.select(
        PROPERTY_KEY, "valuation_type", "valuation_date", "estimated_value"
    )
    return (
        rebalance_by_keys(projected_df, [PROPERTY_KEY])
        .groupBy("valuation_type")
        .agg(
            (count("*") - added_count).alias("kept_rows"),
            added_count.alias("added_rows"),
            count_distinct(PROPERTY_KEY).alias("distinct_properties"),
            sum_money("estimated_value").alias("total_value"),
        )
    )


def without_copies(valuations: DataFrame, *per_set: Column) -> DataFrame:
    """Deduplicate by natural key, keeping the row with the lowest ID plus any `per_set` aggregates.

    Non-key columns are aggregated individually so that Spark uses a hash aggregate without a sort.
    """
    non_key_columns = [
        name for name in VALUATIONS.columns if name not in VALUATION_NATURAL_KEY
    ]
    deduplicated_df = valuations.groupBy(*VALUATION_NATURAL_KEY).agg(
        *(min_by(name, "id").alias(name) for name in non_key_columns), *per_set
    )
    return deduplicated_df.select(
        *VALUATIONS.columns, *deduplicated_df.drop(*VALUATIONS.columns).columns
    )


def write_compacted(valuations: DataFrame, path: str) -> None:
    """Write the deduplicated history to a new directory, partitioned by valuation type.

    Every task writes to all partitions, since shuffling by type would limit parallelism to five tasks.
    """
    deduplicated_df = without_copies(valuations, count("*").alias("copies"))
    output_df = deduplicated_df.withColumn(
        TYPE_PARTITION_COLUMN, _encode_partition_value(col("valuation_type"))
    )
    output_df.write.partitionBy(TYPE_PARTITION_COLUMN).parquet(path)


def read_compacted(
    spark: SparkSession, path: str, *valuation_types: str | None
) -> DataFrame:
    """Read a compacted history, pruning partitions to `valuation_types` if any are given."""
    schema = f"{VALUATIONS.schema}, copies bigint, {TYPE_PARTITION_COLUMN} string"
    df = spark.read.schema(schema).parquet(path)
    if valuation_types:
        partition_values = [
            _encode_partition_value(lit(valuation_type).cast("string"))
            for valuation_type in valuation_types
        ]
        df = df.filter(col(TYPE_PARTITION_COLUMN).isin(*partition_values))
    return df.drop(TYPE_PARTITION_COLUMN)


def build_price_table(properties: DataFrame, valuations: DataFrame) -> DataFrame:
    """Return one row per property with the five summary prices."""
    return properties.select(PROPERTY_KEY).join(
        get_max_prices(valuations), PROPERTY_KEY, "left"
    )


def refresh_prices(prices: DataFrame, new_valuations: DataFrame) -> DataFrame:
    """Incrementally refresh a price table from new valuations; `changed` flags updated rows.

    Updating a maximum requires no historical rows and is idempotent if a row is reprocessed.
    """
    price_columns = [price.name for price in SUMMARY_PRICES]
    new_prices = get_max_prices(new_valuations).select(
        PROPERTY_KEY, struct(*price_columns).alias("new")
    )
    refreshed_columns = [
        greatest(name, col("new")[name]).alias(name) for name in price_columns
    ]
    is_changed = (struct(*refreshed_columns) != struct(*price_columns)).alias("changed")
    return prices.join(new_prices, PROPERTY_KEY, "left").select(
        PROPERTY_KEY, *refreshed_columns, is_changed
    )


def _is_on_run_date(run_time: datetime) -> Column:
    return col("valuation_date") == timestamp(run_time).cast("date")


def _encode_partition_value(valuation_type: Column) -> Column:
    """Return a short, path-safe partition value unique to each type, including null and empty strings."""
    known_type_names = (
        when(valuation_type == price.valuation_type, price.name)
        for price in SUMMARY_PRICES
    )
    slug = left(regexp_replace(valuation_type, "[^A-Za-z0-9]+", "_"), lit(40))
    return coalesce(
        *known_type_names, concat(slug, lit("-"), md5(valuation_type)), lit("none")
    )
