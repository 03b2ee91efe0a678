"""Alerts on list price cuts, revised when late or corrected valuations arrive."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lag, lit, max_by

from lotline.model.feed import LIST_PRICE
from lotline.model.tables import PROPERTY_KEY, VALUATIONS
from lotline.plans.current import filter_valid_valuations
from lotline.sources.warehouse import Draft, Layout
from lotline.streaming.runner import StreamJob

DAILY_PRICES = "daily_list_prices"
PRICE_CUTS = "price_cuts"

# Price history is hash-bucketed so a micro-batch reads only the buckets containing its properties.
KEY_BUCKETS = 32

DAILY_KEY = [PROPERTY_KEY, "valuation_date"]
ALERT_COLUMNS = [*DAILY_KEY, "previous_date", "previous_price", "new_price"]

OUTPUTS = {
    DAILY_PRICES: Layout(
        f"{PROPERTY_KEY} string, valuation_date date, id bigint, new_price decimal(12,2)",
        key=DAILY_KEY,
        precedence=["id"],
        partition=f"pmod(xxhash64({PROPERTY_KEY}), {KEY_BUCKETS})",
    ),
    PRICE_CUTS: Layout(
        f"{PROPERTY_KEY} string, valuation_date date, previous_date date, previous_price decimal(12,2),"
        " new_price decimal(12,2), is_cut boolean, revision bigint",
        key=DAILY_KEY,
        precedence=["revision"],
        live="is_cut",
    ),
}


def build_price_cuts_job(max_price_ratio: Decimal = Decimal("0.95")) -> StreamJob:
    """Build a job that flags daily list prices at or below `max_price_ratio` times the previous one.

    A late or corrected price affects only its own date and the property's next valuation date.
    Those dates are re-evaluated, and alerts that no longer qualify as cuts are retracted.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        listings_df = filter_valid_valuations(batch_df, LIST_PRICE)
        incoming_df = listings_df.select(
            *DAILY_KEY, "id", col("estimated_value").alias("new_price")
        )
        existing_df = draft.table(
            DAILY_PRICES, only=incoming_df.select(PROPERTY_KEY).distinct()
        )
        affected_df = draft.append(
            DAILY_PRICES, _get_affected_days(incoming_df, existing_df)
        )

        is_cut = (col("new_price") <= col("previous_price") * max_price_ratio).alias(
            "is_cut"
        )
        revision = lit(draft.number).cast("bigint").alias("revision")
        alert_updates_df = affected_df.filter(is_cut | col("seen_before"))
        draft.append(
            PRICE_CUTS, alert_updates_df.select(*ALERT_COLUMNS, is_cut, revision)
        )

    return StreamJob("price_cuts", VALUATIONS.schema, OUTPUTS, process_batch)


def _get_affected_days(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the days whose current or previous price comes from this batch, with both prices."""
    prices_df = incoming_df.withColumn("new", lit(True)).union(
        existing_df.withColumn("new", lit(False))
    )
    daily_df = prices_df.groupBy(*DAILY_KEY).agg(
        max_by("new_price", "id").alias("new_price"),
        max_by("new", "id").alias("changed"),
        (~bool_and("new")).alias("seen_before"),
        F.max("id").alias("id"),
    )
    property_window = Window.partitionBy(PROPERTY_KEY).orderBy("valuation_date")
    lagged_df = daily_df.withColumns(
        {
            "previous_date": lag("valuation_date").over(property_window),
            "previous_price": lag("new_price").over(property_window),
            "follows_change": lag("changed").over(property_window),
        }
    )
    return lagged_df.filter("changed OR follows_change").drop(
        "changed", "follows_change"
    )
