"""Price statistics by location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, trunc, year, zeroifnull

from lotline.functions.numbers import null_unless_above, ratio
from lotline.functions.text import has_text
from lotline.model.feed import LIST_PRICE
from lotline.model.tables import PROPERTY_KEY
from lotline.operators.clipping import sigma_clip
from lotline.operators.reshape import explode_records, create_local_dataframe, union_all
from lotline.operators.windows import compute_exact_medians
from lotline.plans.current import (
    latest_value,
    get_latest_values,
    filter_valid_valuations,
)
from lotline.sources.scratch import materialize

LOCATION_COLUMNS = ("state", "city", "zip_code")
ROLLUP_LEVELS = {
    "all": (),
    "state": LOCATION_COLUMNS[:1],
    "city": LOCATION_COLUMNS[:2],
    "zip": LOCATION_COLUMNS,
}


def compute_market_rollup(properties: DataFrame, valuations: DataFrame) -> DataFrame:
    """Compute property counts, mean price and exact median price per sqft at each rollup `level`."""
    with_prices = materialize(_join_latest_list_prices(properties, valuations))
    group_keys = ["level", *LOCATION_COLUMNS]
    levels = explode_records(
        {
            "level": level,
            **{
                name: col(name) if name in level_columns else None
                for name in LOCATION_COLUMNS
            },
        }
        for level, level_columns in ROLLUP_LEVELS.items()
    )
    zip_totals = with_prices.groupBy(*LOCATION_COLUMNS).agg(
        count("*").alias("properties"),
        count("list_price").alias("priced"),
        F.sum("list_price").alias("total"),
    )
    partial_aggregates = [
        zip_totals.select(levels, "properties", "priced", "total"),
        compute_exact_medians(
            with_prices.select(levels, "per_sqft", "id"), group_keys, "per_sqft", "id"
        ),
        create_local_dataframe(properties.sparkSession, [["all"]], "level string"),
    ]
    return (
        union_all(partial_aggregates)
        .groupBy(*group_keys)
        .agg(
            zeroifnull(F.sum("properties")).alias("property_count"),
            zeroifnull(F.sum("priced")).alias("priced_count"),
            ratio(F.sum("total"), F.sum("priced")).alias("avg_price"),
            F.max("median").alias("median_price_per_sqft"),
        )
    )


def compute_state_price_trend(
    properties: DataFrame, valuations: DataFrame
) -> DataFrame:
    """Compute each state's exact monthly median list price, with ratios to the prior month and year.

    Each property is counted once per month, using its latest price in that month.
    """
    monthly_prices = (
        filter_valid_valuations(valuations, LIST_PRICE)
        .groupBy(PROPERTY_KEY, trunc("valuation_date", "month").alias("month_start"))
        .agg(latest_value().alias("price"))
        .join(properties.filter(has_text(col("state"))), PROPERTY_KEY)
        .select("state", "month_start", "price", "id")
    )
    medians = compute_exact_medians(
        materialize(monthly_prices), ["state", "month_start"], "price", "id"
    )
    median = col("median").cast("decimal(13,3)")
    month_number = year("month_start") * 12 + month("month_start")
    month_window = Window.partitionBy("state").orderBy(month_number)

    def compute_ratio_to_prior(months_back: int) -> Column:
        return ratio(
            median,
            F.max(median).over(month_window.rangeBetween(-months_back, -months_back)),
        )

    return medians.select(
        "state",
        "month_start",
        col("group_rows").alias("property_count"),
        median.alias("median_price"),
        compute_ratio_to_prior(1).alias("month_ratio"),
        compute_ratio_to_prior(12).alias("year_ratio"),
    )


def compute_clipped_state_prices(
    properties: DataFrame, valuations: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each state's price-per-sqft statistics after sigma clipping to convergence."""
    clipped = sigma_clip(
        _join_latest_list_prices(properties, valuations),
        ["state"],
        "per_sqft",
        num_stddevs,
    )
    return clipped.select(
        "state",
        col("initial_count").alias("property_count"),
        "kept_count",
        col("passes").alias("rounds"),
        *(col(stat).alias(f"{stat}_per_sqft") for stat in ("mean", "min", "max")),
    )


def _join_latest_list_prices(properties: DataFrame, valuations: DataFrame) -> DataFrame:
    """Return each property's location, with its latest `list_price` and `per_sqft` price if known."""
    per_sqft = ratio(col("list_price"), null_unless_above(col("sqft_total"))).alias(
        "per_sqft"
    )
    joined = properties.join(
        get_latest_values(valuations, LIST_PRICE), PROPERTY_KEY, "left"
    )
    return joined.select("id", *LOCATION_COLUMNS, "list_price", per_sqft)
