"""Time series analysis of valuations.

Valuations for hot property keys are pre-aggregated to one row per type and day or quarter
before any window function runs, so no single task has to sort all of them.
"""

from datetime import date
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    log,
    max_by,
    min_by,
    months_between,
    stddev_pop,
    trunc,
    when,
)

from lotline.functions.numbers import sum_money, ratio
from lotline.model.feed import ARV, LIST_PRICE, PRICES, REDFIN_VALUE, ZESTIMATE
from lotline.model.tables import PROPERTY_KEY
from lotline.operators.reshape import explode_records, last_per_key
from lotline.operators.sizing import estimate_partition_count, preaggregate_hot_keys
from lotline.operators.windows import compute_exact_medians
from lotline.plans.current import is_valuation_type, filter_valid_valuations
from lotline.sources.scratch import materialize

SERIES_KEYS = [PROPERTY_KEY, "valuation_type"]

# Valuation types that represent a sale price, sorted alphabetically by label.
SALE_PRICES = (ARV, LIST_PRICE, REDFIN_VALUE, ZESTIMATE)


def compute_value_changes(valuations: DataFrame) -> DataFrame:
    """Compute the first value, last value and maximum drawdown per property and type.

    Series with only one valuation date are excluded.
    """
    day = col("valuation_date")
    value = col("value")
    daily_values = (
        filter_valid_valuations(valuations, *PRICES)
        .groupBy(*SERIES_KEYS, day)
        .agg(max_by("estimated_value", "id").alias("value"))
    )
    running_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_value = min_by(value, day)
    last_value = max_by(value, day)
    return (
        daily_values.withColumn("below_peak", F.max(value).over(running_window) - value)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("dates_valued"),
            F.min(day).alias("first_date"),
            first_value.alias("first_amount"),
            F.max(day).alias("last_date"),
            last_value.alias("last_amount"),
            ratio(last_value, first_value).alias("growth_ratio"),
            F.max("below_peak").cast("decimal(12,2)").alias("deepest_fall"),
        )
        .filter("dates_valued > 1")
    )


def compute_quarterly_portfolio_value(
    properties: DataFrame,
    valuations: DataFrame,
    start_date: date = date(2022, 3, 31),
    num_quarters: int = 12,
    stale_days: int = 365,
) -> DataFrame:
    """Compute quarter-end portfolio value per type, starting with the quarter of `start_date`.

    Each property contributes its latest value as of the quarter end. Values older than
    `stale_days` count as stale. The history is shuffled and sorted once, with a partition count
    that scales with its size.
    """
    first_quarter_start = trunc(lit(start_date), "quarter")
    elapsed_quarters = (
        months_between(trunc("valuation_date", "quarter"), first_quarter_start) / 3
    )
    quarter_index = greatest(elapsed_quarters.cast("int"), lit(0)).alias("quarter")
    order_columns = ["valuation_date", "id", "estimated_value"]
    valid_valuations = (
        filter_valid_valuations(valuations, *PRICES)
        .filter(
            col("valuation_date") < add_months(first_quarter_start, 3 * num_quarters)
        )
        .select(*SERIES_KEYS, *order_columns)
    )

    def get_latest_per_quarter(df: DataFrame) -> DataFrame:
        latest = last_per_key(
            df.select("*", quarter_index), [*SERIES_KEYS, "quarter"], order_columns
        )
        return latest.drop("quarter")

    row_count = valuations.count()
    num_partitions = estimate_partition_count(valuations.sparkSession, row_count)
    history = preaggregate_hot_keys(
        valid_valuations, [PROPERTY_KEY], get_latest_per_quarter, row_count
    ).repartition(num_partitions, PROPERTY_KEY)
    property_keys = (
        properties.select(PROPERTY_KEY)
        .repartition(num_partitions, PROPERTY_KEY)
        .distinct()
    )

    # A value superseded within the same quarter is never effective at a quarter end.
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(*order_columns)
    superseded_quarter = lead("quarter", default=num_quarters).over(series_window)
    quarter_ends = array(
        *(
            add_months(first_quarter_start, 3 * n) - 1
            for n in range(1, num_quarters + 1)
        )
    )
    as_of_dates = F.slice(
        quarter_ends, col("quarter") + 1, col("replaced_in") - col("quarter")
    )
    return (
        history.select("*", quarter_index)
        .withColumn("replaced_in", superseded_quarter)
        .join(property_keys.hint("merge"), PROPERTY_KEY)
        .withColumn("as_of", explode(as_of_dates))
        .groupBy("as_of", "valuation_type")
        .agg(
            count("*").alias("property_count"),
            sum_money("estimated_value").alias("total_value"),
            count_if(datediff("as_of", "valuation_date") > stale_days).alias(
                "stale_count"
            ),
        )
    )


def compute_source_agreement(
    valuations: DataFrame, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Measure pairwise agreement between valuation types for the same property and day.

    A pair counts as close if its values differ by at most `tolerance` times the second value.
    """
    price_aggregates = (
        max_by("estimated_value", when(is_valuation_type(price), col("id"))).alias(
            price.name
        )
        for price in SALE_PRICES
    )
    daily_prices = materialize(
        filter_valid_valuations(valuations, *SALE_PRICES)
        .groupBy(PROPERTY_KEY, "valuation_date")
        .agg(F.max("id").alias("last_id"), *price_aggregates)
        .drop(PROPERTY_KEY, "valuation_date")
        .dropna(thresh=2, subset=[price.name for price in SALE_PRICES])
    )
    type_pairs = explode_records(
        {
            "type_a": price_a.valuation_type,
            "type_b": price_b.valuation_type,
            "a": col(price_a.name),
            "b": col(price_b.name),
        }
        for price_a, price_b in combinations(SALE_PRICES, 2)
    )
    a = col("a")
    b = col("b")
    pair_keys = ["type_a", "type_b"]
    pairs = (
        daily_prices.select("last_id", type_pairs)
        .dropna()
        .withColumn("ratio", ratio(a, b))
    )
    metrics = pairs.groupBy(*pair_keys).agg(
        count_if(F.abs(a - b) <= b * tolerance).alias("close_pairs"),
        _log_correlation(a, b).alias("log_correlation"),
    )
    medians = compute_exact_medians(pairs, pair_keys, "ratio", "last_id")
    median_ratios = medians.withColumnsRenamed(
        {"group_rows": "pairs", "median": "median_ratio"}
    )
    return median_ratios.join(metrics, pair_keys)


def _log_correlation(a: Column, b: Column) -> Column:
    """Compute the Pearson correlation of the log values.

    Returns null if either column is constant, a case in which `corr` fails.
    """
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    stddev_product = stddev_pop(log(a)) * stddev_pop(log(b))
    return when(both_vary, ratio(covar_pop(log(a), log(b)), stddev_product))
