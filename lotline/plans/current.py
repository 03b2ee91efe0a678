"""Current state of each property: its latest valuations, HOA dues and rehab estimate.

Each is a single aggregation by property, so partial aggregation handles skew: even a property
with a third of all rows shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from lotline.model.feed import Price
from lotline.model.tables import PROPERTY_KEY
from lotline.operators.reshape import last_per_key

# Any other frequency is treated as monthly.
PAYMENTS_PER_YEAR = {"Annual": 1, "Quarterly": 4}
MONTHS_PER_YEAR = 12


def filter_valid_valuations(valuations: DataFrame, *prices: Price) -> DataFrame:
    """Keep positive valuations with a property key and a date, optionally filtered by type."""
    valid = valuations.filter(
        isnotnull(PROPERTY_KEY)
        & isnotnull("valuation_date")
        & (col("estimated_value") > 0)
    )
    return valid.filter(is_valuation_type(*prices)) if prices else valid


def is_valuation_type(*prices: Price) -> Column:
    return col("valuation_type").isin(*(price.valuation_type for price in prices))


def latest_value(condition: Column | None = None) -> Column:
    """Build an aggregate that selects the latest value by date, breaking ties by highest id."""
    valuation = struct("valuation_date", "id", "estimated_value")
    return F.max(valuation if condition is None else when(condition, valuation))[
        "estimated_value"
    ]


def get_latest_values(valuations: DataFrame, *prices: Price) -> DataFrame:
    """Return each property's latest valid value per type, in columns named after the prices."""
    price_aggregates = (
        latest_value(is_valuation_type(price)).alias(price.name) for price in prices
    )
    return (
        filter_valid_valuations(valuations, *prices)
        .groupBy(PROPERTY_KEY)
        .agg(*price_aggregates)
    )


def get_latest_rows(child_table: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the row with the highest id for each property."""
    return last_per_key(
        child_table.select(PROPERTY_KEY, "id", *columns), [PROPERTY_KEY], ["id"]
    ).drop("id")


def get_latest_estimates(rehab_estimates: DataFrame, *columns: str) -> DataFrame:
    """Return `estimate_amount` and `columns` from each property's latest positive estimate."""
    return get_latest_rows(
        rehab_estimates.filter("estimate_amount > 0"), "estimate_amount", *columns
    )


def compute_annual_dues(hoa_details: DataFrame) -> DataFrame:
    """Annualize each property's latest positive dues as `annual_dues`."""
    payments_per_year = lit(MONTHS_PER_YEAR)
    for frequency, count in PAYMENTS_PER_YEAR.items():
        payments_per_year = when(col("frequency") == frequency, count).otherwise(
            payments_per_year
        )
    annual_dues = (col("dues") * payments_per_year).cast("decimal(12,2)")
    positive_dues = hoa_details.filter("dues > 0")
    return positive_dues.groupBy(PROPERTY_KEY).agg(
        max_by(annual_dues, "id").alias("annual_dues")
    )
