"""Counts and means by state, type and decade.

String keys are grouped by exact match. With `case_blind`, grouping is case- and
accent-insensitive, and each group is labelled with its most frequent spelling by property count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, min_by, struct, when

from lotline.functions.display import decade, thousands
from lotline.functions.numbers import ratio, rounded_mean, rounded_quotient
from lotline.functions.text import fold_case_and_accents, has_text
from lotline.model.feed import LIST_PRICE
from lotline.model.tables import PROPERTY_KEY
from lotline.operators.reshape import explode_records
from lotline.plans.current import is_valuation_type
from lotline.plans.reports.summary import Summary

MARKET_DIMENSIONS = ("state", "property_type")


def compute_state_means(
    summary: Summary, min_rows: int = 5, case_blind: bool = False
) -> DataFrame:
    """Compute whole-dollar mean price and rent for states with at least `min_rows` summary rows."""
    states = _aggregate_by_text_key(
        summary.weighted(), ["state"], _price_sum_columns(), case_blind
    ).select(
        "state",
        col("summary_rows").alias("property_count"),
        rounded_quotient(col("list_price"), col("list_price_rows")).alias(
            "avg_list_price"
        ),
        rounded_quotient(col("expected_rent"), col("expected_rent_rows")).alias(
            "avg_rent"
        ),
    )
    return states.filter(col("property_count") >= min_rows)


def state_market(
    summary: Summary, limit: int = 10, min_rows: int = 5, case_blind: bool = False
) -> DataFrame:
    """Return the top states by summary row count, with formatted mean price and rent."""
    states = compute_state_means(summary, min_rows, case_blind)
    top_states = states.orderBy(desc("property_count"), "state").limit(limit)
    return top_states.withColumns(
        {name: thousands(col(name)) for name in ("avg_list_price", "avg_rent")}
    )


def compute_value_distribution(
    df: DataFrame, column: str, case_blind: bool = False
) -> DataFrame:
    """Count each non-empty value. The `percentage` denominator includes rows with empty values."""
    counts = _aggregate_by_text_key(df, [column], {}, case_blind)
    return counts.select(column, "count", _percentage(df)).orderBy(
        desc("count"), column
    )


def compute_market_mix(summary: Summary, properties: DataFrame) -> DataFrame:
    """Compute the spelling count, share and unrounded means for each normalized state and type."""
    dimensions = explode_records(
        {"dimension": name, "label": col(name)} for name in MARKET_DIMENSIONS
    )
    df = summary.weighted().select("*", dimensions)
    return _aggregate_by_text_key(
        df, ["dimension", "label"], _price_sum_columns(), case_blind=True
    ).select(
        "dimension",
        "label",
        "spellings",
        col("count").alias("property_count"),
        _percentage(properties),
        "summary_rows",
        ratio(col("list_price"), col("list_price_rows")).alias("avg_list_price"),
        ratio(col("expected_rent"), col("expected_rent_rows")).alias("avg_rent"),
    )


def compute_decade_distribution(properties: DataFrame) -> DataFrame:
    """Count properties by decade built, ordered by descending count."""
    by_decade = properties.groupBy(decade(col("year_built")).alias("decade"))
    counts = by_decade.agg(count("*").alias("property_count"))
    return counts.orderBy(desc("property_count"), "decade")


def valuation_stats(valuations: DataFrame) -> DataFrame:
    """Compute the count, mean and range of positive valuations per type, highest mean first."""
    value = col("estimated_value")
    stats = (
        valuations.filter(value > 0)
        .groupBy("valuation_type")
        .agg(
            count("*").alias("property_count"),
            thousands(rounded_mean(value)).alias("avg_value"),
            thousands(F.min(value)).alias("min_value"),
            thousands(F.max(value)).alias("max_value"),
            (F.sum(value) / count("*")).alias("mean"),
        )
    )
    return stats.orderBy(desc("mean"), "valuation_type").drop("mean")


def compute_rehab_stats(rehab_estimates: DataFrame) -> DataFrame:
    """Return one row with the count, mean and total of all positive rehab estimates."""
    amount = col("estimate_amount")
    return rehab_estimates.filter(amount > 0).agg(
        count("*").alias("properties_with_rehab"),
        thousands(rounded_mean(amount)).alias("avg_rehab_cost"),
        thousands(F.sum(amount)).alias("total_rehab_cost"),
    )


def avg_price_by_state(properties: DataFrame, valuations: DataFrame) -> DataFrame:
    """Compute the count and mean of all historical list prices per state, highest count first.

    Prices are pre-aggregated by property, so the join sees one row per property.
    """
    per_property = (
        valuations.filter(is_valuation_type(LIST_PRICE))
        .groupBy(PROPERTY_KEY)
        .agg(
            count("*").alias("listings"),
            count("estimated_value").alias("priced"),
            F.sum("estimated_value").alias("total"),
        )
    )
    mean = ratio(F.sum("total"), F.sum("priced"))
    return (
        per_property.join(properties, PROPERTY_KEY)
        .groupBy("state")
        .agg(F.sum("listings").alias("properties"), mean.alias("avg_price"))
        .orderBy(desc("properties"), "state")
    )


def _price_sum_columns() -> dict[str, Column]:
    """Return the expressions to sum for price and rent means weighted by summary row count."""
    weight = col("summary_rows")
    sum_cols = {"summary_rows": weight}
    for name in ("list_price", "expected_rent"):
        sum_cols |= {
            name: col(name) * weight,
            f"{name}_rows": when(isnotnull(name), weight),
        }
    return sum_cols


def _aggregate_by_text_key(
    df: DataFrame, keys: list[str], sum_cols: dict[str, Column], case_blind: bool
) -> DataFrame:
    """Count rows and sum `sum_cols` by `keys`, skipping rows whose last key (a string) is empty."""
    *other_keys, text_key = keys
    sum_cols = {"count": lit(1), **sum_cols}
    non_empty_df = df.filter(has_text(col(text_key)))
    exact_totals = non_empty_df.groupBy(keys).agg(
        *(F.sum(value).alias(name) for name, value in sum_cols.items())
    )
    if not case_blind:
        return exact_totals
    groups = exact_totals.groupBy(
        *other_keys, fold_case_and_accents(col(text_key)).alias("folded")
    )
    most_frequent = min_by(text_key, struct(-col("count"), text_key)).alias(text_key)
    totals = (F.sum(name).alias(name) for name in sum_cols)
    return groups.agg(most_frequent, count("*").alias("spellings"), *totals).drop(
        "folded"
    )


def _percentage(population_df: DataFrame) -> Column:
    percentage = rounded_quotient(
        col("count") * 100, population_df.agg(count("*")).scalar(), 2
    )
    return percentage.cast("decimal(5,2)").alias("percentage")
