"""Portfolio renovation budgets and estimate revision tracking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    min_by,
    zeroifnull,
)

from lotline.functions.numbers import null_unless_above, sum_money, ratio
from lotline.model.tables import PROPERTY_KEY, TRADES
from lotline.operators.windows import BucketedWindow
from lotline.plans.current import get_latest_estimates
from lotline.sources.scratch import materialize


def compute_rehab_budget(
    properties: DataFrame, rehab_estimates: DataFrame
) -> DataFrame:
    """Sum the latest estimates by state and property type, with budget share and jobs per trade."""
    flag_columns = [f"{trade}_needed" for trade in TRADES]
    calculation_amount = zeroifnull(null_unless_above(col("calculation_amount")))
    budgets = materialize(
        properties.join(
            get_latest_estimates(rehab_estimates, "calculation_amount", *flag_columns),
            PROPERTY_KEY,
        )
        .groupBy("state", "property_type")
        .agg(
            count("*").alias("property_count"),
            sum_money("estimate_amount").alias("total_estimate"),
            sum_money(calculation_amount).alias("total_calculation"),
            *(
                count_if(col(flag) == "Yes").alias(f"{trade}_jobs")
                for trade, flag in zip(TRADES, flag_columns, strict=True)
            ),
        )
    )
    share_pct = ratio(
        col("total_estimate") * 100, budgets.agg(F.sum("total_estimate")).scalar()
    )
    job_columns = [f"{trade}_jobs" for trade in TRADES]
    return budgets.select(
        *budgets.drop(*job_columns).columns,
        share_pct.alias("budget_share_pct"),
        *job_columns,
    )


def track_estimate_revisions(rehab_estimates: DataFrame) -> DataFrame:
    """Return the first, latest and peak positive estimate for each property with a revision."""
    amount = col("estimate_amount")
    estimates = rehab_estimates.filter(isnotnull(PROPERTY_KEY) & (amount > 0)).select(
        PROPERTY_KEY, "id", amount
    )
    window = BucketedWindow(estimates, [PROPERTY_KEY], "id")
    return (
        window.with_columns(before=window.previous(amount))
        .groupBy(PROPERTY_KEY)
        .agg(
            count("*").alias("estimates"),
            count_if(amount != col("before")).alias("revisions"),
            min_by(amount, "id").alias("first_amount"),
            max_by(amount, "id").alias("current_amount"),
            F.max(amount).alias("peak_amount"),
        )
        .filter("revisions > 0")
        .withColumn("change_amount", col("current_amount") - col("first_amount"))
    )
