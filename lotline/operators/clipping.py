"""Sigma clipping for computing a mean that is robust to outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, stddev_pop, struct

from lotline.operators.reshape import pin
from lotline.operators.skew import join_materialized
from lotline.sources.scratch import materialize

# Keep values exactly at the threshold despite floating-point rounding error.
TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, deviations: float
) -> DataFrame:
    """Iteratively drop values over `deviations` standard deviations from their group's mean.

    Runs until no outliers remain. Returns one row per group with the `initial_count` of non-null
    values, the number of `passes` that dropped any, and the `kept_count`, `mean`, `min` and `max`
    of the remaining values.

    The retained values always form an interval, so the input is materialized once and only one
    row per group changes between passes. A group is recomputed only while its minimum or maximum
    is an outlier.
    """
    if deviations < 1:
        raise ValueError("fewer than one deviation could drop all of a group's values")
    values_df = materialize(
        df.dropna(subset=value_col)
        .select(struct(*keys), value_col)
        .toDF("group", "value")
    )
    agg_exprs = [
        count("*").alias("kept_count"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("deviation"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    mean = col("mean")
    low = col("min")
    high = col("max")
    threshold = (
        col("deviation") * deviations + F.abs(mean)
    ) * TOLERANCE_FACTOR - F.abs(mean)
    has_outlier = greatest(mean - low, high - mean) > threshold
    is_inlier = col("value").between(low, high) & (
        F.abs(col("value") - mean) <= threshold
    )

    initial_stats_df = values_df.groupBy("group").agg(*agg_exprs)
    stats_df = pin(
        initial_stats_df.withColumns(
            {"initial_count": col("kept_count"), "passes": lit(0)}
        )
    )
    checkpoint = pin if stats_df.isLocal() else materialize
    while not stats_df.filter(has_outlier).isEmpty():
        clipped_stats_df = (
            join_materialized(values_df, stats_df, ["group"])
            .filter(has_outlier & is_inlier)
            .groupBy("group", "initial_count", (col("passes") + 1).alias("passes"))
            .agg(*agg_exprs)
        )
        stats_df = checkpoint(
            stats_df.filter(~has_outlier).unionByName(clipped_stats_df)
        )
    return stats_df.select(
        "group.*", "initial_count", "passes", "kept_count", "mean", "min", "max"
    )
