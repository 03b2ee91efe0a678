"""Approximate aggregates and sampling, for when an exact result does not justify a full shuffle."""

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    trunc,
    xxhash64,
)

from lotline.functions.literals import isin_literals
from lotline.model.feed import PRICES
from lotline.model.tables import PROPERTY_KEY
from lotline.operators.skew import lookup_join
from lotline.operators.windows import BucketedWindow
from lotline.plans.current import is_valuation_type
from lotline.session import get_bucket_count
from lotline.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

FREQUENCY_COUNTERS = 2**15


def estimate_distinct_properties(valuations: DataFrame) -> DataFrame:
    """Count rows and approximate distinct properties per valuation type, monthly and overall.

    The input is scanned once: the overall sketch is the union of the monthly sketches. Every
    task emits one sketch per month, so the task count is capped regardless of table size.
    """
    monthly_sketches = (
        valuations.filter(is_valuation_type(*PRICES))
        .dropna(subset=[PROPERTY_KEY, "valuation_date"])
        .coalesce(get_bucket_count(valuations.sparkSession))
        .groupBy(
            "valuation_type", trunc("valuation_date", "month").alias("month_start")
        )
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64(PROPERTY_KEY), SKETCH_BITS).alias("sketch"),
        )
    )
    group_keys = ["valuation_type", "month_start"]
    return monthly_sketches.groupingSets([group_keys, group_keys[:1]], *group_keys).agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_properties"),
    )


def estimate_value_quantiles(properties: DataFrame, valuations: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of positive values per state and type."""
    positive_valuations = valuations.filter(
        is_valuation_type(*PRICES) & (col("estimated_value") > 0)
    )
    quantiles = percentile_approx(
        "estimated_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup_join(
            positive_valuations,
            properties.select(PROPERTY_KEY, "state"),
            [PROPERTY_KEY],
        )
        .groupBy("state", "valuation_type")
        .agg(
            count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_properties(
    valuations: DataFrame, min_share: Decimal = Decimal("0.001")
) -> DataFrame:
    """Find the keys that account for at least `min_share` of valuations with a non-null key.

    The first pass hashes all keys into a fixed number of buckets. A bucket's count is an upper
    bound for each of its keys, so only buckets that reach the threshold can contain a heavy
    hitter. The second pass counts only the keys in those buckets, giving exact counts.
    """
    bucket = pmod(F.hash(PROPERTY_KEY), lit(FREQUENCY_COUNTERS)).alias("counter")
    keys = valuations.dropna(subset=PROPERTY_KEY).select(PROPERTY_KEY, bucket)
    bucket_counts = materialize(keys.groupBy("counter").count())
    total_rows = bucket_counts.agg(F.sum("count")).first()[0] or 0
    min_count = ceil(total_rows * min_share)
    candidate_buckets = [
        row.counter for row in bucket_counts.filter(col("count") >= min_count).collect()
    ]
    return (
        keys.filter(isin_literals("counter", candidate_buckets, "int"))
        .groupBy(PROPERTY_KEY)
        .agg(
            count("*").alias("approx_rows"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(col("approx_rows") >= min_count)
    )


def sample_by_state(
    properties: DataFrame, fraction: Decimal = Decimal("0.02"), seed: int = 42
) -> DataFrame:
    """Return a stratified random sample: exactly `fraction` of each state's properties, rounded up.

    Properties are ranked by a hash of the seed and their key, so the sample does not depend on
    partitioning or row order.
    """
    sample_hash = xxhash64(lit(seed), PROPERTY_KEY).alias("lot")
    hashed = properties.select(PROPERTY_KEY, "state", "address", "id", sample_hash)
    window = BucketedWindow(hashed, ["state"], "lot", tie_break="id")
    sampled = window.rows_at(lit(1), F.ceil(col("group_rows") * fraction))
    return sampled.drop("id", "lot").withColumnRenamed("group_rows", "state_properties")
