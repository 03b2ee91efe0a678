"""Limit the rows per task for large tables, regardless of the shuffle partition setting.

An aggregation directly after a scan holds all the groups of a file split, and a split of highly
compressed Parquet has many millions of rows. These helpers affect partitioning, never results.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from lotline.operators.skew import HotKeys, get_skew_threshold
from lotline.session import task_slots

ROWS_PER_TASK = 400_000


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that fills all task slots and lets each task sort in memory."""
    return max(task_slots(spark), ceil(row_count / ROWS_PER_TASK))


def preaggregate_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    preaggregate: Callable[[DataFrame], DataFrame],
    row_count: int,
) -> DataFrame:
    """Apply `preaggregate` to rows with hot keys to avoid skew in a later shuffle by key.

    `preaggregate` must preserve the columns and drop only rows that the next step would also
    drop. `row_count` may be an upper bound.
    """
    threshold = min(get_skew_threshold(df.sparkSession, row_count), ROWS_PER_TASK)
    if row_count <= threshold or not (
        hot_keys := HotKeys.find(df, xxhash64(*keys), threshold)
    ):
        return df
    num_partitions = estimate_partition_count(df.sparkSession, row_count)
    hot_df = df.filter(hot_keys.is_hot).repartition(num_partitions, F.hash(*df.columns))
    return df.filter(~hot_keys.is_hot).unionByName(preaggregate(hot_df))
