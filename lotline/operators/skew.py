"""Salted joins that distribute hot keys across multiple tasks.

Hot keys are detected from a sample, which affects only partitioning. Every row is still
processed, and the result is the same regardless of which keys are detected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lotline.operators.reshape import unique_column_name
from lotline.session import get_bucket_count

MIN_ROWS_PER_SLICE = 500
SAMPLES_PER_SLICE = 30
MAX_BROADCAST_KEYS = 500_000


def get_skew_threshold(spark: SparkSession, row_count: int) -> int:
    """Return the row count above which a key is considered skewed."""
    return max(MIN_ROWS_PER_SLICE, row_count // get_bucket_count(spark))


@dataclass(frozen=True)
class HotKeys:
    """The frequent values of `key` and the number of slices (salt buckets) for each."""

    key: Column
    slices: dict[object, int]
    rows_per_slice: int

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        key: Column,
        rows_per_slice: int | None = None,
        row_count: int | None = None,
    ) -> "HotKeys":
        """Detect keys with more than `rows_per_slice` rows, by default the table's skew threshold.

        The number of hot keys is bounded by the number of slices, so it scales with cluster size.
        Pass `row_count`, or an upper bound on it, to avoid a count.
        """
        max_slices = get_bucket_count(rows.sparkSession)
        if rows_per_slice is None:
            row_count = rows.count() if row_count is None else row_count
            rows_per_slice = get_skew_threshold(rows.sparkSession, row_count)
            if row_count <= rows_per_slice:
                return cls(key, {}, rows_per_slice)
        samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
        hot_key_counts = (
            rows.sample(samples_per_slice / rows_per_slice, seed=0)
            .groupBy(key.alias("key"))
            .count()
            .filter(col("key").isNotNull() & (col("count") > samples_per_slice))
            .collect()
        )
        slices = {
            value: min(max_slices, ceil(count / samples_per_slice))
            for value, count in hot_key_counts
        }
        return cls(key, slices, rows_per_slice)

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def row_count(self) -> int:
        """The estimated total row count across all hot keys."""
        return sum(self.slices.values()) * self.rows_per_slice

    @property
    def is_hot(self) -> Column:
        return self.key.isin(*self.slices) if self else lit(False)

    def one_slice(self, *spread_by: str) -> Column:
        """Return the salt for a row on the skewed side, deterministic across task retries."""
        return pmod(F.hash(*spread_by), self._count)

    def every_slice(self) -> Column:
        """Return a generator that replicates a lookup row for every salt value of its key."""
        return explode(sequence(lit(0), self._count - 1))

    @property
    def _count(self) -> Column:
        if not self:
            return lit(1)
        slice_counts = create_map(*map(lit, chain.from_iterable(self.slices.items())))
        return when(self.is_hot, slice_counts[self.key]).otherwise(1)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("id",),
    rows_per_slice: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed, to `lookup`, which has few rows per join key.

    Only hot keys are salted, using the `spread_by` columns of `rows`. A null key can also be hot.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup's unmatched rows")
    hot_keys = HotKeys.find(rows, xxhash64(*keys), rows_per_slice, row_count)
    if not hot_keys:
        return rows.join(lookup, list(keys), how)
    salt_col = unique_column_name(rows, "_slice")
    salted_df = rows.withColumn(salt_col, hot_keys.one_slice(*spread_by))
    replicated_df = lookup.withColumn(salt_col, hot_keys.every_slice())
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def hint_hash_join(keys: DataFrame) -> DataFrame:
    """Hint a broadcast or shuffle hash join on materialized keys to avoid sorting the other side."""
    return keys.hint(
        "broadcast" if keys.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )


def join_materialized(
    rows: DataFrame, pinned_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a result of `pin`, broadcasting it if it is local and salting hot keys otherwise."""
    if pinned_df.isLocal():
        return rows.join(broadcast(pinned_df), list(keys), how)
    return lookup_join(rows, pinned_df, keys, how, spread_by=rows.columns)
