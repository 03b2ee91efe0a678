"""Exact window functions and medians for skewed groups that are too large for one task.

A standard window sorts each group in a single task. Here each hot-key group is range-partitioned
into buckets (`_cell`), while every other group is a single bucket. The window runs within each
bucket, and cross-bucket state comes from a second, small window over one summary row per hot
bucket.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lotline.operators.ranges import Ranges
from lotline.operators.skew import HotKeys

BUCKET_COLUMN = "_cell"
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


class WindowMeasure(NamedTuple):
    """A three-phase window function: per-bucket aggregate, cross-bucket carry, per-row result."""

    summary: Column
    carry: Callable[[Column], Column]
    finish: Callable[[Column], Column]


class BucketedWindow:
    """A `PARTITION BY keys ORDER BY value, tie_break` window, evaluated per bucket.

    Null keys form their own groups. `value` must be a non-null numeric or temporal column. The
    numeric `tie_break` orders duplicate values and lets a very frequent value span buckets.
    Computing bucket boundaries scans a few columns of `df` several times, so it should be cheap
    to read.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value: str,
        tie_break: str | None = None,
    ) -> None:
        self._order = [value] if tie_break is None else [value, tie_break]
        self._hot = HotKeys.find(df, xxhash64(*keys))
        self._rows = self._with_cells(df, keys)
        self._cell = Window.partitionBy(BUCKET_COLUMN)
        self._within = self._cell.orderBy(*self._order)
        self._group = Window.partitionBy(*(f"{BUCKET_COLUMN}.{key}" for key in keys))
        self._across = self._group.orderBy(
            f"{BUCKET_COLUMN}._tier", f"{BUCKET_COLUMN}._part"
        )

    def running_count(self, condition: Column) -> WindowMeasure:
        """Count the rows that satisfy `condition`, up to and including the current row."""
        local_count = count_if(condition).over(
            self._within.rowsBetween(*CUMULATIVE_FRAME)
        )
        return WindowMeasure(
            count_if(condition), self._sum_before, lambda n: zeroifnull(n) + local_count
        )

    def rank(self) -> WindowMeasure:
        """Rank each row as one plus the number of rows in its group with a lower value."""
        lower_tiers = self._group.orderBy(f"{BUCKET_COLUMN}._tier").rangeBetween(
            Window.unboundedPreceding, -1
        )
        local_rank = F.rank().over(self._cell.orderBy(self._order[0])).cast("bigint")
        return WindowMeasure(
            F.count("*"),
            lambda size: F.sum(size).over(lower_tiers),
            lambda n: zeroifnull(n) + local_rank,
        )

    def previous(self, value: Column) -> WindowMeasure:
        """Return `value` from the previous row (lag), or null for a group's first row."""
        return self._neighbour(value, max_by, lag)

    def following(self, value: Column) -> WindowMeasure:
        """Return `value` from the next row (lead), or null for a group's last row."""
        return self._neighbour(value, min_by, lead)

    def with_columns(self, **measures: WindowMeasure) -> DataFrame:
        """Return all rows with one additional column per measure."""
        summaries = self._summarize(
            *(measure.summary.alias(name) for name, measure in measures.items())
        )
        carry_columns = {
            name: measure.carry(col(name)) for name, measure in measures.items()
        }
        result_columns = {
            name: measure.finish(col(name)) for name, measure in measures.items()
        }
        return (
            self._attach(summaries.withColumns(carry_columns))
            .withColumns(result_columns)
            .drop(BUCKET_COLUMN)
        )

    def rows_at(self, first: Column, last: Column) -> DataFrame:
        """Return the rows at 1-based positions `first` through `last` of each group.

        Both bounds may reference `group_rows`, the group size, which is also included in the
        result. For hot-key groups, only the buckets containing those positions are sorted.
        """
        bucket_size = col("_size")
        offset = zeroifnull("_before")
        summaries = self._summarize(F.count("*").alias("_size")).withColumns(
            {
                "_before": self._sum_before(bucket_size),
                "group_rows": F.sum(bucket_size).over(self._group),
            }
        )
        return (
            self._attach(summaries)
            .filter(
                bucket_size.isNull()
                | ((offset < last) & (offset + bucket_size >= first))
            )
            .withColumns(
                {
                    "_place": offset + row_number().over(self._within),
                    "group_rows": coalesce("group_rows", F.count("*").over(self._cell)),
                }
            )
            .filter(col("_place").between(first, last))
            .drop(BUCKET_COLUMN, "_size", "_before", "_place")
        )

    def _with_cells(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the bucket column: group keys, a `_tier` ordered by value, and a `_part` of that tier.

        A value on a range boundary gets its own tier, and only those tiers have multiple parts.
        """
        tier = part = lit(0)
        if self._hot:
            is_hot = self._hot.is_hot
            range_index = col("_range")
            value_ranges, *tie_ranges = Ranges.measure(
                df.filter(is_hot), *self._order, row_count=self._hot.row_count
            )
            df = df.withColumn(
                "_range", when(is_hot, value_ranges.index()).otherwise(0)
            )
            tier = 2 * range_index - value_ranges.on_cut(range_index).cast("int")
            part = (
                when(value_ranges.on_cut(range_index), tie_ranges[0].index()).otherwise(
                    0
                )
                if tie_ranges
                else part
            )
        bucket = struct(*keys, tier.alias("_tier"), part.alias("_part"))
        return df.withColumn(BUCKET_COLUMN, bucket).drop("_range")

    def _summarize(self, *aggregates: Column) -> DataFrame:
        return (
            self._rows.filter(self._hot.is_hot).groupBy(BUCKET_COLUMN).agg(*aggregates)
        )

    def _attach(self, summaries: DataFrame) -> DataFrame:
        """Left-join bucket summaries, null for non-hot groups. With no hot keys, nothing is joined."""
        return self._rows.join(summaries, BUCKET_COLUMN, "left")

    def _sum_before(self, count: Column) -> Column:
        return F.sum(count).over(self._across.rowsBetween(*CUMULATIVE_FRAME)) - count

    def _neighbour(
        self,
        value: Column,
        boundary_agg: Callable[[Column, Column], Column],
        offset_fn: Callable[[Column], Column],
    ) -> WindowMeasure:
        in_same_bucket = offset_fn(lit(True)).over(self._within)
        return WindowMeasure(
            boundary_agg(value, struct(*self._order)),
            lambda boundary: offset_fn(boundary).over(self._across),
            lambda boundary: when(
                in_same_bucket, offset_fn(value).over(self._within)
            ).otherwise(boundary),
        )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value: str, tie_break: str
) -> DataFrame:
    """Compute the `median` and count (`group_rows`) of each group's non-null values.

    For an even count, the median is the mean of the two middle values. This avoids Spark's
    built-in `median`, which holds all of a group's values in one task's memory.
    """
    values = df.select(*keys, value, tie_break).filter(col(value).isNotNull())
    midpoint = (col("group_rows") + 1) / 2
    window = BucketedWindow(values, keys, value, tie_break)
    return (
        window.rows_at(floor(midpoint), ceil(midpoint))
        .groupBy(*keys, "group_rows")
        .agg(((F.min(value) + F.max(value)) / 2).alias("median"))
    )
