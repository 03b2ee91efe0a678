"""Assign gapless ids in a given order without a single-partition sort."""

from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, lit, when

from lotline.functions.literals import array_literal
from lotline.operators.ranges import Ranges


class NumberedRows(NamedTuple):
    rows: DataFrame
    next_id: int


def count_rows_per_range(
    df: DataFrame, ranges: Ranges, series: Mapping[str, Column]
) -> dict[str, list[int]]:
    """Count the rows in each range that match each condition in `series`."""
    count_exprs = (
        count_if(condition).alias(name) for name, condition in series.items()
    )
    sizes = {name: [0] * len(ranges) for name in series}
    for row in df.groupBy(ranges.index().alias("_range")).agg(*count_exprs).collect():
        for name in series:
            sizes[name][row["_range"]] = row[name]
    return sizes


def assign_sequential_ids(
    df: DataFrame,
    ranges: Ranges,
    first_id: int = 1,
    series: Mapping[str, Column] | None = None,
    sizes: Mapping[str, list[int]] | None = None,
) -> NumberedRows:
    """Add a sequential `id` starting at `first_id`, ordered by the unique column of `ranges`.

    One pass counts the rows per range, unless `sizes` supplies the counts. Each range is then
    numbered independently from its offset.

    Pass `series` to add several id columns instead, each set for rows matching its condition and
    null otherwise. Each series continues from the previous one, so a wide row can be assigned ids
    for all the rows it will be unpivoted into with a single shuffle.
    """
    series = series or {"id": lit(True)}
    bucketed_df = df.withColumn("_range", ranges.index())
    sizes = sizes or count_rows_per_range(df, ranges, series)

    running_window = (
        Window.partitionBy("_range")
        .orderBy(ranges.column)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    id_cols, last_id = {}, first_id - 1
    for name, condition in series.items():
        *offsets, last_id = accumulate(sizes[name], initial=last_id)
        offset = array_literal(offsets, "bigint")[col("_range")]
        id_cols[name] = when(
            condition, offset + count_if(condition).over(running_window)
        )
    return NumberedRows(bucketed_df.withColumns(id_cols).drop("_range"), last_id + 1)
