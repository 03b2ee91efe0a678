"""Partition an ordered column into ranges with roughly equal row counts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    percentile_approx,
    try_element_at,
    when,
)

from lotline.functions.literals import array_literal
from lotline.session import get_bucket_count

SAMPLES_PER_RANGE = 30

# Evenly spaced boundaries may give a range up to this multiple of the average row count.
MAX_SPREAD = 3


@dataclass(frozen=True)
class Ranges:
    """Ascending range boundaries for a numeric or temporal column, stored as strings.

    The number of boundaries scales with cluster size, not data size. As in Spark's own sort, they
    come from a sample, which affects partition balance but never the result.
    """

    column: str
    type: str
    cuts: tuple[str, ...]

    @classmethod
    def measure(
        cls, df: DataFrame, *columns: str, row_count: int | None = None
    ) -> list["Ranges"]:
        """Estimate each column's ranges from a sample. An approximate `row_count` avoids a count."""
        num_ranges = get_bucket_count(df.sparkSession)
        row_count = df.count() if row_count is None else row_count
        fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(row_count, 1))
        probabilities = array_literal(
            (step / num_ranges for step in range(1, num_ranges)), "double"
        )
        quantiles = (
            percentile_approx(name, probabilities, 4 * num_ranges) for name in columns
        )
        sample_df = df.select(*columns).sample(fraction, seed=0)
        bounds_by_column = sample_df.agg(
            *(bounds.cast("array<string>") for bounds in quantiles)
        ).first()
        return [
            cls(name, column_type, tuple(dict.fromkeys(bounds or ())))
            for (name, column_type), bounds in zip(
                sample_df.dtypes, bounds_by_column, strict=True
            )
        ]

    @classmethod
    def of_positions(
        cls, df: DataFrame, column: str, row_count: int, span: range
    ) -> "Ranges":
        """Build ranges for `row_count` unique bigints in `span`, sampling only if they are sparse."""
        width = span.stop - span.start
        num_ranges = get_bucket_count(df.sparkSession)
        if width > MAX_SPREAD * row_count:
            return cls.measure(df, column, row_count=row_count)[0]
        bounds = (
            str(span.start + width * step // num_ranges)
            for step in range(1, num_ranges)
        )
        return cls(column, "bigint", tuple(dict.fromkeys(bounds)))

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def index(self) -> Column:
        """Return a row's range index (the number of boundaries <= its value) by binary search."""
        bounds = array_literal(self.cuts, self.type)
        value = col(self.column)
        strides = [2**power for power in reversed(range(len(self.cuts).bit_length()))]

        def advance(position: Column, stride: Column) -> Column:
            candidate = position + stride
            return when(
                try_element_at(bounds, candidate) <= value, candidate
            ).otherwise(position)

        return aggregate(array_literal(strides, "int"), lit(0), advance)

    def on_cut(self, index: Column) -> Column:
        """Check whether a row's value equals its range's lower bound, as very frequent values do."""
        lower_bound = get(array_literal(self.cuts, self.type), index - 1)
        return col(self.column).eqNullSafe(lower_bound)
