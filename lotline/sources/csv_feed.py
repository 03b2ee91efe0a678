"""Read and write feeds as CSV files of any size with a shared header."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from lotline.errors import FeedError
from lotline.model.feed import (
    HEADERS,
    SOURCE_ROW_COLUMN,
    TITLE,
    USED_COLUMNS,
    FeedColumn,
)
from lotline.operators.ranges import Ranges
from lotline.sources import dialect, files
from lotline.sources.csv_records import CsvRecords, read_records

# Keep output files large enough to justify a task, but small enough for one task to read.
MIN_ROWS_PER_FILE = 3_000
MAX_ROWS_PER_FILE = 1_000_000


class CsvFeed(NamedTuple):
    """A feed's source path, header and records.

    `rows` contains `file_name`, `malformed` (too many fields or invalid quoting), the requested
    columns as strings, and `source_row` (the record's starting line number across all files).
    """

    path: str
    header: list[str]
    rows: DataFrame


def open_feed(spark: SparkSession, paths: Sequence[str]) -> tuple[str, CsvRecords]:
    """Return the first existing path (file, folder or glob pattern) and its records."""
    path = next((path for path in paths if files.path_exists(spark, path)), None)
    if path is None:
        raise FeedError(f"no feed at {', '.join(paths)}")
    records = read_records(spark, path)
    if TITLE.header not in records.header:
        raise FeedError(f"{path} has no {TITLE.header} column")
    return path, records


def read_feed(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[FeedColumn] = USED_COLUMNS,
) -> CsvFeed:
    """Read `columns` from the first existing path. Lines are numbered in file name order."""
    path, (header, records_df) = open_feed(spark, paths)
    feed_cols = bind_columns(header, col("cells"), columns)
    feed_df = records_df.select(
        col("line_no").alias(SOURCE_ROW_COLUMN), "file_name", "malformed", *feed_cols
    )
    return CsvFeed(path, header, feed_df)


def bind_columns(
    header: Sequence[str], cells: Column, columns: Sequence[FeedColumn] = USED_COLUMNS
) -> list[Column]:
    """Extract feed columns from `cells` by exact header name, using defaults for missing columns."""
    return [
        (
            get(cells, header.index(column.header)).alias(column.name)
            if column.header in header
            else lit(column.when_absent).cast("string").alias(column.name)
        )
        for column in columns
    ]


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write feed columns to a new folder, using the feed's CSV dialect and header names."""
    header_by_column = {header.lower(): header for header in HEADERS}
    renamed_df = df.toDF(*(header_by_column.get(name, name) for name in df.columns))
    renamed_df.write.options(
        **dialect.WRITE_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE
    ).csv(output_dir)


def write_feed(feed_df: DataFrame, output_dir: str) -> None:
    """Write a feed as CSV, sorted by `source_row` within each file and across files in name order.

    Avoids `orderBy`, which would rescan all columns just to sample the partition boundaries.
    """
    row_count, min_row, max_row = feed_df.agg(
        count("*"), F.min(SOURCE_ROW_COLUMN), F.max(SOURCE_ROW_COLUMN)
    ).first()
    ranges = Ranges.of_positions(
        feed_df, SOURCE_ROW_COLUMN, row_count, range(min_row or 0, (max_row or 0) + 1)
    )
    num_partitions = min(len(ranges), 1 + row_count // MIN_ROWS_PER_FILE)
    partitioned_df = feed_df.repartitionById(
        num_partitions, (ranges.index() / len(ranges) * num_partitions).cast("int")
    )
    write_csv(
        partitioned_df.sortWithinPartitions(SOURCE_ROW_COLUMN).drop(SOURCE_ROW_COLUMN),
        output_dir,
    )
