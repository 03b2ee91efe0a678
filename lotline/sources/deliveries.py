"""Parse many small CSV files whose headers differ.

Spark's CSV reader maps every file to one schema by position. Deliveries reorder, add, duplicate
and drop columns, so each file is loaded as one row of text, and column expressions map its
records to its own header. Files are parsed independently, with no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    shiftleft,
    size,
    transform,
    when,
    zip_with,
)

from lotline.functions.text import null_if_missing
from lotline.model.feed import SOURCE_ROW_COLUMN, TITLE, USED_COLUMNS
from lotline.operators.numbering import assign_sequential_ids
from lotline.operators.ranges import Ranges
from lotline.operators.reshape import create_local_dataframe
from lotline.sources.dialect import split_fields, split_records, unquote
from lotline.sources.files import list_input_files
from lotline.sources.scratch import materialize

# A Spark string is under 2 GiB, so a file's record count always fits in this many bits.
RECORD_BITS = 31


def read_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Recursively read a directory's UTF-8 files as deliveries, numbered in file name order."""
    reader = spark.read.format("binaryFile")
    binary_df = reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    paths = list_input_files(binary_df)
    file_ids_df = create_local_dataframe(
        spark, enumerate(paths, start=1), "file_id bigint, file_name string"
    )
    text_df = binary_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("content").cast("string").alias("csv_text"),
    )
    # Spark lists an empty file but yields no row for it.
    empty_df = file_ids_df.join(text_df.select("file_name"), "file_name", "left_anti")
    return text_df.join(file_ids_df, "file_name").unionByName(
        empty_df.withColumn("csv_text", lit(""))
    )


def profile_files(deliveries_df: DataFrame) -> DataFrame:
    """Return each file's column and record counts, ragged record counts and missing columns."""
    column_count = size("header")
    field_counts = transform("records", lambda record: size(split_fields(record)))
    expected_headers = lit(sorted(column.header for column in USED_COLUMNS))

    def count_records(records: Column) -> Column:
        return size(records).cast("bigint")

    return (
        _split_files(deliveries_df)
        .withColumn("widths", field_counts)
        .select(
            "file_id",
            "file_name",
            column_count.alias("column_count"),
            count_records(col("widths")).alias("record_count"),
            count_records(F.filter("widths", lambda width: width > column_count)).alias(
                "malformed_records"
            ),
            count_records(F.filter("widths", lambda width: width < column_count)).alias(
                "short_records"
            ),
            array_join(array_except(expected_headers, "header"), ",").alias(
                "absent_columns"
            ),
            array_contains("header", TITLE.header).alias("has_title"),
        )
    )


def read_records(deliveries_df: DataFrame, fill_absent: bool = False) -> DataFrame:
    """Return one row per record, with file metadata, `record_no` and the used columns as strings.

    Missing values are null. A `malformed` record has more fields than its header, and its text is
    kept in `raw_record`. `has_title` indicates whether the file has a title column. `fill_absent`
    fills columns missing from the header with their load defaults.
    """
    file_columns = [name for name in deliveries_df.columns if name != "csv_text"]
    expected_headers = lit([column.header for column in USED_COLUMNS])
    files_df = _split_files(deliveries_df).select(
        *file_columns,
        "records",
        size("header").alias("width"),
        # 1-based position of each used column in the header, or 0 if it is missing.
        transform(expected_headers, lambda name: array_position("header", name)).alias(
            "places"
        ),
    )
    records_df = files_df.select(
        *file_columns, "width", "places", posexplode("records").alias("index", "record")
    ).withColumn("fields", split_fields(col("record")))

    def extract_field(position: Column, default: Column) -> Column:
        text = unquote(get("fields", position.cast("int") - 1))
        return when(position > 0, text).otherwise(default)

    defaults = lit(
        [column.when_absent if fill_absent else None for column in USED_COLUMNS]
    )
    cells = transform(
        zip_with("places", defaults, extract_field), lambda text: null_if_missing(text)
    )
    is_malformed = size("fields") > col("width")
    return records_df.withColumn("cells", cells).select(
        *file_columns,
        (col("index") + 1).cast("bigint").alias("record_no"),
        (col("places")[USED_COLUMNS.index(TITLE)] > 0).alias("has_title"),
        is_malformed.alias("malformed"),
        when(is_malformed, col("record")).alias("raw_record"),
        *(col("cells")[i].alias(column.name) for i, column in enumerate(USED_COLUMNS)),
    )


def combine_into_feed(deliveries_df: DataFrame) -> DataFrame:
    """Combine all files that have a title column into one feed, sequenced by `file_id`."""
    (id_ranges,) = Ranges.measure(deliveries_df, "file_id")
    file_numbers_df = materialize(
        assign_sequential_ids(deliveries_df.select("file_id"), id_ranges).rows
    )
    files_df = deliveries_df.select("file_id", "file_name", "csv_text").join(
        file_numbers_df, "file_id"
    )
    records_df = read_records(files_df, fill_absent=True).filter("has_title")
    source_row = shiftleft("id", RECORD_BITS) + col("record_no")
    return records_df.withColumn(SOURCE_ROW_COLUMN, source_row).drop("id", "has_title")


def _split_files(deliveries_df: DataFrame) -> DataFrame:
    """Split each file's text into `header` column names and unparsed `records`."""
    header_names = transform(split_fields(get("lines", 0)), unquote)
    # Wrap the split in a generator so it runs once, not again in each pushed-down filter.
    lines = explode(array(split_records(col("csv_text"))))
    return (
        deliveries_df.withColumn("lines", lines)
        .withColumn("header", coalesce(header_names, array()))
        .withColumn("records", F.slice("lines", 2, size("lines")))
        .drop("csv_text", "lines")
    )
