"""Parallel CSV reader for files of any size, with support for multiline fields.

Spark reads the files as lines. Whether a line continues a quoted field depends on a single bit of
state from the preceding lines. Each input split is therefore summarized in one row, the quote state
is propagated across splits, and each split then merges its own lines into records.

Quoting errors are isolated. A quote inside an unquoted field is treated as a literal. Lines are
merged only if their opening quote is properly closed. Otherwise the opening line is marked
malformed and its apparent continuation lines are parsed individually.
"""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    assert_true,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
)

from lotline.operators.reshape import create_local_dataframe
from lotline.session import task_slots
from lotline.sources import dialect, files
from lotline.sources.scratch import materialize

# A quote spanning more bytes than this is treated as unclosed: the record would not fit in a task.
MAX_RECORD_BYTES = 2**29

UNCLOSED = -1
SPLIT_KEYS = ["file_name", "split_start"]
SPLIT_CONTEXT_SCHEMA = (
    "file_name string, split_start long, split_no int, shift long, header long, inside boolean,"
    " closer long, abandoned long"
)


class CsvRecords(NamedTuple):
    """The files' shared header (empty if there is none) and their parsed records.

    `rows` contains `file_name`, `line_no` (the record's starting line, numbered across files in
    name order), `cells` (with empty fields as null) and a `malformed` flag.
    """

    header: list[str]
    rows: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read a file, folder or glob pattern. A header mismatch raises when `rows` is evaluated.

    A record is malformed if it has more fields than the header or invalid quoting, or if it
    follows an unclosed quote and has too few fields, suggesting the remainder of a truncated field.
    """
    text_df = spark.read.text(path, lineSep="\n")
    lines_df = materialize(_with_quote_flags(text_df))
    splits = _collect_split_summaries(lines_df, files.list_input_files(text_df))
    annotated_df = lines_df.join(
        create_local_dataframe(
            spark, _build_split_contexts(splits), SPLIT_CONTEXT_SCHEMA
        ),
        SPLIT_KEYS,
    )
    annotated_df = annotated_df.withColumn("line_no", col("row") + col("shift"))
    if any(split.opens for split in splits):
        # Hash partitioning would distribute the splits unevenly across tasks.
        num_partitions = min(len(splits), task_slots(spark))
        records_df = _merge_multiline_records(
            annotated_df.repartitionById(num_partitions, "split_no")
        )
    else:
        records_df = annotated_df.withColumn("doubtful", lit(False))

    line = col("line")
    is_header = col("line_no") == col("header")
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    header, header_split = [], next(
        (split for split in splits if split.content is not None), None
    )
    if header_split:
        header_line_df = lines_df.filter(col("row") == header_split.content)
        is_multiline, header = header_line_df.select(
            "opens", _parse_fields(record)
        ).first()
        if is_multiline:
            header_record_df = records_df.filter(
                is_header & (col("file_name") == header_split.file_name)
            )
            (header,) = header_record_df.select(_parse_fields(record)).first()

    header_matches = _parse_fields(record) == lit(header).cast("array<string>")
    header_check = assert_true(
        header_matches, concat("file_name", lit(" has another header"))
    )
    parsed_df = records_df.filter(
        when(is_header, header_check.isNotNull()).otherwise(_has_content())
    ).select(
        "file_name",
        "line_no",
        "doubtful",
        (line.contains('"') & ~line.rlike(dialect.VALID_QUOTED_RECORD)).alias("broken"),
        # Wrap in a generator so the fields are parsed once, not once per downstream reference.
        explode(array(_parse_fields(record))).alias("cells"),
    )
    field_count_diff = F.size("cells") - len(header)
    is_malformed = (
        col("broken")
        | (field_count_diff > 0)
        | (col("doubtful") & (field_count_diff < 0))
    )
    result_df = parsed_df.select(
        "file_name", "line_no", "cells", is_malformed.alias("malformed")
    )
    return CsvRecords([name or "" for name in header], result_df)


def _with_quote_flags(text_df: DataFrame) -> DataFrame:
    """Flag whether each line `opens` a quote, and whether an open quote `stays` open or `closes`."""
    line = col("value")
    has_quote = line.contains('"')
    quote_prefixed_line = concat(lit('"'), line)
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row"),
        line.alias("line"),
        (has_quote & line.rlike(dialect.ENDS_IN_OPEN_QUOTES)).alias("opens"),
        (~has_quote | quote_prefixed_line.rlike(dialect.ENDS_IN_OPEN_QUOTES)).alias(
            "stays"
        ),
        (has_quote & quote_prefixed_line.rlike(dialect.VALID_QUOTED_RECORD)).alias(
            "closes"
        ),
    )


def _has_content() -> Column:
    return ~col("line").isin("", "\r")


def _toggles_quote_state() -> Column:
    """Match lines that end inside quotes if and only if they start outside them."""
    return col("opens") & col("closes")


def _resets_quote_state() -> Column:
    """Match lines whose final quote state does not depend on their initial state."""
    return when(col("opens"), ~col("closes")).otherwise(~col("stays"))


def _collect_split_summaries(lines_df: DataFrame, file_names: list[str]) -> list[Row]:
    """Collect one row per split, in feed order. This is no larger than Spark's own task metadata."""
    row_id = col("row")
    splits_df = lines_df.groupBy(SPLIT_KEYS).agg(
        F.min(row_id).alias("first"),
        count("*").alias("lines"),
        F.sum(octet_length("line") + 1).alias("bytes"),
        bool_or("opens").alias("opens"),
        F.min(when(_has_content(), row_id)).alias("content"),
        F.min(when(~col("stays"), row_id)).alias("ending"),
        F.min(when(col("closes"), row_id)).alias("closing"),
        F.max(when(_resets_quote_state(), row_id).otherwise(-1)).alias("settling"),
        max_by("opens", when(_resets_quote_state(), row_id)).alias("settled"),
        collect_list(when(_toggles_quote_state(), row_id)).alias("flips"),
    )
    toggles_since_reset = F.size(
        F.filter("flips", lambda toggle_row: toggle_row > col("settling"))
    )
    file_order = {name: index for index, name in enumerate(file_names)}
    summaries = splits_df.withColumn("flips", toggles_since_reset).collect()
    return sorted(
        summaries, key=lambda split: (file_order[split.file_name], split.split_start)
    )


def _build_split_contexts(splits: list[Row]) -> list[tuple]:
    """Build the context needed to parse each split independently.

    `shift` is the offset from row IDs to line numbers, `header` is the file's header line, and
    `inside` is whether the split starts inside quotes. `closer` is the line closing a quote that the
    split leaves open. `abandoned` is the closing line of an oversized record the split starts in.
    """
    start_states, line_no, file_name = [], 1, None
    for split in splits:
        if split.file_name != file_name:
            file_name = split.file_name
            header_line = 0
            in_quotes = False
        line_offset = line_no - split.first
        if not header_line and split.content is not None:
            header_line = split.content + line_offset
        start_states.append((line_offset, header_line, in_quotes))
        in_quotes = (in_quotes if split.settled is None else split.settled) != bool(
            split.flips % 2
        )
        line_no += split.lines

    closing_lines = []
    spanned_bytes = Counter()
    file_name = None
    for split, (line_offset, _, in_quotes) in zip(
        reversed(splits), reversed(start_states), strict=True
    ):
        if split.file_name != file_name:
            file_name, closing_line = split.file_name, UNCLOSED
        next_closing_line = closing_line
        if split.ending is not None:
            closing_line = (
                split.ending + line_offset
                if split.ending == split.closing
                else UNCLOSED
            )
        elif in_quotes:
            spanned_bytes[closing_line] += split.bytes
        closing_lines.append((next_closing_line, closing_line))

    oversized = {
        closing_line
        for closing_line, size in spanned_bytes.items()
        if size > MAX_RECORD_BYTES
    }
    split_states = zip(splits, start_states, reversed(closing_lines), strict=True)
    return [
        (split.file_name, split.split_start, split_no, *start_state)
        + (
            UNCLOSED if outgoing_close in oversized else outgoing_close,
            incoming_close if incoming_close in oversized else UNCLOSED,
        )
        for split_no, (
            split,
            start_state,
            (outgoing_close, incoming_close),
        ) in enumerate(split_states)
    ]


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records, flagging those that start inside an unclosed quote as `doubtful`."""
    split_window = Window.partitionBy("split_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_window = split_window.orderBy("row")
    following_window = split_window.orderBy(desc("row"))
    stays_open = col("stays")
    closes_quote = col("closes")
    line_no = col("line_no")

    has_odd_toggles = count_if(_toggles_quote_state()).over(preceding_window) % 2 == 1
    last_reset_state = last(
        when(_resets_quote_state(), col("opens") != col("flipped")), True
    ).over(preceding_window)
    is_continuation = (coalesce(last_reset_state, "inside") != col("flipped")) & (
        stays_open | closes_quote
    )
    next_closing_line = last(
        when(closes_quote, line_no).when(~stays_open, UNCLOSED), True
    ).over(following_window)
    annotated_df = lines_df.withColumn("flipped", has_odd_toggles).withColumns(
        {"doubtful": is_continuation, "closer": coalesce(next_closing_line, "closer")}
    )

    starts_in_quotes = col("doubtful")
    last_line = when(starts_in_quotes & closes_quote, line_no).when(
        starts_in_quotes | col("opens"), col("closer")
    )
    last_line = when(last_line != col("abandoned"), last_line).otherwise(UNCLOSED)
    keyed_lines_df = annotated_df.select(
        "file_name",
        "header",
        last_line.alias("last_line"),
        line_no,
        starts_in_quotes,
        "line",
    )
    sorted_lines = sort_array(collect_list(struct(line_no, "line")))["line"]
    is_multiline = col("last_line") != UNCLOSED
    merged_df = (
        keyed_lines_df.filter(is_multiline)
        .groupBy("file_name", "header", "last_line")
        .agg(
            F.min(line_no).alias("line_no"),
            bool_and(starts_in_quotes).alias("doubtful"),
            array_join(sorted_lines, "\n").alias("line"),
        )
    )
    return keyed_lines_df.filter(~is_multiline).unionByName(merged_df)


def _parse_fields(record: Column) -> Column:
    unquoted_fields = transform(dialect.split_fields(record), dialect.unquote)
    fields = when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))
    return transform(fields, lambda field: when(field != "", field))
