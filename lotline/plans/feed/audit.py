"""Data quality reports on a raw feed, showing what a load would keep, drop or reject."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    length,
    lit,
    min_by,
    rint,
    struct,
    when,
)

from lotline.functions.numbers import parse_number
from lotline.functions.text import (
    clean_text,
    fold_case_and_accents,
    is_missing,
    null_if_missing,
)
from lotline.model.feed import (
    ATTRIBUTE_COLUMNS,
    HOA,
    NUMERIC_COLUMNS,
    SOURCE_ROW_COLUMN,
    PRICES,
    REHAB_COLUMNS,
    TITLE,
    USED_COLUMNS,
    ColumnKind,
)
from lotline.model.tables import HOA_DETAILS, PROPERTIES, REHAB_ESTIMATES, VALUATIONS
from lotline.operators.reshape import explode_records, create_local_dataframe, union_all
from lotline.operators.skew import lookup_join
from lotline.plans.feed.cleaning import (
    clean_feed,
    filter_loadable_rows,
    reject_reason,
    filter_titled_rows,
)
from lotline.sources.scratch import materialize

ROW_COUNT = "row_count"
FIRST_ROW = "first_row"
LAST_ROW = "last_row"


def shape(feed: DataFrame) -> DataFrame:
    """Return a single row with the feed's row and column counts."""
    column_count = len(feed.drop(SOURCE_ROW_COLUMN).columns)
    return feed.agg(
        count("*").alias(ROW_COUNT), lit(column_count).alias("column_count")
    )


def count_candidate_rows(feed: DataFrame) -> DataFrame:
    """Count the rows each table would receive from rows with a title, ignoring size limits."""
    max_rehab_amount = greatest(*(column.name for column in REHAB_COLUMNS))
    totals = clean_feed(feed).agg(
        count_distinct(TITLE.name).alias(PROPERTIES.name),
        count_if(col(HOA.name) > 0).alias(HOA_DETAILS.name),
        count_if(max_rehab_amount > 0).alias(REHAB_ESTIMATES.name),
        sum(count_if(col(price.name) > 0) for price in PRICES).alias(VALUATIONS.name),
    )
    return totals.unpivot([], None, "table_name", "candidate_rows")


def count_row_outcomes(feed: DataFrame) -> DataFrame:
    """Count all rows by lead source and load outcome.

    A loadable row is the 'first' for its title, an 'exact_repeat' of an earlier row in all used
    columns, or otherwise a 'changed_repeat'. First occurrences are found by aggregation and
    joined back on the unique `source_row`, which avoids skew from hot titles or many duplicates.
    """
    variants = (
        filter_loadable_rows(feed)
        .groupBy(*(column.name for column in USED_COLUMNS))
        .agg(F.min(SOURCE_ROW_COLUMN).alias(SOURCE_ROW_COLUMN))
    )
    first_per_title = variants.groupBy(TITLE.name).agg(
        F.min(SOURCE_ROW_COLUMN).alias(SOURCE_ROW_COLUMN)
    )
    rows = feed.select(
        SOURCE_ROW_COLUMN,
        clean_text(col("source")).alias("lead_source"),
        reject_reason(feed).alias("rejected"),
    )
    new_titles = first_per_title.select(
        SOURCE_ROW_COLUMN, lit("first").alias("new_title")
    )
    new_variants = variants.select(
        SOURCE_ROW_COLUMN, lit("changed_repeat").alias("new_variant")
    )
    outcome = coalesce("rejected", "new_title", "new_variant", lit("exact_repeat"))
    return (
        rows.join(new_titles, SOURCE_ROW_COLUMN, "left")
        .join(new_variants, SOURCE_ROW_COLUMN, "left")
        .groupBy("lead_source", outcome.alias("outcome"))
        .agg(count("*").alias(ROW_COUNT), F.min(SOURCE_ROW_COLUMN).alias(FIRST_ROW))
    )


def audit_numeric_coercion(feed: DataFrame) -> DataFrame:
    """Count missing, unparseable, too-low and kept values per numeric column.

    Only rows with a title are counted. `truncated_cells` counts kept values that lose their
    fractional part in an integer column.
    """
    cells = filter_titled_rows(feed).select(
        explode_records(
            {
                "column_name": column.name,
                "cell": col(column.name),
                "floor": column.floor,
                "whole": column.kind is ColumnKind.WHOLE,
            }
            for column in NUMERIC_COLUMNS
        )
    )
    cell = col("cell")
    number = col("number")
    missing = col("missing")
    above_floor = number > col("floor")
    parsed = cells.withColumns(
        {"number": parse_number(cell), "missing": is_missing(cell)}
    )
    column_names_df = _build_column_names_df(
        feed, [column.name for column in NUMERIC_COLUMNS]
    )
    return (
        union_all([parsed, column_names_df])
        .groupBy("column_name")
        .agg(
            count_if(missing).alias("missing_cells"),
            count_if(~missing & number.isNull()).alias("junk_cells"),
            count_if(~above_floor).alias("too_low_cells"),
            count_if(above_floor).alias("kept_cells"),
            count_if(col("whole") & above_floor & (rint(number) != number)).alias(
                "truncated_cells"
            ),
        )
    )


def profile_columns(feed: DataFrame) -> DataFrame:
    """Profile each text column: missing count, exact distinct count, length range and mode.

    Values are counted before the shuffle, and the column statistics use partial aggregation
    over those counts, so no single task processes an entire column.
    """
    column_names = feed.drop(SOURCE_ROW_COLUMN).columns
    value, frequency = col("value"), col("count")
    value_counts = (
        feed.select(
            explode_records(
                {"column_name": name, "cell": col(name)} for name in column_names
            )
        )
        .groupBy("column_name", null_if_missing(col("cell")).alias("value"))
        .count()
    )
    is_present = value.isNotNull()
    most_frequent = F.min(when(is_present, struct((-frequency).alias("rarity"), value)))
    return (
        union_all(
            [
                value_counts,
                _build_column_names_df(feed, column_names).withColumn("count", lit(0)),
            ]
        )
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias(ROW_COUNT),
            F.sum(when(~is_present, frequency)).alias("missing_cells"),
            count(value).alias("distinct_values"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )


def find_duplicate_titles(feed: DataFrame) -> DataFrame:
    """Find duplicate titles. If `versions` exceeds 1, a load discards conflicting attributes."""
    title_attributes = clean_feed(feed, [TITLE, *ATTRIBUTE_COLUMNS])
    versions = title_attributes.groupBy(
        *title_attributes.drop(SOURCE_ROW_COLUMN).columns
    ).agg(
        count("*").alias(ROW_COUNT),
        F.min(SOURCE_ROW_COLUMN).alias(FIRST_ROW),
        F.max(SOURCE_ROW_COLUMN).alias(LAST_ROW),
    )
    title_stats = versions.groupBy(TITLE.name).agg(
        F.sum(ROW_COUNT).alias(ROW_COUNT),
        F.min(FIRST_ROW).alias(FIRST_ROW),
        F.max(LAST_ROW).alias(LAST_ROW),
        count("*").alias("versions"),
    )
    return title_stats.filter(col(ROW_COUNT) > 1)


def find_title_collisions(feed: DataFrame) -> DataFrame:
    """Find distinct titles that would collide under a case- and accent-insensitive collation."""
    titles = materialize(
        filter_titled_rows(feed)
        .groupBy(TITLE.name)
        .agg(count("*").alias(ROW_COUNT), F.min(SOURCE_ROW_COLUMN).alias(FIRST_ROW))
        .withColumn("folded", fold_case_and_accents(col(TITLE.name)))
    )
    collision_groups = (
        titles.groupBy("folded")
        .agg(
            min_by(TITLE.name, FIRST_ROW).alias("group_title"),
            count("*").alias("spellings"),
        )
        .filter("spellings > 1")
    )
    colliding_titles = lookup_join(
        titles, collision_groups, ["folded"], spread_by=[FIRST_ROW]
    )
    return colliding_titles.select(TITLE.name, "group_title", "spellings", ROW_COUNT)


def _build_column_names_df(feed: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Build one row per column name, so reports list every column even for an empty feed."""
    return create_local_dataframe(
        feed.sparkSession, zip(column_names), "column_name string"
    )
