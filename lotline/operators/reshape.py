"""Helpers for selecting, unioning and pivoting rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, min_by, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.sources.scratch import materialize

MAX_PINNED_ROWS = 1_000


def first_n_rows(rows: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the first `limit` rows ordered by `column`, which must not contain nulls.

    The cutoff is computed from that column alone, then used to skip files when scanning the rest.
    """
    cutoff = (
        rows.select(column).orderBy(column).limit(limit).agg(F.max(column)).scalar()
    )
    return rows.where(col(column) <= cutoff).orderBy(column).limit(limit)


def first_per_key(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the full row with the lowest `order_col` for each key, including its null values.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, order_col)]
    first_row = min_by(struct(*value_cols), order_col).alias("_row")
    deduplicated_df = rows.groupBy(*keys).agg(
        F.min(order_col).alias(order_col), first_row
    )
    return deduplicated_df.select(*keys, order_col, "_row.*").select(*rows.columns)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last full row for each key, sorted by `order_by` with nulls first."""
    value_cols = [name for name in rows.columns if name not in keys]
    last_row = max_by(struct(*value_cols), struct(*order_by)).alias("_row")
    return (
        rows.groupBy(*keys).agg(last_row).select(*keys, "_row.*").select(*rows.columns)
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows for each key, with the row number in `place`.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(col("place") <= limit)


def rebalance_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate equal keys in partitions of Spark's advisory size before an aggregation.

    Each task then holds the groups of one such partition rather than a whole file split. Rows are
    partitioned by a hash that is not a grouping key, so Spark can still split a hot key.
    """
    hash_col = unique_column_name(rows, "_lot")
    return (
        rows.withColumn(hash_col, F.hash(*keys))
        .hint("rebalance", hash_col)
        .drop(hash_col)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name in a leading `label_col` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def combine_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row without a join."""
    if len(dfs) == 1:
        return dfs[0]
    union_df = union_all(dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return an unpivot generator that emits one row per record of columns and constants."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def pivot_max(
    rows: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Pivot to the maximum value per key and label. `output_cols` maps labels to column names.

    Conditional aggregation needs one shuffle, whereas `pivot` needs two.
    """
    max_exprs = [
        F.max(when(col(label_col) == label, col(value_col))).alias(name)
        for label, name in output_cols.items()
    ]
    return rows.where(col(label_col).isin(*output_cols)).groupBy(*keys).agg(*max_exprs)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small local relation, so Spark knows its size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly collect a small result, such as a top ten, into a local relation.

    Results larger than `MAX_PINNED_ROWS` are materialized to shared storage instead.
    """
    arrow_table = rows.limit(MAX_PINNED_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_PINNED_ROWS:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema)
