"""Batch checks for unique, not-null and foreign key constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from lotline.operators.reshape import pin, union_all
from lotline.operators.skew import hint_hash_join, lookup_join
from lotline.session import cached


def find_duplicate_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return duplicate keys with their `row_count`. A key may be an expression."""
    return df.groupBy(*keys).agg(count("*").alias("row_count")).filter("row_count > 1")


def count_distinct_integers(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the exact number of `distinct` values in a bigint column."""
    return count_distinct_integers_per_table({"distinct": df}, column)


def count_distinct_integers_per_table(
    tables: Mapping[str, DataFrame], column: str
) -> DataFrame:
    """Return one row of exact distinct bigint counts, with a column named after each table.

    Each value sets one bit in a 64-bit bitmap, so dense ids shuffle 64 times fewer rows than with
    `count_distinct`, and sparse ids shuffle no more.
    """
    value = col(column)
    table_index = col("_table")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    bitmaps = _union_with_table_index(tables, column).groupBy(
        table_index, shiftright(value, 6)
    )
    bitmaps = bitmaps.agg(bit_count(bit_or(bit_mask)).alias("bits"))
    return bitmaps.agg(
        *(
            zeroifnull(F.sum(when(table_index == index, bitmaps["bits"]))).alias(name)
            for index, name in enumerate(tables)
        )
    )


def find_null_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows with a null in any required column."""
    return df.filter(greatest(lit(False), *(isnull(name) for name in required_cols)))


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose key is null or has no matching parent row."""
    return lookup_join(child_df, parent_df.select(key), [key], "left_anti").select(
        *child_df.columns
    )


def flag_foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Add `problem` to every child row: 'null_key', 'no_parent', or null if its key is valid.

    Only keys are compared at first. Full rows are then joined to the keys without exactly one
    parent, which are usually few. As in a join, a row is repeated for each matching parent.
    """
    parent_count = col("_parents")
    counts_df = count_rows_per_key({"_children": child_df, "_parents": parent_df}, key)
    with cached(
        counts_df.filter((col("_children") > 0) & (parent_count != 1))
    ) as invalid_keys_df:
        pinned_keys_df = pin(invalid_keys_df)
    copy_index = explode(sequence(lit(1), greatest(parent_count, lit(1)))).alias(
        "_copy"
    )
    violation = when(isnull(key), "null_key").when(parent_count == 0, "no_parent")
    joined_df = lookup_join(
        child_df,
        hint_hash_join(pinned_keys_df.select(key, parent_count, copy_index)),
        [key],
        "left",
    )
    return joined_df.select(*child_df.columns, violation.alias("problem"))


def count_rows_per_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per key, including null, with a count column named after each table.

    One pre-aggregated shuffle supports the unique, not-null and foreign key checks.
    """
    return (
        _union_with_table_index(tables, key)
        .groupBy(key)
        .agg(
            *(
                count_if(col("_table") == index).alias(name)
                for index, name in enumerate(tables)
            )
        )
    )


def _union_with_table_index(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    return union_all(
        df.select(column, lit(index).alias("_table"))
        for index, df in enumerate(tables.values())
    )
