"""Helpers for building test tables from lists of dictionaries. Omitted columns default to null."""

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lotline.model.feed import DELIVERY_SCHEMA, FEED_SCHEMA
from lotline.model.tables import PROPERTY_CHANGES, TABLES, Tables

Rows = Sequence[Mapping[str, object]]

# Maps the table name used in tests to its dataset file name and schema.
FILES = {
    "feed": ("property_feed", FEED_SCHEMA),
    "deliveries": ("feed_files", DELIVERY_SCHEMA),
    "changes": (PROPERTY_CHANGES.name, PROPERTY_CHANGES.schema),
    **{table.name: (f"stored_{table.name}", table.schema) for table in TABLES},
}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (3, 10, 12)
    },
}


def build_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table whose first column (the ID) defaults to the 1-based row number."""
    columns = [column.split() for column in FILES[table_name][1].split(", ")]
    schema = pa.schema(
        (column, ARROW_TYPES[data_type]) for column, data_type in columns
    )
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def frame(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), FILES[table_name][1]
    )


def tables(spark: SparkSession, **rows_by_table: Rows) -> Tables:
    return Tables.of(
        lambda table: frame(spark, table.name, rows_by_table.get(table.name, []))
    )


def write_dataset(folder: Path, **rows_by_table: Rows) -> str:
    for table_name, (file_name, _) in FILES.items():
        pq.write_table(
            build_arrow_table(table_name, rows_by_table.get(table_name, [])),
            folder / f"{file_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{FILES[table_name][0]}.parquet")).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting a subset of columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(
        values(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )
