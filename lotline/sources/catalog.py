"""Register the tables and the summary view in the Spark catalog for SQL access."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from importlib import resources
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from lotline.errors import LotlineError
from lotline.functions.numbers import rounded_quotient
from lotline.model.feed import SUMMARY_PRICES
from lotline.model.tables import PROPERTY_KEY, TABLES, Table, Tables
from lotline.operators.reshape import explode_records, create_local_dataframe, union_all
from lotline.session import run_in_parallel, task_slots
from lotline.sources.scratch import create_scratch_folder

SUMMARY_VIEW = "property_summary"
BYTES_PER_MB = 1024 * 1024

# Each task cross joins about this many of a property's dues with as many of its estimates.
VERSIONS_PER_SLICE = 500

# Session config key identifying the warehouse that the temporary views track, if any.
VIEWS_SOURCE_CONF_KEY = "spark.lotline.views.source"

# Hold from publishing the views until queries on them resolve, or another thread may replace them.
VIEWS_LOCK = RLock()


def build_summary_sql(spark: SparkSession, qualify: Callable[[str], str] = str) -> str:
    """Build the SQL for the summary view, applying `qualify` to each table name."""
    max_price_exprs = ", ".join(
        f"max(if(valuation_type = '{price.valuation_type}', estimated_value, NULL)) AS {price.name}"
        for price in SUMMARY_PRICES
    )
    properties, *child_tables, valuations = (qualify(table.name) for table in TABLES)
    prices_subquery = f"(SELECT {PROPERTY_KEY}, {max_price_exprs} FROM {valuations} GROUP BY {PROPERTY_KEY})"
    priced_relation = f"{properties} LEFT JOIN {prices_subquery} USING ({PROPERTY_KEY})"
    return build_expanded_summary_sql(
        spark, [price.name for price in SUMMARY_PRICES], priced_relation, *child_tables
    )


def build_expanded_summary_sql(
    spark: SparkSession,
    price_cols: Sequence[str],
    priced: str,
    hoa_details: str,
    rehab_estimates: str,
) -> str:
    """Build the summary SQL for the `priced` relation, which must contain `price_cols`."""
    template = (
        resources.files(__package__).joinpath(f"{SUMMARY_VIEW}.sql").read_text("utf-8")
    )
    return template.format(
        price_names=", ".join(price_cols),
        priced=priced,
        hoa_details=hoa_details,
        rehab_estimates=rehab_estimates,
        versions_per_slice=VERSIONS_PER_SLICE,
        tasks=task_slots(spark),
    )


def publish_views(tables: Tables, warehouse_root: str = "") -> None:
    """Register the four tables and their summary as temporary views.

    If their `warehouse_root` is given, the views track what this session publishes there.
    """
    spark = tables.properties.sparkSession
    with VIEWS_LOCK:
        for name, df in tables.by_name().items():
            df.createOrReplaceTempView(name)
        spark.sql(build_summary_sql(spark)).createOrReplaceTempView(SUMMARY_VIEW)
        spark.conf.set(VIEWS_SOURCE_CONF_KEY, warehouse_root)


@dataclass(frozen=True)
class CatalogDatabase:
    """A Spark catalog database, visible to other sessions if the cluster has a metastore.

    Its tables are external, so dropping one removes the catalog entry but keeps the data files.
    """

    spark: SparkSession
    name: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, location: str) -> "CatalogDatabase":
        """Create the database if it does not exist."""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {{path}}",
            path=location,
        )
        return cls(spark, name)

    def qualify(self, table_name: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table_name)}"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.table(self.qualify(table_name))

    def register(self, get_location: Callable[[Table], str]) -> None:
        """Recreate the four external tables and the summary view, dropping child tables first."""
        locations = {table: get_location(table) for table in TABLES}
        for table in reversed(TABLES):
            self._forget(self.qualify(table.name))
        for table, location in locations.items():
            self.spark.catalog.createTable(
                self.qualify(table.name),
                path=location,
                source="parquet",
                schema=StructType.fromDDL(table.schema),
                description=table.description,
            )
        view_name = self.qualify(SUMMARY_VIEW)
        view_sql = build_summary_sql(self.spark, self.qualify)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS\n{view_sql}")

    def repoint(self, get_location: Callable[[Table], str]) -> None:
        """Update the registered tables' locations in place, so they stay available throughout."""
        if not self.spark.catalog.tableExists(self.qualify(SUMMARY_VIEW)):
            self.register(get_location)
            return
        for table in TABLES:
            statement = f"ALTER TABLE {self.qualify(table.name)} SET LOCATION {{path}}"
            self.spark.sql(statement, path=get_location(table))

    def base_tables(self) -> list[str]:
        """Return the sorted names of the database's tables, excluding views."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        views = self.spark.sql(
            f"SHOW VIEWS IN {_quote_identifier(self.name)}"
        ).collect()
        table_names = {row.tableName for row in tables if not row.isTemporary}
        return sorted(
            table_names - {row.viewName for row in views if not row.isTemporary}
        )

    def overview(self) -> DataFrame:
        """Recompute statistics and return each base table's description, row count and size."""
        table_stats = run_in_parallel(self.spark, self._analyze, self.base_tables())
        schema = "table_name string, description string, row_count bigint, bytes bigint"
        size_mb = rounded_quotient(col("bytes"), lit(BYTES_PER_MB), 2)
        return (
            create_local_dataframe(self.spark, table_stats, schema)
            .withColumn("size_mb", size_mb)
            .drop("bytes")
        )

    def columns(self) -> DataFrame:
        """List every base table column with its position, data type and table row count."""

        def describe_columns(table_name: str) -> DataFrame:
            df = self.table(table_name)
            fields = explode_records(
                {"position": position, "column_name": column, "data_type": data_type}
                for position, (column, data_type) in enumerate(df.dtypes, start=1)
            )
            row_count_df = df.agg(count("*").alias("table_rows"))
            return row_count_df.select(
                lit(table_name).alias("table_name"), fields, "table_rows"
            )

        return union_all(map(describe_columns, self.base_tables()))

    def _analyze(self, table_name: str) -> tuple[str, str | None, int, int]:
        self.spark.sql(f"ANALYZE TABLE {self.qualify(table_name)} COMPUTE STATISTICS")
        metadata = self._describe(self.qualify(table_name))
        row_count, size_bytes = (
            metadata["statistics"][key] for key in ("num_rows", "size_in_bytes")
        )
        if row_count and not size_bytes:
            # Spark's statistics cannot measure the size of a table whose location is a glob pattern.
            files_df = (
                self.table(table_name)
                .select("_metadata.file_path", "_metadata.file_size")
                .distinct()
            )
            (size_bytes,) = files_df.agg(F.sum("file_size")).first()
        return table_name, metadata.get("comment"), row_count, size_bytes

    def _describe(self, qualified_name: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {qualified_name} AS JSON").first()[0]
        )

    def _forget(self, qualified_name: str) -> None:
        if not self.spark.catalog.tableExists(qualified_name):
            return
        if self._describe(qualified_name)["type"] != "EXTERNAL":
            raise LotlineError(
                f"{qualified_name} is not external; dropping it would lose data"
            )
        self.spark.sql(f"DROP TABLE {qualified_name}")


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[CatalogDatabase]:
    """Create a temporary database with a random name and drop it on exit."""
    database = CatalogDatabase.create(
        spark, f"lotline_{uuid4().hex}", create_scratch_folder(spark, "catalog")
    )
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database.name} CASCADE")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
