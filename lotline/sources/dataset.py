"""Read access to a dataset: a directory of stored tables and their pending input."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotline.model.feed import DELIVERY_SCHEMA, FEED_SCHEMA
from lotline.model.tables import (
    HOA_DETAILS,
    PROPERTIES,
    PROPERTY_CHANGES,
    REHAB_ESTIMATES,
    VALUATIONS,
    Table,
    Tables,
)

# Dataset jobs write a fixed timestamp so that output is comparable across runs.
RUN_TIME = datetime(2025, 1, 1)


@dataclass(frozen=True)
class Dataset:
    """Read-only access to `<folder>/<name>.parquet` tables, using explicit schemas."""

    spark: SparkSession
    folder: str

    @property
    def feed(self) -> DataFrame:
        """The raw wide-format feed to load next; `source_row` defines the row order."""
        return self._read("property_feed", FEED_SCHEMA)

    @property
    def deliveries(self) -> DataFrame:
        """Delivered CSV files, one per row."""
        return self._read("feed_files", DELIVERY_SCHEMA)

    @property
    def changes(self) -> DataFrame:
        """Change records not yet applied to the stored properties."""
        return self._read(PROPERTY_CHANGES.name, PROPERTY_CHANGES.schema)

    @property
    def properties(self) -> DataFrame:
        return self.stored(PROPERTIES)

    @property
    def hoa_details(self) -> DataFrame:
        return self.stored(HOA_DETAILS)

    @property
    def rehab_estimates(self) -> DataFrame:
        return self.stored(REHAB_ESTIMATES)

    @property
    def valuations(self) -> DataFrame:
        return self.stored(VALUATIONS)

    @property
    def tables(self) -> Tables:
        return Tables.of(self.stored)

    def stored(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.location(table))

    def location(self, table: Table) -> str:
        return f"{self.folder}/stored_{table.name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
