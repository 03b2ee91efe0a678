"""Schemas of the four stored tables: properties, HOA details, rehab estimates and valuations."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

PROPERTY_KEY = "property_id"


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` is in code points; `default` applies if it is not loaded."""

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = False
    default: bool | None = None


@dataclass(frozen=True)
class Table:
    """A table definition: name, report heading, catalog comment and columns."""

    name: str
    label: str
    description: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]


ID_FIELD = Field("id", "bigint", required=True)
KEY_FIELD = Field(PROPERTY_KEY, max_length=255, required=True)
CREATED_AT_FIELD = Field("created_at", "timestamp_ntz")

# Property attributes loaded from the feed. The other attributes are maintained manually.
ATTRIBUTE_FIELDS = (
    Field("address"),
    Field("year_built", "int"),
    Field("city", max_length=255),
    Field("state", max_length=255),
    Field("zip_code", max_length=10),
    Field("property_type", max_length=100),
    Field("bedrooms", "int"),
    Field("bathrooms", "int"),
    Field("sqft_total", "int"),
    Field("sqft_basement", "int"),
    Field("parking", max_length=100),
)
ATTRIBUTES = tuple(field.name for field in ATTRIBUTE_FIELDS)

PROPERTIES = Table(
    "properties",
    "Properties",
    "One row per property, keyed by its title",
    (
        ID_FIELD,
        KEY_FIELD,
        *ATTRIBUTE_FIELDS,
        Field("pool", max_length=50),
        Field("commercial", max_length=50),
        Field("flood_zone", max_length=50),
        Field("highway_nearby", "boolean", default=False),
        Field("train_nearby", "boolean", default=False),
        Field("occupancy", max_length=100),
        Field("source", max_length=100),
        CREATED_AT_FIELD,
        Field("updated_at", "timestamp_ntz"),
    ),
)

HOA_DETAILS = Table(
    "hoa_details",
    "HOA Details",
    "Association dues of a property, per period",
    (
        ID_FIELD,
        KEY_FIELD,
        Field("dues", "decimal(10,2)"),
        Field("frequency", max_length=50),
        Field("hoa_flag", max_length=50),
        CREATED_AT_FIELD,
    ),
)

TRADES = ("paint", "flooring", "kitchen", "bathroom", "hvac")

REHAB_ESTIMATES = Table(
    "rehab_estimates",
    "Rehab Estimates",
    "Estimates of what a property costs to renovate",
    (
        ID_FIELD,
        KEY_FIELD,
        Field("estimate_amount", "decimal(12,2)"),
        Field("calculation_amount", "decimal(12,2)"),
        Field("scope"),
        *(Field(f"{trade}_needed", max_length=50) for trade in TRADES),
        CREATED_AT_FIELD,
    ),
)

VALUATIONS = Table(
    "valuations",
    "Valuations",
    "Prices, estimates and rents of a property, by type and day",
    (
        ID_FIELD,
        KEY_FIELD,
        Field("valuation_type", max_length=100),
        Field("estimated_value", "decimal(12,2)"),
        Field("source", max_length=100),
        Field("valuation_date", "date"),
        Field("confidence_score", "decimal(3,2)"),
        CREATED_AT_FIELD,
    ),
)

# Valuations that match on these columns are duplicates.
VALUATION_NATURAL_KEY = (
    PROPERTY_KEY,
    "valuation_type",
    "estimated_value",
    "source",
    "valuation_date",
)

CHILD_TABLES = (HOA_DETAILS, REHAB_ESTIMATES, VALUATIONS)
TABLES = (PROPERTIES, *CHILD_TABLES)

CHANGE_TYPES = ("insert", "update", "delete")

PROPERTY_CHANGES = Table(
    "property_changes",
    "Property Changes",
    "Edits to properties, each with the whole row after the edit",
    (
        Field("change_id", "bigint", required=True),
        KEY_FIELD,
        Field("change_type", required=True),
        Field("changed_at", "timestamp_ntz", required=True),
        *ATTRIBUTE_FIELDS,
    ),
)


class Tables(NamedTuple):
    """A snapshot of the four tables."""

    properties: DataFrame
    hoa_details: DataFrame
    rehab_estimates: DataFrame
    valuations: DataFrame

    @classmethod
    def of(cls, get_df: Callable[[Table], DataFrame]) -> "Tables":
        return cls(*(get_df(table) for table in TABLES))

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()

    def children(self) -> dict[str, DataFrame]:
        return {table.name: getattr(self, table.name) for table in CHILD_TABLES}
