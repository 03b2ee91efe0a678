"""Schema of the wide feed: its columns, their parsing rules and their target fields."""

from dataclasses import dataclass
from enum import Enum

from lotline.model.tables import (
    HOA_DETAILS,
    PROPERTY_KEY,
    PROPERTIES,
    REHAB_ESTIMATES,
    VALUATIONS,
    Field,
)

SOURCE_ROW_COLUMN = "source_row"


class ColumnKind(Enum):
    """How a raw feed value is parsed for storage."""

    VERBATIM = "verbatim"
    TEXT = "text"
    WHOLE = "whole"
    MONEY = "money"


@dataclass(frozen=True)
class FeedColumn:
    """A feed column and the target field whose constraints it must satisfy.

    Numeric values are kept only if greater than `floor`. If a file lacks the column, the load
    uses `when_absent` as the value for every row.
    """

    header: str
    kind: ColumnKind
    stored: Field
    floor: int = 0
    when_absent: str | None = None

    @property
    def name(self) -> str:
        return self.header.lower()

    @property
    def numeric(self) -> bool:
        return self.kind in (ColumnKind.WHOLE, ColumnKind.MONEY)


@dataclass(frozen=True)
class Price:
    """A price column of the feed, with the type and source labels for its valuation rows."""

    header: str
    valuation_type: str
    source: str

    @property
    def name(self) -> str:
        """The column's name in the cleaned feed and in the summary."""
        return self.header.lower()


# Price columns in load order. The load and the summary share these labels.
REDFIN_VALUE = Price("Redfin_Value", "Redfin Estimate", "Redfin")
LIST_PRICE = Price("List_Price", "List Price", "Market")
ZESTIMATE = Price("Zestimate", "Zestimate", "Zillow")
ARV = Price("ARV", "After Repair Value", "Analysis")
EXPECTED_RENT = Price("Expected_Rent", "Monthly Rent", "Rental Market")
PRICES = (REDFIN_VALUE, LIST_PRICE, ZESTIMATE, ARV, EXPECTED_RENT)
SUMMARY_PRICES = (LIST_PRICE, ZESTIMATE, REDFIN_VALUE, ARV, EXPECTED_RENT)

TITLE = FeedColumn("Property_Title", ColumnKind.VERBATIM, PROPERTIES[PROPERTY_KEY])

TEXT_COLUMNS = (
    FeedColumn("Address", ColumnKind.TEXT, PROPERTIES["address"]),
    FeedColumn("City", ColumnKind.TEXT, PROPERTIES["city"]),
    FeedColumn("State", ColumnKind.TEXT, PROPERTIES["state"]),
    FeedColumn("Zip", ColumnKind.TEXT, PROPERTIES["zip_code"]),
    FeedColumn("Property_Type", ColumnKind.TEXT, PROPERTIES["property_type"]),
    FeedColumn("Parking", ColumnKind.TEXT, PROPERTIES["parking"]),
)

WHOLE_COLUMNS = (
    FeedColumn("Year_Built", ColumnKind.WHOLE, PROPERTIES["year_built"], floor=1800),
    FeedColumn("Bed", ColumnKind.WHOLE, PROPERTIES["bedrooms"]),
    FeedColumn("Bath", ColumnKind.WHOLE, PROPERTIES["bathrooms"]),
    FeedColumn("SQFT_Total", ColumnKind.WHOLE, PROPERTIES["sqft_total"]),
    FeedColumn("SQFT_Basement", ColumnKind.WHOLE, PROPERTIES["sqft_basement"]),
)

HOA = FeedColumn("HOA", ColumnKind.MONEY, HOA_DETAILS["dues"])
UNDERWRITING_REHAB = FeedColumn(
    "Underwriting_Rehab",
    ColumnKind.MONEY,
    REHAB_ESTIMATES["estimate_amount"],
    when_absent="0",
)
REHAB_CALCULATION = FeedColumn(
    "Rehab_Calculation",
    ColumnKind.MONEY,
    REHAB_ESTIMATES["calculation_amount"],
    when_absent="0",
)
REHAB_COLUMNS = (UNDERWRITING_REHAB, REHAB_CALCULATION)
PRICE_COLUMNS = tuple(
    FeedColumn(price.header, ColumnKind.MONEY, VALUATIONS["estimated_value"])
    for price in PRICES
)

HOA_FLAG = FeedColumn("HOA_Flag", ColumnKind.VERBATIM, HOA_DETAILS["frequency"])
DEFAULT_FREQUENCY = "Monthly"

NUMERIC_COLUMNS = (*WHOLE_COLUMNS, HOA, *REHAB_COLUMNS, *PRICE_COLUMNS)
ATTRIBUTE_COLUMNS = (*TEXT_COLUMNS, *WHOLE_COLUMNS)
USED_COLUMNS = (TITLE, *TEXT_COLUMNS, *NUMERIC_COLUMNS, HOA_FLAG)

# Feed columns that the standard load ignores.
UNUSED_HEADERS = (
    "Reviewed_Status",
    "Most_Recent_Status",
    "Source",
    "Market",
    "Occupancy",
    "Flood",
    "Street_Address",
    "Notes",
)

HEADERS = (*(column.header for column in USED_COLUMNS), *UNUSED_HEADERS)
FEED_SCHEMA = ", ".join(
    [f"{SOURCE_ROW_COLUMN} bigint", *(f"{name.lower()} string" for name in HEADERS)]
)

DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, csv_text string"
)
