"""Normalize feed records into the four tables.

Only properties are deduplicated. A repeated title adds more dues, estimates and valuations,
since a property may have many of each. IDs are assigned in feed order.
"""

from datetime import datetime
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from lotline.functions.display import dollars, concat_parts
from lotline.functions.literals import timestamp
from lotline.model.feed import (
    SOURCE_ROW_COLUMN,
    PRICES,
    REHAB_CALCULATION,
    UNDERWRITING_REHAB,
)
from lotline.model.tables import (
    HOA_DETAILS,
    PROPERTY_KEY,
    PROPERTIES,
    REHAB_ESTIMATES,
    VALUATIONS,
    Table,
)
from lotline.operators.numbering import (
    NumberedRows,
    count_rows_per_range,
    assign_sequential_ids,
)
from lotline.operators.ranges import Ranges
from lotline.operators.reshape import explode_records
from lotline.plans.feed.records import first_records, build_loadable_records

DATE_COLUMN = "valuation_date"


def has_dues() -> Column:
    return isnotnull("dues")


def has_estimate() -> Column:
    return isnotnull("estimate_amount") | isnotnull("calculation_amount")


def dues_records(records: DataFrame) -> DataFrame:
    """Return the records that have HOA dues."""
    return records.filter(has_dues()).select(
        SOURCE_ROW_COLUMN, PROPERTY_KEY, "dues", "frequency"
    )


def rehab_records(records: DataFrame) -> DataFrame:
    """Return the records that have either rehab amount, with both amounts formatted in `scope`."""
    amount_columns = ["estimate_amount", "calculation_amount"]
    underwriting = dollars(col(UNDERWRITING_REHAB.name))
    calculation = dollars(col(REHAB_CALCULATION.name))
    scope = concat_parts("Underwriting: ", underwriting, ", Calculation: ", calculation)
    return records.filter(has_estimate()).select(
        SOURCE_ROW_COLUMN, PROPERTY_KEY, *amount_columns, scope.alias("scope")
    )


def unpivot_prices(records: DataFrame, run_time: datetime) -> DataFrame:
    """Unpivot the price columns into one valuation row per record and non-null price.

    Optional `<price>_id` columns supply the IDs. An optional `valuation_date` overrides the run date.
    """
    exploded_prices = explode_records(
        {
            "id": (
                col(id_column)
                if (id_column := f"{price.name}_id") in records.columns
                else None
            ),
            "valuation_type": price.valuation_type,
            "estimated_value": col(price.name),
            "source": price.source,
        }
        for price in PRICES
    )
    valuation_date = (
        DATE_COLUMN
        if DATE_COLUMN in records.columns
        else timestamp(run_time).cast("date").alias(DATE_COLUMN)
    )
    return records.select(PROPERTY_KEY, valuation_date, exploded_prices).dropna(
        subset="estimated_value"
    )


# Builders for the tables that have at most one row per record.
RECORD_BUILDERS = {
    PROPERTIES: first_records,
    HOA_DETAILS: dues_records,
    REHAB_ESTIMATES: rehab_records,
}


def conform_to_table(df: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Conform new rows to the table schema, adding audit timestamps and defaults for missing columns."""
    column_exprs = {name: col(name) for name in df.columns}
    column_exprs.update(
        dict.fromkeys(("created_at", "updated_at"), timestamp(run_time))
    )
    return df.select(
        *(
            lit(column_exprs.get(field.name, field.default))
            .cast(field.type)
            .alias(field.name)
            for field in table.fields
        )
    )


class Normalizer:
    """Builds tables with sequential IDs from loadable records, counting all child rows in one pass."""

    def __init__(self, records: DataFrame, order: Ranges, run_time: datetime) -> None:
        self._records = records
        self._order = order
        self._run_time = run_time
        self._prices = {f"{price.name}_id": isnotnull(price.name) for price in PRICES}
        self._counting, self._counted = Lock(), None

    @classmethod
    def of(cls, feed: DataFrame, run_time: datetime) -> "Normalizer":
        (order,) = Ranges.measure(feed, SOURCE_ROW_COLUMN)
        return cls(build_loadable_records(feed), order, run_time)

    def table(self, table: Table, first_id: int = 1) -> DataFrame:
        """Build the table's rows with consecutive IDs starting at `first_id`."""
        if table is VALUATIONS:
            return self.valuations(first_id).rows
        sizes = None if table is PROPERTIES else {"id": self._sizes()[table.name]}
        numbered = assign_sequential_ids(
            RECORD_BUILDERS[table](self._records), self._order, first_id, sizes=sizes
        )
        return conform_to_table(numbered.rows, table, self._run_time)

    def valuations(self, first_id: int = 1) -> NumberedRows:
        """Build one row per record and non-null price, assigning IDs one price column at a time."""
        price_columns = [price.name for price in PRICES]
        priced_records = self._records.dropna("all", subset=price_columns)
        wide_df, next_id = assign_sequential_ids(
            priced_records, self._order, first_id, self._prices, self._sizes()
        )
        long_df = unpivot_prices(wide_df, self._run_time)
        return NumberedRows(
            conform_to_table(long_df, VALUATIONS, self._run_time), next_id
        )

    def _sizes(self) -> dict[str, list[int]]:
        """Return child row counts per range, computed lazily to avoid blocking the properties table."""
        with self._counting:
            if self._counted is None:
                child_filters = {
                    HOA_DETAILS.name: has_dues(),
                    REHAB_ESTIMATES.name: has_estimate(),
                }
                self._counted = count_rows_per_range(
                    self._records, self._order, child_filters | self._prices
                )
            return self._counted
