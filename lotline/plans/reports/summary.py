"""The property summary: each property joined to its five prices, HOA dues and rehab estimates.

Each property fans out to the cross product of its distinct dues and distinct estimates, so the
summary can be far larger than the source tables. Only `Summary.rows` expands it fully.
Aggregations use one weighted row per property, and rankings expand only the top properties.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, greatest, lit

from lotline.model.feed import SUMMARY_PRICES, Price
from lotline.model.tables import PROPERTY_KEY, Tables
from lotline.operators.reshape import pin, pivot_max, top_per_key
from lotline.operators.skew import join_materialized
from lotline.sources.catalog import build_expanded_summary_sql
from lotline.sources.scratch import materialize

DETAIL_COLUMNS = (
    "address",
    "city",
    "state",
    "zip_code",
    "property_type",
    "year_built",
    "bedrooms",
    "bathrooms",
    "sqft_total",
)

# Map child table columns to their names in the summary.
DUES_ALIASES = {"dues": "hoa_dues", "frequency": "hoa_frequency"}
ESTIMATE_ALIASES = {"estimate_amount": "rehab_estimate", "scope": "rehab_scope"}


def get_max_prices(
    valuations: DataFrame, prices: Sequence[Price] = SUMMARY_PRICES
) -> DataFrame:
    """Return each property's maximum value per valuation type, regardless of sign or date."""
    columns_by_type = {price.valuation_type: price.name for price in prices}
    return pivot_max(
        valuations, [PROPERTY_KEY], "valuation_type", "estimated_value", columns_by_type
    )


@dataclass(frozen=True)
class Summary:
    """The unexpanded summary: one `priced` row per property, plus the child tables to join."""

    priced: DataFrame
    hoa_details: DataFrame
    rehab_estimates: DataFrame

    @classmethod
    def of(cls, tables: Tables, prices: Sequence[Price] = SUMMARY_PRICES) -> "Summary":
        properties_df = tables.properties.select(
            PROPERTY_KEY, *DETAIL_COLUMNS, "created_at"
        )
        priced_df = properties_df.join(
            get_max_prices(tables.valuations, prices), PROPERTY_KEY, "left"
        )
        return cls(priced_df, tables.hoa_details, tables.rehab_estimates)

    @property
    def dues(self) -> DataFrame:
        return (
            self.hoa_details.select(PROPERTY_KEY, *DUES_ALIASES)
            .withColumnsRenamed(DUES_ALIASES)
            .distinct()
        )

    @property
    def estimates(self) -> DataFrame:
        return (
            self.rehab_estimates.select(PROPERTY_KEY, *ESTIMATE_ALIASES)
            .withColumnsRenamed(ESTIMATE_ALIASES)
            .distinct()
        )

    def with_stored_prices(self) -> "Summary":
        """Return a copy with `priced` materialized, so reports do not rescan the valuations."""
        return replace(self, priced=materialize(self.priced))

    def rows(self) -> DataFrame:
        """Return the fully expanded summary, using the view's SQL definition."""
        spark, dfs_by_name = self.priced.sparkSession, vars(self)
        price_cols = self.priced.drop(
            PROPERTY_KEY, *DETAIL_COLUMNS, "created_at"
        ).columns
        placeholders = {name: f"{{{name}}}" for name in dfs_by_name}
        return spark.sql(
            build_expanded_summary_sql(spark, price_cols, **placeholders), **dfs_by_name
        )

    def weighted(self) -> DataFrame:
        """Return one row per property, with counts of distinct dues, estimates and `summary_rows`."""
        weighted_df = self.priced
        for name, child_df in {
            "hoa_versions": self.dues,
            "rehab_versions": self.estimates,
        }.items():
            counts_df = child_df.groupBy(PROPERTY_KEY).agg(count("*").alias(name))
            weighted_df = weighted_df.join(counts_df, PROPERTY_KEY, "left").fillna(
                {name: 0}
            )
        fanout = greatest("hoa_versions", lit(1)) * greatest("rehab_versions", lit(1))
        return weighted_df.withColumn("summary_rows", fanout)

    def top_rows(
        self, candidates_df: DataFrame, score_col: str, limit: int
    ) -> DataFrame:
        """Return the top summary rows by descending `score_col`, given one candidate per property.

        Ties are broken by property key, then dues, then estimate. Every property has at least
        one summary row, so only the top `limit` properties need to be expanded.
        """
        sort_keys = [desc(score_col), col(PROPERTY_KEY)]
        top_properties_df = pin(candidates_df.orderBy(*sort_keys).limit(limit))
        return (
            top_properties_df.join(
                get_lowest_child_rows(self.dues, top_properties_df, limit),
                PROPERTY_KEY,
                "left",
            )
            .join(
                get_lowest_child_rows(self.estimates, top_properties_df, limit),
                PROPERTY_KEY,
                "left",
            )
            .orderBy(*sort_keys, "hoa_dues", "rehab_estimate")
            .limit(limit)
        )


def get_lowest_child_rows(
    child_df: DataFrame, top_properties_df: DataFrame, limit: int
) -> DataFrame:
    """Return the `limit` lowest dues or estimates per property in the pinned `top_properties_df`."""
    matched_df = join_materialized(
        child_df, top_properties_df, [PROPERTY_KEY], "left_semi"
    )
    return top_per_key(
        matched_df, [PROPERTY_KEY], child_df.drop(PROPERTY_KEY).columns, limit
    ).drop("place")


def audit_fanout(summary: Summary) -> DataFrame:
    """Return properties with multiple summary rows, which carry extra weight in summary reports."""
    fanout_df = summary.weighted().filter("summary_rows > 1")
    return fanout_df.select(
        PROPERTY_KEY, "state", "hoa_versions", "rehab_versions", "summary_rows"
    )
