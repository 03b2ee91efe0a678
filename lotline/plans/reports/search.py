"""SQL queries over the tables and their summary views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lotline.model.tables import Tables
from lotline.plans.reports.summary import Summary
from lotline.sources.catalog import VIEWS_LOCK, publish_views

OVERVIEW_VIEW = "property_overview"

# Counts each property's matching summary rows without expanding the summary.
BUYER_SEARCH_SQL = """
WITH dues AS (
    SELECT property_id, count_if(dues IS NULL OR dues <= :max_dues) AS affordable
    FROM (SELECT DISTINCT property_id, dues, frequency FROM hoa_details)
    GROUP BY property_id
)
SELECT
    property_id, city, state, bedrooms, list_price, expected_rent,
    coalesce(affordable, 1) * greatest(rehab_versions, 1) AS matching_rows
FROM property_overview
LEFT JOIN dues USING (property_id)
WHERE property_type = :property_type
    AND bedrooms >= :min_bedrooms
    AND list_price BETWEEN :min_price AND :max_price
    AND coalesce(affordable, 1) > 0
"""

DEFAULT_SEARCH_CRITERIA = {
    "property_type": "Single Family",
    "min_bedrooms": 3,
    "min_price": 50_000,
    "max_price": 400_000,
    "max_dues": 100,
}


def run_sql(
    tables: Tables, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL query against the four tables, `property_summary` and `property_overview`.

    The overview has one row per property, with its prices and summary row count. Spark binds
    the `:name` parameters; their values are never interpolated into the query.
    """
    with VIEWS_LOCK:
        publish_views(tables)
        Summary.of(tables).weighted().createOrReplaceTempView(OVERVIEW_VIEW)
        return tables.properties.sparkSession.sql(query, args=dict(parameters or {}))


def run_buyer_search(tables: Tables, **criteria: object) -> DataFrame:
    """Return properties matching a buyer's `criteria`, which override `DEFAULT_SEARCH_CRITERIA`."""
    return run_sql(tables, BUYER_SEARCH_SQL, {**DEFAULT_SEARCH_CRITERIA, **criteria})
