"""Run all standard reports against a single snapshot of the tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from lotline.model.tables import Table, Tables
from lotline.operators.reshape import union_all
from lotline.plans.quality import content, keys, totals
from lotline.plans.reports import breakdowns, listings
from lotline.plans.reports.summary import Summary
from lotline.session import run_in_parallel
from lotline.sources.catalog import CatalogDatabase, scratch_database
from lotline.sources.warehouse import Warehouse


def verify_tables(get_location: Callable[[Table], str], output: Warehouse) -> DataFrame:
    """Write each report as a table in `output` and return the written row counts.

    All reports are replaced together. Data quality findings, such as orphans, do not fail the run.
    """
    spark, draft = output.spark, output.draft()
    with scratch_database(spark) as database:
        database.register(get_location)
        reports = get_standard_reports(database)
        run_in_parallel(
            spark, lambda name: draft.replace(name, reports[name]()), reports
        )
    release = draft.publish()
    row_count_dfs = (
        release.table(name).agg(
            lit(position).alias("position"),
            lit(name).alias("report"),
            count("*").alias("row_count"),
        )
        for position, name in enumerate(reports, start=1)
    )
    return union_all(row_count_dfs)


def get_standard_reports(
    database: CatalogDatabase,
) -> dict[str, Callable[[], DataFrame]]:
    """Return report builders in display order. Summary reports share one scan of the valuations."""
    tables = Tables.of(lambda table: database.table(table.name))
    summary = Summary.of(tables).with_stored_prices()
    return {
        "table_overview": database.overview,
        "record_counts": lambda: totals.record_counts(tables),
        "integrity_report": lambda: keys.integrity_report(tables),
        "sample_properties": lambda: listings.get_first_properties(tables.properties),
        "sample_valuations": lambda: listings.get_first_valuations(tables.valuations),
        "summary_listing": lambda: listings.build_summary_listing(summary),
        "state_market": lambda: breakdowns.state_market(summary),
        "property_type_share": lambda: breakdowns.compute_value_distribution(
            tables.properties, "property_type"
        ),
        "decade_distribution": lambda: breakdowns.compute_decade_distribution(
            tables.properties
        ),
        "valuation_stats": lambda: breakdowns.valuation_stats(tables.valuations),
        "top_value_properties": lambda: listings.rank_by_list_price(summary),
        "best_rental_yields": lambda: listings.rank_by_rental_yield(summary),
        "rehab_stats": lambda: breakdowns.compute_rehab_stats(tables.rehab_estimates),
        "high_rehab_ratio": lambda: listings.rank_by_rehab_ratio(summary),
        "completeness_report": lambda: content.compute_completeness(tables),
        "dataset_summary": lambda: content.describe_dataset_size(tables),
    }
