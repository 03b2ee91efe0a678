"""Tests for the property summary variants, the report suite and their query plans."""

import re
from decimal import Decimal
from pathlib import Path

import pytest

from lotline.model.tables import TABLES
from lotline.plans.quality.jobs import table_overview
from lotline.plans.reports import breakdowns, jobs, listings, search
from lotline.plans.reports.summary import Summary
from lotline.registry import discover_dataset_jobs
from lotline.sources.catalog import publish_views
from lotline.sources.dataset import Dataset
from lotline.specs import build_spec_sql
from tests.support.comparison import assert_same_rows, query_dataset, has_order_by
from tests.support.datasets import frame, read_rows, tables, values, write_dataset
from tests.support.plans import get_query_plan


@pytest.mark.parametrize("versions_per_slice", [1, 500])
def test_summary_is_independent_of_slice_size(
    spark, awkward_dir, monkeypatch, versions_per_slice
):
    monkeypatch.setattr(
        "lotline.sources.catalog.VERSIONS_PER_SLICE", versions_per_slice
    )
    source_tables = Dataset(spark, awkward_dir).tables
    expected = query_dataset(awkward_dir, build_spec_sql(jobs.property_summary))
    publish_views(source_tables)
    for df in (spark.table("property_summary"), Summary.of(source_tables).rows()):
        assert df.columns == expected.column_names
        assert_same_rows(df.toArrow(), expected)


def test_case_and_accent_insensitive_grouping_is_opt_in(spark, tmp_path):
    spellings = [
        "tx",
        "TX",
        "TX",
        "T\N{LATIN CAPITAL LETTER X WITH DIAERESIS}",
        "TX ",
    ] * 5
    rows = [
        {"property_id": str(n), "state": text, "property_type": text}
        for n, text in enumerate(spellings)
    ]
    data_dir = write_dataset(tmp_path, properties=rows)
    for job in (jobs.state_market, jobs.property_type_share):
        assert [row[1] for row in values(job(spark, data_dir))] == [10, 5, 5, 5]
        merged = values(job(spark, data_dir, case_blind=True))
        assert [row[:2] for row in merged] == [("TX", 20), ("TX ", 5)]


def test_reports_do_not_materialize_summary_join_fanout(spark):
    amounts = list(map(Decimal, range(1, 30_001)))
    list_price = {"estimated_value": 10**6}
    summary = Summary.of(
        tables(
            spark,
            properties=[{"property_id": "A", "address": "", "state": "TX"}],
            hoa_details=[{"property_id": "A", "dues": amount} for amount in amounts],
            rehab_estimates=[
                {"property_id": "A", "estimate_amount": amount} for amount in amounts
            ],
            valuations=[
                {"property_id": "A", "valuation_type": "List Price", **list_price}
            ],
        )
    )
    assert values(breakdowns.state_market(summary)) == [
        ("TX", 900_000_000, "1,000,000", None)
    ]
    listing_df = listings.build_summary_listing(summary, limit=3)
    assert values(listing_df, "hoa_dues", "rehab_cost") == [
        ("1", "1"),
        ("1", "2"),
        ("1", "3"),
    ]
    # All estimates of 29,500 or more round to 3.0%; ties are broken by the lowest estimate.
    assert (
        values(listings.rank_by_rehab_ratio(summary, limit=2), "rehab_cost")
        == [("29,500",)] * 2
    )


def test_suite_writes_every_report_preserving_row_order(
    spark, awkward_dir, sample_dir, warehouse
):
    jobs.verification_suite(spark, awkward_dir, warehouse.root)
    report_names = values(
        jobs.verification_suite(spark, sample_dir, warehouse.root), "report"
    )
    release = warehouse.current()
    for (name,) in report_names[1:]:
        sql = build_spec_sql(discover_dataset_jobs()[name])
        actual = release.table(name).toArrow()
        assert_same_rows(actual, query_dataset(sample_dir, sql), has_order_by(sql))


def test_overview_lists_base_tables_with_correct_row_counts_and_sizes(spark, data_dir):
    publish_views(Dataset(spark, data_dir).tables)
    expected = []
    for table in TABLES:
        size_bytes = Path(Dataset(spark, data_dir).location(table)).stat().st_size
        row_count = len(read_rows(data_dir, table.name))
        expected.append(
            (
                table.name,
                table.description,
                row_count,
                round(Decimal(size_bytes) / 2**20, 2),
            )
        )
    assert values(table_overview(spark, data_dir)) == sorted(expected)


def test_search_binds_parameters_to_prevent_sql_injection(spark, sample_dir):
    source_tables = Dataset(spark, sample_dir).tables
    assert search.run_buyer_search(
        source_tables, property_type="x' OR 'a' = 'a"
    ).isEmpty()
    condos_df = search.run_buyer_search(
        source_tables, property_type="Condo", min_bedrooms=1, max_dues=10_000
    )
    assert not condos_df.isEmpty()


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        (
            "valuation_stats",
            {"valuation_type", "estimated_value"},
            "GreaterThan(estimated_value",
        ),
        (
            "state_market",
            {"property_id", "valuation_type", "estimated_value"},
            "In(valuation_type",
        ),
        (
            "avg_price_by_state",
            {"property_id", "valuation_type", "estimated_value"},
            "List Price",
        ),
        ("integrity_report", {"property_id"}, ""),
        ("record_counts", set(), ""),
    ],
)
def test_report_scans_valuations_once_with_column_pruning_and_pushdown(
    spark, sample_dir, name, columns, pushed
):
    plan_nodes = get_query_plan(discover_dataset_jobs()[name](spark, sample_dir)).split(
        "\n\n"
    )
    (scan,) = (node for node in plan_nodes if "stored_valuations" in node)
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])) == columns
    assert pushed in scan
