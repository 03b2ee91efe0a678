"""Tests for tables written by merges, deletes, quality checks and compaction."""

import re
from datetime import date, datetime

from pyspark.sql.functions import lit

from lotline.model.tables import ATTRIBUTES, PROPERTIES, VALUATIONS
from lotline.plans.maintenance import jobs, merge, valuations
from lotline.plans.maintenance.deletes import cascade_delete
from lotline.plans.quality.jobs import check_child_keys
from lotline.sources.dataset import RUN_TIME, Dataset
from tests.support.datasets import frame, sorted_values, tables, values
from tests.support.plans import get_query_plan

MANUALLY_MAINTAINED_COLUMNS = [
    name for name in PROPERTIES.columns if name not in (*ATTRIBUTES, "updated_at")
]


def test_upsert_preserves_manual_columns_and_is_idempotent(
    spark, sample_dir, warehouse
):
    dataset = Dataset(spark, sample_dir)
    jobs.feed_upsert_properties(spark, sample_dir, warehouse.root)
    merged_df = warehouse.current().table(PROPERTIES.name)
    assert merged_df.columns == PROPERTIES.columns
    assert set(values(dataset.properties, *MANUALLY_MAINTAINED_COLUMNS)) < set(
        values(merged_df, *MANUALLY_MAINTAINED_COLUMNS)
    )

    rerun_df = merge.upsert_properties(dataset.feed, merged_df, datetime(2026, 1, 1))
    assert sorted_values(rerun_df) == sorted_values(
        merged_df.withColumn("outcome", lit("unchanged"))
    )


def test_update_preserves_manual_columns(spark, sample_dir, warehouse):
    jobs.touch_updated_at(spark, sample_dir, warehouse.root)
    updated_df = warehouse.current().table(PROPERTIES.name)
    original_df = Dataset(spark, sample_dir).properties
    assert sorted_values(updated_df, *MANUALLY_MAINTAINED_COLUMNS) == sorted_values(
        original_df, *MANUALLY_MAINTAINED_COLUMNS
    )


def test_cascade_delete_removes_exactly_the_reported_rows(
    spark, awkward_dir, warehouse
):
    dataset = Dataset(spark, awkward_dir)
    deleted_df = jobs.cascade_delete(spark, awkward_dir, warehouse.root)
    deleted_keys = set(values(deleted_df, "table_name", "id"))
    release = warehouse.current()
    assert deleted_keys and release.number == 1
    for name, original_df in dataset.tables.by_name().items():
        expected = [
            row
            for row in sorted_values(original_df)
            if (name, row[0]) not in deleted_keys
        ]
        assert sorted_values(release.table(name)) == expected
    delete_changes_df = dataset.changes.filter("change_type = 'delete'")
    assert cascade_delete(
        release.tables, delete_changes_df, warehouse.draft()
    ).isEmpty()


def test_append_prices_overwrites_only_run_date_rows(spark, warehouse):
    days = [date(2024, 1, 1), None, RUN_TIME.date()]
    existing_rows = [
        {"id": 10 * n, "valuation_date": day} for n, day in enumerate(days, start=1)
    ]
    warehouse.replace({VALUATIONS.name: frame(spark, "valuations", existing_rows)})
    feed_df = frame(
        spark, "feed", [{"property_title": "A", "list_price": "5", "arv": "6"}]
    )

    first_result = sorted_values(
        valuations.append_feed_prices(feed_df, warehouse, RUN_TIME)
    )
    history_folder, _ = warehouse.current().layouts[VALUATIONS.name].folders
    assert [row[0] for row in first_result] == [10, 20, 21, 22]
    assert (
        sorted_values(valuations.append_feed_prices(feed_df, warehouse, RUN_TIME))
        == first_result
    )
    assert (
        valuations.append_feed_prices(feed_df, warehouse, datetime(2025, 1, 2)).count()
        == 6
    )
    assert history_folder in warehouse.current().layouts[VALUATIONS.name].folders


def test_compaction_keeps_rows_intact_and_is_idempotent(spark, awkward_dir, tmp_path):
    original_df = Dataset(spark, awkward_dir).valuations
    output_dir = str(tmp_path / "compacted")
    valuations.write_compacted(original_df, output_dir)
    compacted_df = valuations.read_compacted(spark, output_dir).drop("copies")
    assert set(values(compacted_df)) < set(values(original_df))
    assert sorted_values(valuations.without_copies(compacted_df)) == sorted_values(
        compacted_df
    )


def test_read_compacted_prunes_partitions_by_valuation_type(
    spark, awkward_dir, tmp_path
):
    valuations.write_compacted(
        Dataset(spark, awkward_dir).valuations, str(tmp_path / "c")
    )
    for valuation_type in ("List Price", "list price", "", None, "a/b=c", "t" * 300):
        df = valuations.read_compacted(spark, str(tmp_path / "c"), valuation_type)
        assert set(values(df, "valuation_type")) == {(valuation_type,)}
        assert re.search(
            r"PartitionFilters: \[.*type_folder#\d+ = ", get_query_plan(df)
        )


def test_history_totals_rebalance_by_property_before_aggregating(spark, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    keys = ["A", "A", "A", None, "B"] * 400
    old_rows = [
        {"property_id": key, "estimated_value": n} for n, key in enumerate(keys)
    ]
    new_row = {
        "property_id": "A",
        "valuation_type": "ARV",
        "valuation_date": RUN_TIME.date(),
    }
    totals_df = valuations.compute_history_totals(
        frame(spark, "valuations", [*old_rows, new_row]), RUN_TIME
    )
    plan = get_query_plan(totals_df)
    assert 0 < plan.find("REBALANCE_PARTITIONS_BY_COL") < plan.find("partial_")
    assert sorted_values(totals_df) == [
        (None, 2_000, 0, 2, sum(range(2_000))),
        ("ARV", 0, 1, 1, None),
    ]
