"""Tests for streaming jobs under failures, restarts and out-of-order data."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotline.errors import LotlineError
from lotline.model.tables import VALUATION_NATURAL_KEY
from lotline.sources.dataset import RUN_TIME, Dataset
from lotline.sources.warehouse import Draft, Warehouse
from lotline.streaming import alerts, properties, valuations
from lotline.streaming.replay import replay
from tests.support.datasets import build_arrow_table, frame, sorted_values, values

STREAMS = {
    "feed_load": lambda dataset: (dataset.feed, properties.feed_load(RUN_TIME)),
    "intake": lambda dataset: (
        dataset.valuations,
        valuations.intake(dataset.properties),
    ),
    "latest": lambda dataset: (
        dataset.valuations,
        valuations.build_latest_valuations_job(),
    ),
    "monthly": lambda dataset: (
        dataset.valuations,
        valuations.build_monthly_totals_job(dataset.properties),
    ),
}


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a helper that writes rows as one input file and runs a job until it has caught up."""
    input_dir = tmp_path / "inbox"
    file_counter = count()
    input_dir.mkdir()

    def write_and_process(job, table, rows):
        pq.write_table(
            build_arrow_table(table, rows), input_dir / f"{next(file_counter)}.parquet"
        )
        job.catch_up(str(input_dir), warehouse)
        return warehouse.current()

    return write_and_process


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_exactly_once_with_crashes_before_and_after_publish(
    spark, awkward_dir, warehouse, tmp_path, monkeypatch, name
):
    source_df, job = STREAMS[name](Dataset(spark, awkward_dir))
    input_dir = str(tmp_path / "inbox")
    baseline_warehouse = Warehouse.at(spark)
    source_df.repartition(2).write.parquet(input_dir)
    job.catch_up(input_dir, baseline_warehouse)
    job.declare_outputs(warehouse)
    original_publish = Draft.publish

    def crash_before_publish(draft):
        raise OSError("a crash made up for the test")

    def crash_after_publish(draft):
        crash_before_publish(original_publish(draft))

    for crash in (crash_after_publish, crash_before_publish):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Draft, "publish", crash)
            job.catch_up(input_dir, warehouse, files_per_batch=1)
    job.catch_up(input_dir, warehouse, files_per_batch=1)

    assert warehouse.current().counters[job.name] == 1
    for output in job.outputs:
        actual_df, expected_df = (
            w.current().table(output).drop("id")
            for w in (warehouse, baseline_warehouse)
        )
        # Which duplicate is accepted depends on arrival order, so compare only the natural key.
        if output == valuations.ACCEPTED:
            actual_df, expected_df = (
                df.select(*VALUATION_NATURAL_KEY) for df in (actual_df, expected_df)
            )
        assert sorted_values(actual_df) == sorted_values(expected_df)


def test_stale_update_does_not_restore_deleted_row(spark, deliver):
    job = properties.property_changes(
        frame(spark, "properties", [{"property_id": "A"}])
    )

    def apply_change_and_get_cities(day, change_type):
        change = {
            "property_id": "A",
            "change_type": change_type,
            "changed_at": datetime(2024, 1, day),
        }
        release = deliver(
            job, "changes", [change | {"change_id": day, "city": f"day {day}"}]
        )
        return values(release.table(properties.CURRENT_PROPERTIES), "city")

    assert apply_change_and_get_cities(5, "delete") == []
    assert apply_change_and_get_cities(4, "update") == []
    assert apply_change_and_get_cities(6, "update") == [("day 6",)]
    assert apply_change_and_get_cities(5, "delete") == [("day 6",)]


def test_late_prices_insert_update_and_retract_alerts(deliver):
    def ingest_and_get_alerts(*prices):
        rows = [
            {"id": id, "property_id": "A", "valuation_type": "List Price"}
            | {"valuation_date": date(2024, 1, day), "estimated_value": price}
            for id, day, price in prices
        ]
        price_cuts_df = deliver(
            alerts.build_price_cuts_job(), "valuations", rows
        ).table(alerts.PRICE_CUTS)
        return sorted_values(price_cuts_df, "previous_price", "new_price")

    assert ingest_and_get_alerts((10, 1, 100), (20, 9, 95)) == [(100, 95)]
    assert ingest_and_get_alerts((30, 5, 97)) == []
    assert ingest_and_get_alerts((40, 5, 200)) == [(200, 95)]
    assert ingest_and_get_alerts((35, 5, 1)) == [(200, 95)]
    assert ingest_and_get_alerts((50, 5, 50)) == [(100, 50)]


def test_stream_rejects_output_tables_owned_by_another_job(spark, warehouse):
    warehouse.replace({"valuations": frame(spark, "valuations", [{}])})
    with pytest.raises(LotlineError, match="valuations"):
        properties.feed_load().declare_outputs(warehouse)


def test_second_replay_into_same_warehouse_fails(spark, warehouse):
    source_df = frame(spark, "valuations", [])
    job = valuations.build_latest_valuations_job()
    replay(source_df, job, warehouse)
    with pytest.raises(LotlineError, match="already"):
        replay(source_df, job, warehouse)


@pytest.mark.parametrize("table", [valuations.ACCEPTED, alerts.DAILY_PRICES])
def test_small_batch_reads_only_matching_history_partition(
    spark, deliver, monkeypatch, table
):
    def make_listing(row_id, key, month, day, price):
        row = {"id": row_id, "property_id": key, "valuation_type": "List Price"}
        return row | {
            "valuation_date": date(2023, month, day),
            "estimated_value": price,
        }

    properties_df = frame(
        spark, "properties", [{"property_id": str(key)} for key in range(50)]
    )
    job = (
        valuations.intake(properties_df)
        if table == valuations.ACCEPTED
        else alerts.build_price_cuts_job()
    )
    history = [make_listing(n, str(n // 12), n % 12 + 1, 1, 100) for n in range(600)]
    history_files = deliver(job, "valuations", history).table(table).inputFiles()

    scanned_files, original_table = [], Draft.table

    def table_spy(draft, name, only=None):
        df = original_table(draft, name, only)
        scanned_files.extend(path for path in df.inputFiles() if path in history_files)
        return df

    monkeypatch.setattr(Draft, "table", table_spy)
    late_rows = [make_listing(600, "7", 2, 1, 100), make_listing(601, "7", 2, 9, 50)]
    assert deliver(job, "valuations", late_rows).table(table).count() == 601
    assert len({Path(path).parent for path in history_files}) >= 12
    assert len({Path(path).parent for path in scanned_files}) == 1


@pytest.mark.parametrize("small_batch", [0, 10_000])
def test_intake_shuffles_full_rows_once(
    spark, deliver, settings, writes, monkeypatch, small_batch
):
    def make_listing(key, price, month=1):
        valuation_date = date(2023, month, 1)
        return {
            "property_id": key,
            "estimated_value": price,
            "valuation_date": valuation_date,
        }

    monkeypatch.setattr(valuations, "SMALL_BATCH", small_batch)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    job = valuations.intake(
        frame(spark, "properties", [{"property_id": key} for key in "AB"])
    )
    deliver(
        job,
        "valuations",
        [make_listing("A", 1), make_listing("B", 1), make_listing("C", 1)],
    )
    deliver(job, "valuations", [make_listing("A", 1), make_listing("A", 2)] * 1_500)
    extra_rows = [
        make_listing("B", 1, month=2),
        make_listing("B", 0),
        make_listing("C", 1),
        make_listing(None, 1),
    ]
    release = deliver(
        job, "valuations", [make_listing("A", 2), make_listing("B", 1), *extra_rows]
    )

    accepted = sorted_values(release.table(valuations.ACCEPTED), "property_id", "id")
    assert accepted == [("A", 1), ("A", 2), ("B", 2), ("B", 3)]
    rejected = sorted_values(release.table(valuations.REJECTED), "outcome")
    assert rejected == [("bad_value",), ("no_parent",), ("no_parent",), ("null_key",)]
    plans = [
        write.plan.split("\n\n")
        for write in writes
        if valuations.ACCEPTED in write.path
    ]
    shuffle_counts = [
        sum(") Exchange" in node and "estimated_value" in node for node in plan)
        for plan in plans
    ]
    # Only the duplicate-heavy second batch needs extra shuffles to repartition and pre-deduplicate.
    assert shuffle_counts == [1, 3, 1]
