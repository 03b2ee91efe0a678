"""Tests for the write plans of tables rewritten by a cascade delete."""

import pytest

from lotline.plans.maintenance.deletes import cascade_delete
from lotline.sources.subfolders import MAX_WRITERS_KEY
from tests.support.datasets import frame, sorted_values, tables


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_delete_avoids_sorting(
    spark, warehouse, settings, writes, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("lotline.operators.skew.MAX_BROADCAST_KEYS", broadcast_keys)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [{"property_id": key} for key in ("A", "B", "C", None, "A")]
    existing_tables = tables(spark, properties=rows[:2], valuations=rows)
    deleted_df = cascade_delete(
        existing_tables, frame(spark, "changes", rows[2:]), warehouse.draft()
    )

    expected_deleted = [("properties", 1), ("valuations", 1), ("valuations", 5)]
    assert sorted_values(deleted_df, "table_name", "id") == expected_deleted
    assert sorted_values(warehouse.current().tables.valuations, "id") == [
        (2,),
        (3,),
        (4,),
    ]
    rewrites = [write for write in writes if write.path.startswith(warehouse.root)]
    assert len(rewrites) == 4
    assert all(write.open_files > 2 and "Sort" not in write.plan for write in rewrites)
    assert spark.conf.get(MAX_WRITERS_KEY) == "0"
