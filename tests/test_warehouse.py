"""Tests for atomic multi-table publishing and scratch storage."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from lotline.errors import LotlineError, PublishConflictError
from lotline.operators.reshape import create_local_dataframe
from lotline.sources.scratch import CHECKPOINT_DIR_KEY, materialize
from lotline.sources.warehouse import MERGE_WIDTH, Layout
from tests.support.datasets import sorted_values


def test_draft_changes_are_invisible_until_published(spark, warehouse):
    warehouse.replace({"a": spark.range(1), "b": spark.range(1), "c": spark.range(1)})
    draft = warehouse.draft()
    draft.replace("a", spark.range(2))
    draft.replace("b", spark.range(0))
    assert [warehouse.current().table(name).count() for name in "abc"] == [1, 1, 1]
    draft.publish()
    assert [warehouse.current().table(name).count() for name in "abc"] == [2, 0, 1]
    assert warehouse.release(1).table("a").count() == 1


def test_current_returns_latest_release(warehouse):
    for release_number in range(20):
        assert warehouse.current().number == release_number
        warehouse.draft().publish()


def test_publishing_stale_draft_raises_conflict(spark, warehouse):
    stale_draft = warehouse.draft()
    stale_draft.replace("a", spark.range(5))
    warehouse.replace({"a": spark.range(1)})
    with pytest.raises(PublishConflictError):
        stale_draft.publish()
    assert warehouse.current().table("a").count() == 1


def test_partially_written_table_is_not_recovered(spark, warehouse):
    failed_draft = warehouse.draft(resume_as="job")
    failed_draft.replace("whole", spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        failed_draft.replace(
            "half", spark.range(99).select(assert_true(col("id") < 98).isNull())
        )
    resumed_draft = warehouse.draft(resume_as="job")
    assert [resumed_draft.recover(name) for name in ("whole", "half", "other")] == [
        True,
        False,
        False,
    ]
    assert not warehouse.draft(resume_as="another").recover("whole")


def test_unknown_table_error_includes_table_name(warehouse):
    with pytest.raises(LotlineError, match="no table properties"):
        warehouse.current().table("properties")


def test_compaction_preserves_upserts_and_deletes(spark, warehouse):
    layout = Layout(
        "key int, version int, alive boolean", ["key"], ["version"], live="alive"
    )
    batches = [[(0, 99, False), (1, 50, True)]] + [
        [(0, n, True), (2, n, True)] for n in range(9)
    ]
    draft = warehouse.draft()
    draft.declare("t", layout)
    for rows in batches:
        draft.append("t", create_local_dataframe(spark, rows, layout.schema))
    draft.publish()
    release = warehouse.current()
    assert list(release.layouts["t"].folders.values()) == [MERGE_WIDTH, 1, 1]
    assert sorted_values(release.table("t")) == [(1, 50, True), (2, 8, True)]


def test_drop_rows_rewrites_only_folders_with_matching_rows(spark, warehouse):
    draft = warehouse.draft()
    draft.declare("t", Layout("n int"))
    for batch in ([1, 2], [3, 9, None], [9]):
        draft.append("t", create_local_dataframe(spark, zip(batch), "n int"))
    original_folders = list(draft.layouts["t"].folders)
    draft.drop_rows("t", col("n") == 9)
    assert [folder in original_folders for folder in draft.layouts["t"].folders] == [
        True,
        False,
    ]
    assert sorted_values(draft.table("t")) == [(None,), (1,), (2,), (3,)]


def test_split_write_populates_two_tables_and_allows_empty_output(spark, warehouse):
    draft = warehouse.draft()
    df = create_local_dataframe(spark, [(1, None), (2, "odd")], "n int, flaw string")
    draft.replace_apart("good", df, "flaw", "bad")
    assert [sorted_values(draft.table(name)) for name in ("good", "bad")] == [
        [(1,)],
        [(2, "odd")],
    ]
    draft.replace_apart("good", df.filter("n = 1"), "flaw", "bad")
    assert draft.table("bad").isEmpty() and draft.table("bad").columns == df.columns


def test_only_folders_of_older_releases_are_obsolete(spark, warehouse):
    first_release = warehouse.replace({"a": spark.range(1), "b": spark.range(1)})
    warehouse.replace({"a": spark.range(2)})
    assert warehouse.obsolete_folders(keep=5) == []
    (replaced_folder,) = first_release.layouts["a"].folders
    assert warehouse.obsolete_folders(keep=1) == [f"{warehouse.root}/{replaced_folder}"]


def test_materialize_writes_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    for path in materialize(spark.range(3)).inputFiles():
        assert Path(path.removeprefix("file:")).is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
