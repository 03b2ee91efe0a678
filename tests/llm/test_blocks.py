"""Test that block and bucket task counts scale with corpus size without affecting results."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext

from lotline.llm import blocks, jobs
from lotline.session import task_slots
from tests.support.datasets import sorted_values, values


def test_task_count_scales_with_group_count(spark):
    def get_partition_id(_group: pa.Table) -> pa.Table:
        return pa.table({"task": [TaskContext.get().partitionId()]})

    num_groups = 3 * task_slots(spark) * blocks.GROUPS_PER_TASK
    grouped = blocks.group_by_destination(spark.range(num_groups), "id", num_groups)
    groups_per_task = Counter(
        values(grouped.applyInArrow(get_partition_id, "task long"))
    )
    assert groups_per_task.total() == num_groups
    assert len(groups_per_task) > 2 * task_slots(spark)
    assert max(groups_per_task.values()) < 3 * blocks.GROUPS_PER_TASK


@pytest.mark.parametrize("job", [jobs.repeated_passages, jobs.language_model_scores])
def test_results_unchanged_when_tasks_exceed_shuffle_partitions(
    spark, odd_corpus, monkeypatch, job
):
    expected = sorted_values(job(spark, odd_corpus))
    monkeypatch.setattr(blocks, "GROUPS_PER_TASK", 0.3)
    monkeypatch.setattr(blocks, "task_slots", lambda _: 2)
    assert sorted_values(job(spark, odd_corpus)) == expected
