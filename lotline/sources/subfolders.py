"""Single-pass partitioned writes that skip the sort when there are few partition values."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_WRITERS = 8

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Write Parquet to a new directory, partitioned by a low-cardinality column.

    By default each task first sorts its rows by the partition column. Here it keeps one file open
    per value instead, and falls back to sorting after `MAX_CONCURRENT_WRITERS` distinct values.
    """
    with _enable_concurrent_writers(df.sparkSession):
        df.write.partitionBy(partition_column).parquet(path)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers. The config is session-wide, so the last write to finish restores it."""
    with _lock:
        if not _active_writes[spark]:
            _original_settings[spark] = spark.conf.get(MAX_WRITERS_KEY)
            spark.conf.set(
                MAX_WRITERS_KEY,
                max(MAX_CONCURRENT_WRITERS, int(_original_settings[spark])),
            )
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                spark.conf.set(MAX_WRITERS_KEY, _original_settings.pop(spark))
