"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from lotline.errors import LotlineError
from lotline.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that all executors can access, deleted on application exit."""
    return files.make_temporary_folder(
        spark, _get_checkpoint_dir(spark), f"lotline-{purpose}"
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it also allows column
    pruning downstream and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise LotlineError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(
        files.make_temporary_folder(spark, tempfile.gettempdir(), "lotline")
    )
    return sc.getCheckpointDir()
