"""Replay a stored table through a streaming job to backfill its outputs or test the job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from lotline.errors import LotlineError
from lotline.sources import files
from lotline.sources.scratch import create_scratch_folder
from lotline.sources.subfolders import write_partitioned
from lotline.sources.warehouse import Release, Warehouse
from lotline.streaming.runner import StreamJob


def replay(
    df: DataFrame, job: StreamJob, warehouse: Warehouse, num_batches: int = 3
) -> Release:
    """Stream all rows in several batches, restarting the query before the last one.

    Rows are assigned to batches by a hash of their id, so many arrive out of order.
    """
    if job.name in warehouse.current().counters:
        raise LotlineError(
            f"{warehouse.root} has taken this stream already; replay to a new one"
        )
    spark = warehouse.spark
    staging_dir = f"{create_scratch_folder(spark, 'replay')}/waiting"
    input_dir = create_scratch_folder(spark, "inbox")
    batched_df = df.withColumn("batch", pmod(F.hash(df.columns[0]), lit(num_batches)))
    write_partitioned(batched_df, staging_dir, "batch")

    batch_dirs = files.list_names(spark, staging_dir)
    file_counts = [
        len(files.list_names(spark, f"{staging_dir}/{name}")) for name in batch_dirs
    ]
    for incoming_dirs in (batch_dirs[:-1], batch_dirs[-1:]):
        for name in incoming_dirs:
            files.rename(
                spark, f"{staging_dir}/{name}", f"{input_dir}/{name.replace('=', '-')}"
            )
        job.catch_up(input_dir, warehouse, files_per_batch=max(file_counts, default=1))
    return warehouse.current()
