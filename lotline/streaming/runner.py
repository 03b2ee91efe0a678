"""Run a streaming job over a directory of Parquet files, applying each batch exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotline.errors import LotlineError
from lotline.sources.warehouse import Draft, Layout, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads rows with `schema` and maintains the tables in `outputs`.

    `prepare` transforms the stream and may be stateful. `apply` writes one micro-batch to a draft.
    Each output is seeded with its `initial` rows, if any, and otherwise starts empty.
    """

    name: str
    schema: str
    outputs: Mapping[str, Layout]
    apply: Callable[[DataFrame, Draft], None]
    prepare: Callable[[DataFrame], DataFrame] = lambda stream_df: stream_df
    initial: Mapping[str, DataFrame] = field(default_factory=dict)

    def start(
        self,
        input_dir: str,
        warehouse: Warehouse,
        files_per_batch: int = 1_000,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, reading files recursively from `input_dir`.

        With a `trigger_interval` such as '5 minutes', the query keeps running; otherwise it stops
        after processing the available files. The checkpoint is stored in the warehouse because
        neither is valid without the other.
        """
        self.declare_outputs(warehouse)
        reader = warehouse.spark.readStream.schema(self.schema)
        file_reader = reader.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(file_reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{self.name}")
            .foreachBatch(
                lambda batch, batch_id: self.commit(batch, batch_id, warehouse)
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, input_dir: str, warehouse: Warehouse, files_per_batch: int = 1_000
    ) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_dir, warehouse, files_per_batch).awaitTermination()

    def declare_outputs(self, warehouse: Warehouse) -> None:
        """Initialize the output tables so they are readable before the first row arrives."""
        draft = warehouse.draft()
        if self.name in draft.counters:
            return
        if conflicts := sorted(set(self.outputs) & set(draft.layouts)):
            raise LotlineError(
                f"{', '.join(conflicts)} in {warehouse.root} came from another job"
            )
        for name, initial_df in self.initial.items():
            draft.replace(name, initial_df)
        for name, layout in self.outputs.items():
            draft.declare(name, layout)
        draft.counters[self.name] = -1
        draft.publish()

    def commit(self, batch: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        """Publish a batch's changes together with its id, skipping batches already committed.

        After a failure, Spark replays the last batch whether or not it was published.
        """
        draft = warehouse.draft()
        if batch_id <= draft.counters[self.name]:
            # Spark only updates its state store when the batch is computed, so force evaluation.
            batch.write.format("noop").mode("append").save()
            return
        for name, layout in self.outputs.items():
            if list(draft.layouts[name].key) != list(layout.key):
                raise LotlineError(
                    f"another job has replaced {name}; stream to a new warehouse"
                )
        self.apply(batch, draft)
        draft.counters[self.name] = batch_id
        draft.publish()
