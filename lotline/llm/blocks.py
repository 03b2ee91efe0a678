"""Shuffle per-token records in batches to avoid Spark's per-row overhead.

Documents are stored in *blocks* of a few megabytes. The records that one block sends to one
bucket are packed into a *message*: a row whose binary columns hold raw arrays. Responses use the
same format and are cogrouped with their block. Blocks are persisted in the shared checkpoint
directory, so a retried task reads an identical block.
"""

import threading
from collections.abc import Callable, Iterable, Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.llm.texts import Texts, changes
from lotline.llm.workers import even_slices, ship_library
from lotline.session import task_slots
from lotline.sources.scratch import materialize

BLOCK_BYTES = 8 << 20
KEYS_PER_BUCKET = 1 << 20

# Blocks and buckets hold about ten megabytes each.
GROUPS_PER_TASK = 12

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialize_lock = threading.Lock()


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark delete its shuffle files immediately.

    A multi-step job then needs disk space only for its largest shuffle, not for all of them.
    """
    conf = df.sparkSession.conf
    with _materialize_lock:
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            return materialize(df, compression="zstd")
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def store_blocks(
    docs: DataFrame,
    prepare_blocks: Callable[[pa.RecordBatch], Iterable[tuple[pa.RecordBatch, dict]]],
    summary_schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Materialize one row per block: a unique `block` id, serialized `content`, and a summary.

    `prepare_blocks` converts about `block_bytes` of documents into (content, summary) pairs.
    """
    ship_library(docs.sparkSession)

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in even_slices(batch["text"], block_bytes):
                for content, summary in prepare_blocks(batch[row_slice]):
                    row = {
                        "block": next(block_ids),
                        "content": serialize_batch(content),
                        **summary,
                    }
                    yield pa.RecordBatch.from_pylist([row])

    return materialize_and_free_shuffles(
        docs.mapInArrow(
            split_into_blocks, f"block long, content binary, {summary_schema}"
        )
    )


def serialize_batch(content: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, content.schema, options=options) as writer:
        writer.write_batch(content)
    return sink.getvalue().to_pybytes()


def deserialize_batch(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_buffer()).read_next_batch()


def encode_messages(
    address: str, destination_ids: np.ndarray, **arrays: np.ndarray
) -> pa.RecordBatch:
    """Build one message per run of equal `destination_ids`, with each array's slice as bytes."""
    run_starts = np.flatnonzero(changes(destination_ids))
    offsets = np.append(run_starts, len(destination_ids))
    columns = {address: pa.array(destination_ids[run_starts].astype(np.int64))}
    for name, values in arrays.items():
        columns[name] = Texts(values.tobytes(), offsets * values.itemsize).to_arrow()
    return pa.record_batch(columns)


def decode_messages(column: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    """Decode all messages in a binary column into one concatenated array."""
    return np.frombuffer(Texts.of(column).data, dtype)


def group_by_destination(df: DataFrame, address: str, num_groups: int) -> GroupedData:
    """Group by the block or bucket column `address`, with only a few groups per partition.

    This keeps each task's sort, and its recomputation after executor loss, small as the corpus
    grows, regardless of the session's shuffle partition count.
    """
    num_partitions = ceil(num_groups / GROUPS_PER_TASK)
    if num_partitions > task_slots(df.sparkSession):
        df = df.repartition(num_partitions, address)
    return df.groupBy(address)


def map_blocks_with_messages(
    blocks_df: DataFrame,
    messages_df: DataFrame,
    process_block: Callable[[int, pa.RecordBatch, pa.Table], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `process_block` to each block's id, content and cogrouped messages."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    empty_table = to_arrow_schema(schema).empty_table()

    def process_cogroup(block: pa.Table, messages: pa.Table) -> pa.Table:
        output_batches = [
            batch
            for block_id, content in zip(block["block"], block["content"], strict=True)
            for batch in process_block(
                block_id.as_py(), deserialize_batch(content), messages
            )
        ]
        return pa.Table.from_batches(output_batches) if output_batches else empty_table

    num_blocks = blocks_df.count()
    grouped_blocks = group_by_destination(
        blocks_df.select("block", "content"), "block", num_blocks
    )
    return grouped_blocks.cogroup(
        group_by_destination(messages_df, "block", num_blocks)
    ).applyInArrow(process_cogroup, schema)


def count_keys(
    blocks_df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | None]],
    estimated_num_keys: int,
) -> DataFrame:
    """Count uniformly distributed 64-bit keys across blocks and route the totals to each block.

    `extract_keys` returns a block's keys and an optional mask of those to count; the rest are only
    looked up. Keys are pre-aggregated per block, so even a hot key costs one record per block.
    `estimated_num_keys`, the approximate total number of keys sent, sets the bucket count. Read the
    result with `lookup_key_counts`. Its `distinct` column sums to the number of distinct keys counted.
    """
    num_buckets = max(
        task_slots(blocks_df.sparkSession), ceil(estimated_num_keys / KEYS_PER_BUCKET)
    )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, content in zip(batch["block"], batch["content"], strict=True):
                keys, count_mask = extract_keys(deserialize_batch(content))
                unique_keys, counts = np.unique(keys, return_counts=True)
                if count_mask is not None:
                    excluded_keys, excluded_counts = np.unique(
                        keys[~count_mask], return_counts=True
                    )
                    counts[
                        np.searchsorted(unique_keys, excluded_keys)
                    ] -= excluded_counts
                bucket_ids = (unique_keys >> 32) * num_buckets >> 32
                messages = encode_messages(
                    "bucket",
                    bucket_ids,
                    keys=unique_keys,
                    counts=counts.astype(np.uint32),
                )
                yield messages.append_column(
                    "block", pa.repeat(block_id, len(messages))
                )

    def aggregate_bucket(messages: pa.Table) -> pa.Table:
        packed_keys = Texts.of(messages["keys"])
        _, key_indices = np.unique(
            np.frombuffer(packed_keys.data, np.uint64), return_inverse=True
        )
        totals = np.bincount(
            key_indices, decode_messages(messages["counts"], np.uint32)
        ).astype(np.int64)
        distinct_counts = np.zeros(len(messages), np.int64)
        distinct_counts[0] = np.count_nonzero(totals)
        packed_totals = Texts(
            totals[key_indices].tobytes(), packed_keys.offsets
        ).to_arrow()
        routing_columns = {name: messages[name] for name in ("block", "bucket")}
        return pa.table(
            {**routing_columns, "totals": packed_totals, "distinct": distinct_counts}
        )

    partial_counts_df = blocks_df.select("block", "content").mapInArrow(
        emit_partial_counts, "bucket long, keys binary, counts binary, block long"
    )
    response_schema = "block long, bucket long, totals binary, distinct long"
    return materialize_and_free_shuffles(
        group_by_destination(partial_counts_df, "bucket", num_buckets).applyInArrow(
            aggregate_bucket, response_schema
        )
    )


def lookup_key_counts(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the global count of each key a block sent to `count_keys`, using its responses."""
    totals = decode_messages(responses.sort_by("bucket")["totals"], np.int64)
    return totals[np.unique(keys, return_inverse=True)[1]]
