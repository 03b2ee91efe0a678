"""Exact substring deduplication across documents, using a distributed suffix array.

Passages that also occur in an earlier document are removed. Shuffling every suffix would move
fifty times the corpus size, so the array is sparse, but the result is still exact:

1. Only suffixes at anchors are indexed, each representing the windows around it (see `suffixes`).
   Suffixes with a unique prefix hash cannot be part of a duplicate and are filtered out.
2. The rest are range-partitioned into buckets by prefix, using splitters from a sample. Hot
   prefixes that exceed one bucket are salted across several.
3. Each bucket is sorted with multikey quicksort. Identical neighbours are resolved in one step.
   Suffixes that share only a prefix are sorted again window by window.
4. Where a prefix spans a bucket boundary, each bucket's earliest occurrences of a window are
   compared across buckets with a group-by.

Hashing and sampling only prune and partition the work. Removal always requires an exact byte match.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from lotline.llm.blocks import (
    BLOCK_BYTES,
    group_by_destination,
    map_blocks_with_messages,
    decode_messages,
    serialize_batch,
    materialize_and_free_shuffles,
    store_blocks,
    count_keys,
    encode_messages,
    lookup_key_counts,
    deserialize_batch,
)
from lotline.llm.suffixes import Anchors, Windows, as_keys, multikey_quicksort
from lotline.llm.texts import Texts, changes, sizes_to_offsets, find_run_indices, mix64
from lotline.session import task_slots

SUFFIXES_PER_BUCKET = 1 << 17
SUFFIX_BATCH_SIZE = 1 << 18
SAMPLES_PER_BUCKET = 32

# Caps the number of broadcast splitters. Above this limit, buckets grow in size instead of number.
MAX_BUCKETS = 1 << 22

MAX_RANK = np.iinfo(np.int64).max
SPAN_DTYPE = np.dtype([("start", np.uint32), ("end", np.uint32)])
SPANS_TYPE = "array<struct<start: long, end: long>>"
MATCHES_SCHEMA = "block long, spans binary, window binary, rank long"


def find_repeats(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, duplicate UTF-8 byte ranges (`spans`) and remaining bytes (`kept`).

    A byte is a duplicate if it is part of a `min_bytes`-long substring that also occurs in a
    document with a smaller id. Spans are maximal, sorted and end-exclusive. Null text is treated as
    empty. Rows with the same id are not deduplicated against each other, and null ids sort last.
    """
    df = docs.select("doc_id", coalesce("text", lit("")).cast("binary").alias("text"))
    deduped_df = _cut_repeats(
        df, Windows(min_bytes), block_bytes, whole_characters=False
    )
    return deduped_df.select("doc_id", "spans", col("text").alias("kept"))


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the spans reported by `find_repeats` from `text`, preserving all rows and columns.

    Multi-byte characters that are only partly duplicated are kept. Null text stays null.
    """
    passthrough = struct("*").withField("text", lit("")).alias("rest")
    df = docs.select("doc_id", "text", passthrough)
    deduped_df = _cut_repeats(
        df, Windows(min_bytes), block_bytes, whole_characters=True
    )
    return deduped_df.select(
        col("rest").withField("text", col("text")).alias("row")
    ).select("row.*")


def _cut_repeats(
    docs: DataFrame, windows: Windows, block_bytes: int, whole_characters: bool
) -> DataFrame:
    def attach_size(batch: pa.RecordBatch) -> list[tuple[pa.RecordBatch, dict]]:
        return [(batch, {"size": batch["text"].nbytes})]

    def hash_prefixes(content: pa.RecordBatch) -> tuple[np.ndarray, None]:
        texts = Texts.of(content["text"])
        return windows.lead_hashes(texts, windows.anchors(texts)), None

    blocks = store_blocks(docs, attach_size, "size long", block_bytes)
    lead_counts = count_keys(
        blocks, hash_prefixes, ceil(_total_size(blocks) / windows.spacing)
    )
    emit_suffixes = partial(_emit_candidate_suffixes, windows)
    suffixes = materialize_and_free_shuffles(
        map_blocks_with_messages(
            blocks, lead_counts, emit_suffixes, "content binary, size long"
        )
    )

    splitters = docs.sparkSession.sparkContext.broadcast(
        _compute_splitters(windows, suffixes)
    )
    bucketed_suffixes = suffixes.mapInArrow(
        partial(_partition_suffixes, windows, splitters), "bucket long, records binary"
    )
    buckets = group_by_destination(
        bucketed_suffixes, "bucket", len(splitters.value) + 1
    )

    def find_bucket_matches(parcels: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_sort_bucket(windows, splitters.value, parcels))

    findings = materialize_and_free_shuffles(
        buckets.applyInArrow(find_bucket_matches, MATCHES_SCHEMA)
    )
    schema = docs.withColumn("spans", lit(None).cast(SPANS_TYPE)).schema
    remove_spans = partial(_cut_block, whole_characters)
    return map_blocks_with_messages(
        blocks, _across_boundaries(findings), remove_spans, schema
    )


def _total_size(df: DataFrame) -> int:
    return df.agg(F.sum("size")).first()[0] or 0


def _emit_candidate_suffixes(
    windows: Windows, block: int, content: pa.RecordBatch, lead_counts: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield serialized records for the block's suffixes whose prefix may occur more than once."""
    texts = Texts.of(content["text"])
    ranks = content["doc_id"].cast(pa.int64()).fill_null(MAX_RANK).to_numpy()
    anchors = windows.anchors(texts)
    contexts = windows.surroundings(texts)
    candidates = np.flatnonzero(
        lookup_key_counts(windows.lead_hashes(texts, anchors), lead_counts) > 1
    )
    for start in range(0, len(candidates), SUFFIX_BATCH_SIZE):
        batch_anchors = Anchors(
            *(
                column[candidates[start : start + SUFFIX_BATCH_SIZE]]
                for column in anchors
            )
        )
        records = np.empty(len(batch_anchors.place), windows.record)
        records["string"] = windows.strings(contexts, batch_anchors)
        records["rank"] = ranks[find_run_indices(texts.offsets, batch_anchors.place)]
        records["block"], records["place"] = block, batch_anchors.place
        serialized = serialize_batch(pa.record_batch({"bytes": records.view(np.uint8)}))
        yield pa.record_batch({"content": [serialized], "size": [len(records)]})


def _records(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        for content in batch["content"]:
            yield deserialize_batch(content)["bytes"].to_numpy().view(windows.record)


def _deterministic_salts(records: np.ndarray) -> np.ndarray:
    """Return a pseudorandom 64-bit salt for each suffix, stable across task retries."""
    return mix64(mix64(records["block"].astype(np.uint64)) + records["place"])


def _range_keys(windows: Windows, records: np.ndarray) -> np.ndarray:
    """Build range partition keys: the prefix plus a four-byte salt, so hot prefixes can be split."""
    salt = _deterministic_salts(records).astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.hstack((records["string"][:, : windows.lead], salt))


def _compute_splitters(windows: Windows, suffixes: DataFrame) -> np.ndarray:
    """Return the lower-bound key of every bucket except the first, from a sample sorted in Spark."""
    n_suffixes = _total_size(suffixes)
    key_width = windows.lead + 4
    n_buckets = max(
        task_slots(suffixes.sparkSession), ceil(n_suffixes / SUFFIXES_PER_BUCKET)
    )
    fraction = min(n_buckets, MAX_BUCKETS) * SAMPLES_PER_BUCKET / max(n_suffixes, 1)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _records(windows, batches):
            keys = _range_keys(
                windows, records[_deterministic_salts(records) / 2.0**64 < fraction]
            )
            yield pa.record_batch({"key": _as_binary(keys)})

    sorted_sample = materialize_and_free_shuffles(
        suffixes.mapInArrow(sample_keys, "key binary")
    ).orderBy("key")
    indexed_sample = sorted_sample.withColumn(
        "place", monotonically_increasing_id() % SAMPLES_PER_BUCKET
    )
    boundary_keys = indexed_sample.filter("place = 0").toArrow()["key"]
    splitters = (
        decode_messages(boundary_keys, np.uint8).reshape(-1, key_width)[1:].copy()
    )

    # A prefix with only one splitter fits in a bucket or two, so zero the salt to keep it together.
    is_first = changes(as_keys(splitters[:, : windows.lead]))
    splitters[is_first, windows.lead :] = 0
    return splitters


def _partition_suffixes(
    windows: Windows, splitters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for records in _records(windows, batches):
        keys = as_keys(_range_keys(windows, records))
        bucket_ids = np.searchsorted(as_keys(splitters.value), keys, "right")
        order = np.argsort(bucket_ids, kind="stable")
        yield encode_messages("bucket", bucket_ids[order], records=records.take(order))


def _sort_bucket(
    windows: Windows, splitters: np.ndarray, parcels: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate span messages, plus a row per window that may be in other buckets."""
    records = decode_messages(parcels["records"], windows.record)
    bucket_id = parcels["bucket"][0].as_py()
    order, run_starts = multikey_quicksort(records["string"])
    records = records.take(order)
    strings = records["string"]
    ranks = records["rank"]
    positions = records["place"].astype(np.int64)
    is_duplicate = _has_earlier(ranks, run_starts)
    # All windows of a suffix overlap, so its duplicate windows form a single span.
    starts = positions - strings[:, -2]
    ends = positions - strings[:, -1] + windows.length

    prefixes = as_keys(strings[:, : windows.lead])
    group_ids = np.cumsum(changes(prefixes))
    boundaries = splitters[max(bucket_id - 1, 0) : bucket_id + 1]
    salted_boundaries = boundaries[boundaries[:, windows.lead :].any(axis=1)]
    crosses_boundary = np.isin(prefixes, as_keys(salted_boundaries[:, : windows.lead]))
    has_variants = np.bincount(group_ids[run_starts])[group_ids] > 1
    unresolved = np.flatnonzero(~is_duplicate & (has_variants | crosses_boundary))
    unresolved_strings = strings[unresolved]
    for lookback in range(windows.reach):
        rows, texts = windows.starting(lookback, unresolved_strings)
        order, run_starts = multikey_quicksort(texts, group_ids[unresolved[rows]])
        rows = unresolved[rows[order]]
        has_match = _has_earlier(ranks[rows], run_starts)
        duplicates = rows[has_match]
        new_duplicates = rows[has_match & ~is_duplicate[rows]]
        ends[new_duplicates] = positions[new_duplicates] - lookback + windows.length
        starts[duplicates], is_duplicate[duplicates] = (
            positions[duplicates] - lookback,
            True,
        )
        if (needs_global_check := crosses_boundary[rows] & ~has_match).any():
            yield _build_boundary_window_batch(
                records[rows[needs_global_check]],
                lookback,
                texts[order[needs_global_check]],
            )

    duplicates = np.flatnonzero(is_duplicate)
    duplicates = duplicates[
        np.lexsort((starts[duplicates], records["block"][duplicates]))
    ]
    messages = encode_messages(
        "block",
        records["block"][duplicates],
        spans=_build_spans(starts, ends)[duplicates],
    )
    messages = messages.append_column("window", pa.nulls(len(messages), pa.binary()))
    yield messages.append_column("rank", pa.nulls(len(messages), pa.int64()))


def _has_earlier(ranks: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose rank is greater than the minimum rank in their run."""
    return ranks > np.repeat(
        np.minimum.reduceat(ranks, run_starts), np.diff(run_starts, append=len(ranks))
    )


def _build_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays((starts, ends), SPAN_DTYPE)


def _as_binary(rows: np.ndarray) -> pa.Array:
    width = rows[:1].nbytes
    return Texts(rows.tobytes(), np.arange(len(rows) + 1) * width).to_arrow()


def _build_boundary_window_batch(
    records: np.ndarray, lookback: int, texts: np.ndarray
) -> pa.RecordBatch:
    starts = records["place"] - lookback
    spans = _as_binary(_build_spans(starts, starts + texts.shape[1]))
    columns = [
        records["block"].copy(),
        spans,
        _as_binary(texts),
        records["rank"].copy(),
    ]
    return pa.record_batch(columns, ["block", "spans", "window", "rank"])


def _across_boundaries(findings: DataFrame) -> DataFrame:
    """Resolve duplicates across bucket boundaries and return all span messages.

    Each bucket emits a given window for at most one document, so there are no hot keys.
    """
    boundary_windows = findings.filter(col("window").isNotNull())
    min_ranks = boundary_windows.groupBy("window").agg(F.min("rank").alias("earliest"))
    cross_bucket_duplicates = boundary_windows.join(min_ranks, "window").filter(
        "rank > earliest"
    )
    local_duplicates = findings.filter(col("window").isNull())
    return local_duplicates.select("block", "spans").union(
        cross_bucket_duplicates.select("block", "spans")
    )


def _cut_block(
    whole_characters: bool, _block: int, content: pa.RecordBatch, parcels: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the block's rows with duplicate bytes removed from `text` and a `spans` column added."""
    texts = Texts.of(content["text"])
    data = np.frombuffer(texts.data, np.uint8)
    starts, ends = _merge_spans(
        decode_messages(parcels["spans"], SPAN_DTYPE), texts.offsets
    )
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts + is_continuation_byte[starts]
            ends = ends - is_continuation_byte[ends]

    bounds = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [len(data)]))
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_offsets = np.searchsorted(starts, texts.offsets)
    deduped_texts = Texts(
        data[keep_mask].tobytes(),
        texts.offsets - sizes_to_offsets(ends - starts)[span_offsets],
    )
    text = pc.if_else(content["text"].is_valid(), deduped_texts.to_arrow(), None)
    text = text.cast(content["text"].type, safe=False)

    doc_starts = texts.offsets[find_run_indices(texts.offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    batch = content.set_column(content.schema.get_field_index("text"), "text", text)
    yield batch.append_column("spans", pa.ListArray.from_arrays(span_offsets, spans))


def _merge_spans(
    spans: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document."""
    starts, ends = (
        np.sort(spans[field]).astype(np.int64) for field in SPAN_DTYPE.names
    )
    is_new_span = changes(find_run_indices(offsets, starts))
    is_new_span[1:] |= starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]
