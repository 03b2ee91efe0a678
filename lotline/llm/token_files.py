"""Read and write a tokenized corpus as flat files that can be memory-mapped for training.

Each range of document ids is stored as a *shard* of three little-endian arrays:

    NAME.bin   concatenated token ids: uint16 if all ids fit, otherwise uint32
    NAME.idx   uint64 token offsets: the start of each document, followed by the end offset
    NAME.ids   int64 document ids; documents with a null id come last and have no entry

`manifest.json` lists the shards in order, each with its global token offset (`base`).
Every task attempt writes to unique file names and the manifest is written last, so readers
never see partial output from a lost executor.
"""

import json
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import accumulate, batched, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from lotline.llm.chunks import TOKEN_ID_DTYPE, ChunkEncoder
from lotline.llm.texts import Texts, changes
from lotline.llm.workers import (
    SLICE_BYTES,
    TextFunction,
    cached_per_worker,
    even_slices,
    ship_library,
)
from lotline.operators.reshape import create_local_dataframe
from lotline.sources import files

MANIFEST = "manifest.json"
OFFSET = np.dtype("<u8")
DOCUMENT_ID = np.dtype("<i8")

SHARD_TOKENS = 1 << 26
CHUNKS_PER_CALL = 4096
TOKENS_PER_READ = 1 << 20


@dataclass(frozen=True)
class Shard:
    """A shard's arrays, memory-mapped from a mounted filesystem or otherwise read into memory."""

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def open(cls, directory: str, name: str, dtype: str) -> "Shard":
        filesystem, path = _resolve_filesystem(directory)

        def load(suffix: str, array_dtype: np.dtype) -> np.ndarray:
            with filesystem.open_input_file(f"{path}/{name}.{suffix}") as file:
                return np.frombuffer(
                    file.read_buffer() if file.size() else b"", array_dtype
                )

        return cls(
            load("bin", np.dtype(dtype)), load("idx", OFFSET), load("ids", DOCUMENT_ID)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.offsets[index] : self.offsets[index + 1]]

    def part(self, start: int, end: int) -> "Shard":
        """Return the documents from `start` to `end` (exclusive) as a new shard."""
        bounds = self.offsets[start : end + 1]
        tokens = self.tokens[bounds[0] : bounds[-1]]
        return Shard(tokens, bounds - bounds[0], self.doc_ids[start:end])


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode texts with a `tokenizers` definition, append `end_id`, and write in `doc_id` order.

    A null or empty text is encoded as just `end_id`. Every row is a document: rows with the same
    id are ordered by text hash, and null ids sort last. Empty input produces a manifest with no
    shards. Raises `FileExistsError` if `directory` already contains a manifest.

    Documents are never split, and a shard holds fewer than `shard_tokens` tokens before its last
    document, so the memory needed to load a shard does not grow with the corpus.
    """
    spark = docs.sparkSession
    if shard_tokens < 1:
        raise ValueError("a shard must hold at least one token")
    if files.exists(spark, f"{directory}/{MANIFEST}"):
        raise FileExistsError(f"{directory}/{MANIFEST}")
    ship_library(spark)
    definition = Path(tokenizer_file).read_text("utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    encode = cached_per_worker(_build_library_encoder, definition)
    uri = files.get_qualified_uri(spark, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_parts = _split_by_shard(
            _encode_batches(batches, encode, end_id, dtype), shard_tokens
        )
        for shard_index, parts in groupby(indexed_parts, key=itemgetter(0)):
            name = f"shard-{TaskContext.get().partitionId():010}-{shard_index:010}-{uuid4().hex}"
            yield _write_shard(uri, name, (part for _, part in parts))

    sort_keys = asc_nulls_last("doc_id"), asc("digest")
    rows = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("digest")
    )
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    written = sorted(
        sorted_rows.mapInArrow(
            write_partition, "name string, documents long, tokens long"
        ).collect()
    )

    bases = accumulate((shard.tokens for shard in written), initial=0)
    shards = [
        {**shard.asDict(), "base": base}
        for shard, base in zip(written, bases, strict=False)
    ]
    manifest = {"dtype": dtype, "end_id": end_id, "shards": shards}
    files.create_text_file(
        spark, f"{directory}/{MANIFEST}", json.dumps(manifest, indent=1)
    )


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `packed_ids`.

    `packed_ids` holds little-endian uint32 token ids, regardless of their width on disk.
    """
    ship_library(spark)
    manifest = json.loads(files.read_text(spark, f"{directory}/{MANIFEST}"))
    uri = files.get_qualified_uri(spark, directory)
    dtype = manifest["dtype"]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _iter_document_batches(
                    Shard.open(uri, entry["name"], dtype), entry["base"]
                )

    entries = [(shard["name"], shard["base"]) for shard in manifest["shards"]]
    shards = create_local_dataframe(
        spark, entries, "name string, base long"
    ).repartition(len(entries) or 1)
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, packed_ids binary"
    )


def _build_library_encoder(definition: str) -> TextFunction:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[str]) -> Iterator[bytes]:
        for batch in batched(chunks, CHUNKS_PER_CALL):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            bounds = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            yield from Texts(
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes(),
                bounds * TOKEN_ID_DTYPE.itemsize,
            )

    encoder = ChunkEncoder(json.loads(definition), encode)
    return lambda texts: encoder(texts).to_arrow()


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encode: TextFunction, end_id: int, dtype: str
) -> Iterator[Shard]:
    """Tokenize a partition's documents a few megabytes at a time."""
    for batch in batches:
        for rows in even_slices(batch["text"], SLICE_BYTES):
            packed = Texts.of(encode(Texts.of(batch["text"][rows])))
            bounds = packed.offsets // TOKEN_ID_DTYPE.itemsize
            tokens = np.insert(
                np.frombuffer(packed.data, TOKEN_ID_DTYPE).astype(dtype),
                bounds[1:],
                end_id,
            )
            doc_ids = batch["doc_id"][rows].drop_null().to_numpy()
            yield Shard(tokens, bounds + np.arange(len(bounds)), doc_ids)


def _split_by_shard(
    parts: Iterable[Shard], shard_tokens: int
) -> Iterator[tuple[int, Shard]]:
    """Yield (shard index, documents), assigning each document by its starting token offset."""
    token_offset = 0
    for part in parts:
        shard_indices = (token_offset + part.offsets[:-1]) // shard_tokens
        for start, end in pairwise(
            [*np.flatnonzero(changes(shard_indices)), len(part)]
        ):
            yield int(shard_indices[start]), part.part(start, end)
        token_offset += len(part.tokens)


def _write_shard(directory: str, name: str, parts: Iterable[Shard]) -> pa.RecordBatch:
    filesystem, path = _resolve_filesystem(directory)
    filesystem.create_dir(path)
    doc_count = token_count = 0
    with ExitStack() as stack:
        token_file, offset_file, id_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{path}/{name}.{suffix}")
            )
            for suffix in ("bin", "idx", "ids")
        )
        offset_file.write(np.zeros(1, OFFSET))
        for part in parts:
            token_file.write(part.tokens)
            offset_file.write((token_count + part.offsets[1:]).astype(OFFSET))
            id_file.write(part.doc_ids.astype(DOCUMENT_ID))
            doc_count, token_count = doc_count + len(part), token_count + len(
                part.tokens
            )
    return pa.RecordBatch.from_pylist(
        [{"name": name, "documents": doc_count, "tokens": token_count}]
    )


def _iter_document_batches(shard: Shard, base: int) -> Iterator[pa.RecordBatch]:
    null_ids = pa.nulls(len(shard) - len(shard.doc_ids), pa.int64())
    doc_ids = pa.concat_arrays([pa.array(shard.doc_ids), null_ids])
    offsets, start = shard.offsets.astype(np.int64), 0
    while start < len(shard):
        end = min(
            np.searchsorted(offsets, offsets[start] + TOKENS_PER_READ), len(shard)
        )
        bounds = offsets[start : end + 1]
        ids = shard.tokens[bounds[0] : bounds[-1]].astype(TOKEN_ID_DTYPE)
        packed = Texts(
            ids.tobytes(), (bounds - bounds[0]) * TOKEN_ID_DTYPE.itemsize
        ).to_arrow()
        columns = [doc_ids[start:end], base + bounds[:-1], np.diff(bounds), packed]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "packed_ids"])
        start = end


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    uri = urlparse(directory)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), (
            unquote(uri.path) if uri.scheme else directory
        )
    return fs.FileSystem.from_uri(directory.replace("s3a://", "s3://", 1))
