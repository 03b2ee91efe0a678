"""Near-duplicate detection using 64-bit SimHash fingerprints and multi-index hashing.

Fingerprints are split into segments. If two fingerprints are close, at least one segment differs
in very few bits, so probing a small Hamming ball around each segment finds every close pair.
Candidates are then verified against the full Hamming distance. See Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012).

Fingerprints are deduplicated before the search. Skewed index cells are split into tiles across
tasks, and each task emits a spanning forest of its matches instead of every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, repeat
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from lotline.functions.literals import array_literal
from lotline.llm.blocks import group_by_destination
from lotline.llm.texts import Texts
from lotline.llm.workers import apply_text_udf, ship_library
from lotline.operators.components import connected_components
from lotline.operators.reshape import pin, union_all
from lotline.operators.skew import join_materialized, lookup_join
from lotline.session import get_bucket_count
from lotline.sources.scratch import materialize

BITS = 64
SEED = 42

SHINGLE_BATCH_SIZE = 1 << 16
ROWS_PER_TILE = 2048
ROWS_PER_BUCKET = 1 << 19


class Segment(NamedTuple):
    """A slice of `width` fingerprint bits at offset `shift`, searched within Hamming `radius`."""

    shift: int
    width: int
    radius: int

    @property
    def ball(self) -> list[int]:
        """The XOR masks of the Hamming ball: all masks with at most `radius` bits set."""
        bits = [1 << bit for bit in range(self.width)]
        return [
            sum(combo)
            for size in range(self.radius + 1)
            for combo in combinations(bits, size)
        ]


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a signed long: the bitwise majority of its shingles' XXH64.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than `shingle_words`
    forms a single shingle. Null texts and texts without words hash to 0.
    """
    return apply_text_udf(text, "long", partial(_compute_fingerprints, shingle_words))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Rows are connected if their fingerprints differ in at most `max_distance` bits, so all texts
    without words share a component. Rows with a null id are matched like any other, and a
    component containing only such rows has a null `component_id`.
    """
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed_docs = materialize(docs.select("doc_id", simhash))
    clusters = _cluster_fingerprints(hashed_docs, "doc_id", max_distance)
    min_ids = clusters.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    join = partial(lookup_join, row_count=hashed_docs.count())
    components = join(
        clusters.drop("doc_id"), min_ids, ["group"], spread_by=["fingerprint"]
    )
    result = join(hashed_docs, components, ["fingerprint"], spread_by=["doc_id"])
    return result.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per `find_near_duplicates` component.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    row_key = struct(col("doc_id").isNull(), "doc_id", xxhash64("text")).alias(
        "identity"
    )
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    clusters = _cluster_fingerprints(
        docs.select(row_key, simhash), "identity", max_distance
    )
    markers = (
        clusters.groupBy("group").agg(F.min("identity").alias("identity")).drop("group")
    )
    rows = docs.select(row_key, struct("*").alias("row"))
    combined = union_all([markers, rows]).withColumn("is_ticket", isnull("row"))

    # Keep the first row after each marker (`is_ticket`). Unlike a join followed by ranking, this
    # shuffles the texts once, and Spark sends only two copies per task of a heavily duplicated row.
    window = Window.partitionBy("identity").orderBy(desc("is_ticket"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = combined.withColumns(
        {
            "place": row_number().over(window),
            "admitted": F.max("is_ticket").over(window),
        }
    )
    return ranked.filter("place = 2 AND admitted").select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_count: int | None = None,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return edges (`one`, `other`) that span each cluster of distinct `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    `segment_count` and `rows_per_tile` affect performance but not the components.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be 0 to {BITS - 1}")
    spark = fingerprints.sparkSession
    row_count = fingerprints.count()
    ship_library(spark)
    segments = list(
        _build_segments(
            max_distance,
            segment_count or _choose_segment_count(max_distance, row_count),
        )
    )
    entries = union_all(
        _build_index_entries(fingerprints, segment) for segment in segments
    )
    tiles = _assign_tiles(entries, rows_per_tile)

    probe_count = row_count * sum(len(segment.ball) for segment in segments)
    bucket_count = max(get_bucket_count(spark), ceil(probe_count / ROWS_PER_BUCKET))

    def find_edges(rows: pa.Table) -> pa.Table:
        return _find_spanning_edges(rows, max_distance)

    bucketed = tiles.withColumn("bucket", pmod("tile", lit(bucket_count)))
    return group_by_destination(bucketed, "bucket", bucket_count).applyInArrow(
        find_edges, "one long, other long"
    )


def _compute_fingerprints(shingle_words: int, texts: Texts) -> pa.Array:
    fingerprints = np.zeros((len(texts), BITS // 8), np.uint8)
    for row, text in enumerate(texts.lower()):
        words = text.split()
        size = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(size)), strict=False)
        )
        votes = np.zeros(BITS, np.int64)
        for hashes in batched(
            map(xxh64_digest, shingles, repeat(SEED)), SHINGLE_BATCH_SIZE
        ):
            bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
                -1, BITS
            )
            votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
        fingerprints[row] = np.packbits(votes > 0)
    return pa.array(fingerprints.view(">i8").ravel().astype(np.int64))


def _cluster_fingerprints(df: DataFrame, id_col: str, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its cluster (`group`) and minimum `id_col` value."""
    distinct = materialize(df.groupBy("fingerprint").agg(F.min(id_col).alias(id_col)))
    edges = find_hamming_edges(distinct.select("fingerprint"), max_distance)
    components = connected_components(edges, "one", "other").toDF(
        "fingerprint", "group"
    )
    joined = distinct.join(components, "fingerprint", "left")
    return joined.withColumn("group", coalesce("group", "fingerprint"))


def _choose_segment_count(max_distance: int, row_count: int) -> int:
    """Target about log2(row_count) bits per segment to limit collisions, with radii of 1 or 2."""
    target = round(BITS / log2(row_count + 2))
    return max(
        2, ceil((max_distance + 1) / 3), min(target, ceil((max_distance + 1) / 2))
    )


def _build_segments(max_distance: int, count: int) -> Iterator[Segment]:
    """Yield the segments and their search radii.

    Exceeding every radius takes `max_distance + 1` differing bits, so no close pair is missed.
    """
    for i in range(min(count, max_distance + 1)):
        shift, end = (-(-BITS * boundary // count) for boundary in (i, i + 1))
        yield Segment(shift, end - shift, radius=(max_distance - i) // count)


def _build_index_entries(fingerprints: DataFrame, segment: Segment) -> DataFrame:
    """Map each fingerprint to its own `cell` (`stored`) and the lower cells in its Hamming ball."""
    key = shiftrightunsigned("fingerprint", segment.shift).bitwiseAND(
        (1 << segment.width) - 1
    )
    probe = key.bitwiseXOR(col("mask"))
    exploded = fingerprints.withColumn(
        "mask", explode(array_literal(segment.ball, "long"))
    )
    cell = (probe * BITS + segment.shift).alias("cell")
    return exploded.filter(probe <= key).select(
        cell, "fingerprint", (probe == key).alias("stored")
    )


def _assign_tiles(entries: DataFrame, rows_per_tile: int) -> DataFrame:
    """Split cells into tiles so that each (probe, stored row) pair of a cell shares one tile.

    Returns the columns `tile`, `fingerprint` and `stored`.
    """
    grid_sizes = entries.groupBy("cell").agg(
        F.ceil(count_if("stored") / rows_per_tile).alias("across"),
        F.ceil(F.count("*") / rows_per_tile).alias("down"),
    )
    joined = join_materialized(
        entries, pin(grid_sizes.filter("down > 1")), ["cell"], "left"
    )
    joined = joined.fillna(1, ["across", "down"]).filter("across > 0")

    def tile_side(
        df: DataFrame, stored: bool, salt_col: str, replica_col: str
    ) -> DataFrame:
        df = df.withColumn(salt_col, pmod(xxhash64("fingerprint"), col(salt_col)))
        df = df.withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
        tile = xxhash64("cell", "across", "down").alias("tile")
        return df.select(tile, "fingerprint", lit(stored).alias("stored"))

    build_side = tile_side(
        joined.filter("stored"), True, salt_col="across", replica_col="down"
    )
    return build_side.union(
        tile_side(joined, False, salt_col="down", replica_col="across")
    )


def _find_spanning_edges(rows: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the fingerprints that match within each tile.

    Each iteration compares every remaining probe with the next stored row in its tile.
    """
    tiles = rows["tile"].to_numpy()
    stored = rows["stored"].to_numpy()
    hashes, node_ids = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True)
    order = np.argsort(tiles)
    build = order[stored[order]]
    probe = order[~stored[order]]
    pos, end = (
        np.searchsorted(tiles[build], tiles[probe], side) for side in ("left", "right")
    )
    probe_ids = node_ids[probe]
    build_ids = node_ids[build]
    bits = hashes.view(np.uint64)
    parent = np.arange(len(hashes))
    while (active := pos < end).any():
        probe_ids = probe_ids[active]
        pos = pos[active]
        end = end[active]
        is_match = (
            np.bitwise_count(bits[probe_ids] ^ bits[build_ids[pos]]) <= max_distance
        )
        _union_sets(parent, probe_ids[is_match], build_ids[pos[is_match]])
        pos += 1
    non_roots = np.flatnonzero(parent != np.arange(len(parent)))
    return pa.table(
        {"one": hashes[non_roots], "other": hashes[_find_roots(parent, non_roots)]}
    )


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parent[nodes] != nodes).any():
        parent[nodes] = parent[parent[nodes]]
        nodes = parent[nodes]
    return nodes
