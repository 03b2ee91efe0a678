"""SimHash fingerprints and near-duplicate groups match a brute-force pairwise reference."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from lotline.llm import jobs
from lotline.llm.simhash import drop_near_duplicates, fingerprint, find_hamming_edges
from lotline.operators.reshape import create_local_dataframe
from tests.llm.samples import (
    documents,
    sort_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from tests.support.datasets import sorted_values, values
from tests.support.plans import get_query_plan


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(fingerprints, edges):
    components = {value: frozenset([value]) for value in fingerprints}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_job_matches_brute_force(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    rows = [(doc_id, compute_reference_fingerprint(text)) for doc_id, text in docs]
    fingerprints = {value for _, value in rows}
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )
    expected = []
    for doc_id, value in rows:
        ids = [
            other_id
            for other_id, other_value in rows
            if other_value in components[value] and other_id is not None
        ]
        expected.append((doc_id, f"{value:016x}", min(ids, default=None)))
    assert sorted_values(jobs.near_duplicate_groups(spark, corpus_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "distance, segments, tile",
    [(4, None, 2048), (4, 3, 16), (4, 2, 2048), (7, None, 64), (0, None, 8)],
)
def test_hamming_edges_are_sparse_and_connect_all_close_pairs(
    spark, distance, segments, tile
):
    rng, fingerprints = random.Random(distance), set()

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(200):
        base = rng.getrandbits(64)
        fingerprints |= {base, flip_bits(base, distance), flip_bits(base, distance + 1)}
    fingerprints |= {flip_bits(2**64 - 1, rng.randint(1, 3)) for _ in range(300)}
    fingerprints = {value - 2**63 for value in fingerprints}
    df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = values(find_hamming_edges(df, distance, segments, tile).distinct())
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )
    assert len(edges) < 8 * len(fingerprints)


def test_keeps_one_unchanged_row_per_group(spark):
    long_text = generate_text(1, 3000)
    rows = [
        (7, long_text + " end"),
        (3, long_text),
        (9, long_text),
        (None, long_text),
        (4, None),
        (5, " "),
    ]
    rows += [(6, generate_text(2, 60))] * 3 + [
        (6, generate_text(3, 60)),
        (None, generate_text(4, 60)),
    ]
    conflicting_columns = (
        "identity",
        "place",
        "fingerprint",
        "group",
        "row",
        "is_ticket",
        "admitted",
    )
    docs_df = add_conflicting_columns(documents(spark, rows), *conflicting_columns)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, long_text), (4, None), *rows[-3:]]
    assert sorted_values(deduplicated_df) == sort_rows(
        (*row, *docs_df.columns[2:]) for row in expected
    )


def test_text_is_shuffled_once_after_map_side_deduplication(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs_df = create_local_dataframe(
        spark, [(1, "often")] * 50 + [(None, None)], "doc_id long, text string"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    text_nodes = [
        node
        for node in get_query_plan(deduplicated_df).split("\n\n")
        if re.search(r"\b(row|text)#", node)
    ]
    assert sum(") Exchange" in node for node in text_nodes) == 1
    assert any(
        ") WindowGroupLimit" in node and "Partial" in node for node in text_nodes
    )
    assert sorted_values(deduplicated_df) == [(None, None), (1, "often")]


def test_fingerprint_matches_reference_across_shingle_batches(spark):
    text = generate_text(5, 70_000)
    ((actual,),) = values(
        documents(spark, [(1, text)]).select(fingerprint(col("text")))
    )
    assert actual % 2**64 == compute_reference_fingerprint(text)
