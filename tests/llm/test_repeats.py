"""Suffix array deduplication matches a brute-force lookup of every byte window."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.llm import jobs, repeats
from lotline.llm.repeats import find_repeats, remove_repeats
from lotline.llm.suffixes import Windows, multikey_quicksort
from lotline.llm.texts import Texts, sizes_to_offsets
from tests.llm.samples import (
    documents,
    sort_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from tests.support.datasets import sorted_values, values


def find_repeats_brute_force(docs, window_size):
    """Yield each document's ID, duplicate spans and remaining bytes."""
    rows = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_ranks = {}
    for rank, data in sorted(rows):
        for start in range(len(data) - window_size + 1):
            min_ranks.setdefault(data[start : start + window_size], rank)
    for (doc_id, _), (rank, data) in zip(docs, rows, strict=True):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if min_ranks[data[start : start + window_size]] < rank:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining


def find_repeats_with_spark(spark, docs, window_size, **options):
    rows = values(find_repeats(documents(spark, docs), window_size, **options))
    return sort_rows(
        (doc_id, [tuple(s.values()) for s in spans], remaining)
        for doc_id, spans, remaining in rows
    )


def test_job_matches_brute_force(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, remaining in find_repeats_brute_force(docs, 50):
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, len(remaining) + num_removed, num_removed, len(spans), digest)
        )
    assert sorted_values(jobs.repeated_passages(spark, corpus_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("size, letters", [(10, "abc"), (17, "ab"), (50, "ab\0é")])
def test_random_shared_substrings_match_brute_force(spark, size, letters):
    rng = random.Random(size)
    source = "".join(rng.choices(letters, k=40 * size))

    def generate_fragment() -> str:
        start = rng.randrange(len(source))
        suffix = "".join(rng.choices(letters, k=rng.randrange(size)))
        return source[start : start + rng.randrange(size - 8, size + 8)] + suffix

    docs = [
        (rng.randrange(200), "".join(generate_fragment() for _ in range(i % 7)))
        for i in range(400)
    ]
    assert find_repeats_with_spark(spark, docs, size, block_bytes=3000) == sort_rows(
        find_repeats_brute_force(docs, size)
    )


def test_skewed_passage_is_distributed_and_compared_across_buckets(
    spark, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": 40})
    passage = generate_text(1, 8)[:52]
    window_counts = []
    docs = [
        (i, generate_text(i, 1)[:2] + passage + generate_text(i, 2)[-2:])
        for i in range(1500)
    ]
    original_across_boundaries = repeats._across_boundaries

    def spy_across_boundaries(findings_df):
        window_counts.append(
            findings_df.filter("window IS NOT NULL").groupBy("window").count()
        )
        return original_across_boundaries(findings_df)

    monkeypatch.setattr(repeats, "_across_boundaries", spy_across_boundaries)
    assert find_repeats_with_spark(spark, docs, 50) == sort_rows(
        find_repeats_brute_force(docs, 50)
    )
    assert window_counts[0].agg(F.max("count")).first()[0] >= 4


def test_removal_preserves_other_columns_nulls_and_multibyte_characters(spark):
    shared = "x" + generate_text(1, 12) + "x"
    texts = [f"ä{shared}é", f"first Ĥ{shared}è last", None, "", generate_text(2, 30)]
    docs_df = add_conflicting_columns(
        documents(spark, enumerate(texts)), "spans", "block", "content", "size"
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [texts[0], "first Ĥè last", *texts[2:]]
    assert sorted_values(cleaned_df) == [
        (*row, *docs_df.columns[2:]) for row in enumerate(expected)
    ]


@pytest.mark.parametrize("size", [10, 11, 50, 500])
def test_every_window_has_one_content_defined_anchor(size):
    rng = random.Random(size)
    text = bytes(rng.choices(b"ab", k=70_000))
    parts = [text, b"", b"short", text[777:], b"a" * 600]
    texts = Texts(b"".join(parts), sizes_to_offsets(list(map(len, parts))))
    windows = Windows(size)
    anchor_offsets, starts = {}, []
    for anchor, first, last in zip(
        *(array.tolist() for array in windows.anchors(texts)), strict=True
    ):
        for start in range(first, last + 1):
            window = texts.data[start : start + size]
            assert anchor_offsets.setdefault(window, anchor - start) == anchor - start
            starts.append(start)
    assert set(anchor_offsets.values()) <= set(range(windows.reach))
    bounds = zip(texts.offsets, texts.offsets[1:], strict=False)
    assert starts == [
        start for low, high in bounds for start in range(low, high - size + 1)
    ]


@pytest.mark.parametrize("rows, width", [(0, 5), (1, 8), (500, 3), (3000, 20)])
def test_multikey_quicksort_sorts_and_finds_runs(rows, width):
    strings = np.random.default_rng(rows).choice([0, 255], (rows, width), p=[0.9, 0.1])
    order, run_starts = multikey_quicksort(strings.astype(np.uint8))
    ordered = strings[order].tolist()
    assert sorted(order) == list(range(rows)) and ordered == sorted(ordered)
    assert run_starts.tolist() == [
        i for i in range(rows) if not i or ordered[i] != ordered[i - 1]
    ]
