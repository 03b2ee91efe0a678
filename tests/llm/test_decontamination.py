"""Test benchmark decontamination against a brute-force n-gram search."""

import math
import random
from pathlib import Path

import duckdb
import pytest

from lotline.llm import jobs
from lotline.llm.decontamination import find_leaks, remove_leaks
from lotline.llm.suffix_automaton import SuffixAutomaton
from lotline.operators.reshape import create_local_dataframe
from lotline.specs import build_spec_sql
from tests.llm.samples import (
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support.comparison import assert_same_rows, execute_sql
from tests.support.datasets import sorted_values


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def test_benchmark_overlap_matches_sql_spec(spark, corpus_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(corpus_dir, f"{table}.parquet"))
            ).create_view(table)
        expected = execute_sql(connection, build_spec_sql(jobs.benchmark_overlap))
    assert_same_rows(jobs.benchmark_overlap(spark, corpus_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "coverage, bytes_per_pass", [(1.0, 10_000), (1.0, 150), (0.5, 10_000)]
)
def test_find_leaks_matches_brute_force_for_overlapping_items(
    spark, coverage, bytes_per_pass
):
    rng = random.Random(3)
    items = [(i, "".join(rng.choices("abc", k=rng.randint(3, 14)))) for i in range(25)]
    docs = [
        (i, "".join(rng.choices("aaabbbcccx", k=rng.randrange(60)))) for i in range(150)
    ]
    expected = []
    for doc_id, text in docs:
        matched_positions, leaked_ids = set(), set()
        for item_id, item in items:
            window_size = min(6, math.ceil(coverage * len(item)))
            for start in range(len(text) - window_size + 1):
                if text[start : start + window_size] in item:
                    matched_positions.update(range(start, start + window_size))
                    leaked_ids.add(str(item_id))
        expected.append((doc_id, len(text), len(matched_positions), sorted(leaked_ids)))

    spaced_docs, spaced_items = (
        [(row_id, " ".join(chars)) for row_id, chars in rows] for rows in (docs, items)
    )
    docs_df = add_conflicting_columns(documents(spark, spaced_docs), "matches", "n_hit")
    leaks_df = find_leaks(
        docs_df, benchmark(spark, spaced_items), 6, coverage, bytes_per_pass
    )
    assert sorted_values(
        leaks_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sort_rows(expected)


@pytest.mark.parametrize("bytes_per_pass", [10_000, 100])
def test_removes_only_leaked_spans(spark, bytes_per_pass):
    words = generate_text(1, 24).split()
    items = [(1, " ".join(words[:15])), (2, " ".join(words[8:])), (3, "Short Item")]
    partial_match = " ".join(words[:9])
    contaminated_text = f"Ünï: {', '.join(words)}. Mitté short\nITEM; énd"
    texts = [f"{partial_match} breaks", None, "", contaminated_text, "short item"]
    docs_df = add_conflicting_columns(
        documents(spark, enumerate(texts), partitions=1), "matches", "spans"
    )
    cleaned_df = remove_leaks(
        docs_df, benchmark(spark, items), item_bytes_per_pass=bytes_per_pass
    )
    expected = [*texts[:3], "Ünï: . Mitté ; énd", ""]
    assert sorted_values(cleaned_df) == [
        (*row, *docs_df.columns[2:]) for row in enumerate(expected)
    ]


def test_empty_benchmark_yields_no_leaks(spark):
    leaks_df = find_leaks(documents(spark, [(1, "some words")]), benchmark(spark, []))
    assert sorted_values(leaks_df, "n_words", "n_hit", "item_ids") == [(2, 0, [])]


@pytest.mark.parametrize("seed", range(20))
def test_suffix_automaton_tracks_longest_match(seed):
    rng = random.Random(seed)
    items = [bytes(rng.choices(range(3), k=rng.randrange(25))) for _ in range(6)]
    text = bytes(rng.choices(range(3), k=200))
    match_lengths = [
        length for _, length in SuffixAutomaton(items).matches(text, longest=7)
    ]
    for end, length in enumerate(match_lengths, start=1):
        sizes = range(min(end, 7) + 1)
        assert length == max(
            n for n in sizes if any(text[end - n : end] in item for item in items)
        )
