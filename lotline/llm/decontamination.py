"""Detect and remove passages of training text that overlap with benchmark items.

Texts are compared by word: a run of ASCII letters, digits or non-ASCII characters, with A-Z
lowercased. Each executor builds a suffix automaton of the items and streams its documents'
words through it, so the corpus is read once and never shuffled.

A match is a *leak* if it spans at least `min_words` words or `min_coverage` of an item's words.
Items have columns `item_id` and `text`. Items with no words never match, items with a null id
match but are not reported, and reported ids are deduplicated.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lotline.llm.suffix_automaton import SuffixAutomaton
from lotline.llm.texts import Texts, WordSpans, find_run_indices
from lotline.llm.workers import cached_per_worker, apply_text_udf
from lotline.operators.reshape import unique_column_name
from lotline.sources.scratch import materialize

WORD_BYTES = (string.digits + string.ascii_lowercase).encode() + bytes(
    range(0x80, 0x100)
)

# Approximate bytes of item text per automaton. An automaton needs about 100x this much memory.
ITEM_BYTES_PER_PASS = 4 << 20

SPAN_FIELDS = ("first_word", "end_word", "start", "end")
SPAN_TYPE = pa.struct([(name, pa.int64()) for name in SPAN_FIELDS])
MATCHES_SCHEMA = (
    "n_words long, item_ids array<string>, "
    f"spans array<struct<{', '.join(f'{name}: long' for name in SPAN_FIELDS)}>>"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Add `n_words` (word count), `n_hit` (leaked word count) and the matched `item_ids`.

    Item ids are sorted as strings. Null text has zero words. A benchmark whose text exceeds
    `item_bytes_per_pass` is matched in multiple passes, with the same result.
    """
    matched_df, matches_col = _with_matches(
        docs, items, min_words, min_coverage, item_bytes_per_pass
    )
    n_words = col(matches_col)["n_words"]
    spans = col(matches_col)["spans"]
    gaps = _gaps_between_spans(spans["first_word"], spans["end_word"], n_words)
    n_hit = aggregate(gaps, n_words, lambda acc, gap: acc - gap["size"])
    item_ids = sort_array(col(matches_col)["item_ids"])
    return matched_df.withColumns(
        {"n_words": n_words, "n_hit": n_hit, "item_ids": item_ids}
    ).drop(matches_col)


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Remove each leak from `text`, first word through last, preserving all rows and columns.

    Leaks are detected on the original input only. All other text, including nulls, is unchanged.
    """
    matched_df, matches_col = _with_matches(
        docs, items, min_words, min_coverage, item_bytes_per_pass
    )
    text = col("text")
    spans = col(matches_col)["spans"]
    gaps = _gaps_between_spans(spans["start"], spans["end"], octet_length(text))

    def strip_leaks(text_bytes: Column) -> Column:
        segments = transform(
            gaps, lambda gap: substring(text_bytes, gap["start"] + 1, gap["size"])
        )
        return array_join(segments.cast("array<string>"), "")

    # Bind the text as a lambda argument so it is cast to binary once rather than once per gap.
    cleaned_text = transform(array(text.cast("binary")), strip_leaks)[0]
    return matched_df.withColumn(
        "text", when(size(spans) > 0, cleaned_text).otherwise(text)
    ).drop(matches_col)


class LeakFinder:
    """Computes the word count, matched item ids and leak spans for each text."""

    def __init__(
        self,
        items: tuple[tuple[str | None, bytes], ...],
        min_words: int,
        min_coverage: float,
    ):
        texts = Texts.of(pa.array([text for _, text in items], pa.binary())).lower()
        words = texts.words(WORD_BYTES)
        self._vocabulary, tokens = texts.vocabulary(words)
        sequences = [part.tolist() for part in np.split(tokens, words.offsets[1:])[:-1]]
        self._automaton = SuffixAutomaton(sequences)
        # Index item ids by the (state, length) of each of their minimum-length leaks.
        self._items: dict[tuple[int, int], set[str | None]] = defaultdict(set)
        for (item_id, _), sequence in zip(items, sequences, strict=True):
            min_length = max(
                1, min(min_words, ceil(round(min_coverage * len(sequence), 9)))
            )
            for state, length in self._automaton.matches(sequence, min_length):
                if length == min_length:
                    self._items[state, length].add(item_id)
        self._lengths = sorted({length for _, length in self._items}, reverse=True) or [
            min_words
        ]

    def __call__(self, texts: Texts) -> pa.Array:
        texts = texts.lower()
        words = texts.words(WORD_BYTES)
        spans = [[] for _ in range(len(texts))]
        leak_keys = [set() for _ in range(len(texts))]
        for text_idx, first_word, tokens in self._known_runs(texts, words):
            word_offset = words.offsets[text_idx]
            starts = words.starts[word_offset:]
            ends = words.ends[word_offset:]
            byte_offset = texts.offsets[text_idx]
            for end, state, length in self._leaks(tokens, first_word - word_offset):
                leak_keys[text_idx].add((state, length))
                start = end - length
                while spans[text_idx] and spans[text_idx][-1][1] >= start:
                    start = min(start, spans[text_idx].pop()[0])
                spans[text_idx].append(
                    (
                        start,
                        end,
                        starts[start] - byte_offset,
                        ends[end - 1] - byte_offset,
                    )
                )
        item_ids = [
            list(set().union(*map(self._items.get, keys)) - {None})
            for keys in leak_keys
        ]
        columns = {
            "n_words": np.diff(words.offsets),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "spans": pa.array(spans, pa.list_(SPAN_TYPE)),
        }
        return pa.record_batch(columns).to_struct_array()

    def _known_runs(
        self, texts: Texts, words: WordSpans
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield in-vocabulary runs long enough to hold a leak; no match spans an unknown word."""
        batch_vocabulary, word_indices = texts.vocabulary(words)
        tokens = (
            pc.index_in(batch_vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[word_indices]
        )
        runs = Texts((tokens >= 0).tobytes(), words.offsets).words(bytes([True]))
        meets_min_length = runs.ends - runs.starts >= self._lengths[-1]
        starts = runs.starts[meets_min_length]
        ends = runs.ends[meets_min_length]
        for text_idx, start, end in np.column_stack(
            (find_run_indices(words.offsets, starts), starts, ends)
        ):
            yield text_idx, int(start), tokens[start:end].tolist()

    def _leaks(
        self, tokens: list[int], first_word: int
    ) -> Iterator[tuple[int, int, int]]:
        matches = self._automaton.matches(tokens, self._lengths[0])
        for end, (state, match_length) in enumerate(matches, start=first_word + 1):
            for length in self._lengths:
                if length <= match_length:
                    state = self._automaton.shortened(state, length)
                    if (state, length) in self._items:
                        yield end, state, length


def _with_matches(
    docs: DataFrame,
    items: DataFrame,
    min_words: int,
    min_coverage: float,
    bytes_per_pass: int,
) -> tuple[DataFrame, str]:
    """Add a column of benchmark matches, returning the DataFrame and the new column's name."""
    items = items.select(col("item_id").cast("string"), col("text").cast("binary"))
    items = items.filter(F.length("text") > 0).distinct()
    n_passes = ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / bytes_per_pass
    )
    matches_col = unique_column_name(docs, "matches")
    for pass_idx in range(n_passes):
        pass_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_passes)) == pass_idx
        )
        item_pairs = tuple(
            (item_id, bytes(text)) for item_id, text in pass_items.collect()
        )
        finder = cached_per_worker(LeakFinder, item_pairs, min_words, min_coverage)
        matches = apply_text_udf(col("text"), MATCHES_SCHEMA, finder)
        if pass_idx:
            docs = materialize(docs)
            prev_matches = col(matches_col)
            matches = struct(
                prev_matches["n_words"].alias("n_words"),
                array_union(prev_matches["item_ids"], matches["item_ids"]).alias(
                    "item_ids"
                ),
                concat(prev_matches["spans"], matches["spans"]).alias("spans"),
            )
        docs = docs.withColumn(matches_col, matches)
    return docs, matches_col


def _gaps_between_spans(starts: Column, ends: Column, total_length: Column) -> Column:
    """Return the `start` and `size` of each gap. Spans may overlap, and gaps may be empty."""

    def build_gap(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), greatest(end - start, lit(0)).alias("size"))

    gap_starts = sort_array(ends)
    gap_ends = sort_array(starts)
    return zip_with(
        array_prepend(gap_starts, 0), array_append(gap_ends, total_length), build_gap
    )
