"""Score texts with an n-gram model using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates
of each order. Weights depend on a *bucket*: the length of the longest context seen in training
and the log2 bin of its count. They are fitted by expectation-maximisation on a held-out tenth of
the training documents, whose counts are excluded ("deleted") for fitting. Scoring uses all counts.

No n-grams are pruned, and the model is never collected on a single node. N-grams are keyed by
64-bit hashes, and each block of documents receives counts only for the n-grams it contains.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from lotline.llm.blocks import (
    BLOCK_BYTES,
    map_blocks_with_messages,
    materialize_and_free_shuffles,
    store_blocks,
    count_keys,
    lookup_key_counts,
)
from lotline.llm.texts import Texts, mix64
from lotline.operators.reshape import union_with_labels, union_all

MAX_ORDER = 5
FOLDS = 10
COUNT_CLASSES = 64

# End-of-text and start-of-text sentinels. A real word is never empty or a space.
END = xxh3_64_intdigest(b"")
START = xxh3_64_intdigest(b" ")

# Held-out tokens are grouped by their estimates, quantized to powers of sqrt(2) below the largest.
LEVEL_BITS = 6
ZERO_LEVEL = 2**LEVEL_BITS - 1
MAX_ITERATIONS, TOLERANCE = 500, 1e-7

SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


class TrainingStats(NamedTuple):
    """Document count, token count and vocabulary size of the training set."""

    texts: int
    tokens: int
    vocabulary: int


def score_texts(
    docs: DataFrame, training: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where `training` is true, then score every row.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Null or empty
    text has only the end token. Returns `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen
    in training), `train_tokens`, and two log10 probabilities: the model's `score` and an add-one
    smoothed unigram `base_score`. Rows are not deduplicated. With no training rows all scores
    are 0, since the vocabulary then contains only the unknown token.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be 1 to {MAX_ORDER}")
    training = coalesce(training, lit(False))
    is_holdout = training & (pmod(xxhash64("doc_id", "text"), lit(FOLDS)) == 0)
    input_df = docs.select(col("doc_id").cast("long"), "text", training, is_holdout)
    input_df = input_df.toDF("doc_id", "text", "training", "deleted")
    stats_schema = "deleted boolean, texts long, tokens long, words long, size long"
    blocks = store_blocks(input_df, _tokenize, stats_schema, block_bytes)
    totals = _sum_block_stats(blocks)

    # Count one order at a time so that only one order's n-grams are on disk at once.
    counts = {
        str(n): count_keys(
            blocks,
            partial(_get_ngram_occurrences, n),
            totals["size" if n > 1 else "words"],
        )
        for n in range(order, 0, -1)
    }
    vocabulary_size = counts["1"].agg(F.sum("distinct")).first()[0] or 0
    training_stats = TrainingStats(totals["texts"], totals["tokens"], vocabulary_size)
    replies = union_with_labels(counts, "part")
    weights = _learn_weights(blocks.filter("deleted"), replies, training_stats, order)
    score_fn = partial(_score_block, training_stats, weights, order)
    return map_blocks_with_messages(
        blocks, replies, score_fn, f"doc_id long, training boolean, {SCORES_SCHEMA}"
    )


def fit_mixture_weights(estimates: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Fit a mixture weight per column of `estimates` by EM, using `tokens` as row frequencies.

    Each column gets a pseudocount of one so that no weight is ever zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(MAX_ITERATIONS):
        expected_counts = weights * ((tokens / (estimates @ weights)) @ estimates) + 1
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if abs(weights - prev_weights).max() < TOLERANCE:
            break
    return weights


def _tokenize(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, dict]]:
    """Tokenize a batch into word hashes, with separate blocks for held-out and other documents."""
    for is_holdout in pc.unique(batch["deleted"]):
        rows = batch.filter(pc.equal(batch["deleted"], is_holdout))
        texts = Texts.of(rows["text"]).lower()
        words = texts.words()
        vocabulary, word_indices = texts.vocabulary(words)
        hashes = np.array(
            [*map(xxh3_64_intdigest, vocabulary.to_pylist()), END], np.uint64
        )
        token_indices = np.insert(word_indices, words.offsets[1:], len(vocabulary))
        offsets = words.offsets + np.arange(len(rows) + 1)
        tokens = pa.ListArray.from_arrays(
            offsets, pa.DictionaryArray.from_arrays(token_indices, hashes)
        )
        training_lengths = np.diff(offsets)[
            rows["training"].to_numpy(zero_copy_only=False)
        ]
        stats = {"texts": len(training_lengths), "tokens": int(training_lengths.sum())}
        stats = {
            "deleted": is_holdout.as_py(),
            **stats,
            "words": len(hashes),
            "size": len(token_indices),
        }
        yield rows.select(["doc_id", "training"]).append_column("tokens", tokens), stats


def _sum_block_stats(blocks: DataFrame) -> dict[str, int]:
    names = ("texts", "tokens", "words", "size")
    sums = blocks.agg(*map(F.sum, names)).first()
    return {name: total or 0 for name, total in zip(names, sums, strict=True)}


def _get_doc_start_offsets(content: pa.RecordBatch) -> np.ndarray:
    return content["tokens"].offsets.to_numpy()[:-1]


def _hash_ngrams(content: pa.RecordBatch, order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, for n from 1 to `order`."""
    ngram_hashes = [content["tokens"].values.dictionary_decode().to_numpy()]
    for _ in range(order - 1):
        context_hashes = np.roll(ngram_hashes[-1], 1)
        context_hashes[_get_doc_start_offsets(content)] = START
        ngram_hashes.append(mix64(context_hashes) + ngram_hashes[0])
    return ngram_hashes


def _get_ngram_occurrences(
    n: int, content: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    is_training = content["training"].to_numpy(zero_copy_only=False)
    return _hash_ngrams(content, n)[-1], np.repeat(
        is_training, content["tokens"].value_lengths()
    )


def _lookup_ngram_counts(
    ngram_hashes: list[np.ndarray], replies: pa.Table
) -> list[np.ndarray]:
    return [
        lookup_key_counts(keys, _part(replies, str(n)))
        for n, keys in enumerate(ngram_hashes, start=1)
    ]


def _part(replies: pa.Table, name: str) -> pa.Table:
    return replies.filter(pc.equal(replies["part"], name))


def _estimate_probabilities(
    counts: list[np.ndarray], doc_starts: np.ndarray, trained: TrainingStats
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under the uniform model and each order."""
    n_tokens = len(counts[0])
    bucket = np.zeros(n_tokens, np.int32)
    estimates = [np.full(n_tokens, 1 / (trained.vocabulary + 1))]
    context_counts = np.full(n_tokens, trained.tokens)
    for n, ngram_counts in enumerate(counts, start=1):
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        bucket = np.where(
            context_counts > 0, n * COUNT_CLASSES + np.frexp(context_counts)[1], bucket
        )
        # Every word is followed by a token, so an n-gram's context count equals its own count.
        context_counts = np.roll(ngram_counts, 1)
        context_counts[doc_starts] = trained.texts
    return bucket, estimates


def _learn_weights(
    held: DataFrame, replies: DataFrame, trained: TrainingStats, order: int
) -> np.ndarray:
    """Fit weights per bucket. Buckets with no held-out tokens use the nearest of the same order."""
    holdout_totals = _sum_block_stats(held)
    retained_stats = TrainingStats(
        trained.texts - holdout_totals["texts"],
        trained.tokens - holdout_totals["tokens"],
        trained.vocabulary,
    )

    def hash_all_orders(content: pa.RecordBatch) -> tuple[np.ndarray, None]:
        return np.concatenate(_hash_ngrams(content, order)), None

    holdout_counts = count_keys(
        held, hash_all_orders, order * holdout_totals["size"]
    ).withColumn("part", lit("deleted"))
    combined_counts = union_all(
        [replies.join(held.select("block"), "block", "left_semi"), holdout_counts]
    )
    count_fn = partial(_count_events, retained_stats, order)
    events = map_blocks_with_messages(
        held, combined_counts, count_fn, "bucket long, levels long, tokens long"
    )
    events = events.groupBy("bucket", "levels").agg(F.sum("tokens").alias("tokens"))
    weights_df = events.groupBy("bucket").applyInArrow(
        _fit_bucket_weights, "bucket long, weights array<double>"
    )
    weights_by_bucket = dict(
        sorted(materialize_and_free_shuffles(weights_df).collect())
    )

    weights = np.zeros(((order + 1) * COUNT_CLASSES, order + 1))
    for bucket, row in enumerate(weights):
        bucket_order = bucket // COUNT_CLASSES
        same_order_buckets = [
            other
            for other in weights_by_bucket
            if other // COUNT_CLASSES == bucket_order
        ]
        nearest_bucket = min(
            same_order_buckets, key=lambda other: abs(other - bucket), default=None
        )
        row[: bucket_order + 1] = weights_by_bucket.get(
            nearest_bucket, 1 / (bucket_order + 1)
        )
    return weights


def _count_events(
    rest: TrainingStats,
    order: int,
    _block: int,
    content: pa.RecordBatch,
    replies: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Count a held-out block's tokens by bucket and quantized estimates from the retained data."""
    ngram_hashes = _hash_ngrams(content, order)
    holdout_counts = lookup_key_counts(
        np.concatenate(ngram_hashes), _part(replies, "deleted")
    ).reshape(order, -1)
    bucket, estimates = _estimate_probabilities(
        list(_lookup_ngram_counts(ngram_hashes, replies) - holdout_counts),
        _get_doc_start_offsets(content),
        rest,
    )
    event_keys = bucket.astype(np.int64)
    max_estimate = np.max(estimates, axis=0)
    for estimate in reversed(estimates):
        level = np.rint(
            -2
            * np.log2(np.maximum(estimate / max_estimate, 2 ** (0.5 - ZERO_LEVEL / 2)))
        )
        event_keys = event_keys << LEVEL_BITS | np.where(
            estimate > 0, level.astype(np.int64), ZERO_LEVEL
        )
    event_keys, token_counts = np.unique(event_keys, return_counts=True)
    bucket, levels = np.divmod(event_keys, 1 << LEVEL_BITS * len(estimates))
    yield pa.record_batch({"bucket": bucket, "levels": levels, "tokens": token_counts})


def _fit_bucket_weights(events: pa.Table) -> pa.Table:
    """Fit one bucket's weights. Quantization bounds the row count regardless of holdout size."""
    events, bucket = events.sort_by("levels"), events["bucket"][0].as_py()
    shifts = LEVEL_BITS * np.arange(bucket // COUNT_CLASSES + 1)
    levels = events["levels"].to_numpy()[:, None] >> shifts & ZERO_LEVEL
    estimates = np.where(levels == ZERO_LEVEL, 0, 2 ** (-levels / 2))
    weights = fit_mixture_weights(estimates, events["tokens"].to_numpy())
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_block(
    trained: TrainingStats,
    weights: np.ndarray,
    order: int,
    _block: int,
    content: pa.RecordBatch,
    replies: pa.Table,
) -> Iterator[pa.RecordBatch]:
    doc_starts = _get_doc_start_offsets(content)
    counts = _lookup_ngram_counts(_hash_ngrams(content, order), replies)
    bucket, estimates = _estimate_probabilities(counts, doc_starts, trained)
    interpolated_probs = sum(
        weight[bucket] * estimate
        for weight, estimate in zip(weights.T, estimates, strict=True)
    )
    add_one_probs = (counts[0] + 1) / (trained.tokens + trained.vocabulary + 1)
    yield pa.record_batch(
        {
            "doc_id": content["doc_id"],
            "training": content["training"],
            "n_tokens": content["tokens"].value_lengths().cast(pa.int64()),
            "n_known": np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(content), trained.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), doc_starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), doc_starts),
        }
    )
