"""Test n-gram scores against pure Python counts, and the mixture model on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lotline.llm import jobs, language_model
from lotline.llm.language_model import COUNT_CLASSES, fit_mixture_weights, score_texts
from tests.llm.samples import documents, sort_rows, read_rows, add_conflicting_columns
from tests.support.datasets import sorted_values


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def extract_trigrams(text):
    tokens = [None, None, *tokenize(text)]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


def generate_markov_text(rng):
    """Generate 20 words from a noisy second-order Markov chain."""
    words = rng.choices(range(20), k=2)
    while len(words) < 20:
        words.append(sum(words[-2:]) % 20 if rng.random() < 0.8 else rng.randrange(25))
    return " ".join(f"W{word}" for word in words)


def test_language_model_scores_match_python_reference(spark, corpus_dir):
    docs = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2,
            tokenize(text),
        )
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    counts = Counter(
        token for _, is_holdout, tokens in docs if not is_holdout for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, is_holdout, tokens in docs:
        baseline_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        expected.append(
            (doc_id, is_holdout, len(tokens), in_vocab_count, total, baseline_score)
        )

    rows = sorted_values(jobs.language_model_scores(spark, corpus_dir))
    assert [row[:5] for row in rows] == [row[:5] for row in sort_rows(expected)]
    assert [row[5] for row in rows] == pytest.approx(
        [row[5] for row in sort_rows(expected)]
    )
    assert all(-math.inf < row[6] < 0 for row in rows)
    if len(rows) > 100:
        assert sum(row[6] - row[5] for row in rows if row[1]) > 0


def test_scores_interpolate_all_orders_and_approach_true_entropy(spark, monkeypatch):
    rng = random.Random(1)
    learned_weights = []
    original_learn_weights = language_model._learn_weights

    def capture_weights(*args):
        learned_weights.append(original_learn_weights(*args))
        return learned_weights[0]

    monkeypatch.setattr(language_model, "_learn_weights", capture_weights)
    texts = [*(generate_markov_text(rng) for _ in range(1500)), "never seen W1", None]
    docs_df = add_conflicting_columns(
        documents(spark, enumerate(texts)), "training", "deleted", "score"
    )
    scored_df = score_texts(docs_df, col("doc_id") < 1300, block_bytes=20_000)
    scores = [score for _, score in sorted_values(scored_df, "doc_id", "score")]

    ngram_counts = Counter(
        trigram[start:]
        for text in texts[:1300]
        for trigram in extract_trigrams(text)
        for start in range(3)
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in ngram_counts) + 1)

    def compute_probability(trigram):
        ngrams = [trigram[-n:] for n in (1, 2, 3) if context_counts[trigram[-n:-1]]]
        bucket = (
            len(ngrams) * COUNT_CLASSES + context_counts[ngrams[-1][:-1]].bit_length()
        )
        weights = learned_weights[0][bucket][: len(ngrams) + 1]
        assert math.isclose(weights.sum(), 1)
        return weights @ [
            uniform_prob,
            *(ngram_counts[ngram] / context_counts[ngram[:-1]] for ngram in ngrams),
        ]

    expected = [
        sum(
            math.log10(compute_probability(trigram))
            for trigram in extract_trigrams(text)
        )
        for text in texts
    ]
    assert scores == pytest.approx(expected)
    perplexity = 10 ** -(sum(scores[1300:1500]) / (200 * 21))
    assert 3 < perplexity < 5.5


def test_log_probability_is_zero_without_training_rows(spark):
    scored_df = score_texts(
        documents(spark, [(1, "a b"), (2, None)]), lit(None), order=2
    )
    assert sorted_values(scored_df) == [
        (1, False, 3, 0, 0, 0.0, 0.0),
        (2, False, 1, 0, 0, 0.0, 0.0),
    ]


def test_expectation_maximization_recovers_mixture_weights():
    component_probs = np.random.default_rng(1).dirichlet(np.full(30, 0.3), 3).T
    token_counts = 1e7 * component_probs @ [0.6, 0.3, 0.1]
    assert fit_mixture_weights(component_probs, token_counts) == pytest.approx(
        [0.6, 0.3, 0.1], abs=1e-4
    )
