"""Quality metrics match a Python reference, and calibrated cutoffs satisfy the risk bound."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from lotline.llm import jobs, quality
from lotline.llm.beta import beta_quantile, binomial_cdf
from lotline.operators.reshape import create_local_dataframe
from tests.llm.samples import (
    documents,
    sort_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from tests.support.datasets import sorted_values

SYMBOL_RULE = [quality.Rule("n_symbols", "n_words", tuple(np.arange(80, 100) / 100))]
METRICS_SCHEMA = (
    "doc_id long, lang string, n_symbols long, n_words long, base_failed boolean"
)


def compute_base_metrics(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(byte in b"#*$%&|<>" for byte in data),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def run_calibration(spark, rows):
    """Return metrics and calibration DataFrames for (language, symbols per 100 words, label) rows."""
    metrics = [
        (i, lang, symbols, 100, False) for i, (lang, symbols, _) in enumerate(rows)
    ]
    metrics_df = create_local_dataframe(spark, metrics, METRICS_SCHEMA)
    labels_df = labels(spark, [(i, row[2]) for i, row in enumerate(rows)])
    return metrics_df, quality.calibrate(
        metrics_df, labels_df, col("lang"), rules=SYMBOL_RULE
    )


def test_job_metrics_match_python_reference(spark, corpus_dir):
    rows = sorted_values(jobs.quality_verdicts(spark, corpus_dir))
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    assert [row[:-1] for row in rows] == sort_rows(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in docs
    )
    assert not any(base_failed and kept for *_, base_failed, kept in rows)


def test_cutoffs_generalize_to_holdout_set(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    label_rows = read_rows(data_dir, "labels", "doc_id", "quality")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    metrics_df = quality.measure(docs_df.join(labels(spark, label_rows), "doc_id"))
    calibration_df = quality.calibrate(
        metrics_df, labels(spark, label_rows[::2]), col("lang")
    )
    holdout_df = metrics_df.join(labels(spark, label_rows[1::2]), "doc_id", "left_semi")
    result_df = quality.apply_quality_rules(
        holdout_df, calibration_df, col("lang")
    ).filter("NOT base_failed")
    pass_rates = dict(
        result_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_risk_is_within_bound_for_every_stratum(spark):
    # Good documents are uniform on 1 to 100; overlapping bad ones favor an aggressive cutoff.
    rng = np.random.default_rng(5)
    rows = [
        (f"lang{stratum}", int(symbols), label)
        for stratum in range(20)
        for label, min_symbols in ((1, 1), (0, 80))
        for symbols in rng.integers(min_symbols, 101, 1000)
    ]
    strata = run_calibration(spark, rows)[1].collect()
    risks = [1 - row.cutoffs[0] for row in strata]
    assert len(risks) == 20 and 0.005 < min(risks) and max(risks) <= 0.05
    assert all(
        risk <= row.risk_bound <= 0.05 for risk, row in zip(risks, strata, strict=True)
    )


def test_calibrates_per_stratum_and_pools_strata_with_few_labels(spark):
    rows = [("prose", 0, 1)] * 300 + [("prose", 90, 0)] * 9 + [("code", 90, 1)] * 300
    rows += [(lang, 0, 1) for lang in ("x", "y", None)] * 70 + [("x", 95, 0)]
    unlabelled = [
        (lang, count, None)
        for lang in ("prose", "code", "new")
        for count in (89, 94, 95)
    ]
    metrics_df, calibration_df = run_calibration(spark, unlabelled + rows)
    cutoffs = {row.stratum: row.cutoffs[0] for row in calibration_df.collect()}
    assert cutoffs == {"prose": 0.89, "code": math.inf, None: 0.94}
    result_df = quality.apply_quality_rules(
        metrics_df, calibration_df, col("lang"), SYMBOL_RULE
    )
    kept_flags = [
        kept
        for _, kept in sorted_values(result_df, "doc_id", "kept")[: len(unlabelled)]
    ]
    assert kept_flags == [True, False, False, True, True, True, True, True, False]


def test_insufficient_labels_disable_all_rules(spark):
    (pool,) = run_calibration(spark, [("en", 0, 1)] * 50 + [("en", 99, 0)] * 50)[
        1
    ].collect()
    assert (pool.stratum, pool.cutoffs, pool.risk_bound) == (None, [math.inf], 0)


def test_filter_returns_passing_rows_unchanged(spark):
    good_rows = [(i, generate_text(i, 60)) for i in range(300)]
    bad_rows = [(300 + i, generate_text(i, 60).replace(" ", "$$ ")) for i in range(10)]
    rows = [
        *good_rows,
        good_rows[0],
        (None, generate_text(999, 60)),
        *bad_rows,
        (400, None),
        (401, "short"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "stratum", "row", "cutoffs"
    )
    labels_df = labels(spark, [(i, int(i < 300)) for i in range(305)])
    filtered_df = quality.filter_quality(docs_df, labels_df, col("stratum"))
    assert filtered_df.columns == docs_df.columns
    assert sorted_values(filtered_df) == sort_rows(
        (*row, *docs_df.columns[2:]) for row in rows[:302]
    )


@pytest.mark.parametrize(
    "trials, rate", [(1, 0.5), (40, 0.05), (900, 0.05), (900, 0.7)]
)
def test_binomial_tails_and_bounds_are_exact(trials, rate):
    terms = [
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(trials + 1)
    ]
    for successes in {0, int(trials * rate / 2), int(trials * rate), trials - 1}:
        tail = sum(terms[: successes + 1])
        assert binomial_cdf(successes, trials, rate) == pytest.approx(tail, rel=1e-8)
        (bound,) = beta_quantile(0.99, [successes + 1], [trials - successes])
        assert binomial_cdf(successes, trials, bound) == pytest.approx(0.01, rel=1e-4)
