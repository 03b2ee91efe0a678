"""Quality filters with cutoffs calibrated to bound the false rejection rate on good documents.

Each rule is a ratio with a few candidate cutoffs, fixed before any label is seen. For every
stratum and every combination of cutoffs, an exact binomial test on the labelled good documents
checks whether the rejection rate is acceptable. The significance level is Bonferroni-corrected,
so the bound holds simultaneously for all passing combinations at the stated confidence, and the
one that best separates bad from good documents can be selected. See Angelopoulos et al.,
"Learn then Test" (2021). The guarantee assumes that labelled documents are a random sample.
"""

import string
from bisect import bisect_left
from collections.abc import Sequence
from math import ceil, log, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from lotline.llm.beta import beta_quantile, binomial_cdf
from lotline.llm.texts import (
    WHITESPACE,
    Texts,
    WordSpans,
    count_flags_per_run,
    sizes_to_offsets,
    mix64,
)
from lotline.llm.workers import apply_text_udf, ship_library
from lotline.operators.reshape import unique_column_name, pin
from lotline.operators.skew import join_materialized
from lotline.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

METRIC_NAMES = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines"),
    *("n_repeat_words", "n_lines", "n_capitals"),
)
CALIBRATION_SCHEMA = (
    "stratum string, cutoffs array<double>, n_good long, good_rejected long, "
    "n_bad long, bad_rejected long, risk_bound double"
)


class Rule(NamedTuple):
    """Rejects a document if `measure / per` exceeds a cutoff chosen from the ascending `cutoffs`."""

    measure: str
    per: str
    cutoffs: tuple[float, ...]

    @property
    def ratio(self) -> Column:
        return col(self.measure) / greatest(col(self.per), lit(1))


RULES = (
    Rule("n_symbols", "n_words", (0.05, 0.1, 0.2, 0.4, 0.8)),
    Rule("n_dup_lines", "n_lines", (0.15, 0.3, 0.45, 0.6, 0.8)),
    Rule("n_repeat_words", "n_words", (0.1, 0.2, 0.3, 0.4)),
    Rule("word_chars", "n_words", (7, 8, 10, 14, 20)),
    Rule("n_capitals", "word_chars", (0.1, 0.2, 0.4, 0.6)),
)


def filter_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column,
    max_risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Calibrate the rules and return the rows that pass `apply_quality_rules`, unchanged.

    Metrics are computed twice to avoid shuffling the text.
    """
    df = docs.select(
        "doc_id", "text", stratum.alias("stratum"), struct("*").alias("row")
    )
    metrics_df = measure(df)
    stratum = col("stratum")
    calibration = calibrate(metrics_df, labels, stratum, max_risk, confidence, rules)
    return (
        apply_quality_rules(metrics_df, calibration, stratum, rules)
        .filter("kept")
        .select("row.*")
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add quality metric columns for `text` (all 0 when it is null) and a `base_failed` flag.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters `#*$%&|<>` and `n_capitals` the letters A to Z. `n_lines` counts non-blank lines, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts words covered by a
    repeated trigram. A document fails the base rules if it has fewer than 50 words or more than
    half of them are repeated.
    """
    metrics_col = unique_column_name(docs, "measures")
    schema = ", ".join(f"{name} long" for name in METRIC_NAMES)
    df = docs.withColumn(
        metrics_col, apply_text_udf(col("text"), schema, _compute_metrics, once=True)
    )
    df = df.withColumns({name: col(metrics_col)[name] for name in METRIC_NAMES}).drop(
        metrics_col
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    return df.withColumn("base_failed", base_failed)


def calibrate(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: Column,
    max_risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return one row per `stratum` with the cutoff for each rule and the supporting label counts.

    A disabled rule has an infinite cutoff. With probability `confidence`, no stratum's cutoffs
    reject more than `max_risk` of its good documents that pass the base rules; `risk_bound` is the
    exact upper bound. The null stratum and strata with too few good labels to reach significance
    are pooled under null and share one guarantee. If the pool also has too few, all its rules are
    disabled.

    `labels` has columns `doc_id` and `quality` (1 for good, 0 for bad). Labels with a null are
    ignored, duplicate rows count once, and a document with conflicting labels is treated as good.
    """
    ship_library(metrics_df.sparkSession)
    doc_labels = labels.filter(col("quality").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("quality") > 0).alias("good"))
    bin_indices = (
        sum((rule.ratio > cutoff).cast("int") for cutoff in rule.cutoffs)
        for rule in rules
    )
    binned_docs = metrics_df.select(
        "doc_id",
        stratum.cast("string").alias("stratum"),
        when(~col("base_failed"), array(*bin_indices)).alias("cell"),
    )
    count_exprs = count_if("good").alias("good"), count_if(~col("good")).alias("bad")
    cell_counts = (
        binned_docs.distinct()
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "cell")
        .agg(*count_exprs)
    )
    cell_counts = materialize(cell_counts).filter(col("cell").isNotNull())

    n_combinations = prod(len(rule.cutoffs) + 1 for rule in rules)
    stratum_sizes = cell_counts.groupBy("stratum").agg(F.sum("good").alias("size"))

    def has_enough_labels(n_strata: int) -> Column:
        min_labels = ceil(
            log((1 - confidence) / (n_strata * n_combinations)) / log(1 - max_risk)
        )
        return col("size") >= min_labels

    n_strata = stratum_sizes.filter(has_enough_labels(1)).count() + 1
    alpha = (1 - confidence) / (n_strata * n_combinations)
    effective_stratum = when(has_enough_labels(n_strata), col("stratum")).alias(
        "stratum"
    )
    pooled_counts = cell_counts.join(stratum_sizes, "stratum", "left").groupBy(
        effective_stratum, "cell"
    )
    pooled_counts = pooled_counts.agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    )

    def calibrate_stratum(stratum_counts: pa.Table) -> pa.Table:
        return _choose_cutoffs(stratum_counts, rules, max_risk, alpha)

    return pin(
        pooled_counts.groupBy("stratum").applyInArrow(
            calibrate_stratum, CALIBRATION_SCHEMA
        )
    )


def apply_quality_rules(
    metrics_df: DataFrame,
    calibration: DataFrame,
    stratum: Column,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add a `kept` column flagging rows that pass the base rules and their stratum's cutoffs.

    Strata without their own cutoffs fall back to the pooled ones. A ratio equal to its cutoff
    passes. If `calibration` is empty, only the base rules apply.
    """
    pooled_row = calibration.filter(col("stratum").isNull()).first()
    fallback = lit(pooled_row.cutoffs if pooled_row else [np.inf] * len(rules))
    join_key = unique_column_name(metrics_df, "stratum")
    cutoffs_col = unique_column_name(metrics_df, "cutoffs")
    cutoffs = pin(calibration.select("stratum", "cutoffs").toDF(join_key, cutoffs_col))
    df = join_materialized(
        metrics_df.withColumn(join_key, stratum.cast("string")),
        cutoffs,
        [join_key],
        "left",
    )
    passes_rules = ~col("base_failed")
    for index, rule in enumerate(rules):
        passes_rules &= rule.ratio <= coalesce(cutoffs_col, fallback)[index]
    return df.withColumn("kept", passes_rules).drop(join_key, cutoffs_col)


def _choose_cutoffs(
    cell_counts: pa.Table, rules: Sequence[Rule], max_risk: float, alpha: float
) -> pa.Table:
    """Select the cutoffs for one stratum and return its calibration row.

    Each `cell` holds, per rule, the number of candidate cutoffs that its documents exceed.
    """
    shape = [len(rule.cutoffs) + 1 for rule in rules]
    cell_indices = tuple(np.array(cell_counts["cell"].to_pylist()).T)

    def count_rejections(label: str) -> tuple[int, np.ndarray]:
        accepted = np.zeros(shape, np.int64)
        accepted[cell_indices] = cell_counts[label].to_numpy()
        for axis in range(len(rules)):
            accepted = accepted.cumsum(axis)
        return int(accepted.max()), (accepted.max() - accepted).ravel()

    (n_good, good_rejected), (n_bad, bad_rejected) = count_rejections(
        "good"
    ), count_rejections("bad")
    critical_count = bisect_left(
        range(n_good + 1),
        True,
        key=lambda count: binomial_cdf(count, n_good, max_risk) > alpha,
    )
    # The last combination disables every rule and needs no test. Ties go to the most lenient.
    gain = np.where(good_rejected < critical_count, bad_rejected - good_rejected, -1)
    gain[-1] = 0
    best_index = np.lexsort((np.indices(shape).sum(axis=0).ravel(), gain))[-1]
    choices = zip(rules, np.unravel_index(best_index, shape), strict=True)
    false_rejections = good_rejected[best_index]
    all_disabled = best_index == len(gain) - 1
    risk_bound = (
        [0.0]
        if all_disabled
        else 1
        - beta_quantile(alpha, [n_good - false_rejections], [false_rejections + 1])
    )
    return pa.table(
        {
            "stratum": cell_counts["stratum"][:1],
            "cutoffs": [
                [float((*rule.cutoffs, np.inf)[choice]) for rule, choice in choices]
            ],
            "n_good": [n_good],
            "good_rejected": [false_rejections],
            "n_bad": [n_bad],
            "bad_rejected": [bad_rejected[best_index]],
            "risk_bound": risk_bound,
        }
    )


def _compute_metrics(texts: Texts) -> pa.Array:
    words = texts.words()
    word_bytes = np.diff(sizes_to_offsets(words.ends - words.starts)[words.offsets])
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip(WHITESPACE)] for text in texts
    ]
    columns = {
        "n_words": np.diff(words.offsets),
        "word_chars": word_bytes - texts.count(CONTINUATION_BYTES),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": count_flags_per_run(
            _in_repeated_window(texts, words), words.offsets
        ),
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_capitals": texts.count(string.ascii_uppercase.encode()),
    }
    arrays = [pa.array(columns[name], pa.int64()) for name in METRIC_NAMES]
    return pa.StructArray.from_arrays(arrays, METRIC_NAMES)


def _in_repeated_window(texts: Texts, words: WordSpans) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its document.

    Candidates are found by hash, then verified by comparing tokens.
    """
    _, tokens = texts.vocabulary(words)
    doc_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(words.offsets)
    )
    n_windows = max(len(tokens) - REPEAT_WINDOW + 1, 0)
    fields = [
        doc_indices[:n_windows],
        *(tokens[offset:][:n_windows] for offset in range(REPEAT_WINDOW)),
    ]
    hashes = np.zeros(n_windows, np.uint64)
    for field in fields:
        hashes = mix64(hashes + field.view(np.uint32))

    index_bits = n_windows.bit_length()
    sorted_keys = np.sort(hashes << index_bits | np.arange(n_windows, dtype=np.uint64))
    candidates = sorted_keys[_has_equal_neighbour([sorted_keys >> index_bits])] % (
        1 << index_bits
    )
    candidates = candidates[
        doc_indices[candidates] == doc_indices[candidates + REPEAT_WINDOW - 1]
    ]
    candidates = candidates[np.lexsort([field[candidates] for field in fields])]
    repeat_starts = candidates[
        _has_equal_neighbour([field[candidates] for field in fields])
    ]
    is_repeated = np.zeros(len(tokens), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return is_repeated


def _has_equal_neighbour(fields: list[np.ndarray]) -> np.ndarray:
    equals_previous = np.zeros(len(fields[0]) + 1, bool)
    equals_previous[1:-1] = np.all(
        [field[1:] == field[:-1] for field in fields], axis=0
    )
    return equals_previous[1:] | equals_previous[:-1]
