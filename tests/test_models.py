"""Tests for the ML models, evaluated on a holdout set of properties."""

import math
import statistics
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from lotline.plans.models import jobs
from lotline.plans.models.amounts import predict_list_prices, predict_rents
from lotline.plans.models.property_type import predict_types
from lotline.plans.models.segments import segment_market
from lotline.sources.dataset import RUN_TIME, Dataset
from tests.support.datasets import frame, read_rows, sorted_values, values


def get_latest_amounts(data_dir, valuation_type):
    valuations = [
        (row["valuation_date"], row["id"], row["property_id"], row["estimated_value"])
        for row in read_rows(data_dir, "valuations")
        if row["valuation_type"] == valuation_type and (row["estimated_value"] or 0) > 0
    ]
    return {
        key: value
        for _, _, key, value in sorted(row for row in valuations if None not in row)
    }


@pytest.mark.parametrize(
    ("predict", "share"), [(predict_list_prices, 0.6), (predict_rents, 0.5)]
)
def test_amount_models_beat_median_baseline_on_holdout(
    spark, sample_dir, predict, share
):
    dataset = Dataset(spark, sample_dir)
    scored = predict(dataset.properties, dataset.valuations)
    rows = values(scored.rows)
    labeled = [
        (holdout, float(actual), pred) for _, holdout, actual, pred in rows if actual
    ]
    train_median = statistics.median(
        actual for holdout, actual, _ in labeled if not holdout
    )
    holdout_pairs = [(actual, pred) for holdout, actual, pred in labeled if holdout]
    model_error = statistics.median(
        abs(pred / actual - 1) for actual, pred in holdout_pairs
    )
    baseline_error = statistics.median(
        abs(train_median / actual - 1) for actual, _ in holdout_pairs
    )
    assert len(holdout_pairs) > 200 and model_error <= share * baseline_error
    assert scored.evaluation[1:] == pytest.approx(
        (len(holdout_pairs), model_error, baseline_error), rel=0.03
    )


@pytest.mark.parametrize(
    ("predict", "label"),
    [(predict_list_prices, "List Price"), (predict_rents, "Monthly Rent")],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, sample_dir, predict, label):
    dataset = Dataset(spark, sample_dir)
    holdout_ids = [
        row["property_id"]
        for row in read_rows(sample_dir, "properties")
        if row["id"] % 5 == 0
    ]
    is_holdout_label = col("property_id").isin(holdout_ids) & (
        col("valuation_type") == label
    )
    altered_value = when(is_holdout_label, lit(Decimal(7))).otherwise(
        col("estimated_value")
    )
    before, after = (
        [
            row[-1]
            for row in sorted_values(predict(dataset.properties, valuations_df).rows)
        ]
        for valuations_df in (
            dataset.valuations,
            dataset.valuations.withColumn("estimated_value", altered_value),
        )
    )
    assert after == pytest.approx(before, rel=1e-9)


@pytest.mark.parametrize(
    ("job", "label", "table"),
    [
        (jobs.list_price_model, "List Price", "predicted_prices"),
        (jobs.rent_imputation, "Monthly Rent", "predicted_rents"),
    ],
)
def test_every_property_has_latest_amount_and_prediction(
    spark, data_dir, warehouse, job, label, table
):
    latest_amounts = get_latest_amounts(data_dir, label)
    holdout_flags = {
        row["property_id"]: row["id"] % 5 == 0
        for row in read_rows(data_dir, "properties")
    }
    scored = sorted_values(job(spark, data_dir, warehouse.root))
    expected = [
        (key, holdout, latest_amounts.get(key))
        for key, holdout in sorted(holdout_flags.items())
    ]
    assert [row[:3] for row in scored] == expected
    assert all(0 < pred < math.inf for *_, pred in scored)

    errors = [
        abs(pred / float(actual) - 1)
        for _, holdout, actual, pred in scored
        if holdout and actual
    ]
    metrics = values(
        warehouse.current().table(f"{table}_evaluation"), "held_out", "model"
    )
    assert metrics == [
        (len(errors), pytest.approx(statistics.median_low(errors or [None])))
    ]


@pytest.mark.parametrize("priced", [0, 1, 2])
def test_price_model_handles_few_or_no_labels(spark, priced):
    properties_df = frame(spark, "properties", [{"property_id": key} for key in "ABC"])
    base_listing = {"valuation_type": "List Price", "valuation_date": RUN_TIME.date()}
    prices = {"A": 9, "B": 10**6}
    listings = [
        base_listing | {"property_id": key, "estimated_value": prices[key]}
        for key in prices
    ]
    scored = predict_list_prices(
        properties_df, frame(spark, "valuations", listings[:priced])
    )
    assert [0 < pred < math.inf for *_, pred in values(scored.rows)] == [True] * 3


def test_type_model_beats_majority_class_baseline_on_holdout(spark, sample_dir):
    properties_df = Dataset(spark, sample_dir).properties
    scored = predict_types(properties_df)
    rows = sorted_values(scored.rows)
    train_counts = Counter(
        actual for _, holdout, actual, _ in rows if actual and not holdout
    )
    holdout_pairs = [
        (actual, pred) for _, holdout, actual, pred in rows if actual and holdout
    ]
    model_accuracy = statistics.mean(actual == pred for actual, pred in holdout_pairs)
    baseline_accuracy = statistics.mean(
        actual == train_counts.most_common(1)[0][0] for actual, _ in holdout_pairs
    )
    assert len(holdout_pairs) > 200 and model_accuracy >= baseline_accuracy + 0.15
    assert scored.evaluation[1:] == pytest.approx(
        (len(holdout_pairs), model_accuracy, baseline_accuracy)
    )

    altered_type = when(col("id") % 5 == 0, "Castle").otherwise(col("property_type"))
    rescored_rows = sorted_values(
        predict_types(properties_df.withColumn("property_type", altered_type)).rows
    )
    assert [row[-1] for row in rescored_rows] == [row[-1] for row in rows]


@pytest.mark.parametrize("types", [40, 120])
def test_type_model_predicts_rarest_of_many_classes(spark, types):
    class_ids = [n for n in range(types) for _ in range(10 if n == 7 else 20)]
    rows = [
        {
            "property_id": str(i),
            "property_type": f"T{n}",
            "bedrooms": n % 12,
            "bathrooms": n // 12,
        }
        for i, n in enumerate(class_ids)
    ]
    scored_df = predict_types(frame(spark, "properties", rows)).rows
    assert all(
        actual == pred
        for actual, pred in values(scored_df, "known_type", "predicted_type")
    )


def test_every_property_gets_a_type_seen_in_training(spark, data_dir, warehouse):
    rows = values(jobs.property_type_imputation(spark, data_dir, warehouse.root))
    is_correct = [
        actual == pred for _, holdout, actual, pred in rows if holdout and actual
    ]
    metrics = values(
        warehouse.current().table("predicted_types_evaluation"), "held_out", "model"
    )
    assert metrics == [
        (
            len(is_correct),
            pytest.approx(statistics.mean(is_correct)) if is_correct else None,
        )
    ]
    assert len(rows) == len(read_rows(data_dir, "properties"))
    train_types = {
        actual for _, holdout, actual, _ in rows if not holdout and actual is not None
    }
    assert {pred for *_, pred in rows} <= train_types and all(
        actual.strip(" ") for actual in train_types
    )


@pytest.mark.parametrize("stated", [" ", "Condo"])
def test_type_model_handles_few_or_no_labels(spark, stated):
    rows = [{"property_id": "A", "property_type": stated}, {"property_id": "B"}]
    predictions = values(
        predict_types(frame(spark, "properties", rows)).rows, "predicted_type"
    )
    assert predictions == [(stated.strip() or None,)] * 2


def test_segments_are_compact_and_converged(spark, sample_dir):
    segmented_df = jobs.market_segments(spark, sample_dir)
    prices, rents = (
        get_latest_amounts(sample_dir, label)
        for label in ("List Price", "Monthly Rent")
    )
    sqft = {
        row["property_id"]: row["sqft_total"]
        for row in read_rows(sample_dir, "properties")
    }
    eligible_ids = sorted(
        key for key in sqft.keys() & prices & rents.keys() if (sqft[key] or 0) > 0
    )
    actual = sorted_values(
        segmented_df, "property_id", "list_price", "monthly_rent", "sqft_total"
    )
    assert actual == [(key, prices[key], rents[key], sqft[key]) for key in eligible_ids]

    rows = np.array([row[1:] for row in values(segmented_df)], float)
    log_features = np.log(rows[:, :3])
    segments = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(8))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() > 0.97
    assert ((points - centroids[segments]) ** 2).sum() < 0.35 * (points**2).sum()


@pytest.mark.parametrize("count", [0, 3])
def test_segmentation_handles_empty_input_and_identical_properties(spark, count):
    keys = "ABC"[:count]
    properties_df = frame(
        spark, "properties", [{"property_id": key, "sqft_total": 7} for key in keys]
    )
    valuations = [
        {"property_id": key, "valuation_type": label, "valuation_date": RUN_TIME.date()}
        | {"estimated_value": 3}
        for key in keys
        for label in ("List Price", "Monthly Rent")
    ]
    segmented_df = segment_market(properties_df, frame(spark, "valuations", valuations))
    assert values(segmented_df, "segment") == [(0,)] * count
