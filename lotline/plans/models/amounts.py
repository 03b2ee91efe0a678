"""Hedonic regression for list prices and rents, using building features and location effects.

A ridge regression predicts the log amount from the building features. It is then refitted
without outliers that are off by a multiple, which indicate misplaced decimal points. Residuals
are averaged by state, then city, then ZIP code. These location effects are stored in a lookup
table rather than as coefficients, so location cardinality is not limited.
"""

from collections.abc import Sequence
from math import log

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from lotline.functions.numbers import ratio
from lotline.model.feed import EXPECTED_RENT, LIST_PRICE
from lotline.model.tables import ATTRIBUTES, PROPERTY_KEY
from lotline.operators.skew import lookup_join
from lotline.plans.current import get_latest_values
from lotline.plans.models.evaluation import Evaluation, PredictionResult, held_out
from lotline.plans.models.features import normalize_category, plausible, with_features
from lotline.sources.scratch import materialize

RIDGE_REG_PARAM = 1e-3
MAX_LOG_RESIDUAL = log(3)
MEDIAN_ACCURACY = 1_000

# Shrink each location effect as if it had this many extra properties with zero residual.
PRIOR_WEIGHT = 2
LOCATION_LEVELS = (("state",), ("state", "city"), ("zip_code",))

# Clamp predictions to the valid range of a stored amount.
LOG_RANGE = (log(0.01), log(1e10))


def predict_list_prices(
    properties: DataFrame, valuations: DataFrame
) -> PredictionResult:
    """Compute `predicted_price` for every property from its attributes alone."""
    df = properties.join(
        get_latest_values(valuations, LIST_PRICE), PROPERTY_KEY, "left"
    )
    return _predict(df, LIST_PRICE.name, "predicted_price")


def predict_rents(properties: DataFrame, valuations: DataFrame) -> PredictionResult:
    """Compute `predicted_rent` for every property from its attributes and list price."""
    amounts = get_latest_values(valuations, LIST_PRICE, EXPECTED_RENT)
    amounts = amounts.withColumnRenamed(EXPECTED_RENT.name, "monthly_rent")
    df = properties.join(amounts, PROPERTY_KEY, "left")
    return _predict(df, "monthly_rent", "predicted_rent", [LIST_PRICE.name])


def _predict(
    df: DataFrame, target_col: str, output_col: str, extra_cols: Sequence[str] = ()
) -> PredictionResult:
    """Predict `target_col` from the property attributes and the amounts in `extra_cols`."""
    label = when(~held_out(), F.log(target_col)).alias("label")
    input_cols = [name for name in ATTRIBUTES if name != "address"]
    df = materialize(
        df.select(
            "id", PROPERTY_KEY, held_out(), target_col, label, *input_cols, *extra_cols
        )
    )
    median_label = df.agg(_approx_median(col("label"))).first()[0]
    if median_label is None:
        fitted = df.withColumn("prediction", lit(0.0))
    else:
        fitted = _fit_and_predict(_with_building_features(df, extra_cols))

    location = struct(
        *(
            normalize_category(name).alias(name)
            for name in ("state", "city", "zip_code")
        )
    )
    fitted = materialize(
        fitted.withColumn("place", location).drop("features", *input_cols, *extra_cols)
    )
    with_effects = lookup_join(fitted, _compute_location_effects(fitted), ["place"])
    low, high = map(lit, LOG_RANGE)
    estimate = exp(greatest(low, least(high, col("prediction") + col("effect"))))
    scored = materialize(
        with_effects.select(
            PROPERTY_KEY, "held_out", target_col, estimate.alias(output_col)
        )
    )
    return PredictionResult(
        scored,
        _evaluate(scored, col(target_col), col(output_col), exp(lit(median_label))),
    )


def _with_building_features(df: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    log_sizes = [
        log1p(plausible(name)) for name in ("sqft_total", "bedrooms", "bathrooms")
    ]
    numeric_cols = [
        *log_sizes,
        plausible("year_built"),
        plausible("sqft_basement"),
        *map(F.log, extra_cols),
    ]
    return with_features(df, numeric_cols, ["property_type", "parking"])


def _residual() -> Column:
    """Return the log residual for training rows, or null for outliers and all other rows."""
    error = col("label") - col("prediction")
    return when(F.abs(error) < MAX_LOG_RESIDUAL, error)


def _fit_and_predict(df: DataFrame) -> DataFrame:
    """Fit the model and add `prediction`. Each fit builds the normal equations in one pass."""
    regression = LinearRegression(solver="normal", regParam=RIDGE_REG_PARAM)
    train_df = df.dropna(subset="label")
    model = regression.fit(train_df)
    inliers = (
        model.transform(train_df).filter(_residual().isNotNull()).drop("prediction")
    )
    return (model if inliers.isEmpty() else regression.fit(inliers)).transform(df)


def _compute_location_effects(fitted: DataFrame) -> DataFrame:
    """Compute the `effect` per `place`, fitting each level to the residuals of earlier levels."""
    locations = materialize(
        fitted.groupBy("place").agg(
            count(_residual()).alias("count"),
            zeroifnull(F.sum(_residual())).alias("error"),
            lit(0.0).alias("effect"),
        )
    )
    residual_sum = F.sum(col("error") - col("count") * col("effect"))
    level_effect = (residual_sum / (F.sum("count") + PRIOR_WEIGHT)).alias("step")
    for level in LOCATION_LEVELS:
        areas = locations.withColumn(
            "area", struct(*(f"place.{name}" for name in level))
        )
        locations = areas.join(areas.groupBy("area").agg(level_effect), "area").select(
            "place", "count", "error", (col("effect") + col("step")).alias("effect")
        )
    return locations.select("place", "effect")


def _evaluate(
    scored: DataFrame, actual: Column, predicted: Column, baseline: Column
) -> Evaluation:
    errors = (
        _approx_median(F.abs(ratio(estimate, actual) - 1))
        for estimate in (predicted, baseline)
    )
    metrics = scored.filter("held_out").agg(count(actual), *errors).first()
    return Evaluation("median relative error", *metrics)


def _approx_median(value: Column) -> Column:
    return percentile_approx(value, 0.5, MEDIAN_ACCURACY)
