"""Predict a property's type from its size, age and parking.

A decision tree assigns properties to leaves, and each leaf predicts the most frequent type among
its training rows. All training rows are used and any type can be predicted, regardless of
cardinality. Types outside the top 1,000 are hashed into shared classes only for split selection.
"""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    desc,
    get,
    lit,
    pmod,
    when,
)

from lotline.functions.text import is_blank
from lotline.model.tables import PROPERTY_KEY
from lotline.operators.reshape import pin, top_per_key
from lotline.operators.skew import join_materialized
from lotline.plans.models.evaluation import Evaluation, PredictionResult, held_out
from lotline.plans.models.features import PLAUSIBLE_RANGES, plausible, with_features
from lotline.sources.scratch import materialize

OWN_CLASSES, SHARED_CLASSES = 1_000, 24
MIN_ROWS_PER_LEAF = 5
SPLIT_CANDIDATES = 64

# Depth allowed beyond the minimum needed for one leaf per class.
EXTRA_TREE_DEPTH = 4


def predict_types(properties: DataFrame) -> PredictionResult:
    """Return each property's `known_type`, if any, and the `predicted_type` of its leaf."""
    raw_type = col("property_type")
    known_type = col("known_type")
    df = properties.select(
        "*", held_out(), when(~is_blank(raw_type), raw_type).alias("known_type")
    )
    is_training = ~col("held_out") & known_type.isNotNull()
    frequency_order = [desc("count"), known_type]
    frequencies = (
        df.filter(is_training).groupBy(known_type).count().orderBy(*frequency_order)
    )
    top_types = [row.known_type for row in frequencies.take(OWN_CLASSES)]
    type_names = lit(top_types).cast("array<string>")

    if len(top_types) > 1:
        df = with_features(df, list(map(plausible, PLAUSIBLE_RANGES)), ["parking"])
        rank = array_position(type_names, known_type)
        bucket = pmod(F.hash(known_type), lit(SHARED_CLASSES))
        label = when(rank > 0, rank - 1).otherwise(OWN_CLASSES + bucket)
        num_classes = len(top_types) + SHARED_CLASSES * (len(top_types) == OWN_CLASSES)
        label = label.alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
        )
        tree = DecisionTreeClassifier(
            impurity="entropy",
            maxDepth=len(top_types).bit_length() + EXTRA_TREE_DEPTH,
            maxBins=SPLIT_CANDIDATES,
            minInstancesPerNode=MIN_ROWS_PER_LEAF,
            leafCol="leaf",
            seed=0,
        )
        df = tree.fit(df.filter(is_training).select("features", label)).transform(df)
    else:
        df = df.withColumn("leaf", lit(0))
    leaf_assignments = materialize(
        df.select(PROPERTY_KEY, "held_out", known_type, "leaf")
    )
    leaf_type_counts = (
        leaf_assignments.filter(is_training).groupBy("leaf", known_type).count()
    )
    leaf_predictions = top_per_key(leaf_type_counts, ["leaf"], frequency_order, 1)
    leaf_predictions = pin(
        leaf_predictions.select("leaf", known_type.alias("predicted_type"))
    )
    scored = join_materialized(
        leaf_assignments, leaf_predictions, ["leaf"], "left"
    ).drop("leaf")

    accuracies = (
        avg((known_type == pred).cast("int"))
        for pred in (col("predicted_type"), get(type_names, 0))
    )
    metrics = scored.filter("held_out").agg(count(known_type), *accuracies).first()
    return PredictionResult(scored, Evaluation("accuracy", *metrics))
