"""K-means market segmentation by size, price and rent."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log, stddev_pop

from lotline.model.feed import EXPECTED_RENT, LIST_PRICE
from lotline.model.tables import PROPERTY_KEY
from lotline.plans.current import get_latest_values
from lotline.sources.scratch import materialize

FEATURE_COLUMNS = ("list_price", "monthly_rent", "sqft_total")

# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 50


def segment_market(
    properties: DataFrame, valuations: DataFrame, num_segments: int = 8, seed: int = 42
) -> DataFrame:
    """Assign a zero-based `segment` to each property that has a size, price and rent.

    Features are log-transformed so that relative differences count equally at any scale, then
    standardised so that no feature dominates the distance.
    """
    df = materialize(
        properties.filter("sqft_total > 0")
        .join(
            get_latest_values(valuations, LIST_PRICE, EXPECTED_RENT).dropna(),
            PROPERTY_KEY,
        )
        .withColumnRenamed(EXPECTED_RENT.name, "monthly_rent")
        .select(PROPERTY_KEY, *FEATURE_COLUMNS)
    )
    log_features = [log(name) for name in FEATURE_COLUMNS]
    count, means, stddevs = df.agg(
        F.count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not count:
        return df.withColumn("segment", lit(0))
    z_scores = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    features_df = df.withColumn("features", array_to_vector(array(*z_scores)))
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="segment",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
