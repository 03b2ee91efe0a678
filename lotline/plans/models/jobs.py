"""Machine learning jobs for a dataset's stored properties.

Predictions are written under `target`, or to scratch space, together with their evaluation on
the 20% holdout set.
"""

from pyspark.sql import DataFrame, SparkSession

from lotline.plans.models.amounts import predict_list_prices, predict_rents
from lotline.plans.models.property_type import predict_types
from lotline.plans.models.segments import segment_market
from lotline.sources.dataset import Dataset
from lotline.sources.warehouse import Warehouse


def list_price_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict every property's list price, to value unlisted properties and detect anomalies."""
    dataset = Dataset(spark, data_dir)
    result = predict_list_prices(dataset.properties, dataset.valuations)
    return result.publish(Warehouse.at(spark, target), "predicted_prices")


def rent_imputation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict every property's monthly rent so that yield reports can cover all properties."""
    dataset = Dataset(spark, data_dir)
    result = predict_rents(dataset.properties, dataset.valuations)
    return result.publish(Warehouse.at(spark, target), "predicted_rents")


def property_type_imputation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict every property's type, to impute missing values in the property mix."""
    result = predict_types(Dataset(spark, data_dir).properties)
    return result.publish(Warehouse.at(spark, target), "predicted_types")


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster properties into eight segments by price, rent and size."""
    dataset = Dataset(spark, data_dir)
    return segment_market(dataset.properties, dataset.valuations)
