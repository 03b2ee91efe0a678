"""Train/holdout splitting and model evaluation."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lotline.operators.reshape import create_local_dataframe
from lotline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


class Evaluation(NamedTuple):
    """A holdout metric for the model and for a constant baseline."""

    metric: str
    held_out: int
    model: float | None
    baseline: float | None


class PredictionResult(NamedTuple):
    """Predictions for every property, with their holdout evaluation."""

    rows: DataFrame
    evaluation: Evaluation

    def publish(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Log the evaluation, write tables `name` and `<name>_evaluation`, and read `name` back."""
        log.info(
            "%s on %d held-out properties: model %s, baseline %s", *self.evaluation
        )
        schema = "metric string, held_out bigint, model double, baseline double"
        report = create_local_dataframe(warehouse.spark, [self.evaluation], schema)
        return warehouse.replace({name: self.rows, f"{name}_evaluation": report}).table(
            name
        )


def held_out() -> Column:
    """Flag properties that are reserved for evaluation and must be excluded from training."""
    return (col("id") % HOLDOUT_MODULUS == 0).alias("held_out")
