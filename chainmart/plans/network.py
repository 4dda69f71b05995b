"""Daily predictions from a supplied network, loaded from a saved file."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from chainmart.operators import scoring
from chainmart.plans import batch
from chainmart.plans.store import serial_ids
from chainmart.plans.tables import model_prediction_table
from chainmart.session import new_run_dir
from chainmart.sources import tables as src


def load_tanh_network(spark: SparkSession, path: str) -> Callable:
    """A small network from its saved weights (``slot``, ``weight``): one tanh unit for each row of the tensor.

    Its outputs are the sum of the units and the largest of them.
    """
    shape = (len(scoring.FEATURES), scoring.SEQUENCE_ROWS)
    slots = spark.read.parquet(path).select("slot", "weight").orderBy("slot").limit(shape[0] * shape[1] + 1).collect()
    weights = np.array([r["weight"] for r in slots], float).reshape(shape)

    def make_predict_fn() -> Callable:
        def predict(batch_of_tensors: np.ndarray) -> list[np.ndarray]:
            units = np.tanh((batch_of_tensors.reshape(-1, *shape) * weights).sum(2))
            return [units.sum(1), units.max(1)]

        return predict

    return make_predict_fn


def run_network_prediction(spark: SparkSession, base_dir: str, store: str | None = None,
                           make_predict_fn: Callable | None = None) -> DataFrame:
    """Score every complete 30-day sequence with a network and store its first output by day.

    ``make_predict_fn`` loads any network that takes tensors of shape 4 x 30 x 1; by default
    the weight table is saved as a network file and loaded from there.
    """
    if make_predict_fn is None:
        saved = new_run_dir(spark, "network")
        src.score_weights(spark, base_dir).write.parquet(saved)
        make_predict_fn = load_tanh_network(spark, saved)
    scores = scoring.score_with_predict_fn(batch.feature_tensors(spark, base_dir), make_predict_fn)
    table = model_prediction_table(spark, store or new_run_dir(spark, "network_prediction"))
    table.merge(serial_ids(scoring.predictions(scores), table.read(), "block_timestamp", "model_prediction_id"))
    return table.read()
