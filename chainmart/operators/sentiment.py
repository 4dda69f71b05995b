"""A sentiment model trained on the market sentiment index.

The network reads the scaled 30-day feature tensor.  A convolution over a few days feeds a recurrent
state that is carried through the sequence; both have fixed random weights, and only the readout of
the last state is trained, as a ridge regression.  So few labelled days would not support more.
The readout predicts how the index moves from its last value known when the prediction is made.

Readings of the index come hours after their day and may be revised days later.  Every sample
therefore uses the readings published before its run, and every label those published before the
training.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions import chain
from chainmart.operators.scoring import SEQUENCE_ROWS
from chainmart.schemas import FEATURES


@dataclass(frozen=True)
class RecurrentLayer:
    """The fixed layers: ``units`` states fed by ``width`` days at a time, each keeping 1 - ``leak`` of itself a day."""

    units: int = 256
    width: int = 3
    leak: float = 0.6
    memory: float = 0.8
    seed: int = 7

    @cached_property
    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Input and recurrent weights; ``memory`` is the spectral radius of the latter, under 1 so that old days fade."""
        draw, inputs = np.random.default_rng(self.seed), self.width * len(FEATURES)
        recurrent = draw.normal(size=(self.units, self.units))
        return draw.normal(size=(inputs, self.units)) / np.sqrt(inputs), recurrent * self.memory / np.abs(np.linalg.eigvals(recurrent)).max()

    def states(self, tensors: np.ndarray) -> np.ndarray:
        """The last state for every row of ``tensors``, which holds sequences day by day."""
        days = tensors.reshape(len(tensors), SEQUENCE_ROWS, len(FEATURES))
        inputs, recurrent = self.weights
        state = np.zeros((len(days), self.units))
        for t in range(SEQUENCE_ROWS - self.width + 1):
            window = days[:, t:t + self.width].reshape(len(days), -1)
            state += self.leak * (np.tanh(window @ inputs + state @ recurrent) - state)
        return state

    def apply(self, tensors: DataFrame) -> DataFrame:
        """``tensors`` with their ``state`` as a vector."""
        @F.pandas_udf("array<double>")
        def states(tensor: pd.Series) -> pd.Series:
            return pd.Series(list(self.states(np.stack(tensor)))) if len(tensor) else pd.Series([], dtype=object)

        return tensors.withColumn("state", array_to_vector(states("tensor")))


def _usable(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("value").isNotNull() & ~F.isnan("value"))


def labels_known_at(readings: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """``day`` and ``label``: the newest reading of each day, of those published before ``at`` if given."""
    known = _usable(readings) if at is None else _usable(readings).where(F.col("published_at") < chain.instant(at))
    return known.groupBy("day").agg(F.max_by("value", F.struct("published_at", "reading_id")).alias("label"))


def with_last_known(tensors: DataFrame, readings: DataFrame) -> DataFrame:
    """``day``, ``tensor`` and ``last_known``: the index of the newest day published before the run that scores the tensor.

    The run is at midnight after ``day``.  Runs and readings are put in one order and the newest
    reading is carried along; both have about one row a day.  Runs before the first reading are left out.
    """
    day = chain.utc_day(F.col("block_timestamp"))
    runs = tensors.select((F.col("block_timestamp") + F.expr("INTERVAL 1 DAY")).alias("at"), day.alias("day"), "tensor")
    news = _usable(readings).select(F.col("published_at").alias("at"), F.struct("day", "published_at", "reading_id", "value").alias("news"))
    events = runs.unionByName(news, allowMissingColumns=True)
    # A reading published exactly at the run is not known yet.
    newest = F.max(F.when(F.col("tensor").isNull(), F.col("news"))).over(Window.orderBy("at", F.col("tensor").isNull()).rowsBetween(Window.unboundedPreceding, 0))
    return events.withColumn("newest", newest).where("tensor is not null and newest is not null").select("day", "tensor", F.col("newest.value").alias("last_known"))


@dataclass
class SentimentModel:
    """The trained network: fixed layers and the trained readout."""

    layer: RecurrentLayer
    readout: LinearRegressionModel

    def predict(self, samples: DataFrame) -> DataFrame:
        """``samples`` with ``predicted``, kept within the index's range of 0 to 100."""
        moved = self.readout.setFeaturesCol("state").setPredictionCol("move").transform(self.layer.apply(samples))
        return moved.withColumn("predicted", F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.col("last_known") + F.col("move")))).drop("state", "move")

    def save(self, path: str) -> None:
        """Save the readout; the fixed layers follow from their parameters."""
        self.readout.save(path)

    @classmethod
    def load(cls, path: str, layer: RecurrentLayer = RecurrentLayer()) -> "SentimentModel":
        return cls(layer, LinearRegressionModel.load(path))


def train_sentiment_model(samples: DataFrame, readings: DataFrame, at: dt.datetime, ridge: float = 40.0,
                          layer: RecurrentLayer = RecurrentLayer()) -> SentimentModel:
    """Train on the samples whose day has a label published before ``at``."""
    labelled = samples.join(labels_known_at(readings, at), "day").withColumn("move", F.col("label") - F.col("last_known"))
    regression = LinearRegression(featuresCol="state", labelCol="move", regParam=ridge, solver="normal")
    return SentimentModel(layer, regression.fit(layer.apply(labelled)))
