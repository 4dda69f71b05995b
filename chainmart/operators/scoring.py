"""Scaling, sequences, tensors and scoring of the daily features.

Every complete 30-row window is scored in one distributed pass.  The linear stand-in
model scores inside the JVM; any other model can be plugged in through
``pyspark.ml.functions.predict_batch_udf``, which feeds it Arrow batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.schemas import FEATURES

SEQUENCE_ROWS = 30
TENSOR_SIZE = SEQUENCE_ROWS * len(FEATURES)


class AffineScaler:
    """A fitted scaler: scaled = (x - center) / scale, one pair per feature position."""

    def __init__(self, centers: Sequence[float], scales: Sequence[float]):
        if len(centers) != len(FEATURES) or len(scales) != len(FEATURES):
            raise ValueError(f"a scaler needs {len(FEATURES)} centers and scales")
        self.centers = [float(c) for c in centers]
        self.scales = [float(s) for s in scales]

    @classmethod
    def from_table(cls, params: DataFrame) -> "AffineScaler":
        """Load from a (position, feature, center, scale) table of exactly four rows."""
        rows = params.select("position", "center", "scale").limit(len(FEATURES) + 1).collect()
        by_pos = {r["position"]: r for r in rows}
        if len(rows) != len(FEATURES) or sorted(by_pos) != list(range(len(FEATURES))):
            raise ValueError("scaler table must hold positions 0 to 3 exactly once")
        return cls([by_pos[i]["center"] for i in range(4)], [by_pos[i]["scale"] for i in range(4)])

    def column(self, x: Column, position: int) -> Column:
        return (x.cast("double") - F.lit(self.centers[position])) / F.lit(self.scales[position])

    @cached_property
    def tensor(self) -> Column:
        """The values of the column ``sequence``, scaled and flattened day by day; null if one is missing."""
        centers, scales = (F.array(*map(F.lit, values)) for values in (self.centers, self.scales))
        scaled = F.transform("sequence", lambda day: F.transform(day, lambda x, f: (x - centers[f]) / scales[f]))
        return F.when(F.forall(F.flatten("sequence"), lambda x: x.isNotNull()), F.flatten(scaled))


class LinearModel:
    """The linear stand-in for the sentiment network: score = sum(weight[k] * tensor[k])."""

    def __init__(self, weights: Sequence[float]):
        if len(weights) != TENSOR_SIZE:
            raise ValueError(f"a model needs {TENSOR_SIZE} weights")
        self.weights = [float(w) for w in weights]

    @classmethod
    def from_table(cls, weights: DataFrame) -> "LinearModel":
        """Load from a (slot, weight) table holding slots 0 to 119 exactly once."""
        rows = weights.select("slot", "weight").limit(TENSOR_SIZE + 1).collect()
        by_slot = {r["slot"]: r["weight"] for r in rows}
        if len(rows) != TENSOR_SIZE or sorted(by_slot) != list(range(TENSOR_SIZE)):
            raise ValueError("weight table must hold slots 0 to 119 exactly once")
        return cls([by_slot[i] for i in range(TENSOR_SIZE)])

    @cached_property
    def score(self) -> Column:
        """The score of the column ``tensor``."""
        products = F.zip_with("tensor", F.array(*map(F.lit, self.weights)), lambda t, k: t * k)
        return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, p: acc + p)


def fit_input_scaler(model_input: DataFrame) -> DataFrame:
    """Fit the affine scaler on the feature history: center = mean, scale = population std."""
    long = model_input.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("feature"), F.col(name).cast("double").alias("x"))
        for i, name in enumerate(FEATURES)])).alias("f")).select("f.*")
    return (long.groupBy("position", "feature")
            .agg(F.avg("x").alias("center"), F.stddev_pop("x").alias("scale")))


def scale_features(model_input: DataFrame, scaler: AffineScaler) -> DataFrame:
    return model_input.select(
        "block_timestamp", *[scaler.column(F.col(n), i).alias(n) for i, n in enumerate(FEATURES)])


def latest_features(model_input: DataFrame, as_of: dt.date, k: int = SEQUENCE_ROWS) -> DataFrame:
    """The ``k`` newest feature rows before ``as_of``, ranked 1 (oldest) to k (newest)."""
    newest = (model_input.filter(F.col("block_timestamp") < F.lit(as_of).cast("timestamp"))
              .orderBy(F.col("block_timestamp").desc()).limit(k))
    return newest.select("block_timestamp",
                         F.row_number().over(Window.orderBy("block_timestamp")).cast("int").alias("rank"),
                         *FEATURES)


def newest_sequence(model_input: DataFrame, as_of: dt.date, rows: int = SEQUENCE_ROWS) -> DataFrame:
    """The sequence that ends with the newest row before ``as_of``; no row if fewer than ``rows`` precede it."""
    newest = (model_input.filter(F.col("block_timestamp") < F.lit(as_of).cast("timestamp"))
              .orderBy(F.col("block_timestamp").desc()).limit(rows))
    day = F.struct("block_timestamp", F.array(*[F.col(n).cast("double") for n in FEATURES]).alias("values"))
    return (newest.agg(F.array_sort(F.collect_list(day)).alias("days")).filter(F.size("days") == rows)
            .select(F.element_at("days", -1)["block_timestamp"].alias("block_timestamp"), F.col("days.values").alias("sequence")))


def feature_sequences(model_input: DataFrame, rows: int = SEQUENCE_ROWS) -> DataFrame:
    """For every day with ``rows - 1`` predecessors: the trailing rows, oldest first.

    One row per day in, one ordered window: the partition holds one row per day.
    """
    frame = Window.orderBy("block_timestamp").rowsBetween(-(rows - 1), 0)
    day = F.array(*[F.col(n).cast("double") for n in FEATURES])
    return (model_input.select("block_timestamp", F.collect_list(day).over(frame).alias("sequence"))
            .filter(F.size("sequence") == rows))


def feature_tensors(sequences: DataFrame, scaler: AffineScaler) -> DataFrame:
    """Scaled, flattened 120-value tensors, day by day (slot 4d + f), no transpose.

    Sequences holding a null feature give no tensor.
    """
    return sequences.select("block_timestamp", scaler.tensor.alias("tensor")).filter(F.col("tensor").isNotNull())


def score_sequences(tensors: DataFrame, model: LinearModel) -> DataFrame:
    return tensors.select("block_timestamp", model.score.alias("score"))


def score_with_predict_fn(tensors: DataFrame, make_predict_fn: Callable, batch_size: int = 256) -> DataFrame:
    """Score with any model loaded by ``make_predict_fn`` (e.g. an ONNX or Keras network).

    The network takes each tensor as shape (4, 30, 1), the row-major 30 x 4 values read
    without transposing; its first output is the score.  Several
    outputs may come as the columns of one array, a list or a dict of arrays.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import DoubleType

    def make_first_output() -> Callable:
        predict = make_predict_fn()

        def first_output(batch):
            found = predict(batch)
            if isinstance(found, dict):
                found = list(found.values())
            outputs = found[0] if isinstance(found, (list, tuple)) else found
            return outputs.reshape(len(batch), -1)[:, 0]

        return first_output

    scorer = predict_batch_udf(make_first_output, return_type=DoubleType(), batch_size=batch_size,
                               input_tensor_shapes=[[len(FEATURES), SEQUENCE_ROWS, 1]])
    return tensors.select("block_timestamp", scorer("tensor").alias("score"))


def predictions(scores: DataFrame) -> DataFrame:
    """model_prediction rows: stamped at midnight after the newest feature day, ids by rank."""
    stamped = scores.select(
        (F.col("block_timestamp") + F.expr("INTERVAL 1 DAY")).alias("block_timestamp"),
        F.col("score").cast("decimal(16,8)").alias("predict_result"))
    return stamped.select(
        F.row_number().over(Window.orderBy("block_timestamp")).cast("int").alias("model_prediction_id"),
        "block_timestamp", "predict_result")


def daily_prediction(model_input: DataFrame, scaler: AffineScaler, model: LinearModel) -> DataFrame:
    """Score every complete 30-day feature sequence; one prediction per sequence."""
    return predictions(score_sequences(feature_tensors(feature_sequences(model_input), scaler), model))
