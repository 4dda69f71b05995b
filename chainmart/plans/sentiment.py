"""Training the sentiment model and holding it against the days it has not seen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.operators import sentiment
from chainmart.plans import batch
from chainmart.session import new_run_dir
from chainmart.sources import tables as src

REPORT = "day date, last_known double, predicted double, actual double, error double, error_of_last_known double"


def run_train_sentiment_model(spark: SparkSession, base_dir: str, held_out: float = 0.2, path: str | None = None) -> DataFrame:
    """Train on the earlier days, save the model under ``path`` and predict the last share ``held_out`` of days.

    One row for each of these days: the index value last known when the prediction is made, the
    prediction, the value published in the end (null if none was), and how far the prediction and
    the last known value are off.  No row if fewer than two days have a whole feature sequence and a
    known index value.
    """
    readings = src.sentiment_readings(spark, base_dir)
    samples = sentiment.with_last_known(batch.feature_tensors(spark, base_dir), readings).cache()  # one row a day
    days = sorted(r["day"] for r in samples.select("day").collect())
    if len(days) < 2:
        return spark.createDataFrame([], REPORT)
    first = days[min(int(len(days) * (1 - held_out)), len(days) - 1)]
    run = dt.datetime.combine(first + dt.timedelta(days=1), dt.time())
    model = sentiment.train_sentiment_model(samples.where(F.col("day") < F.lit(first)), readings, run)
    model.save(path or new_run_dir(spark, "sentiment_model"))
    tested = model.predict(samples.where(F.col("day") >= F.lit(first))).join(sentiment.labels_known_at(readings), "day", "left")
    return tested.select("day", "last_known", "predicted", F.col("label").alias("actual"), F.abs(F.col("predicted") - F.col("label")).alias("error"),
                         F.abs(F.col("last_known") - F.col("label")).alias("error_of_last_known"))
