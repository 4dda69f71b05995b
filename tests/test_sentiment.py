"""The sentiment model: better than the last known value, and blind to what was published later."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from chainmart.operators import sentiment
from chainmart.plans import batch
from chainmart.plans.sentiment import run_train_sentiment_model
from chainmart.sources import tables as src


def test_beats_the_last_known_value_on_held_out_days(spark, base_dir, tmp_path):
    got = run_train_sentiment_model(spark, base_dir, path=f"{tmp_path}/model").toPandas().dropna()
    assert len(got) >= 12 and got.error.mean() < got.error_of_last_known.mean()
    samples = sentiment.with_last_known(batch.feature_tensors(spark, base_dir), src.sentiment_readings(spark, base_dir))
    again = sentiment.SentimentModel.load(f"{tmp_path}/model").predict(samples).toPandas().set_index("day").predicted
    assert np.allclose(again[got.day], got.predicted)


def test_later_revisions_leak_neither_into_samples_nor_labels(spark, base_dir):
    cut = dt.datetime(2024, 4, 1)
    readings, tensors = src.sentiment_readings(spark, base_dir), batch.feature_tensors(spark, base_dir).cache()
    late = F.col("published_at") >= F.lit("2024-04-01 00:00:00").cast("timestamp")
    # Made-up revisions of every day, all published after the cut.
    revised = readings.unionByName(readings.select((F.col("reading_id") + 10_000).alias("reading_id"), "day", F.lit(cut).alias("published_at"), F.lit(99.0).alias("value")))
    assert revised.where(late).count() > readings.count()

    def train(news):
        samples = sentiment.with_last_known(tensors, news).where("day < '2024-03-31'")
        return samples.select("day", "last_known").orderBy("day").collect(), sentiment.train_sentiment_model(samples, news, cut).readout.coefficients

    (samples, weights), (same_samples, same_weights) = train(readings), train(revised)
    assert samples == same_samples and np.allclose(weights, same_weights) and np.abs(weights).max() > 0


def test_last_known_value_by_hand(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    # Made-up readings: day 2 is revised late, day 3 has no usable value, day 4 comes exactly at the run.
    readings = spark.createDataFrame([(1, at(1).date(), at(2, 5), 10.0), (2, at(2).date(), at(3, 5), 20.0), (3, at(3).date(), at(4, 5), None),
                                      (4, at(2).date(), at(5, 5), 25.0), (5, at(4).date(), at(6), 40.0)],
                                     "reading_id long, day date, published_at timestamp, value double")
    tensors = spark.createDataFrame([(at(d), [float(d)] * 120) for d in range(1, 7)], "block_timestamp timestamp, tensor array<double>")
    got = {r.day.day: r.last_known for r in sentiment.with_last_known(tensors, readings).collect()}
    assert got == {2: 10.0, 3: 20.0, 4: 20.0, 5: 25.0, 6: 40.0}
    assert {r.day.day: r.label for r in sentiment.labels_known_at(readings, at(5)).collect()} == {1: 10.0, 2: 20.0}
