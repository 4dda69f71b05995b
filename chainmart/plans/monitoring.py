"""Monitoring and dashboard jobs of (spark, base_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.functions import chain
from chainmart.operators import activity, metrics
from chainmart.plans import batch
from chainmart.plans.tables import block_price_rows
from chainmart.sources import tables as src


def _in_range(df: DataFrame, column: str, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    if start is not None:
        df = df.filter(F.col(column) >= chain.instant(start))
    if end is not None:
        df = df.filter(F.col(column) < chain.instant(end))
    return df


def metric_series(spark: SparkSession, base_dir: str, name: str = "jvm_cpu_load", host: str | None = None,
                  factor: float = 1.0, start: dt.datetime | None = None,
                  end: dt.datetime | None = None) -> DataFrame:
    """One metric of one host; by default the CPU load of the first host that reports it.

    The dashboard shows percent: ``factor=100``.
    """
    samples = src.node_metrics(spark, base_dir)
    if host is None:
        first = (samples.filter(F.col("name") == F.lit(name))
                 .agg(F.min(F.col("labels")["host"]).alias("h")).collect()[0]["h"])
        host = first if first is not None else ""
    return metrics.metric_series(samples, name, host, factor, start, end)


def metric_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.metric_panels(src.node_metrics(spark, base_dir))


def latest_metric(spark: SparkSession, base_dir: str, start: dt.datetime | None = None,
                  end: dt.datetime | None = None) -> DataFrame:
    return metrics.latest_metric(src.node_metrics(spark, base_dir), start, end)


def dashboard_step_series(spark: SparkSession, base_dir: str, start: dt.datetime | None = None, end: dt.datetime | None = None,
                          step: dt.timedelta = dt.timedelta(hours=1), lookback: dt.timedelta = dt.timedelta(hours=3)) -> DataFrame:
    """Every panel series at fixed steps, by default over the whole time that samples cover."""
    samples = src.node_metrics(spark, base_dir)
    if start is None or end is None:
        span = samples.agg(F.unix_micros(F.min("ts")).alias("first"), F.unix_micros(F.max("ts")).alias("last")).first()
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        start = start or epoch + dt.timedelta(microseconds=span["first"] or 0)
        end = end or epoch + dt.timedelta(microseconds=span["last"] or 0)
    return metrics.step_series(samples, start, end, step, lookback)


def dashboard_price_trend(spark: SparkSession, base_dir: str, start: dt.datetime | None = None,
                          end: dt.datetime | None = None) -> DataFrame:
    """Block prices and burned ETH over ``[start, end)`` (default: everything), in time order."""
    fetches = src.node_blocks(spark, base_dir)
    if start is not None or end is not None:  # resolve only blocks that may lie in the range
        numbers = _in_range(fetches.select("number", chain.block_time(F.col("timestamp")).alias("t")), "t", start, end)
        fetches = fetches.join(numbers.select("number").distinct(), "number", "left_semi")
    rows = _in_range(block_price_rows(fetches, src.price_feed(spark, base_dir)), "block_timestamp", start, end)
    return rows.select("block", "block_timestamp", "price", "burned_eth").orderBy("block_timestamp", "block")


def dashboard_chain_activity(spark: SparkSession, base_dir: str, start: dt.datetime | None = None,
                             end: dt.datetime | None = None) -> DataFrame:
    """Minute activity over ``[start, end)``, in time order."""
    # The last minute may begin just before `end`, so its transactions are read to the end of that minute.
    until = end + dt.timedelta(minutes=1) if end is not None else None
    tx = _in_range(src.rollup_transactions(spark, base_dir), "block_timestamp", start, until)
    return _in_range(activity.minute_activity(tx), "block_timestamp", start, end).orderBy("block_timestamp")


def dashboard_predictions(spark: SparkSession, base_dir: str, start: dt.datetime | None = None,
                          end: dt.datetime | None = None) -> DataFrame:
    """Daily predictions over ``[start, end)``, in time order."""
    from chainmart.operators import scoring
    scaler, model = batch.load_scoring(spark, base_dir)
    preds = scoring.daily_prediction(batch.model_input(spark, base_dir), scaler, model)
    return _in_range(preds, "block_timestamp", start, end).orderBy("block_timestamp")
