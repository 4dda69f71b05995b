"""Restating the stored days once transactions arrive after their daily run.

A late transaction changes its minute, that changes the day's features, and those change
the predictions of every sequence that holds the day.  Each step compares its new rows with
the stored ones and merges only those that differ, so the next step looks at those days alone
and a repeated restatement writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart import schemas
from chainmart.functions import chain
from chainmart.operators import activity, features, scoring
from chainmart.plans import batch
from chainmart.plans.daily import DailyStores, seed_stores
from chainmart.plans.store import StoredTable, serial_ids
from chainmart.session import new_run_dir
from chainmart.sources import tables as src


def is_late(grace: dt.timedelta) -> Column:
    """Whether a transaction came in ``grace`` after the end of its UTC day, or later."""
    run = F.date_trunc("day", "block_timestamp") + F.lit(dt.timedelta(days=1) + grace)
    return F.coalesce(F.col("ingested_at") >= run, F.lit(False))


def _store_changes(table: StoredTable, rows: DataFrame, path: str, id_col: str | None = None) -> DataFrame:
    """Merge the rows that ``table`` lacks or holds with other values; returns them, as written to ``path``.

    A stored row keeps its serial id, a new one gets the next.
    """
    spark, stored = rows.sparkSession, table.read()
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in table.schema.fields])
    values = F.struct(*[c for c in rows.columns if c not in (*table.key, id_col)])
    changed = (rows.withColumn("new", values).join(stored.select(*table.key, values.alias("old")), table.key, "left")
               .where(~F.col("new").eqNullSafe(F.col("old"))).select(*rows.columns))
    if id_col:
        changed = serial_ids(changed, stored, table.key[0], id_col)
    changed.write.parquet(path)
    changed = spark.read.schema(table.schema).parquet(path)
    table.merge(changed)
    return changed


def restate(tx: DataFrame, late: Column, stores: DailyStores, scaler: scoring.AffineScaler, model: scoring.LinearModel) -> DataFrame:
    """Bring the stored minutes, features and predictions up to date with the ``late`` rows of ``tx``.

    Returns the minute rows that are new or changed.  ``tx`` holds all transactions: a minute
    with a late one is rolled up anew from all of its rows, other minutes are not.  Rows never
    leave the stores, since more transactions only add minutes and days.
    """
    folder = new_run_dir(stores.spark, "restate")
    span = tx.where(late).agg(F.min("block_timestamp").alias("first"), F.max("block_timestamp").alias("last")).first()
    if span["first"] is None:
        return stores.minutes.read().limit(0)
    minute = chain.minute_start(F.col("block_timestamp"))
    touched = tx.where(late).select(minute.alias("minute")).distinct()
    # The bare time range lets the scan skip files and row groups outside it.
    near = tx.where(F.col("block_timestamp").between(F.lit(span["first"]) - F.expr("INTERVAL 1 MINUTE"),
                                                     F.lit(span["last"]) + F.expr("INTERVAL 1 MINUTE")))
    again = near.withColumn("minute", minute).join(touched, "minute", "left_semi").drop("minute")
    minutes = _store_changes(stores.minutes, activity.minute_activity(again), f"{folder}/minutes")

    day = chain.utc_day(F.col("block_timestamp"))
    days = minutes.select(day.alias("day")).distinct()
    all_minutes = stores.minutes.read().withColumn("day", day).join(days, "day", "left_semi").drop("day")
    block_price = stores.block_price.read()
    rows = features.assemble_features(features.daily_volume_usd(all_minutes, block_price), features.indicator_spreads(block_price))
    _store_changes(stores.features, rows, f"{folder}/features", "model_input_id")

    rows = scoring.daily_prediction(stores.features.read(), scaler, model)
    _store_changes(stores.predictions, rows, f"{folder}/predictions", "model_prediction_id")
    return minutes


def _daily_values(stores: DailyStores, volume: str, prediction: str) -> DataFrame:
    """``day`` with its stored USD volume and the prediction stamped at its end."""
    day = chain.utc_day(F.col("block_timestamp"))
    volumes = stores.features.read().select(day.alias("day"), F.col("volume_usd").alias(volume))
    predicted = stores.predictions.read().select(F.date_sub(day, 1).alias("day"), F.col("predict_result").alias(prediction))
    return volumes.join(predicted, "day", "full")


def run_restate_late_transactions(spark: SparkSession, base_dir: str, grace: dt.timedelta = dt.timedelta(hours=1),
                                  stores: DailyStores | None = None) -> DataFrame:
    """Restate the stores with the transactions that missed their daily run; what changed, for each day.

    Without ``stores``, new ones are first filled from the transactions that came in time.
    """
    tx = src.read_table(spark, base_dir, "chain_transactions", schemas.RESTATED_TRANSACTIONS)
    late = is_late(grace)
    if stores is None:
        stores = DailyStores(spark, new_run_dir(spark, "restated"))
        seed_stores(spark, base_dir, tx.where(~late), stores)
    # Kept as a table, one row a day: the stores it is read from are about to change.
    path = f"{new_run_dir(spark, 'before')}/days"
    _daily_values(stores, "volume_usd_before", "predict_before").write.parquet(path)
    minutes = restate(tx, late, stores, *batch.load_scoring(spark, base_dir))
    day = chain.utc_day(F.col("block_timestamp")).alias("day")
    changed = minutes.groupBy(day).agg(F.count("*").alias("changed_minutes"))
    return (tx.groupBy(day).agg(F.count_distinct(F.when(late, F.col("tx_hash"))).alias("late_tx"))
            .join(changed, "day", "left").join(spark.read.parquet(path), "day", "left")
            .join(_daily_values(stores, "volume_usd", "predict_result"), "day", "left")
            .select("day", "late_tx", F.coalesce("changed_minutes", F.lit(0)).cast("long").alias("changed_minutes"),
                    "volume_usd_before", "volume_usd", "predict_before", "predict_result"))
