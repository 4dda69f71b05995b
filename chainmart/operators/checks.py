"""Data checks that gate the daily runs and the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.functions import chain
from chainmart.operators.activity import day_filter


def check_freshness(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Is the transaction source ready for the run of ``as_of``?

    ready = the newest ingest is at or after ``as_of`` 00:00 UTC (compared as instants);
    day_rows = rows of the day before ``as_of``, copies counted.
    """
    day_before = as_of - dt.timedelta(days=1)
    return tx.agg(
        F.max("ingested_at").alias("latest_ingest"),
        F.count_if(day_filter(F.col("block_timestamp"), day_before)).alias("day_rows"),
    ).select(F.lit(as_of).alias("as_of"), "latest_ingest",
             F.coalesce(F.col("latest_ingest") >= chain.midnight(as_of), F.lit(False)).alias("ready"),
             "day_rows")


def check_row_counts(tx: DataFrame, minutes: DataFrame, features: DataFrame) -> DataFrame:
    """Per date from the first to the last transaction day (gaps included): the minute
    rollup must not be empty and the feature job must give exactly one row."""
    span = tx.agg(F.min("block_timestamp").alias("lo"), F.max("block_timestamp").alias("hi"))
    days = span.select(F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY")))
                       .alias("day"))
    m = minutes.groupBy(chain.utc_day(F.col("block_timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("minute_rows"))
    f = features.groupBy(chain.utc_day(F.col("block_timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("feature_rows"))
    out = days.join(m, "day", "left").join(f, "day", "left")
    minute_rows = F.coalesce("minute_rows", F.lit(0)).cast("bigint")
    feature_rows = F.coalesce("feature_rows", F.lit(0)).cast("bigint")
    return out.select("day", minute_rows.alias("minute_rows"), feature_rows.alias("feature_rows"),
                      ((minute_rows > 0) & (feature_rows == 1)).alias("ok"))


def _unpivot(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations"))
        for r in rules])).alias("v")).select("v.*")


def check_block_price_constraints(candidates: DataFrame, minutes: DataFrame) -> DataFrame:
    """Violations of the stored tables' declared rules in rows about to be written.

    ``candidates`` are enriched block_price rows carrying ``decimal_overflow`` (true when
    a decimal value did not fit its declared type).  One row per (table_name, rule).
    """
    bp = candidates.agg(
        (F.count(F.lit(1)) - F.count_distinct("block")).alias("duplicate_key"),
        F.count_if(F.col("block_timestamp").isNull()).alias("null_block_timestamp"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("decimal_overflow")).alias("decimal_overflow"))
    tx = minutes.agg(
        (F.count(F.lit(1)) - F.count_distinct("minute_group_id")).alias("duplicate_key"),
        F.count_if(F.coalesce(F.length("minute_group_id") != 12, F.lit(True))).alias("bad_key_length"),
        F.count_if(F.col("block_timestamp").isNull()).alias("null_block_timestamp"))
    return (_unpivot("block_price", bp, ["duplicate_key", "null_block_timestamp", "null_price", "decimal_overflow"])
            .unionByName(_unpivot("transactions", tx, ["duplicate_key", "bad_key_length", "null_block_timestamp"])))
