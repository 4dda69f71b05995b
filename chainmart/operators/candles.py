"""Daily candles and the indicator lines the feature job uses.

Windows here run over one row per calendar day, so a single ordered partition holds at
most a few thousand rows however large the block table grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions import chain
from chainmart.functions.decimals import mean_half_up

# Indicator frames, counted in rows of days (current row = 0).
TENKAN_ROWS = 9
KIJUN_ROWS = 26
SPAN_B_ROWS = 52
JAW_FRAME = (-21, -8)     # 14 closes, from 21 to 8 rows back
LIPS_FRAME = (-8, -3)     # 6 closes, from 8 to 3 rows back
INDICATOR_TYPE = "decimal(24,16)"
CANDLE_LOOKBACK = SPAN_B_ROWS


def daily_ohlc(block_price: DataFrame) -> DataFrame:
    """Open and close by block order, high and low over the day (UTC)."""
    return (block_price.groupBy(chain.utc_day(F.col("block_timestamp")).alias("day"))
            .agg(F.min_by("price", "block").alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", "block").alias("close")))


def _midpoint(close: Column, frame: Window) -> Column:
    half = F.lit(0.5).cast("decimal(2,1)")
    return ((F.max(close).over(frame) + F.min(close).over(frame)) * half).cast(INDICATOR_TYPE)


def _frame_mean(close: Column, frame: Window) -> Column:
    return mean_half_up(F.sum(close).over(frame), F.count(close).over(frame), 8, 24, 16)


def with_indicators(candles: DataFrame, order_col: str = "day") -> DataFrame:
    """Adds tenkan, kijun, span_b, jaw and lips over the closes, in ``order_col`` order."""
    w = Window.orderBy(order_col)
    close = F.col("close")
    return candles.select(
        "*",
        _midpoint(close, w.rowsBetween(-(TENKAN_ROWS - 1), 0)).alias("tenkan"),
        _midpoint(close, w.rowsBetween(-(KIJUN_ROWS - 1), 0)).alias("kijun"),
        _midpoint(close, w.rowsBetween(-(SPAN_B_ROWS - 1), 0)).alias("span_b"),
        _frame_mean(close, w.rowsBetween(*JAW_FRAME)).alias("jaw"),
        _frame_mean(close, w.rowsBetween(*LIPS_FRAME)).alias("lips"),
    )


def daily_indicators(ohlc: DataFrame) -> DataFrame:
    return with_indicators(ohlc.select("day", "close")).select(
        "day", "close", "tenkan", "kijun", "span_b", "jaw", "lips")


def latest_candles(ohlc: DataFrame, as_of: dt.date, k: int = CANDLE_LOOKBACK) -> DataFrame:
    """The ``k`` newest candles before ``as_of``, ranked 1 (oldest) to k (newest)."""
    newest = ohlc.filter(F.col("day") < F.lit(as_of)).orderBy(F.col("day").desc()).limit(k)
    return newest.select("day", F.row_number().over(Window.orderBy("day")).cast("int").alias("rank"),
                         "open", "high", "low", "close")


def daily_block_economics(block_price: DataFrame) -> DataFrame:
    """Per UTC day: blocks, burned ETH, static rewards, withdrawals, mean base fee, gas."""
    zero = F.lit(0).cast("decimal(26,9)")
    return (block_price.groupBy(chain.utc_day(F.col("block_timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("blocks"),
                 F.coalesce(F.sum("burned_eth"), zero).cast("decimal(26,9)").alias("burned_eth"),
                 F.sum("static_rewards_eth").cast("bigint").alias("static_rewards_eth"),
                 F.coalesce(F.sum("validator_withdrawals_eth"), zero).cast("decimal(26,9)").alias("withdrawals_eth"),
                 mean_half_up(F.sum("base_fee_per_gas_gwei"), F.count("base_fee_per_gas_gwei"), 9, 20, 9)
                 .alias("avg_base_fee_gwei"),
                 F.sum("gas_used_wei").cast("bigint").alias("gas_used")))
