"""Daily model features: USD volume and count from minute activity priced by the
blocks of each minute, and the Ichimoku and Alligator spreads of the daily closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions import chain
from chainmart.operators.candles import daily_ohlc, with_indicators

# A narrowed operand type keeps 17 fractional digits in Spark's decimal products; a
# minute volume over 10^12 ETH would fail loudly.
VOLUME_FOR_PRODUCT = "decimal(28,16)"


def _blocks_by_minute(block_price: DataFrame) -> DataFrame:
    return block_price.select("block", "price", chain.minute_start(F.col("block_timestamp")).alias("minute"))


def minute_block_pairs(minutes: DataFrame, block_price: DataFrame) -> DataFrame:
    """Every (minute row, priced block of that minute) pair, with the minute's start.

    A minute with several blocks repeats once per block; the volume rule depends on it.
    """
    blocks = _blocks_by_minute(block_price)
    return minutes.join(blocks, minutes["block_timestamp"] == blocks["minute"], "inner").select(
        "minute_group_id", "block", "tx_count", "volume_eth", "price", "minute")


def minute_price_pairs(minutes: DataFrame, block_price: DataFrame) -> DataFrame:
    return minute_block_pairs(minutes, block_price).drop("minute")


def daily_volume_usd(minutes: DataFrame, block_price: DataFrame) -> DataFrame:
    """Per UTC day: summed minute counts and USD volume over the minute-block pairs."""
    pairs = minute_block_pairs(minutes, block_price)
    usd = F.col("volume_eth").cast(VOLUME_FOR_PRODUCT) * F.col("price")
    return (pairs.groupBy(chain.utc_day(F.col("minute")).alias("day"))
            .agg(F.sum("tx_count").cast("bigint").alias("tx_count"),
                 F.sum(usd).cast("decimal(32,12)").alias("volume_usd")))


def daily_volume_usd_mean_price(minutes: DataFrame, block_price: DataFrame) -> DataFrame:
    """Per UTC day with each minute priced once, at the mean price of its blocks.

    A minute's value is the mean of ``volume * price`` over its blocks, so the mean price
    itself is never rounded before it is multiplied.
    """
    usd = F.col("volume_eth").cast(VOLUME_FOR_PRODUCT) * F.col("price")
    per_minute = (minute_block_pairs(minutes, block_price).groupBy("minute")
                  .agg(F.first("tx_count").alias("tx_count"),
                       (F.sum(usd) / F.count(F.lit(1)).cast("decimal(10,0)")).alias("usd")))
    return (per_minute.groupBy(chain.utc_day(F.col("minute")).alias("day"))
            .agg(F.sum("tx_count").cast("bigint").alias("tx_count"),
                 F.sum("usd").cast("decimal(32,12)").alias("volume_usd")))


def indicator_spreads(block_price: DataFrame) -> DataFrame:
    """Per candle day: senkou_span_sub = (tenkan + kijun)/2 - span_b, alligator_sub = lips - jaw."""
    lines = with_indicators(daily_ohlc(block_price).select("day", "close"))
    half = F.lit(0.5).cast("decimal(2,1)")
    return lines.select(
        "day",
        ((F.col("tenkan") + F.col("kijun")) * half - F.col("span_b")).cast("decimal(32,16)").alias("senkou_span_sub"),
        (F.col("lips") - F.col("jaw")).cast("decimal(32,16)").alias("alligator_sub"),
    )


def assemble_features(volume: DataFrame, spreads: DataFrame) -> DataFrame:
    """model_input rows: one per day present on both sides, ids by day rank."""
    joined = volume.join(spreads, "day", "inner")
    return joined.select(
        F.row_number().over(Window.orderBy("day")).cast("int").alias("model_input_id"),
        chain.day_start(F.col("day")).alias("block_timestamp"),
        "volume_usd", "tx_count", "senkou_span_sub", "alligator_sub",
    )


def daily_features(block_price: DataFrame, minutes: DataFrame) -> DataFrame:
    """The four daily model features for every day (a backfill)."""
    return assemble_features(daily_volume_usd(minutes, block_price), indicator_spreads(block_price))


def daily_features_mean_price(block_price: DataFrame, minutes: DataFrame) -> DataFrame:
    """As :func:`daily_features`, with each minute priced once at its blocks' mean price."""
    return assemble_features(daily_volume_usd_mean_price(minutes, block_price), indicator_spreads(block_price))
