"""chainmart: Spark jobs for blockchain market data.

The library turns raw node blocks, price-topic messages, exported transactions and
engine metrics into the tables a market dashboard and a daily sentiment model need:
an enriched ``block_price`` table, a per-minute transaction rollup, daily candles and
technical indicators, daily model features and daily predictions.

Every operator is a plain ``DataFrame -> DataFrame`` function, so the same code runs as
a daily batch, a full backfill or inside a Structured Streaming ``foreachBatch``.
"""

__version__ = "0.1.0"
