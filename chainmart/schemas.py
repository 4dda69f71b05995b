"""Explicit schemas of every input and stored table.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

WITHDRAWAL = T.StructType([
    T.StructField("index", T.LongType()),
    T.StructField("validator_index", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("amount", T.LongType()),
])

NODE_BLOCKS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("hash", T.StringType()),
    T.StructField("parent_hash", T.StringType()),
    T.StructField("miner", T.StringType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("gas_limit", T.IntegerType()),
    T.StructField("gas_used", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("transaction_count", T.IntegerType()),
    T.StructField("base_fee_per_gas", T.LongType()),
    T.StructField("withdrawals", T.ArrayType(WITHDRAWAL)),
])

PRICE_FEED = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

ORACLE_READS = T.StructType([
    T.StructField("read_id", T.LongType()),
    T.StructField("block", T.IntegerType()),
    T.StructField("read_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
])

FEED_ROUNDS = T.StructType([
    T.StructField("round_id", T.DecimalType(38, 0)),
    T.StructField("block", T.IntegerType()),
    T.StructField("answer", T.DecimalType(38, 0)),
    T.StructField("updated_at", T.TimestampType()),
])

CHAIN_TRANSACTIONS = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("block_number", T.IntegerType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("transaction_index", T.IntegerType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.DecimalType(38, 0)),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price", T.LongType()),
    T.StructField("receipt_gas_used", T.LongType()),
    T.StructField("receipt_status", T.IntegerType()),
    T.StructField("input", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# The columns the minute rollup uses, plus the key that identifies copies.
ROLLUP_TRANSACTIONS = T.StructType([
    f for f in CHAIN_TRANSACTIONS.fields
    if f.name in ("tx_hash", "block_timestamp", "gas_price", "receipt_gas_used", "value",
                  "from_address", "to_address")
])
#: With the time each row came in, which tells late ones.
RESTATED_TRANSACTIONS = T.StructType([*ROLLUP_TRANSACTIONS.fields, CHAIN_TRANSACTIONS["ingested_at"]])

SENTIMENT_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

NODE_METRICS = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("value", T.DoubleType()),
])

SCALER_PARAMS = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])

SCORE_WEIGHTS = T.StructType([
    T.StructField("slot", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])

INPUTS = {
    "node_blocks": NODE_BLOCKS,
    "price_feed": PRICE_FEED,
    "oracle_reads": ORACLE_READS,
    "feed_rounds": FEED_ROUNDS,
    "chain_transactions": CHAIN_TRANSACTIONS,
    "node_metrics": NODE_METRICS,
    "sentiment_readings": SENTIMENT_READINGS,
    "scaler_params": SCALER_PARAMS,
    "score_weights": SCORE_WEIGHTS,
}

# Stored tables, columns in declared order.
BLOCK_PRICE = T.StructType([
    T.StructField("block", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("gas_limit_wei", T.IntegerType()),
    T.StructField("gas_used_wei", T.IntegerType()),
    T.StructField("transaction_count", T.IntegerType()),
    T.StructField("base_fee_per_gas_gwei", T.DecimalType(16, 9)),
    T.StructField("burned_eth", T.DecimalType(16, 9)),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("static_rewards_eth", T.ShortType()),
    T.StructField("validator_withdrawals_eth", T.DecimalType(16, 9)),
    T.StructField("price", T.DecimalType(16, 8)),
])

MINUTE_ACTIVITY = T.StructType([
    T.StructField("minute_group_id", T.StringType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("avg_gas_price_gwei", T.DecimalType(32, 16)),
    T.StructField("tx_count", T.IntegerType()),
    T.StructField("tx_fees_eth", T.DecimalType(32, 16)),
    T.StructField("volume_eth", T.DecimalType(32, 16)),
    T.StructField("active_address", T.IntegerType()),
])

MODEL_INPUT = T.StructType([
    T.StructField("model_input_id", T.IntegerType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("volume_usd", T.DecimalType(32, 12)),
    T.StructField("tx_count", T.LongType()),
    T.StructField("senkou_span_sub", T.DecimalType(32, 16)),
    T.StructField("alligator_sub", T.DecimalType(32, 16)),
])

MODEL_PREDICTION = T.StructType([
    T.StructField("model_prediction_id", T.IntegerType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("predict_result", T.DecimalType(16, 8)),
])

STORED = {
    "block_price": BLOCK_PRICE,
    "transactions": MINUTE_ACTIVITY,
    "model_input": MODEL_INPUT,
    "model_prediction": MODEL_PREDICTION,
}

# The four model features, in tensor position order.
FEATURES = ("volume_usd", "tx_count", "senkou_span_sub", "alligator_sub")


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
