"""Producer-side and hand-off jobs of (spark, base_dir): block and price messages,
JSON encoding of enriched rows, CSV staging and seed loading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainmart import schemas
from chainmart.operators import activity, blocks, prices
from chainmart.plans import batch
from chainmart.plans.tables import block_price_table, minute_table, model_input_table, model_prediction_table
from chainmart.session import new_run_dir
from chainmart.sources import messages, seeds
from chainmart.sources import tables as src

BLOCK_MESSAGE = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("hash", T.StringType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("gas_limit", T.IntegerType()),
    T.StructField("gas_used", T.IntegerType()),
    T.StructField("block_timestamp", T.LongType()),
    T.StructField("item_timestamp", T.StringType()),
    T.StructField("transaction_count", T.IntegerType()),
    T.StructField("base_fee_per_gas", T.LongType()),
    T.StructField("withdrawals_amount", T.LongType()),
])


class EmptyDay(RuntimeError):
    """The requested day has no rows; nothing was written."""


def run_block_export(spark: SparkSession, base_dir: str, sink: str | None = None) -> DataFrame:
    """Publish one block message per fetch, in fetch order; returns the messages read back."""
    sink = sink or new_run_dir(spark, "block_messages")
    messages.publish_json(blocks.block_export(src.node_blocks(spark, base_dir)), sink, order_by=["fetch_id"])
    return messages.read_json_messages(spark, sink, BLOCK_MESSAGE)


def run_price_export(spark: SparkSession, base_dir: str, sink: str | None = None) -> DataFrame:
    """Publish ``{block, price}`` for each oracle read holding a price token, in read order."""
    sink = sink or new_run_dir(spark, "price_messages")
    rows = prices.price_export(src.oracle_reads(spark, base_dir))
    messages.publish_json(rows, sink, order_by=["read_id"], columns=["block", "price"])
    return rows


def run_encode_json_messages(spark: SparkSession, base_dir: str, sink: str | None = None) -> DataFrame:
    """Encode each block_price row as a JSON message, write them unkeyed, return (block, value)."""
    sink = sink or new_run_dir(spark, "block_price_messages")
    rows = batch.block_price(spark, base_dir)
    encoded = rows.select("block", messages.json_value(schemas.column_names(schemas.BLOCK_PRICE)).alias("value"))
    encoded.select("value").write.mode("errorifexists").text(sink)
    return encoded


def split_block_entities(spark: SparkSession, base_dir: str,
                         entity_types: tuple[str, ...] = ("block", "transaction")) -> DataFrame:
    """Both entity kinds as one message stream: (type, number, hash, item_timestamp, message)."""
    parts = blocks.split_block_entities(src.node_blocks(spark, base_dir),
                                        src.chain_transactions(spark, base_dir), entity_types)
    out = None
    for kind, df in parts.items():
        number = "number" if kind == "block" else "block_number"
        frame = df.select(F.col("type"), F.col(number).alias("number"), "hash", "item_timestamp",
                          F.to_json(F.struct(*df.columns)).alias("message"))
        out = frame if out is None else out.unionByName(frame)
    return out


def run_export_minute_csv(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                          sink: str | None = None) -> DataFrame:
    """Stage the day before ``as_of`` as a headerless CSV; returns the rows read back."""
    as_of = as_of or batch.default_as_of(spark, base_dir)
    day = as_of - dt.timedelta(days=1)
    rows = activity.minute_activity_for_day(src.rollup_transactions(spark, base_dir), day)
    if not rows.limit(1).collect():
        raise EmptyDay(f"no transactions on {day}")
    sink = sink or new_run_dir(spark, f"minutes-{day:%Y%m%d}")
    # One day holds at most 1,440 minutes, so a single ordered file is a fair hand-off.
    seeds.write_csv(rows.orderBy("block_timestamp"), sink, single_file=True)
    return seeds.read_csv(spark, sink, schemas.MINUTE_ACTIVITY).orderBy("block_timestamp")


def load_seeds_into_stores(spark: SparkSession, folders: dict[str, str], root: str) -> DataFrame:
    """Load seed CSV folders and write the four stored tables; returns rows per table."""
    loaded = seeds.load_seed_tables(spark, folders)
    makers = {"block_price": block_price_table, "transactions": minute_table,
              "model_input": model_input_table, "model_prediction": model_prediction_table}
    counts = []
    for name, df in loaded.items():
        table = makers[name](spark, f"{root}/{name}")
        if table.version:
            # Seeds carry no source version: an all-null version ranks below any real one.
            df = df.withColumn(table.version, F.struct(
                F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("bigint").alias("fetch_id"),
                F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("bigint").alias("msg_id")))
        table.merge(df)
        counts.append((name, table.read().count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
