"""Block fetches and price messages stored in buckets of block numbers.

Enriching all blocks needs both inputs grouped by block number.  Stored in the same buckets, they
already are: each new row is shuffled once, when it is added, and every later rebuild of block_price
reads, reduces and joins bucket by bucket without moving a row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainmart.operators.blocks import with_withdrawal_total
from chainmart.operators.prices import parse_price_messages
from chainmart.plans.tables import ENRICH_INPUT, join_latest
from chainmart.session import new_run_dir
from chainmart.sources import tables as src

#: Buckets of both tables; a bucket is read by one task, so a large chain history wants more of them.
BUCKETS = 32


def _table_name(path: str) -> str:
    return f"bucketed_{hashlib.md5(path.encode()).hexdigest()}"


def _registered(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int) -> str:
    """The name under which this session knows the bucketed table in ``path``, new or stored earlier."""
    name = _table_name(path)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def add_to_buckets(rows: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Append rows to the table in ``path`` and return all of it.

    A table keeps the number of buckets that it was made with; pass the same one each time.
    """
    spark = rows.sparkSession
    name = _registered(spark, path, rows.schema, key, buckets)
    rows.repartition(buckets, key).write.insertInto(name)
    return spark.table(name)


def forget_buckets(spark: SparkSession, path: str) -> None:
    """Take the table in ``path`` out of the session's catalog; its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_table_name(path)}")


def add_inputs(node_blocks: DataFrame, price_feed: DataFrame, store: str, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Add block fetches and price messages to the tables in ``store``; both tables, whole.

    Only what enrichment reads is kept: unusable messages are left out.  Rows added twice do no
    harm, since a block's latest fetch and message count.
    """
    fetches = with_withdrawal_total(node_blocks).select(ENRICH_INPUT)
    messages = parse_price_messages(price_feed).where("valid").select("block", "msg_id", "received_at", "price", "valid")
    return (add_to_buckets(fetches, f"{store}/fetches", "number", buckets),
            add_to_buckets(messages, f"{store}/messages", "block", buckets))


def run_block_price_from_buckets(spark: SparkSession, base_dir: str, store: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """block_price from bucketed inputs that arrived in two parts, before and after the median fetch time."""
    store = store or new_run_dir(spark, "bucketed")
    fetches, messages = src.node_blocks(spark, base_dir), src.price_feed(spark, base_dir)
    middle = fetches.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    early, early_message = (F.unix_micros(c) < F.lit(middle) for c in ("fetched_at", "received_at"))
    add_inputs(fetches.where(early), messages.where(early_message), store, buckets)
    return join_latest(*add_inputs(fetches.where(~early), messages.where(~early_message), store, buckets))
