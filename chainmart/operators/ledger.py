"""What each address sent, received and paid over the whole transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.functions.decimals import shift_down
from chainmart.operators.activity import distinct_transactions


def address_ledger(tx: DataFrame) -> DataFrame:
    """One row per address, in lower case: counts, ETH sent, received and paid in fees, counterparties, active span.

    Amounts are first summed for each pair of addresses, so a router with a tenth of all
    transactions meets one row per partner, and partners are counted without a distinct set.
    """
    t = distinct_transactions(tx).select(
        F.lower("from_address").alias("sender"), F.lower("to_address").alias("receiver"), "value", "block_timestamp",
        (F.col("gas_price").cast("decimal(20,0)") * F.col("receipt_gas_used").cast("decimal(18,0)")).alias("fee"))
    none = F.lit(0).cast("decimal(38,0)")
    sides = F.array(
        F.struct(F.col("sender").alias("address"), F.col("receiver").alias("other"), F.lit(1).alias("sent"), F.lit(0).alias("received"),
                 F.col("value").alias("out"), none.alias("into"), F.coalesce("fee", none).alias("fee")),
        F.struct(F.col("receiver").alias("address"), F.col("sender").alias("other"), F.lit(0).alias("sent"), F.lit(1).alias("received"),
                 none.alias("out"), F.col("value").alias("into"), none.alias("fee")))
    totals = lambda: [F.sum(c).alias(c) for c in ("sent", "received", "out", "into", "fee")]
    pairs = (t.select(F.explode(sides).alias("s"), "block_timestamp").filter(F.col("s.address").isNotNull())
             .select("s.*", "block_timestamp").groupBy("address", "other")
             .agg(*totals(), F.min("block_timestamp").alias("first_seen"), F.max("block_timestamp").alias("last_seen")))
    eth = lambda c: shift_down(F.col(c), 18, 38, 18)
    return (pairs.groupBy("address")
            .agg(*totals(), F.count_if(F.col("other") != F.col("address")).alias("counterparties"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
            .select("address", F.col("sent").alias("sent_tx"), F.col("received").alias("received_tx"), eth("out").alias("sent_eth"),
                    eth("into").alias("received_eth"), eth("fee").alias("fees_eth"), "counterparties", "first_seen", "last_seen"))


# Reference SQL (DuckDB) for the ledger; amounts stay in wei.
ADDRESS_LEDGER_WEI_SQL = """
WITH t AS (SELECT DISTINCT ON (tx_hash) lower(from_address) f, lower(to_address) t, CAST(value AS HUGEINT) v, block_timestamp ts,
                  coalesce(CAST(gas_price AS HUGEINT) * receipt_gas_used, 0) fee FROM chain_transactions),
s AS (SELECT f address, t other, 1 sent, 0 received, v o, 0 i, fee, ts FROM t
      UNION ALL SELECT t, f, 0, 1, 0, v, 0, ts FROM t WHERE t IS NOT NULL)
SELECT address, sum(sent) sent_tx, sum(received) received_tx, sum(o) sent_wei, sum(i) received_wei, sum(fee) fees_wei,
       count(DISTINCT CASE WHEN other <> address THEN other END) counterparties, min(ts) first_seen, max(ts) last_seen
FROM s GROUP BY address
"""
