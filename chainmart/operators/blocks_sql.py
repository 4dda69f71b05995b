"""Reference SQL (DuckDB) for the block operators and the enriched block_price rows."""

from chainmart.operators.prices_sql import LATEST_PRICES_CTE
from chainmart.operators.sql_units import units_to_decimal

LATEST_BLOCKS_CTE = """
latest_blocks AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY number ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM node_blocks)
    WHERE rn = 1
)"""

LATEST_BLOCK_VERSIONS_SQL = f"""
WITH {LATEST_BLOCKS_CTE},
counts AS (SELECT number, count(*) AS versions, count(DISTINCT hash) AS distinct_hashes
           FROM node_blocks GROUP BY number)
SELECT l.number, l.fetch_id, l.fetched_at, l.hash, l.gas_used, l.transaction_count,
       c.versions, c.distinct_hashes
FROM latest_blocks l JOIN counts c USING (number)
"""

BLOCK_PRICE_CTE = LATEST_PRICES_CTE + "," + LATEST_BLOCKS_CTE + f""",
block_price AS (
    SELECT b.number AS block, b.size, b.gas_limit AS gas_limit_wei, b.gas_used AS gas_used_wei,
           b.transaction_count,
           {units_to_decimal("coalesce(b.base_fee_per_gas, 0)", 9, 16, 9)}
               AS base_fee_per_gas_gwei,
           {units_to_decimal("CAST(coalesce(b.base_fee_per_gas, 0) AS HUGEINT) * b.gas_used", 18, 16, 9)} AS burned_eth,
           to_timestamp(b.timestamp) AS block_timestamp,
           CAST(CASE WHEN b.number < 4370000 THEN 5 WHEN b.number < 7280000 THEN 3
                     WHEN b.number < 15537393 THEN 2 ELSE 0 END AS SMALLINT) AS static_rewards_eth,
           {units_to_decimal("coalesce(list_sum(list_transform(b.withdrawals, lambda w: coalesce(w.amount, 0))), 0)", 9, 16, 9)}
               AS validator_withdrawals_eth,
           p.price
    FROM latest_blocks b JOIN latest_prices p ON b.number = p.block
)"""

BLOCK_PRICE_SQL = f"WITH {BLOCK_PRICE_CTE} SELECT * FROM block_price"

LAST_STORED_BLOCK_SQL = f"WITH {BLOCK_PRICE_CTE} SELECT max(block) AS last_block FROM block_price"

UNPRICED_BLOCKS_SQL = f"""
WITH {LATEST_PRICES_CTE}, {LATEST_BLOCKS_CTE}
SELECT b.number, to_timestamp(b.timestamp) AS block_timestamp,
       (SELECT count(*) FROM parsed_prices q WHERE NOT q.valid AND q.block = b.number) AS invalid_messages
FROM latest_blocks b
WHERE NOT EXISTS (SELECT 1 FROM parsed_prices v WHERE v.valid AND v.block = b.number)
"""
