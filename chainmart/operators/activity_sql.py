"""Reference SQL (DuckDB) for the transaction rollups."""

from chainmart.operators.sql_units import units_to_decimal

MINUTE_ACTIVITY_CTE = f"""
tx_once AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tx_hash) AS rn FROM chain_transactions)
    WHERE rn = 1
),
tx_minutes AS (
    SELECT date_trunc('minute', block_timestamp AT TIME ZONE 'UTC') AS minute, * FROM tx_once
),
minute_measures AS (
    SELECT minute,
           sum(CAST(gas_price AS HUGEINT)) AS gas_sum, count(gas_price) AS priced,
           sum(CASE WHEN gas_price IS NOT NULL AND receipt_gas_used IS NOT NULL
                    THEN CAST(gas_price AS HUGEINT) * receipt_gas_used END) AS fee_wei,
           sum(value) AS value_wei, count(*) AS tx_count
    FROM tx_minutes GROUP BY minute
),
minute_addresses AS (
    SELECT minute, count(DISTINCT a) AS active_address FROM (
        SELECT minute, unnest([from_address, to_address]) AS a FROM tx_minutes)
    WHERE a IS NOT NULL GROUP BY minute
),
minute_activity AS (
    SELECT strftime(minute, '%Y%m%d%H%M') AS minute_group_id, minute AS block_timestamp,
           CASE WHEN priced > 0 THEN {units_to_decimal("(2 * gas_sum * 10000000 + priced) // (2 * priced)", 16, 32, 16)}
           END AS avg_gas_price_gwei,
           CAST(tx_count AS INTEGER) AS tx_count,
           {units_to_decimal("fee_wei", 18, 32, 16)} AS tx_fees_eth,
           {units_to_decimal("value_wei", 18, 32, 16)} AS volume_eth,
           CAST(coalesce(active_address, 0) AS INTEGER) AS active_address
    FROM minute_measures LEFT JOIN minute_addresses USING (minute)
)"""

MINUTE_ACTIVITY_SQL = f"WITH {MINUTE_ACTIVITY_CTE} SELECT * FROM minute_activity"

DAILY_ACTIVE_ADDRESSES_SQL = """
WITH t AS (SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, * FROM chain_transactions),
a AS (SELECT day, count(DISTINCT addr) AS active_address
      FROM (SELECT day, unnest([from_address, to_address]) AS addr FROM t)
      WHERE addr IS NOT NULL GROUP BY day),
c AS (SELECT day, count(DISTINCT tx_hash) AS tx_count FROM t GROUP BY day)
SELECT day, CAST(coalesce(active_address, 0) AS BIGINT) AS active_address, tx_count
FROM c LEFT JOIN a USING (day)
"""
