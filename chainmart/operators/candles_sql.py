"""Reference SQL (DuckDB) for daily candles, indicator lines and block economics."""

from chainmart.operators.blocks_sql import BLOCK_PRICE_CTE
from chainmart.operators.sql_units import decimal_units, units_to_decimal

OHLC_CTE = BLOCK_PRICE_CTE + """,
ohlc AS (
    SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
           arg_min(price, block) AS open, max(price) AS high, min(price) AS low, arg_max(price, block) AS close
    FROM block_price GROUP BY 1
)"""

DAILY_OHLC_SQL = f"WITH {OHLC_CTE} SELECT * FROM ohlc"


def _exact_mean(window: str) -> str:
    # mean of closes (8 places) rounded half up to 16 places, from integer units
    units = f"sum({decimal_units('close')}) OVER {window}"
    n = f"count(close) OVER {window}"
    mean = units_to_decimal(f"(2 * {units} * 100000000 + {n}) // (2 * {n})", 16, 24, 16)
    return f"CASE WHEN {n} > 0 THEN {mean} END"


INDICATORS_CTE = OHLC_CTE + f""",
indicators AS (
    SELECT day, close,
           CAST((max(close) OVER w9 + min(close) OVER w9) * 0.5 AS DECIMAL(24,16)) AS tenkan,
           CAST((max(close) OVER w26 + min(close) OVER w26) * 0.5 AS DECIMAL(24,16)) AS kijun,
           CAST((max(close) OVER w52 + min(close) OVER w52) * 0.5 AS DECIMAL(24,16)) AS span_b,
           {_exact_mean("wjaw")} AS jaw,
           {_exact_mean("wlips")} AS lips
    FROM ohlc
    WINDOW w9 AS (ORDER BY day ROWS BETWEEN 8 PRECEDING AND CURRENT ROW),
           w26 AS (ORDER BY day ROWS BETWEEN 25 PRECEDING AND CURRENT ROW),
           w52 AS (ORDER BY day ROWS BETWEEN 51 PRECEDING AND CURRENT ROW),
           wjaw AS (ORDER BY day ROWS BETWEEN 21 PRECEDING AND 8 PRECEDING),
           wlips AS (ORDER BY day ROWS BETWEEN 8 PRECEDING AND 3 PRECEDING)
)"""

DAILY_INDICATORS_SQL = f"WITH {INDICATORS_CTE} SELECT * FROM indicators"

DAILY_BLOCK_ECONOMICS_SQL = f"""
WITH {BLOCK_PRICE_CTE}
SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS blocks,
       CAST(coalesce(sum(burned_eth), 0) AS DECIMAL(26,9)) AS burned_eth,
       CAST(sum(static_rewards_eth) AS BIGINT) AS static_rewards_eth,
       CAST(coalesce(sum(validator_withdrawals_eth), 0) AS DECIMAL(26,9)) AS withdrawals_eth,
       CASE WHEN count(base_fee_per_gas_gwei) > 0 THEN {units_to_decimal(
           "(2 * sum(" + decimal_units("base_fee_per_gas_gwei") + ") + count(base_fee_per_gas_gwei))"
           " // (2 * count(base_fee_per_gas_gwei))", 9, 20, 9)} END AS avg_base_fee_gwei,
       CAST(sum(gas_used_wei) AS BIGINT) AS gas_used
FROM block_price GROUP BY 1
"""
