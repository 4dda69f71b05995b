"""Reference SQL (DuckDB) for the minute-block pairs, daily volume and daily features."""

from chainmart.operators.activity_sql import MINUTE_ACTIVITY_CTE
from chainmart.operators.candles_sql import INDICATORS_CTE
from chainmart.operators.sql_units import decimal_units, units_to_decimal

_USD_UNITS = f"sum({decimal_units('volume_eth')} * {decimal_units('price')})"

PAIRS_CTE = INDICATORS_CTE + "," + MINUTE_ACTIVITY_CTE + f""",
pairs AS (
    SELECT m.minute_group_id, b.block, m.tx_count, m.volume_eth, b.price,
           CAST(m.block_timestamp AS DATE) AS day
    FROM minute_activity m
    JOIN block_price b ON date_trunc('minute', b.block_timestamp AT TIME ZONE 'UTC') = m.block_timestamp
),
day_volume AS (
    SELECT day, CAST(sum(tx_count) AS BIGINT) AS tx_count,
           {units_to_decimal("(2 * " + _USD_UNITS + " + 1000000000000) // 2000000000000", 12, 32, 12)} AS volume_usd
    FROM pairs GROUP BY day
),
features AS (
    SELECT CAST(row_number() OVER (ORDER BY v.day) AS INTEGER) AS model_input_id,
           CAST(v.day AS TIMESTAMP) AS block_timestamp, v.volume_usd, v.tx_count,
           CAST((i.tenkan + i.kijun) * 0.5 - i.span_b AS DECIMAL(32,16)) AS senkou_span_sub,
           CAST(i.lips - i.jaw AS DECIMAL(32,16)) AS alligator_sub
    FROM day_volume v JOIN indicators i ON i.day = v.day
)"""

MINUTE_PRICE_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT minute_group_id, block, tx_count, volume_eth, price FROM pairs"
DAILY_VOLUME_USD_SQL = f"WITH {PAIRS_CTE} SELECT day, tx_count, volume_usd FROM day_volume"
DAILY_FEATURES_SQL = f"WITH {PAIRS_CTE} SELECT * FROM features"
