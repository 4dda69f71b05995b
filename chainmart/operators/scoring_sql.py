"""Reference SQL (DuckDB) for scaling and scoring the daily features."""

from chainmart.operators.features_sql import PAIRS_CTE

PREDICTION_CTE = PAIRS_CTE + """,
ranked AS (SELECT row_number() OVER (ORDER BY block_timestamp) AS r, * FROM features),
cells AS (
    SELECT r, block_timestamp, f.position, f.x FROM ranked,
    LATERAL (VALUES (0, CAST(volume_usd AS DOUBLE)), (1, CAST(tx_count AS DOUBLE)),
                    (2, CAST(senkou_span_sub AS DOUBLE)), (3, CAST(alligator_sub AS DOUBLE))) AS f(position, x)
),
scored AS (
    SELECT e.block_timestamp,
           count(*) AS n, count(c.x) AS present,
           sum(w.weight * (c.x - s.center) / s.scale) AS score
    FROM ranked e
    JOIN cells c ON c.r BETWEEN e.r - 29 AND e.r
    JOIN scaler_params s ON s.position = c.position
    JOIN score_weights w ON w.slot = 4 * (c.r - (e.r - 29)) + c.position
    GROUP BY e.block_timestamp
),
predictions AS (
    SELECT CAST(row_number() OVER (ORDER BY block_timestamp) AS INTEGER) AS model_prediction_id,
           block_timestamp + INTERVAL 1 DAY AS block_timestamp,
           CAST(score AS DECIMAL(16,8)) AS predict_result
    FROM scored WHERE n = 120 AND present = 120
)"""

DAILY_PREDICTION_SQL = f"WITH {PREDICTION_CTE} SELECT * FROM predictions"
