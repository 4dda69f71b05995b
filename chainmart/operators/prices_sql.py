"""Reference SQL (DuckDB) for the price operators, over tables registered under their
input names.  Tests run it next to the Spark operators and compare the results."""

from chainmart.operators.sql_units import units_to_decimal

# Typed price messages: one row per price_feed row.
PARSED_PRICE_MESSAGES_CTE = f"""
price_json AS (
    SELECT msg_id, received_at,
           TRY_CAST(CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS JSON) AS j
    FROM price_feed
),
price_typed AS (
    SELECT msg_id, received_at,
           CASE WHEN regexp_full_match(j->>'$.block', '-?[0-9]+') THEN TRY_CAST(j->>'$.block' AS INTEGER) END AS block,
           j->>'$.price' AS price_text
    FROM price_json
),
parsed_prices AS (
    SELECT msg_id, received_at, block, price_text,
           block IS NOT NULL AND p IS NOT NULL AS valid,
           CASE WHEN block IS NOT NULL THEN p END AS price
    FROM (
        SELECT *,
               CASE WHEN length(trim(price_text)) <= 20 AND regexp_full_match(trim(price_text), '[0-9]+n?')
                    THEN {units_to_decimal("TRY_CAST(rtrim(trim(price_text), 'n') AS DECIMAL(38,0))", 8, 16, 8, True)}
                    END AS p
        FROM price_typed)
)"""

PARSE_PRICE_MESSAGES_SQL = f"WITH {PARSED_PRICE_MESSAGES_CTE} SELECT * FROM parsed_prices"

LATEST_PRICES_CTE = PARSED_PRICE_MESSAGES_CTE + """,
latest_prices AS (
    SELECT block, msg_id, received_at, price, messages FROM (
        SELECT *, row_number() OVER (PARTITION BY block ORDER BY received_at DESC, msg_id DESC) AS rn,
               count(*) OVER (PARTITION BY block) AS messages
        FROM parsed_prices WHERE valid)
    WHERE rn = 1
)"""

LATEST_PRICE_PER_BLOCK_SQL = f"WITH {LATEST_PRICES_CTE} SELECT * FROM latest_prices"

# The first <digits>n token of each oracle read.
PRICE_EXPORT_SQL = """
SELECT read_id, block, read_at, regexp_extract(response, '[0-9]+n') AS price
FROM oracle_reads
WHERE regexp_matches(response, '[0-9]+n')
"""

# Each distinct block number with the latest final feed answer at or before it.
PRICE_AS_OF_BLOCK_SQL = f"""
WITH finals AS (
    SELECT block AS update_block, round_id, answer FROM (
        SELECT *, row_number() OVER (PARTITION BY block ORDER BY round_id DESC) AS rn FROM feed_rounds)
    WHERE rn = 1
),
numbers AS (SELECT DISTINCT number FROM node_blocks)
SELECT n.number AS block, f.update_block, f.round_id, f.answer,
       CAST(f.answer AS VARCHAR) || 'n' AS price_text,
       {units_to_decimal("f.answer", 8, 24, 8, True)} AS price
FROM numbers n
ASOF JOIN finals f ON n.number >= f.update_block
"""
