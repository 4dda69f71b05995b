"""Reference SQL (DuckDB) for the source checks."""

# Freshness for the run that closes the newest transaction day.
CHECK_FRESHNESS_SQL = """
WITH a AS (SELECT CAST(max(block_timestamp AT TIME ZONE 'UTC') AS DATE) + 1 AS as_of FROM chain_transactions)
SELECT a.as_of, max(t.ingested_at) AS latest_ingest,
       coalesce(max(t.ingested_at AT TIME ZONE 'UTC') >= CAST(a.as_of AS TIMESTAMP), false) AS ready,
       count(*) FILTER (WHERE CAST(t.block_timestamp AT TIME ZONE 'UTC' AS DATE) = a.as_of - 1) AS day_rows
FROM chain_transactions t JOIN a ON true
GROUP BY a.as_of
"""
