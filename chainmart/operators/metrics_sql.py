"""Reference SQL (DuckDB) for the monitoring panels."""

from chainmart.operators.metrics import PANELS

SERIES = ("array_to_string(list_transform(list_sort(map_entries(labels)), "
          "lambda e: e.key || '=' || e.value), ',')")

_PANEL_ROWS = ", ".join(f"('{p}', '{m}', {float(mult)}, {float(div)})" for p, m, mult, div in PANELS)

METRIC_PANELS_SQL = f"""
WITH panels(panel, metric, mult, div) AS (VALUES {_PANEL_ROWS})
SELECT s.sample_id, p.panel, s.ts, s.labels['host'] AS host, {SERIES} AS series,
       CASE WHEN p.mult = 1 THEN s.value ELSE s.value * p.mult END / p.div AS value
FROM node_metrics s JOIN panels p ON s.name = p.metric
"""

LATEST_METRIC_SQL = f"""
SELECT name, series, sample_id, ts, value FROM (
    SELECT name, {SERIES} AS series, sample_id, ts, value,
           row_number() OVER (PARTITION BY name, {SERIES} ORDER BY ts DESC, sample_id DESC) AS rn
    FROM node_metrics WHERE value IS NOT NULL AND NOT isnan(value))
WHERE rn = 1
"""

# CPU load of the first host reporting it, the default of the series query.
METRIC_SERIES_SQL = """
WITH h AS (SELECT min(labels['host']) AS host FROM node_metrics WHERE name = 'jvm_cpu_load')
SELECT s.sample_id, s.ts, s.value AS value
FROM node_metrics s JOIN h ON s.labels['host'] = h.host
WHERE s.name = 'jvm_cpu_load'
"""
