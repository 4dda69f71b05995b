"""Engine-monitoring panels over a long table of metric samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions import chain
from chainmart.functions.metrics import series_key

# Dashboard panels: (panel, metric name, multiplier, divisor); value * multiplier / divisor.
PANELS = (
    ("cpu_load", "jvm_cpu_load", 100, 1),
    ("jobmanager_memory_mib", "jobmanager_memory_bytes", 1, 1024 * 1024),
    ("taskmanager_memory_mb", "taskmanager_memory_bytes", 1, 1_000_000),
    ("running_jobs", "running_jobs", 1, 1),
    ("registered_taskmanagers", "registered_taskmanagers", 1, 1),
    ("records_consumed_rate", "records_consumed_rate", 1, 1),
    ("bytes_consumed_rate", "bytes_consumed_rate", 1, 1),
    ("fetch_rate", "fetch_rate", 1, 1),
    ("fetch_latency", "fetch_latency_avg", 1, 1),
    ("commit_latency", "commit_latency_avg", 1, 1),
    ("uptime_hours", "uptime_ms", 1, 3_600_000),
    ("failing_seconds", "failing_time_ms", 1, 1000),
)


def _time_range(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    if start is not None:
        df = df.filter(F.col("ts") >= chain.instant(start))
    if end is not None:
        df = df.filter(F.col("ts") < chain.instant(end))
    return df


def _panel_value(value, multiplier: int, divisor: int):
    if multiplier != 1:
        value = value * F.lit(float(multiplier))
    if divisor != 1:
        value = value / F.lit(float(divisor))
    return value


def metric_series(samples: DataFrame, name: str, host: str, factor: float = 1.0,
                  start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """One metric of one host over ``[start, end)``, rescaled; null and NaN are kept."""
    rows = samples.filter((F.col("name") == F.lit(name)) & (F.col("labels")["host"] == F.lit(host)))
    return _time_range(rows, start, end).select("sample_id", "ts", (F.col("value") * F.lit(float(factor))).alias("value"))


def metric_panels(samples: DataFrame) -> DataFrame:
    """Every panel series at once: one row per sample of a listed metric."""
    panel = F.col("name")
    expr_panel = None
    expr_value = None
    for p, metric, multiplier, divisor in PANELS:
        cond = panel == F.lit(metric)
        scaled = _panel_value(F.col("value"), multiplier, divisor)
        expr_panel = F.when(cond, F.lit(p)) if expr_panel is None else expr_panel.when(cond, F.lit(p))
        expr_value = F.when(cond, scaled) if expr_value is None else expr_value.when(cond, scaled)
    listed = samples.filter(F.col("name").isin([p[1] for p in PANELS]))
    return listed.select("sample_id", expr_panel.alias("panel"), "ts",
                         F.col("labels")["host"].alias("host"),
                         series_key(F.col("labels")).alias("series"),
                         expr_value.alias("value"))


def latest_metric(samples: DataFrame, start: dt.datetime | None = None,
                  end: dt.datetime | None = None) -> DataFrame:
    """Per series (name + full label set): the latest sample with a real value."""
    usable = _time_range(samples, start, end).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    newest = F.max_by(F.struct("sample_id", "ts", "value"), F.struct("ts", "sample_id"))
    return (usable.groupBy("name", series_key(F.col("labels")).alias("series"))
            .agg(newest.alias("s"))
            .select("name", "series", "s.sample_id", "s.ts", "s.value"))


def _micros(time: dt.datetime | dt.timedelta) -> int:
    """Whole microseconds of a duration, or of a time since 1970; one without a zone is UTC."""
    if isinstance(time, dt.datetime):
        time = (time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return time // dt.timedelta(microseconds=1)


def step_series(samples: DataFrame, start: dt.datetime, end: dt.datetime, step: dt.timedelta = dt.timedelta(hours=1),
                lookback: dt.timedelta = dt.timedelta(hours=3)) -> DataFrame:
    """Every panel series at the same instants: whole multiples of ``step`` since 1970, from ``start`` to ``end``.

    Each instant shows the latest real sample of the last ``lookback``, ties to the larger id;
    without one there is no row.

    Only the last sample before each instant matters, so one aggregation first leaves at most one
    row a step and series.  A window then fills the gaps, over spans of a limited number of
    steps; a sample that reaches into the next span is put there too.
    """
    step, lookback, start, end = map(_micros, (step, lookback, start, end))
    span = step * max(1024, -(-lookback // step))
    at, col = F.unix_micros("ts"), F.col
    usable = metric_panels(samples.filter(col("value").isNotNull() & ~F.isnan("value") & at.between(start - lookback, end)))
    cells = (usable.groupBy("panel", "series", (at + F.pmod(-at, F.lit(step))).alias("cell"))
             .agg(F.max(F.struct(at.alias("at"), "sample_id", "value")).alias("s"))
             .withColumn("until", col("s.at") + lookback))  # exclusive
    own = (col("cell") - F.pmod("cell", F.lit(span)))
    spans = cells.withColumn("span", F.explode(F.filter(F.array(own, own + span), lambda x: (x == own) | (x < col("until")))))
    newer = F.lead("cell").over(Window.partitionBy("panel", "series", "span").orderBy("cell"))
    first = F.greatest("cell", "span", F.lit(start + -start % step))
    last = F.least(newer, "until", col("span") + span, F.lit(end + 1)) - 1
    return (spans.select("panel", "series", "s", first.alias("first"), last.alias("last")).filter("first <= last")
            .select("panel", "series", F.explode(F.sequence("first", "last", F.lit(step))).alias("at"), "s")
            .select("panel", "series", F.timestamp_micros("at").alias("ts"), "s.sample_id", "s.value"))
