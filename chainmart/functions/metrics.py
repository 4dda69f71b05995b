"""Metric label helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_key(labels: Column) -> Column:
    """All labels as ``key=value`` pairs sorted by key and joined by commas."""
    pairs = F.transform(F.array_sort(F.map_entries(F.coalesce(labels, F.create_map()))),
                        lambda e: F.concat(e["key"], F.lit("="), e["value"]))
    return F.array_join(pairs, ",")
