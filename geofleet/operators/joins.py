"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a side only after counting it; above ``max_rows`` leave the join
    strategy to the planner (a shuffle join, or a run-time broadcast below its
    measured size threshold)."""
    return F.broadcast(df) if df.count() <= max_rows else df
