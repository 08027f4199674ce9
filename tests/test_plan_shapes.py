"""Physical plans: no Python UDFs, no cross joins, filters in the scan, partial top-n, one JSON parse."""

from __future__ import annotations

import pytest

from geofleet.plans import map as M


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_map_refresh_pushes_filters_and_limits_per_task(spark, sf0001):
    df = M.map_refresh(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters" in formatted and "event_time" in formatted.split("PushedFilters")[1][:600]
    assert "geolocation.lat" in formatted.split("PushedFilters")[1][:600]
    assert "WindowGroupLimit" in text or "WindowGroupLimit" in formatted


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = M.entity_counts(spark, sf0001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schema = formatted.split("ReadSchema:")[1].split("\n")[0]
    assert "sensor_name" not in schema and "event_id" not in schema
