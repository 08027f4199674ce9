"""Trips, encounters and repeat removal on small tables."""

from __future__ import annotations

import pytest

from geofleet.operators.trips import sensor_encounters, sensor_trips
from geofleet.session import run_database
from geofleet.sinks import tables

SCHEMA = "sensor_id string, event_time timestamp, geolocation struct<lat: double, lon: double>"


def readings(spark, rows):
    """Rows of (sensor, time of day, lat, lon) on one day."""
    text = spark.createDataFrame(rows, "sensor_id string, at string, lat double, lon double")
    return text.selectExpr(
        "sensor_id", "CAST('2026-03-01 ' || at || 'Z' AS timestamp) AS event_time", "struct(lat, lon) AS geolocation"
    )


def test_trips_span_hours_and_split_after_the_gap(spark):
    times = ["00:30:00", "02:30:00", "04:30:01", "04:30:01", "05:59:59", "07:59:59"]
    trips = sensor_trips(readings(spark, [("a", t, 0.0, float(i)) for i, t in enumerate(times)])).orderBy("started_at").collect()
    assert [(t.readings, t.start_point.lon, t.end_point.lon) for t in trips] == [(2, 0.0, 1.0), (4, 2.0, 5.0)]
    assert [t.distance_m for t in trips] == pytest.approx([111195.08, 3 * 111195.08], rel=1e-6)


def test_encounters_across_the_antimeridian_and_at_the_pole(spark):
    rows = [
        ("a", "00:00:00", 0.0, 179.995), ("b", "00:10:00", 0.0, -179.995),
        ("c", "12:00:00", 89.995, 0.0), ("d", "12:00:00", 89.995, 180.0),
        ("e", "20:00:00", 0.0, 0.0), ("f", "20:10:01", 0.0, 0.0), ("e", "20:00:00", 0.0, 0.0), (None, "20:00:00", 0.0, 0.0),
    ]
    met = {(r.sensor_a, r.sensor_b): r.closest_m for r in sensor_encounters(readings(spark, rows)).collect()}
    assert met == pytest.approx({("a", "b"): 1111.95, ("c", "d"): 1111.95}, rel=1e-4)


def test_no_readings_no_trips_or_encounters(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert sensor_trips(nothing).isEmpty() and sensor_encounters(nothing).isEmpty()


def test_removing_repeats_again_changes_nothing(spark, odd_dir):
    table = f"{run_database(spark, 'repeats')}.readings"
    rows = spark.read.parquet(f"{odd_dir}/sensor_index.parquet")
    for _ in range(2):
        tables.write_batch(rows, table)
    for _ in range(2):
        tables.remove_repeats(spark, table)
        assert tables.readings(spark, table).count() == rows.distinct().count()
