"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from geofleet.functions import (
    event_timestamp,
    geo_point,
    geo_text,
    geo_wkt,
    in_box,
    parse_geo_text,
    tile_x,
    tile_y,
)


def test_event_timestamp_forms(spark):
    cases = {
        "2024-06-13T22:10:23.315639": dt.datetime(2024, 6, 13, 22, 10, 23, 315000),
        "2024-06-13T22:10:23": dt.datetime(2024, 6, 13, 22, 10, 23),
        "2024-06-13 22:10:23.5": dt.datetime(2024, 6, 13, 22, 10, 23, 500000),
        "2024-06-13T22:10:23.999999+02:00": dt.datetime(2024, 6, 13, 20, 10, 23, 999000),
        "2024-06-13T22:10:23Z": dt.datetime(2024, 6, 13, 22, 10, 23),
        "2024-06-13": dt.datetime(2024, 6, 13),
        "1718316623315": dt.datetime(2024, 6, 13, 22, 10, 23, 315000),
        "junk": None,
        "2024-06-13T25:00:00": None,
        "2024-6-13": None,
        " 2024-06-13": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", event_timestamp("t").alias("ts")).collect()}
    assert got == cases


def test_point_text_and_wkt(spark):
    rows = [(28.5, -81.25), (28.0, -81.0), (0.0001, -81.25), (None, 1.0), (float("nan"), -81.25)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    out = df.select(geo_text("lat", "lon").alias("t"), geo_wkt(geo_point("lat", "lon")).alias("w")).collect()
    assert [r["t"] for r in out] == ["28.5,-81.25", "28.0,-81.0", "1.0E-4,-81.25", None, "NaN,-81.25"]
    assert out[0]["w"] == "POINT (-81.25 28.5)" and out[3]["w"] is None
    parsed = spark.createDataFrame([("28.5,-81.25",), ("91,0",), ("x,1",), ("1.0E-4,2",)], "t string")
    pts = [r["p"] for r in parsed.select(parse_geo_text("t").alias("p")).collect()]
    assert pts[0] == (28.5, -81.25) and pts[1] is None and pts[2] is None and pts[3] == (0.0001, 2.0)


def test_viewport_edges_and_antimeridian(spark):
    rows = [(-15.0, 179.0), (-15.0, -179.0), (-15.0, 0.0), (-20.0, 170.0), (-10.0, -170.0), (float("nan"), 179.0), (None, None)]
    df = spark.createDataFrame(rows, "lat double, lon double").select(geo_point("lat", "lon").alias("p"))
    # With numeric bounds a null point gives null, which a filter drops like false.
    literal = [bool(r["m"]) for r in df.select(in_box("p", 170, -20, -170, -10).alias("m")).collect()]
    assert literal == [True, True, False, True, True, False, False]
    boxes = df.withColumn("w", F.lit(170.0)).withColumn("s", F.lit(-20.0)).withColumn("e", F.lit(-170.0)).withColumn("n", F.lit(-10.0))
    per_row = [r["m"] for r in boxes.select(in_box("p", F.col("w"), F.col("s"), F.col("e"), F.col("n")).alias("m")).collect()]
    assert per_row == literal
    flipped = [r["m"] for r in df.select(in_box("p", 170, -10, -170, -20).alias("m")).collect()]
    assert not any(flipped)


def test_tiles_follow_the_formula(spark):
    rows = [(28.5, -81.25), (85.2, 180.0), (-89.0, -180.0), (0.0, 0.0), (-16.7, -178.8)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    for z in (0, 1, 10, 12):
        got = [(r["x"], r["y"]) for r in df.select(tile_x("lon", z).alias("x"), tile_y("lat", z).alias("y")).collect()]
        for (lat, lon), (x, y) in zip(rows, got):
            n = 2**z
            p = math.radians(max(-85.0511, min(85.0511, lat)))
            ex = min(max(math.floor((lon + 180) / 360 * n), 0), n - 1)
            ey = min(max(math.floor((1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * n), 0), n - 1)
            assert (x, y) == (ex, ey)


def _readings(spark, rows):
    from geofleet.schema import STORED_READING

    return spark.createDataFrame(rows, STORED_READING)


def test_range_edges_are_kept(spark):
    from geofleet.operators.filters import in_time_range, in_viewport

    # Made-up readings at the exact start, the exact end, and just outside.
    def at(event_id, t, lat, lon):
        return (event_id, t, "s1", "n", "gps", lat, lon, (lat, lon))

    rows = [
        at("start", dt.datetime(2026, 3, 22, 0, 0), 28.0, -82.0),
        at("end", dt.datetime(2026, 3, 29, 0, 0), 29.0, -81.0),
        at("before", dt.datetime(2026, 3, 21, 23, 59, 59, 999000), 28.5, -81.5),
        at("after", dt.datetime(2026, 3, 29, 0, 0, 0, 1000), 28.5, -81.5),
    ]
    df = _readings(spark, rows)
    kept = in_viewport(in_time_range(df, "2026-03-22 00:00:00", "2026-03-29 00:00:00"), (-82, 28, -81, 29))
    assert sorted(r["event_id"] for r in kept.collect()) == ["end", "start"]


def test_literal_rows_and_views_with_a_time_field(spark):
    from geofleet.session import run_database
    from geofleet.sinks import tables as TB
    from geofleet.sources.tables import from_rows, scan

    # Made-up names, as literal rows with inferred types.
    people = from_rows(spark, [("Ada", "Lovelace"), ("Alan", "Turing"), ("Grace", "Hopper")], ["FirstName", "LastName"])
    assert people.count() == 3 and dict(people.dtypes) == {"FirstName": "string", "LastName": "string"}
    table = f"{run_database(spark, 'views')}.sensor_data"
    TB.create_readings_table(spark, table)
    assert TB.create_view(spark, "sensor_data_view", table, TB.READINGS_MAPPING) == "event_time"
    fields = {f.name: f.metadata for f in spark.table("sensor_data_view").schema.fields}
    assert fields["event_time"] == {"time_field": True} and fields["event_id"] == {}
    assert scan(spark, table).count() == 0
    assert TB.drop_table(spark, table) is True and TB.drop_table(spark, table) is False


def test_time_literals_are_utc_whatever_the_session_zone(spark):
    from geofleet.operators.filters import ts_literal

    expected = {
        "2026-03-22": dt.datetime(2026, 3, 22),
        "2026-03-22 01:02:03": dt.datetime(2026, 3, 22, 1, 2, 3),
        "2026-03-22T05:00:00+02:00": dt.datetime(2026, 3, 22, 3),
        "2026-03-22T05:00:00Z": dt.datetime(2026, 3, 22, 5),
    }
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Compare as epoch seconds so the session zone plays no part in the check.
        for text, want in expected.items():
            got = spark.range(1).select(F.unix_seconds(ts_literal(text)).alias("s")).first()["s"]
            assert got == int((want - dt.datetime(1970, 1, 1)).total_seconds()), text
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_iso_text_is_utc_whatever_the_session_zone(spark):
    from geofleet.functions.time import iso_text

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1772332398259123,), (0,), (-1,), (None,)], "us long").select(
            iso_text(F.timestamp_micros("us")).alias("t")
        )
        assert [r["t"] for r in df.collect()] == [
            "2026-03-01T02:33:18.259123", "1970-01-01T00:00:00.000000", "1969-12-31T23:59:59.999999", None,
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_spread_only_touches_inputs_with_few_partitions(spark):
    from geofleet.sources.tables import spread

    wide = spark.range(0, 1000, 1, 16)
    assert spread(wide, 8) is wide
    narrow = spark.range(0, 1000, 1, 1)
    spread_out = spread(narrow, 8)
    assert spread_out.rdd.getNumPartitions() == 8 and spread_out.count() == 1000
