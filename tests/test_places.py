"""Gathering places against a plain search over all pairs of readings."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geofleet.functions.geo import great_circle_m
from geofleet.operators import places
from geofleet.operators.places import gathering_places
from geofleet.schema import STORED_READING

RADIUS = 6371008.8


def plain_places(rows, reach, least):
    """rows: (sensor, time, lat, lon). Places as (lat, lon, readings, sensors, first, last)."""
    rows = sorted(set(rows), key=lambda r: r[2:])
    lat, lon = (np.radians([r[i] for r in rows]) for i in (2, 3))

    def near(i):
        a = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        return np.flatnonzero(2 * RADIUS * np.arcsin(np.sqrt(np.minimum(a, 1))) <= reach)

    around = [near(i) for i in range(len(rows))]
    dense, seen, found = [len(n) >= least for n in around], set(), set()
    for start in range(len(rows)):
        if dense[start] and start not in seen:
            place, waiting = [], [start]
            seen.add(start)
            while waiting:
                i = waiting.pop()
                place.append(i)
                for j in around[i].tolist():
                    if dense[j] and j not in seen:
                        seen.add(j)
                        waiting.append(j)
            times = [rows[i][1] for i in place]
            found.add((*min(rows[i][2:] for i in place), len(place), len({rows[i][0] for i in place}), min(times), max(times)))
    return found


@pytest.mark.parametrize("centre", [(10.0, 20.0), (0.0, 180.0), (-60.0, -180.0), (89.999, 30.0), (-90.0, 0.0)])
def test_places_do_not_depend_on_cell_borders(spark, centre):
    draw, start = np.random.default_rng(7), dt.datetime(2026, 3, 1)
    metres = draw.uniform(-2500, 2500, (500, 2)) * np.array([1, draw.choice([1, 0.2])])
    metres[:150] = draw.normal(0, 60, (150, 2))  # a crowded yard
    lat = np.clip(centre[0] + metres[:, 0] / 111195, -90, 90)
    lon = (centre[1] + metres[:, 1] / 111195 / np.maximum(np.cos(np.radians(lat)), 1e-4) + 180) % 360 - 180
    rows = [(f"s{i % 7}", start + dt.timedelta(minutes=i), float(a), float(b)) for i, (a, b) in enumerate(zip(lat, lon))]
    table = spark.createDataFrame([("e", at, s, None, None, None, None, (a, b)) for s, at, a, b in rows + rows[:40]], STORED_READING)
    got = {tuple(r) for r in gathering_places(table.repartition(3)).collect()}
    assert got == plain_places(rows, 300, 5) and got


def test_a_place_that_winds_across_the_map_needs_few_rounds(spark, tmp_path, monkeypatch):
    """A road with a stop every 200 m, longer than any block of cells, is one place."""
    monkeypatch.setattr(places, "run_dir", lambda *_: str(tmp_path))
    start, stops = dt.datetime(2026, 3, 1), 3000
    rows = [("e", start, f"s{i}", None, None, None, None, (50.0, 0.0028 * stop)) for stop in range(stops) for i in range(5)]
    (found,) = gathering_places(spark.createDataFrame(rows, STORED_READING)).collect()
    assert (found.lat, found.lon, found.readings, found.sensors) == (50.0, 0.0, 5 * stops, 5)
    assert len(list(tmp_path.glob("labels-*"))) <= 10


@pytest.mark.parametrize("centre", [(10.0, 20.0), (0.0, 180.0), (-89.99, 0.0)])
def test_neighbours_meet_in_few_squares(spark, centre):
    """Points within reach share exactly one square, and few squares are looked at for a point."""
    draw, squares, lat, lon = np.random.default_rng(3), places.Squares(300), F.col("lat"), F.col("lon")
    up, across = draw.uniform(-0.03, 0.03, (2, 400))
    rows = [(i, max(-90.0, centre[0] + float(a)), (centre[1] + float(b) + 180) % 360 - 180) for i, (a, b) in enumerate(zip(up, across))]
    table = spark.createDataFrame(rows, "id int, lat double, lon double")
    looking = squares.around(table, lat, lat, lon, lon).toDF("other", "at_lat", "at_lon", "square_row", "square_column")
    met = squares.of(table, lat, lon).join(looking, ["square_row", "square_column"])
    close = great_circle_m("at_lat", "at_lon", "lat", "lon") <= 300
    pairs = sorted(tuple(r) for r in met.where(close).select("id", "other").collect())
    assert pairs == sorted(tuple(r) for r in table.crossJoin(table.toDF("other", "at_lat", "at_lon")).where(close).select("id", "other").collect())
    assert centre[0] < -80 or looking.count() < 3 * len(rows)


def test_no_readings_no_places(spark):
    assert gathering_places(spark.createDataFrame([], STORED_READING)).count() == 0
