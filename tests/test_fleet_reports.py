"""Areas, thinned tracks, search suggestions and activity counts against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from geofleet.operators import shapes
from geofleet.operators.aggregates import active_sensors, daily_sensor_sketches
from geofleet.plans import store as ST
from geofleet.schema import STORED_READING

R_KM = 6371.0088


def stored(rules_dir, *columns):
    table = pq.read_table(f"{rules_dir}/sensor_index.parquet", columns=list(columns))
    return list(zip(*(table.column(c).to_pylist() for c in columns)))


def on_globe(point):
    return bool(point) and None not in point.values() and abs(point["lat"]) <= 90 and abs(point["lon"]) <= 180


def test_areas_across_the_antimeridian_and_in_line(spark, monkeypatch):
    square = [(0.0, 179.0), (0.0, -179.0), (1.0, -179.0), (1.0, 179.0), (0.5, 180.0), (0.5, -180.0)]
    line = [(float(i), 10.0) for i in range(5)]
    rows = [("e", None, s, None, None, None, None, p) for s, points in (("square", square), ("line", line), ("one", line[:1] * 3)) for p in points]
    got = {r.sensor_id: r for r in shapes.sensor_areas(spark.createDataFrame(rows, STORED_READING).repartition(4)).collect()}
    assert [tuple(c) for c in got["square"].corners] == square[:4]
    assert got["square"].area_km2 == pytest.approx(R_KM * math.radians(2) * R_KM * math.sin(math.radians(1)))
    assert [tuple(c) for c in got["line"].corners] == [line[0], line[-1]] and got["line"].area_km2 == 0
    assert [tuple(c) for c in got["one"].corners] == [line[0]] and shapes.sensor_areas(spark.createDataFrame([], STORED_READING)).count() == 0


def test_hull_of_many_points_reduced_in_parts(monkeypatch):
    monkeypatch.setattr(shapes, "MAX_HELD", 100)
    import pyarrow as pa

    points = np.random.default_rng(3).normal(size=(5000, 2)) * 10
    batches = [pa.record_batch({"sensor_id": ["a"] * 50, "lat": p[:, 0], "lon": p[:, 1]}) for p in np.array_split(points, 100)]
    kept = next(shapes._held(iter(batches)))["a"]
    assert len(kept) < 100 and shapes.outline(*kept.T)[1] == pytest.approx(shapes.outline(*points.T)[1])


def plain_thinning(points):
    if len(points) < 3:
        return points
    (ax, ay), (bx, by) = points[0][:2], points[-1][:2]
    length = (bx - ax) ** 2 + (by - ay) ** 2

    def away(p):
        t = max(0, min(1, ((p[0] - ax) * (bx - ax) + (p[1] - ay) * (by - ay)) / length)) if length else 0
        return math.hypot(p[0] - ax - t * (bx - ax), p[1] - ay - t * (by - ay))

    far = max(range(1, len(points) - 1), key=lambda i: (away(points[i]), -i))
    if away(points[far]) <= 1:
        return [points[0], points[-1]]
    return plain_thinning(points[: far + 1])[:-1] + plain_thinning(points[far:])


def test_tracks_thinned_together_equal_those_thinned_alone():
    """Also tracks of one or two points, without length, with repeated points and across ±180."""
    draw = np.random.default_rng(5)
    tracks = [draw.normal((10, 20), scale, (size, 2)) for size in (1, 2, 3, 40, 300) for scale in (1e-3, 0.1, 5)]
    tracks += [np.array([(1.0, 179.9), (1.5, -179.9), (1.0, 179.9), (1.5, -179.9), (1.0, 179.9)]), np.full((4, 2), 7.0), np.repeat(tracks[-1][:9], 3, 0)]
    sizes, zooms = np.array([len(t) for t in tracks]), (4, 8, 12)
    together = np.split(shapes.coarsest_zooms(*np.concatenate(tracks).T, sizes, zooms), np.cumsum(sizes)[:-1])
    for track, found in zip(tracks, together):
        assert found.tolist() == shapes.coarsest_zooms(*track.T, np.array([len(track)]), zooms).tolist()
        east = np.where((track[:, 1] < 0) & (track[0, 1] > 170), track[:, 1] + 360, track[:, 1])
        p = np.radians(track[:, 0])
        for z in zooms:
            x, y = 256 * 2**z * (east + 180) / 360, 256 * 2**z * (1 - np.log(np.tan(p) + 1 / np.cos(p)) / np.pi) / 2
            kept = plain_thinning(list(zip(x.tolist(), y.tolist(), range(len(track)))))
            assert np.flatnonzero(found <= z).tolist() == [i for *_, i in kept]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_for_made_up_errors(spark):
    from geofleet.operators.spelling import did_you_mean

    names = ["harbour", "harbur", "arbor", "xharbourx", "ab", "abc", "ac", "süd", "sud", "harborough", "long" * 300]
    typed = ["harbour", "harbor", "ab", "abd", "SÜD", "long" * 299 + "lng", "é"]
    found = did_you_mean(
        spark.createDataFrame([(t,) for t in typed], "query_text string"), spark.createDataFrame([(n,) for n in names], "sensor_name string")
    )
    want = set()
    for s in map(str.lower, typed):
        most = 0 if len(s) < 3 else 1 if len(s) < 6 else 2
        want |= {(s, n) for n in names if abs(len(s) - len(n)) <= most and edits(s, n) <= most}
    assert {(r.search_word, r.name_word) for r in found.collect()} == want


def test_activity_is_near_the_exact_count(spark, rules_dir):
    days = defaultdict(set)
    for sensor, at in stored(rules_dir, "sensor_id", "event_time"):
        if sensor is not None and at:
            days[at.astimezone(dt.timezone.utc).date()].add(sensor)
    got = {r.day: r for r in ST.active_sensors(spark, rules_dir).collect()}
    assert got.keys() == days.keys()
    for day, row in got.items():
        for size, estimate in ((7, row.sensors_7d), (28, row.sensors_28d)):
            exact = len(set().union(*(days.get(day - dt.timedelta(days=i), set()) for i in range(size))))
            assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_sketches_of_several_loads_are_merged(spark):
    day = dt.datetime(2026, 3, 1, 12)
    load = lambda names: daily_sensor_sketches(spark.createDataFrame([("e", day, s, None, None, None, None, None) for s in names], STORED_READING))
    assert [tuple(r) for r in active_sensors(load("abc").union(load("cd"))).collect()] == [(day.date(), 4, 4)]


def plain_routes(rows, least):
    """Counts of all runs of different tiles, from (sensor, time, lat, lon) rows."""
    tracks, travels, sensors = defaultdict(set), Counter(), defaultdict(set)
    for sensor, *point in rows:
        tracks[sensor].add(tuple(point))
    for sensor, points in tracks.items():
        parts, before = [], None
        for at, lat, lon in sorted(points):
            p = math.radians(max(-85.0511, min(85.0511, lat)))
            y = (1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2
            tile = "/".join(str(max(0, min(2047, math.floor(v * 2048)))) for v in ((lon + 180) / 360, y))
            if before is None or at - before > dt.timedelta(hours=24):
                parts.append([])
            if not parts[-1] or parts[-1][-1] != tile:
                parts[-1].append(tile)
            before = at
        for part in parts:
            for start in range(len(part)):
                for end in range(start + 2, len(part) + 1):
                    run = part[start:end]
                    if len(set(run)) < len(run):
                        break
                    travels[" ".join(run)] += 1
                    sensors[" ".join(run)].add(sensor)
    return {(r, r.count(" ") + 1, len(s), travels[r]) for r, s in sensors.items() if len(s) >= least}


def test_common_routes_of_made_up_convoys(spark):
    from geofleet.operators.routes import common_routes

    start, rows = dt.datetime(2026, 3, 1), []
    for number, sensor in enumerate("abcd"):
        for step, place in enumerate([0, 0, 1, 2, 3, 1, 2, 3, 4, 5, 4][number:]):
            hours = step * 5 + (30 if step > 6 else 0) * (number == 1)  # one of them rests for a day
            rows += [(sensor, start + dt.timedelta(hours=hours), 10.0, place * 1.0)] * (1 + step % 2)
    table = spark.createDataFrame([("e", at, s, None, None, None, None, (lat, lon)) for s, at, lat, lon in rows], STORED_READING)
    got = {tuple(r) for r in common_routes(table.repartition(3), 11, 3).collect()}
    assert got == plain_routes(rows, 3) and max(r[1] for r in got) > 3
