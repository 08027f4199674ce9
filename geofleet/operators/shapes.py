"""Shapes of movement: the area each sensor covers, and daily tracks thinned for drawing.

Convex hulls and line simplification walk along sorted points, which column
expressions can't do. They are Python functions over Arrow batches here; Spark deals
out the points and bounds how many meet in one call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofleet.functions.geo import EARTH_RADIUS_M, MERCATOR_MAX_LAT
from geofleet.functions.time import utc_date

# A task reduces the points it holds to hulls when there are so many.
MAX_HELD = 500_000
SPREAD = 32
AREA = "sensor_id string, corners array<struct<lat: double, lon: double>>, area_km2 double"
TILE_PIXELS = 256
# Tracks are thinned together until they have so many points.
MAX_TOGETHER = 50_000


def _points(readings: DataFrame) -> DataFrame:
    lat, lon = F.col("geolocation.lat"), F.col("geolocation.lon")
    placed = F.col("sensor_id").isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return readings.where(placed).select("sensor_id", "event_time", lat.alias("lat"), lon.alias("lon"))


def hull(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Indexes of the corners of the smallest convex polygon around points, anticlockwise from the least x, then y.

    No corner lies on a straight edge. Points on one line have two corners, a single one has one.
    """
    order = np.lexsort((y, x))
    order = order[np.concatenate(([True], (np.diff(x[order]) != 0) | (np.diff(y[order]) != 0)))].tolist()
    if len(order) < 3:
        return order
    xs, ys = x.tolist(), y.tolist()

    def chain(points: list[int]) -> list[int]:
        kept: list[int] = []
        for p in points:
            while len(kept) > 1:
                a, b = kept[-2], kept[-1]
                if (xs[b] - xs[a]) * (ys[p] - ys[a]) - (ys[b] - ys[a]) * (xs[p] - xs[a]) > 0:
                    break
                kept.pop()
            kept.append(p)
        return kept[:-1]

    return chain(order) + chain(order[::-1])


def on_plane(lat: np.ndarray, lon: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Points in km on a plane that keeps areas; with ``across`` western longitudes follow the eastern ones."""
    radius = EARTH_RADIUS_M / 1000
    return radius * np.radians(np.where(across & (lon < 0), lon + 360, lon)), radius * np.sin(np.radians(lat))


def outline(lat: np.ndarray, lon: np.ndarray) -> tuple[list[int], float]:
    """Corners of the area around a sensor's points, from the southernmost one on, and its size in square km."""
    x, y = on_plane(lat, lon, lon.max() - lon.min() > 180)
    corners = hull(x, y)
    start = min(range(len(corners)), key=lambda i: (lat[corners[i]], x[corners[i]]))
    corners = corners[start:] + corners[:start]
    dx, dy = x[corners] - x[corners[0]], y[corners] - y[corners[0]]
    return corners, float(max(0.0, (dx * np.roll(dy, -1) - np.roll(dx, -1) * dy).sum() / 2)) if len(corners) > 2 else 0.0


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """All points of a task by sensor, reduced to those that may be corners whenever they are many."""
    held: dict[str, list[np.ndarray]] = {}
    count = 0

    def reduce() -> None:
        for sensor, parts in held.items():
            points = np.concatenate(parts)
            # Which of the two planes counts is known only with all points, so corners on either one stay.
            corners = {i for across in (False, True) for i in hull(*on_plane(points[:, 0], points[:, 1], across))}
            held[sensor] = [points[sorted(corners)]]

    for batch in batches:
        coded = batch.column("sensor_id").dictionary_encode()
        codes = coded.indices.to_numpy()
        points = np.column_stack([batch.column("lat").to_numpy(), batch.column("lon").to_numpy()])
        order = np.argsort(codes, kind="stable")
        ends = np.flatnonzero(np.diff(codes[order], append=-1)) + 1
        for part in np.split(order, ends[:-1]) if len(order) else []:
            held.setdefault(coded.dictionary[int(codes[part[0]])].as_py(), []).append(points[part])
        count += len(codes)
        if count > MAX_HELD:
            reduce()
            count = 0
    reduce()
    yield {sensor: parts[0] for sensor, parts in held.items()}


def _corner_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for held in _held(batches):
        for sensor, points in held.items():
            yield pa.record_batch({"sensor_id": pa.array([sensor] * len(points)), "lat": pa.array(points[:, 0]), "lon": pa.array(points[:, 1])})


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    point = pa.struct([("lat", pa.float64()), ("lon", pa.float64())])
    for held in _held(batches):
        for sensor, points in held.items():
            corners, area = outline(points[:, 0], points[:, 1])
            listed = [{"lat": lat, "lon": lon} for lat, lon in points[corners].tolist()]
            yield pa.record_batch({"sensor_id": pa.array([sensor]), "corners": pa.array([listed], pa.list_(point)), "area_km2": pa.array([area])})


def sensor_areas(readings: DataFrame) -> DataFrame:
    """The outline around everywhere a sensor has been, and its size: sensor_id, corners, area_km2.

    Every task reduces its points of a sensor to their corners before anything is
    shuffled. Corners meet in two steps, so a sensor with many readings in very many
    tasks is no large group either.
    """
    schema = "sensor_id string, lat double, lon double"
    corners = _points(readings).select("sensor_id", "lat", "lon").mapInArrow(_corner_points, schema)
    slot = F.pmod(F.hash("lat", "lon"), F.lit(SPREAD))
    return corners.repartition("sensor_id", slot).mapInArrow(_corner_points, schema).repartition("sensor_id").mapInArrow(_outlines, AREA)


def tolerances(x: np.ndarray, y: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: float = 1.0) -> np.ndarray:
    """For each point of some lines the tolerance from which on it is dropped when its line is thinned; 0 if that is at most ``least``.

    Lines go from ``starts`` to ``ends``, both included, and their end points always
    stay. A line is cut at the point furthest from the straight way between its ends,
    the earliest if several are, and both parts likewise. All parts of all lines are
    cut at the same time.
    """
    dropped_from = np.zeros(len(x))
    dropped_from[starts] = dropped_from[ends] = np.inf
    bound = np.full(len(starts), np.inf)  # a part only exists up to this tolerance
    while True:
        longer = ends - starts > 1
        starts, ends, bound = starts[longer], ends[longer], bound[longer]
        if not len(starts):
            return dropped_from
        between = ends - starts - 1
        part, first = np.repeat(np.arange(len(starts)), between), np.cumsum(between) - between
        point = np.arange(len(part)) + (starts + 1 - first)[part]
        dx, dy = x[ends] - x[starts], y[ends] - y[starts]
        length = dx * dx + dy * dy
        px, py, dx, dy = x[point] - x[starts][part], y[point] - y[starts][part], dx[part], dy[part]
        # Without a length, all ways along it are 0.
        along = np.clip((px * dx + py * dy) / np.where(length > 0, length, 1)[part], 0, 1)
        away = np.hypot(px - along * dx, py - along * dy)
        most = np.maximum.reduceat(away, first)
        furthest = np.flatnonzero(away == most[part])
        middle = point[furthest[np.searchsorted(furthest, first)]]
        cut = most > least
        starts, middle, ends, bound = starts[cut], middle[cut], ends[cut], np.minimum(bound, most)[cut]
        dropped_from[middle] = bound
        starts, ends, bound = np.concatenate([starts, middle]), np.concatenate([middle, ends]), np.concatenate([bound, bound])


def coarsest_zooms(lat: np.ndarray, lon: np.ndarray, sizes: np.ndarray, zooms: tuple[int, ...]) -> np.ndarray:
    """For each point of some tracks the least of ``zooms`` at which it is drawn, or one more than the greatest if it never is."""
    finest, ends = max(zooms), np.cumsum(sizes)
    starts = ends - sizes
    step = np.diff(lon, prepend=lon[:1])
    step[starts] = 0
    turns = np.cumsum(np.where(np.abs(step) > 180, -np.sign(step), 0))
    east = lon + 360 * (turns - np.repeat(turns[starts], sizes))
    p = np.radians(np.clip(lat, -MERCATOR_MAX_LAT, MERCATOR_MAX_LAT))
    x, y = (east + 180) / 360, (1 - np.log(np.tan(p) + 1 / np.cos(p)) / np.pi) / 2
    # A pixel of a coarser zoom is 2, 4, 8 ... pixels of the finest one.
    dropped_from = tolerances(x * TILE_PIXELS * 2**finest, y * TILE_PIXELS * 2**finest, starts, ends - 1)
    found = np.full(len(lat), finest + 1, np.int32)
    for zoom in sorted(zooms, reverse=True):
        found[dropped_from > 2 ** (finest - zoom)] = zoom
    return found


def simplified_tracks(readings: DataFrame, zooms: tuple[int, ...] = (4, 8, 12)) -> DataFrame:
    """Each sensor's track of each UTC day thinned for each zoom: sensor_id, day, z, points, n_points.

    Points left out lie within a pixel of the line drawn at that zoom. One row holds
    one sensor's day, which is also the largest group that meets.
    """

    def thin(lats: pa.Array, lons: pa.Array) -> pa.Array:
        sizes, lat, lon = pc.list_value_length(lats).to_numpy(), lats.flatten().to_numpy(), lons.flatten().to_numpy()
        ends = np.cumsum(sizes, dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // MAX_TOGETHER)) + 1
        found = [
            coarsest_zooms(lat[some[0] - size[0] : some[-1]], lon[some[0] - size[0] : some[-1]], size, zooms)
            for some, size in zip(np.split(ends, cuts), np.split(sizes, cuts)) if len(some)
        ]
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.array([], np.int32), *found])))

    timed = _points(readings).where(F.col("event_time").isNotNull())
    tracks = timed.groupBy("sensor_id", utc_date("event_time").alias("day")).agg(
        F.array_sort(F.collect_set(F.struct("event_time", "lat", "lon"))).alias("track")
    )
    thinned = tracks.withColumn("drawn_from", F.arrow_udf(thin, "array<int>")("track.lat", "track.lon"))
    by_zoom = thinned.withColumn("z", F.explode(F.lit(list(zooms))))
    points = F.filter("track", lambda _, i: F.col("drawn_from")[i] <= F.col("z"))
    return by_zoom.select("sensor_id", "day", "z", points.alias("points")).withColumn("n_points", F.size("points").cast("long"))
