"""History-layer queries by map tile, plus point export as WKT."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofleet.functions.geo import geo_wkt as wkt_of
from geofleet.operators import filters, tiles
from geofleet.plans import params as P
from geofleet.plans.map import stored_readings
from geofleet.sources.tables import spread


def geo_wkt(spark, data_dir) -> DataFrame:
    """Every stored point as well-known text 'POINT (lon lat)'."""
    r = spread(stored_readings(spark, data_dir))
    return r.select("event_id", "geolocation", wkt_of("geolocation").alias("wkt"))


def geo_tile(spark, data_dir, zoom=P.WKT_TILE_ZOOM) -> DataFrame:
    """Map tile of every stored point at one zoom."""
    return tiles.with_tile(stored_readings(spark, data_dir), zoom).select("event_id", "geolocation", "z", "x", "y")


def tile_counts(spark, data_dir, zoom=P.HISTORY_ZOOM) -> DataFrame:
    """Readings per occupied tile at one zoom, over the whole table."""
    return tiles.tile_counts(stored_readings(spark, data_dir), zoom)


def tile_pyramid_counts(spark, data_dir, max_zoom=P.PYRAMID_MAX_ZOOM) -> DataFrame:
    """Readings per occupied tile at every zoom from 0 to max_zoom."""
    return tiles.tile_pyramid(stored_readings(spark, data_dir), max_zoom)


def points_by_tile(
    spark, data_dir, start=P.VIEW_START, end=P.VIEW_END, bounds=P.VIEW_BOUNDS, zoom=P.HISTORY_ZOOM, cap=P.HISTORY_CAP
) -> DataFrame:
    """History layer: the newest ``cap`` readings in view per tile."""
    passing = filters.in_view(stored_readings(spark, data_dir), start, end, bounds).where(F.col("event_time").isNotNull())
    return tiles.points_by_tile(passing, zoom, cap)


def tile_history_by_hour(spark, data_dir, start=P.VIEW_START, end=P.VIEW_END, zoom=P.HISTORY_ZOOM) -> DataFrame:
    """Readings per occupied tile and hour in the time range, for the history layer's time slider."""
    in_range = filters.in_time_range(stored_readings(spark, data_dir), start, end)
    return tiles.tile_counts_by_hour(in_range, zoom)


def latest_positions_by_tile(spark, data_dir, zoom=P.FLEET_ZOOM) -> DataFrame:
    """Sensors per tile by their newest known position."""
    return tiles.latest_positions_by_tile(stored_readings(spark, data_dir), zoom)


def approx_tile_sensor_counts(spark, data_dir, zoom=P.HISTORY_ZOOM) -> DataFrame:
    """Approximate distinct sensors per occupied tile."""
    return tiles.tile_sensor_estimates(stored_readings(spark, data_dir), zoom)


# ---------------------------------------------------------------------------
# The same results in SQL over tables registered under their names.


def _tile_sql(z: str) -> tuple[str, str]:
    n = f"pow(2, {z})"
    p = "radians(least(greatest(geolocation.lat, -85.0511), 85.0511))"
    x = f"CAST(least(greatest(floor((geolocation.lon + 180) / 360 * {n}), 0), {n} - 1) AS INTEGER)"
    y = f"CAST(least(greatest(floor((1 - ln(tan({p}) + 1 / cos({p})) / pi()) / 2 * {n}), 0), {n} - 1) AS INTEGER)"
    return x, y


_X10, _Y10 = _tile_sql("10")
_X12, _Y12 = _tile_sql("12")
_X8, _Y8 = _tile_sql("8")
_USABLE = "geolocation IS NOT NULL AND NOT isnan(geolocation.lat) AND NOT isnan(geolocation.lon)"
_COLS = "event_id, event_time, sensor_id, sensor_name, sensor_type, latitude, longitude, geolocation"

POINT_WKT_SQL = """
SELECT event_id, geolocation,
       CASE WHEN geolocation IS NOT NULL THEN
         'POINT (' || CAST(geolocation.lon AS VARCHAR) || ' ' || CAST(geolocation.lat AS VARCHAR) || ')' END AS wkt
FROM sensor_index
"""

POINT_TILES_SQL = f"SELECT event_id, geolocation, 12 AS z, {_X12} AS x, {_Y12} AS y FROM sensor_index WHERE {_USABLE}"

TILE_COUNTS_SQL = f"""
SELECT 10 AS z, {_X10} AS x, {_Y10} AS y, count(*) AS readings FROM sensor_index WHERE {_USABLE} GROUP BY 1, 2, 3
"""

TILE_PYRAMID_SQL = f"""
WITH zooms AS (SELECT range AS zz FROM range(0, 13))
SELECT CAST(zz AS INTEGER) AS z, x, y, count(*) AS readings FROM (
  SELECT zz,
    CAST(least(greatest(floor((geolocation.lon + 180) / 360 * pow(2, zz)), 0), pow(2, zz) - 1) AS INTEGER) AS x,
    CAST(least(greatest(floor((1 - ln(tan(radians(least(greatest(geolocation.lat, -85.0511), 85.0511)))
         + 1 / cos(radians(least(greatest(geolocation.lat, -85.0511), 85.0511)))) / pi()) / 2 * pow(2, zz)), 0),
         pow(2, zz) - 1) AS INTEGER) AS y
  FROM sensor_index, zooms WHERE {_USABLE}
) GROUP BY 1, 2, 3
"""

POINTS_BY_TILE_SQL = f"""
SELECT x, y, CAST(rn AS INTEGER) AS rank, event_id, event_time, sensor_id, geolocation FROM (
  SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY event_time DESC NULLS LAST, event_id DESC NULLS LAST,
      geolocation.lat DESC NULLS LAST, geolocation.lon DESC NULLS LAST, latitude DESC NULLS LAST,
      longitude DESC NULLS LAST, sensor_id DESC NULLS LAST, sensor_name DESC NULLS LAST,
      sensor_type DESC NULLS LAST) AS rn
  FROM (SELECT *, {_X10} AS x, {_Y10} AS y FROM sensor_index
        WHERE event_time BETWEEN TIMESTAMPTZ '2026-03-22 00:00:00+00' AND TIMESTAMPTZ '2026-03-29 00:00:00+00'
          AND geolocation.lat BETWEEN 28 AND 29 AND geolocation.lon BETWEEN -82 AND -81 AND {_USABLE})
) WHERE rn <= 100
"""

TILE_HOURS_SQL = f"""
SELECT 10 AS z, {_X10} AS x, {_Y10} AS y, date_trunc('hour', event_time) AS hour, count(*) AS readings
FROM sensor_index
WHERE event_time BETWEEN TIMESTAMPTZ '2026-03-22 00:00:00+00' AND TIMESTAMPTZ '2026-03-29 00:00:00+00' AND {_USABLE}
GROUP BY 1, 2, 3, 4
"""

TILE_SENSORS_SQL = f"""
SELECT 10 AS z, {_X10} AS x, {_Y10} AS y, count(DISTINCT sensor_id) AS sensors
FROM sensor_index WHERE sensor_id IS NOT NULL AND {_USABLE} GROUP BY 1, 2, 3
"""

FLEET_BY_TILE_SQL = f"""
SELECT 8 AS z, {_X8} AS x, {_Y8} AS y, count(*) AS sensors FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC NULLS LAST, event_id DESC NULLS LAST,
      geolocation.lat DESC NULLS LAST, geolocation.lon DESC NULLS LAST, latitude DESC NULLS LAST,
      longitude DESC NULLS LAST, sensor_name DESC NULLS LAST, sensor_type DESC NULLS LAST) AS rn
  FROM sensor_index WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND geolocation IS NOT NULL
) WHERE rn = 1 AND {_USABLE} GROUP BY 1, 2, 3
"""
