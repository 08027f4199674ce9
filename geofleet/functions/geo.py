"""Geographic column expressions: point text, points, WKT, viewport tests, map tiles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator stops at this latitude; points beyond it fall in the edge tiles.
MERCATOR_MAX_LAT = 85.0511
# Mean Earth radius in metres.
EARTH_RADIUS_M = 6_371_008.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c) -> Column:
    """A double as shortest round-trip text with at least one decimal (28.0, 1.0E-4)."""
    return _col(c).cast("double").cast("string")


def geo_text(lat, lon) -> Column:
    """'lat,lon' text of a point, latitude first; null when either side is null."""
    return F.concat(number_text(lat), F.lit(","), number_text(lon))


def geo_point(lat, lon) -> Column:
    """The point struct<lat double, lon double>; null when either coordinate is null."""
    lat, lon = _col(lat).cast("double"), _col(lon).cast("double")
    return F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon")))


def parse_geo_text(text) -> Column:
    """Parse 'lat,lon' text into a point; null unless both parts are numbers in range."""
    parts = F.split(_col(text), ",")
    lat = F.trim(F.try_element_at(parts, F.lit(1))).try_cast("double")
    lon = F.trim(F.try_element_at(parts, F.lit(2))).try_cast("double")
    ok = (F.size(parts) == 2) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return F.when(ok, F.struct(lat.alias("lat"), lon.alias("lon")))


def geo_wkt(point) -> Column:
    """Well-known text 'POINT (lon lat)' of a point, longitude first; null for a null point."""
    p = _col(point)
    return F.when(
        p.isNotNull(),
        F.concat(F.lit("POINT ("), number_text(p["lon"]), F.lit(" "), number_text(p["lat"]), F.lit(")")),
    )


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def in_box(point, west, south, east, north) -> Column:
    """True when the point lies inside the viewport, edges included.

    West greater than east means the box crosses the antimeridian. A null point,
    a NaN coordinate, a null bound or south above north never matches. Bounds
    may be numbers (the test is then simplified when the plan is built, so the
    ranges reach the Parquet scan; a null point gives null, which a filter drops)
    or columns (one box per row, as in a batch of map requests).
    """
    p = _col(point)
    lat, lon = p["lat"], p["lon"]
    finite = ~F.isnan(lat) & ~F.isnan(lon)
    if all(_is_number(b) for b in (west, south, east, north)):
        if any(math.isnan(b) for b in (west, south, east, north)) or south > north:
            return F.lit(False)
        lat_ok = (lat >= float(south)) & (lat <= float(north))
        if west <= east:
            lon_ok = (lon >= float(west)) & (lon <= float(east))
        else:
            lon_ok = (lon >= float(west)) | (lon <= float(east))
        # Left unwrapped so the ranges reach the Parquet scan; a null point gives null, which a filter drops.
        return lat_ok & lon_ok & finite
    w, s, e, n = (F.lit(b) if _is_number(b) or b is None else _col(b) for b in (west, south, east, north))
    bounded = w.isNotNull() & s.isNotNull() & e.isNotNull() & n.isNotNull() & (s <= n)
    lat_ok = (lat >= s) & (lat <= n)
    lon_ok = F.when(w <= e, (lon >= w) & (lon <= e)).otherwise((lon >= w) | (lon <= e))
    return F.coalesce(bounded & lat_ok & lon_ok & finite, F.lit(False))


def _tiles_per_side(zoom) -> Column:
    return F.pow(F.lit(2.0), zoom if isinstance(zoom, Column) else F.lit(float(zoom)))


def _clamp_tile(v: Column, n: Column) -> Column:
    return F.least(F.greatest(F.floor(v), F.lit(0)), (n - 1).cast("long")).cast("int")


def tile_x(lon, zoom) -> Column:
    """Web Mercator tile column: floor((lon + 180) / 360 * 2^z), clamped to the grid."""
    n = _tiles_per_side(zoom)
    lon = _col(lon)
    return F.when(~F.isnan(lon), _clamp_tile((lon + 180.0) / 360.0 * n, n))


def tile_y(lat, zoom) -> Column:
    """Web Mercator tile row: floor((1 - ln(tan p + sec p) / pi) / 2 * 2^z).

    p is the latitude in radians, clamped to +-85.0511 degrees; the row is
    clamped to the grid.
    """
    n = _tiles_per_side(zoom)
    lat = _col(lat)
    p = F.radians(F.least(F.greatest(lat, F.lit(-MERCATOR_MAX_LAT)), F.lit(MERCATOR_MAX_LAT)))
    merc = F.log(F.tan(p) + F.lit(1.0) / F.cos(p))
    return F.when(~F.isnan(lat), _clamp_tile((F.lit(1.0) - merc / F.lit(math.pi)) / 2.0 * n, n))


def great_circle_m(lat1, lon1, lat2, lon2) -> Column:
    """Distance in metres between two points in degrees on a sphere, also across ±180."""
    lat1, lon1, lat2, lon2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
