"""Map queries over the stored readings: filters, latest positions, counts, extents, search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geofleet.operators import aggregates, filters, ranking
from geofleet.plans import params as P
from geofleet.schema import STORED_COLUMNS
from geofleet.session import ensure_utc
from geofleet.sources.tables import read_table


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings table of a data folder, in a UTC session."""
    ensure_utc(spark)
    return read_table(spark, data_dir, "sensor_index")


def map_refresh(spark, data_dir, start=P.VIEW_START, end=P.VIEW_END, bounds=P.VIEW_BOUNDS) -> DataFrame:
    """Latest position of each sensor in the time range and viewport (one map refresh)."""
    return ranking.latest_positions(stored_readings(spark, data_dir), start, end, bounds)


def time_range_filter(spark, data_dir, start=P.VIEW_START, end=P.VIEW_END) -> DataFrame:
    """Readings with event_time in [start, end]."""
    return filters.in_time_range(stored_readings(spark, data_dir), start, end).select(*STORED_COLUMNS)


def viewport_filter(spark, data_dir, bounds=P.PACIFIC_BOUNDS) -> DataFrame:
    """Readings whose point lies in the viewport (here one crossing the antimeridian)."""
    return filters.in_viewport(stored_readings(spark, data_dir), bounds).select(*STORED_COLUMNS)


def field_filter(spark, data_dir) -> DataFrame:
    """Readings of type 'gps' with latitude in [28, 29] and a name, except sensor '888'."""
    predicate = filters.all_of(
        filters.keyword_is("sensor_type", "gps"),
        filters.in_range("latitude", 28, 29),
        filters.exists("sensor_name"),
        filters.negate(filters.keyword_is("sensor_id", "888")),
    )
    return filters.where_fields(stored_readings(spark, data_dir), predicate).select(*STORED_COLUMNS)


def text_match(spark, data_dir, query=P.SEARCH_TEXT) -> DataFrame:
    """Readings whose sensor name shares a token with the search text."""
    return filters.match_text(stored_readings(spark, data_dir), "sensor_name", query).select(*STORED_COLUMNS)


def _in_view(spark, data_dir, start, end, bounds) -> DataFrame:
    return filters.in_view(stored_readings(spark, data_dir), start, end, bounds)


def readings_in_view(spark, data_dir, start=P.VIEW_START, end=P.VIEW_END, bounds=P.VIEW_BOUNDS) -> DataFrame:
    """All readings in the time range and viewport: the rows behind the history layer."""
    return _in_view(spark, data_dir, start, end, bounds).select(*STORED_COLUMNS)


def entity_counts(spark, data_dir, start=P.VIEW_START, end=P.VIEW_END, bounds=P.VIEW_BOUNDS) -> DataFrame:
    """Sensors in view with their number of readings."""
    return aggregates.entity_counts(_in_view(spark, data_dir, start, end, bounds))


def sensors_in_view(spark, data_dir, start=P.VIEW_START, end=P.VIEW_END, bounds=P.VIEW_BOUNDS) -> DataFrame:
    """One row: readings in view and distinct sensors among them."""
    return aggregates.view_totals(_in_view(spark, data_dir, start, end, bounds))


def data_bounds(spark, data_dir, start=P.VIEW_START, end=P.VIEW_END) -> DataFrame:
    """Bounding box of the points in the time range."""
    in_range = filters.in_time_range(stored_readings(spark, data_dir), start, end)
    return aggregates.data_bounds(in_range.where("geolocation IS NOT NULL"))


def search_page(spark, data_dir, size=P.PAGE_SIZE) -> DataFrame:
    """First page of a bare search, newest first."""
    return ranking.search_page(stored_readings(spark, data_dir), size)


def hit_count(spark, data_dir) -> DataFrame:
    """Number of stored readings a bare search reports."""
    return aggregates.hit_count(stored_readings(spark, data_dir))


def latest_positions_text(
    spark, data_dir, start=P.VIEW_START, end=P.VIEW_END, bounds=P.VIEW_BOUNDS, query=P.LAYER_SEARCH_TEXT
) -> DataFrame:
    """Latest position per sensor in view, limited by search text and sensor_type = 'gps'."""
    return ranking.latest_positions(
        stored_readings(spark, data_dir), start, end, bounds, filters.keyword_is("sensor_type", "gps"), query
    )


def recent_readings(spark, data_dir, n=P.RECENT_PER_SENSOR) -> DataFrame:
    """The n newest readings of every sensor, ranked from 1."""
    return ranking.recent_readings(stored_readings(spark, data_dir), n)


def duplicate_event_ids(spark, data_dir) -> DataFrame:
    """Event ids stored more than once, with row and distinct-row counts."""
    return aggregates.duplicate_event_ids(stored_readings(spark, data_dir))


def approx_sensor_count(spark, data_dir) -> DataFrame:
    """Approximate distinct sensors reporting on each UTC day."""
    return aggregates.daily_sensor_estimates(stored_readings(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL over tables registered under their names.

_T0 = "TIMESTAMPTZ '2026-03-22 00:00:00+00'"
_T1 = "TIMESTAMPTZ '2026-03-29 00:00:00+00'"
_COLS = "event_id, event_time, sensor_id, sensor_name, sensor_type, latitude, longitude, geolocation"
_IN_VIEW = (
    f"event_time BETWEEN {_T0} AND {_T1} "
    "AND geolocation.lat BETWEEN 28 AND 29 AND geolocation.lon BETWEEN -82 AND -81 "
    "AND NOT isnan(geolocation.lat) AND NOT isnan(geolocation.lon)"
)
_NEWEST = (
    "event_time DESC NULLS LAST, event_id DESC NULLS LAST, geolocation.lat DESC NULLS LAST, "
    "geolocation.lon DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, "
    "sensor_name DESC NULLS LAST, sensor_type DESC NULLS LAST"
)
_NEWEST_WITH_ID = _NEWEST.replace("longitude DESC NULLS LAST,", "longitude DESC NULLS LAST, sensor_id DESC NULLS LAST,")
_TOKENS = "regexp_extract_all(lower(sensor_name), '[\\p{L}\\p{N}]+')"

LATEST_POSITIONS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY {_NEWEST}) AS rn
  FROM sensor_index WHERE sensor_id IS NOT NULL AND {_IN_VIEW}
) WHERE rn = 1
"""

TIME_RANGE_SQL = f"SELECT {_COLS} FROM sensor_index WHERE event_time BETWEEN {_T0} AND {_T1}"

PACIFIC_VIEWPORT_SQL = f"""
SELECT {_COLS} FROM sensor_index
WHERE geolocation.lat BETWEEN -20 AND -10 AND (geolocation.lon >= 170 OR geolocation.lon <= -170)
  AND NOT isnan(geolocation.lat) AND NOT isnan(geolocation.lon)
"""

FIELD_PREDICATE_SQL = f"""
SELECT {_COLS} FROM sensor_index
WHERE sensor_type = 'gps' AND latitude BETWEEN 28 AND 29 AND NOT isnan(latitude)
  AND sensor_name IS NOT NULL AND sensor_id IS DISTINCT FROM '888'
"""

TEXT_MATCH_SQL = f"SELECT {_COLS} FROM sensor_index WHERE list_has_any({_TOKENS}, ['north', 'gate', 'süd'])"

READINGS_IN_VIEW_SQL = f"SELECT {_COLS} FROM sensor_index WHERE {_IN_VIEW}"

READINGS_PER_SENSOR_SQL = f"""
SELECT sensor_id, count(*) AS readings FROM sensor_index
WHERE sensor_id IS NOT NULL AND {_IN_VIEW} GROUP BY sensor_id
"""

VIEW_TOTALS_SQL = f"SELECT count(*) AS readings, count(DISTINCT sensor_id) AS sensors FROM sensor_index WHERE {_IN_VIEW}"

DATA_BOUNDS_SQL = f"""
SELECT min(CASE WHEN NOT isnan(geolocation.lat) THEN geolocation.lat END) AS min_lat,
       max(CASE WHEN NOT isnan(geolocation.lat) THEN geolocation.lat END) AS max_lat,
       min(CASE WHEN NOT isnan(geolocation.lon) THEN geolocation.lon END) AS min_lon,
       max(CASE WHEN NOT isnan(geolocation.lon) THEN geolocation.lon END) AS max_lon
FROM sensor_index WHERE event_time BETWEEN {_T0} AND {_T1} AND geolocation IS NOT NULL
"""

SEARCH_PAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_NEWEST_WITH_ID}) AS INTEGER) AS rank, {_COLS}
FROM sensor_index ORDER BY {_NEWEST_WITH_ID} LIMIT 10
"""

HIT_COUNT_SQL = "SELECT count(*) AS hits FROM sensor_index"

LATEST_POSITIONS_TEXT_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY {_NEWEST}) AS rn
  FROM sensor_index WHERE sensor_id IS NOT NULL AND {_IN_VIEW} AND sensor_type = 'gps'
    AND list_has_any({_TOKENS}, ['north', 'gate'])
) WHERE rn = 1
"""

RECENT_READINGS_SQL = f"""
SELECT CAST(rn AS INTEGER) AS rank, {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY {_NEWEST}) AS rn
  FROM sensor_index WHERE sensor_id IS NOT NULL
) WHERE rn <= 10
"""

DUPLICATE_EVENT_IDS_SQL = f"""
SELECT event_id, sum(n) AS rows, count(*) AS versions FROM (
  SELECT {_COLS}, count(*) AS n FROM sensor_index WHERE event_id IS NOT NULL GROUP BY ALL
) GROUP BY event_id HAVING sum(n) >= 2
"""
