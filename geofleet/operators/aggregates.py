"""Aggregations of the map: per-sensor counts, view totals, extents, hit counts,
duplicate ids and approximate distinct counts.

All of them are hash aggregations with a partial step before the shuffle, so a
hot sensor or day costs one partial row per task, not a third of the table in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofleet.functions.time import utc_date
from geofleet.schema import STORED_COLUMNS

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
# One per cent keeps estimates well inside five per cent of the exact count.
SKETCH_RSD = 0.01
# Stored sketches have 2^14 registers (16 KB), for a standard error of 0.8 per cent.
SKETCH_SIZE = 14


def entity_counts(passing: DataFrame, key: str = "sensor_id", name: str = "readings") -> DataFrame:
    """Readings per entity among the rows given; null keys form no group."""
    return passing.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def view_totals(passing: DataFrame) -> DataFrame:
    """One row: all passing readings and the distinct non-null sensors among them."""
    return passing.agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.col("sensor_id")).alias("sensors"),
    )


def data_bounds(readings: DataFrame, point: str = "geolocation") -> DataFrame:
    """Bounding box of the points: least and greatest lat and lon, NaN ignored.

    Longitudes are not wrapped around the antimeridian. No points give one row of nulls.
    """
    lat, lon = F.col(f"{point}.lat"), F.col(f"{point}.lon")
    lat = F.when(~F.isnan(lat), lat)
    lon = F.when(~F.isnan(lon), lon)
    return readings.agg(
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"),
        F.max(lon).alias("max_lon"),
    )


def hit_count(readings: DataFrame) -> DataFrame:
    """One row: the number of stored readings, repeats and all-null rows included."""
    return readings.agg(F.count(F.lit(1)).alias("hits"))


def duplicate_event_ids(readings: DataFrame) -> DataFrame:
    """Event ids held by two or more rows, with how many rows and distinct rows hold them.

    Two aggregations, each with a partial step: identical rows collapse before the
    first shuffle, and an id reused by many readings collapses to one partial row
    per task before the second.
    """
    cols = list(STORED_COLUMNS)
    per_version = readings.where(F.col("event_id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_version.groupBy("event_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_id.where(F.col("rows") >= 2).select("event_id", "rows", "versions")


def daily_sensor_estimates(readings: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Approximate distinct sensors reporting on each UTC day (HyperLogLog++ sketches)."""
    valid = readings.where(F.col("event_time").isNotNull() & F.col("sensor_id").isNotNull())
    return valid.groupBy(utc_date("event_time").alias("day")).agg(
        F.approx_count_distinct("sensor_id", rsd).alias("sensors")
    )


def daily_sensor_sketches(readings: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """(day, sensors): a mergeable sketch of the distinct sensors that reported on each UTC day, made to be stored."""
    valid = readings.where(F.col("event_time").isNotNull() & F.col("sensor_id").isNotNull())
    return valid.groupBy(utc_date("event_time").alias("day")).agg(F.hll_sketch_agg("sensor_id", size).alias("sensors"))


def active_sensors(sketches: DataFrame, ranges: tuple[int, ...] = (7, 28)) -> DataFrame:
    """For each day with a sketch, about how many sensors reported in the days up to it: day, sensors_7d, sensors_28d.

    Only stored sketches are read, one for each day. Several of one day, as from
    several loads, are merged.
    """
    daily = sketches.groupBy("day").agg(F.hll_union_agg("sensors").alias("sensors"))
    counted = daily.select("day", F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("age"), "sensors")
    within = lambda days: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("sensors"))))
    rolled = counted.groupBy(F.date_add("day", F.col("age")).alias("day")).agg(*(within(d).alias(f"sensors_{d}d") for d in ranges))
    return rolled.join(daily.select("day"), "day", "left_semi")
