"""Trips of single sensors, and encounters between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geofleet.functions.geo import EARTH_RADIUS_M, great_circle_m

HOUR = 3600


def _placed(readings: DataFrame) -> DataFrame:
    """sensor_id, event_time, lat and lon of readings that have a sensor, a time and a point on the globe."""
    lat, lon = F.col("geolocation.lat"), F.col("geolocation.lon")
    usable = F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
    usable = usable & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return readings.where(usable).select("sensor_id", "event_time", lat.alias("lat"), lon.alias("lon"))


def sensor_trips(readings: DataFrame, max_gap_seconds: int = 2 * HOUR, bucket_seconds: int = HOUR) -> DataFrame:
    """Each sensor's trips: a new one starts after more than ``max_gap_seconds`` without a reading.

    Readings are ordered by time, then lat, then lon. Windows hold one sensor and
    one ``bucket_seconds`` each. What a bucket has to know of earlier ones, the last
    reading and the start of the trip under way, comes from one row per bucket.
    """
    point = F.struct("event_time", "lat", "lon")
    bucket = F.floor(F.unix_seconds("event_time") / bucket_seconds)
    points = _placed(readings).select("sensor_id", point.alias("point"), bucket.alias("bucket"))
    in_bucket = Window.partitionBy("sensor_id", "bucket").orderBy("point")
    by_bucket = Window.partitionBy("sensor_id").orderBy("bucket")
    gap = lambda one, other: F.unix_micros(other["event_time"]) - F.unix_micros(one["event_time"]) > max_gap_seconds * 1_000_000
    begins = lambda before, now: before.isNull() | gap(before, now)

    # A bucket shorter than the gap has at most one trip start, its first reading.
    if bucket_seconds > max_gap_seconds:
        raise ValueError("a bucket may not be longer than the gap between trips")
    buckets = points.groupBy("sensor_id", "bucket").agg(F.min("point").alias("first"), F.max("point").alias("last"))
    buckets = buckets.withColumn("before", F.lag("last").over(by_bucket))
    started = F.when(begins(F.col("before"), F.col("first")), F.col("first.event_time"))
    buckets = buckets.select("sensor_id", "bucket", "before", F.max(started).over(by_bucket).alias("started_at"))

    steps = points.withColumn("previous", F.lag("point").over(in_bucket)).join(buckets, ["sensor_id", "bucket"])
    previous = F.coalesce("previous", "before")
    distance = great_circle_m(previous["lat"], previous["lon"], F.col("point.lat"), F.col("point.lon"))
    trips = steps.withColumn("step_m", F.when(begins(previous, F.col("point")), 0.0).otherwise(distance))
    trips = trips.groupBy("sensor_id", "started_at").agg(
        F.min("point").alias("first"), F.max("point").alias("last"),
        F.count(F.lit(1)).alias("readings"), F.sum("step_m").alias("distance_m"),
    )
    return trips.select(
        "sensor_id", "started_at", F.col("last.event_time").alias("ended_at"),
        F.struct("first.lat", "first.lon").alias("start_point"), F.struct("last.lat", "last.lon").alias("end_point"),
        "readings", "distance_m",
    )


def sensor_encounters(readings: DataFrame, max_metres: float = 2000.0, max_seconds: int = 600) -> DataFrame:
    """Pairs of sensors with readings at most ``max_metres`` and ``max_seconds`` apart: when, and how close.

    Space (x, y, z in metres, so neither the poles nor ±180 are special) and time
    are cut into cells four limits wide. A reading is looked up in its own cell
    and stands in every cell within its limits, so each two readings meet once.
    """
    points = _placed(readings).distinct()
    lat, lon = F.radians("lat"), F.radians("lon")
    axes: list[tuple[Column, float]] = [
        (EARTH_RADIUS_M * F.cos(lat) * F.cos(lon), max_metres),
        (EARTH_RADIUS_M * F.cos(lat) * F.sin(lon), max_metres),
        (EARTH_RADIUS_M * F.sin(lat), max_metres),
        (F.unix_micros("event_time") / 1e6, float(max_seconds)),
    ]
    keys = ["x", "y", "z", "t"]
    own = points.select(*(F.floor(v / (4 * limit)).alias(k) for k, (v, limit) in zip(keys, axes)), F.struct("*").alias("a"))
    near = points.select("*", *(F.struct(F.floor((v - limit) / (4 * limit)).alias("low"), F.floor((v + limit) / (4 * limit)).alias("high")).alias(k) for k, (v, limit) in zip(keys, axes)))
    near = near.withColumn("b", F.struct("sensor_id", "event_time", "lat", "lon"))
    for k in keys:
        near = near.withColumn(k, F.explode(F.sequence(f"{k}.low", f"{k}.high")))
    apart = F.abs(F.unix_micros("a.event_time") - F.unix_micros("b.event_time"))
    pairs = own.join(near.select(*keys, "b"), keys).where("a.sensor_id < b.sensor_id").where(apart <= max_seconds * 1_000_000)
    pairs = pairs.withColumn("metres", great_circle_m("a.lat", "a.lon", "b.lat", "b.lon")).where(F.col("metres") <= max_metres)
    return pairs.groupBy(F.col("a.sensor_id").alias("sensor_a"), F.col("b.sensor_id").alias("sensor_b")).agg(
        F.min(F.least("a.event_time", "b.event_time")).alias("first_at"),
        F.max(F.greatest("a.event_time", "b.event_time")).alias("last_at"),
        F.min("metres").alias("closest_m"),
    )
