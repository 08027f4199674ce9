"""The sensors nearest to the middle of each map request, at the request's time.

A reading is a sensor's position from its own time until the sensor's next reading.
Requests look for positions in the map cells around their centre. The block of cells
reaches some distance in every direction; if enough sensors stand within that
distance, no other one can be nearer and the search ends there. The others go on in a
grid of wider cells, and at last look at all sensors of the time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geofleet.functions.geo import EARTH_RADIUS_M, great_circle_m
from geofleet.functions.time import utc_date
from geofleet.session import run_dir

# Cell sides in degrees, each a whole fraction of 180. None is one cell for the whole world.
GRIDS = (0.5, 5.0, 45.0, None)


def _index(degrees: Column, low: float, side: float) -> Column:
    """Row or column of a grid that starts at ``low``; the far edge belongs to the last one."""
    last = math.ceil(-2 * low / side) - 1
    return F.least(F.floor((degrees - low) / side), F.lit(last)).cast("int")


def _centres(requests: DataFrame) -> DataFrame:
    """request_id, time range and centre of the requests whose box is one."""
    w, s, e, n = (F.col(c) for c in ("west", "south", "east", "north"))
    finite = [c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in (w, s, e, n)]
    width = e - w + F.when(w > e, 360.0).otherwise(0.0)
    lon = w + width / 2
    return requests.where(finite[0] & finite[1] & finite[2] & finite[3] & (s <= n)).select(
        "request_id", "time_from", "time_to", ((s + n) / 2).alias("c_lat"), (lon - F.when(lon > 180, 360.0).otherwise(0.0)).alias("c_lon")
    )


def position_spans(readings: DataFrame) -> DataFrame:
    """Each reading with ``until``, the time of its sensor's next one, null for the last.

    Of readings at the same time the greatest event_id stays, then the greatest lat and
    lon. Windows hold one sensor and day; across days they meet one row per day.
    """
    lat, lon = F.col("geolocation.lat"), F.col("geolocation.lon")
    placed = readings.where(
        F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    ).select("sensor_id", "event_time", "geolocation", F.coalesce("event_id", F.lit("")).alias("id"), F.col("event_id").isNotNull().alias("has_id"), utc_date("event_time").alias("day"))
    following = F.lead("event_time").over(Window.partitionBy("sensor_id", "day").orderBy("event_time", "has_id", "id", "geolocation"))
    next_day = F.lead("first_time").over(Window.partitionBy("sensor_id").orderBy("day"))
    days = placed.groupBy("sensor_id", "day").agg(F.min("event_time").alias("first_time")).select("sensor_id", "day", next_day.alias("next_day"))
    spans = placed.withColumn("following", following).join(days, ["sensor_id", "day"])
    until = F.coalesce("following", "next_day").alias("until")
    return spans.select("sensor_id", "event_time", "geolocation", until).where(F.col("until").isNull() | (F.col("until") > F.col("event_time")))


def _reach(side: float) -> Column:
    """Metres from a centre to the nearest edge of the block of three by three cells around its own."""
    lat, lon = F.col("c_lat"), F.col("c_lon")
    row, column = _index(lat, -90.0, side), _index(lon, -180.0, side)
    south, north = F.greatest((row - 1) * side - 90, F.lit(-90.0)), F.least((row + 2) * side - 90, F.lit(90.0))
    west, east = (column - 1) * side - 180, (column + 2) * side - 180
    sideways = F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(F.least(lon - west, east - lon, F.lit(90.0)))))
    return F.least(F.radians(F.least(lat - south, north - lat)), sideways) * EARTH_RADIUS_M


def nearest_sensors(requests: DataFrame, readings: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` sensors nearest to each request's centre: request_id, sensor_id, rank, event_time, geolocation, distance_m.

    A sensor stands at its newest reading in the request's time range. All sensors are
    returned if there are fewer. Equal distances rank by sensor_id. Requests with a
    missing or endless bound, or south above north, have no rows.
    """
    spark, folder = requests.sparkSession, run_dir(requests.sparkSession, "nearest")
    newest = readings.agg(F.max("event_time").alias("newest")).first()["newest"]
    # After the last reading nothing moves any more.
    asked_day = utc_date(F.least("time_to", F.lit(newest)))
    waiting = _centres(requests).withColumn("day", asked_day)
    first_day, last_day = waiting.agg(F.min("day"), F.max("day")).first()
    spans = position_spans(readings)
    begin, end = F.greatest(utc_date("event_time"), F.lit(first_day)), F.least(utc_date(F.coalesce("until", F.lit(newest))), F.lit(last_day))
    spans.where(begin <= end).withColumn("day", F.explode(F.sequence(begin, end))).write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")

    for step, side in enumerate(GRIDS):
        if side:
            row, column = _index(F.col("c_lat"), -90.0, side), _index(F.col("c_lon"), -180.0, side)
            columns = round(360 / side)
            around = F.array(*(F.struct((row + i).alias("row"), F.pmod(column + j, F.lit(columns)).alias("column")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
            looking = waiting.select("*", F.inline(around))
            placed = spans.withColumn("row", _index(F.col("geolocation.lat"), -90.0, side)).withColumn("column", _index(F.col("geolocation.lon"), -180.0, side))
            # +180 and -180 are the same meridian, but lie in the last and the first column.
            met = looking.join(placed, ["day", "row", "column"])
        else:
            met = waiting.join(spans, "day")
        met = met.where(
            (F.col("event_time") <= F.col("time_to")) & (F.col("until").isNull() | (F.col("until") > F.col("time_to")))
            & (F.col("time_from").isNull() | (F.col("event_time") >= F.col("time_from")))
        )
        distance = great_circle_m(F.col("c_lat"), F.col("c_lon"), F.col("geolocation.lat"), F.col("geolocation.lon"))
        met = met.withColumn("distance_m", distance)
        if side:
            met = met.where(F.col("distance_m") < _reach(side))
        order = Window.partitionBy("request_id").orderBy("distance_m", "sensor_id")
        ranked = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        found = ranked.select("request_id", "sensor_id", "rank", "event_time", "geolocation", "distance_m")
        found.write.parquet(f"{folder}/found/step={step}")
        if side:
            done = spark.read.parquet(f"{folder}/found/step={step}").where(F.col("rank") == count).select("request_id")
            waiting = waiting.join(done, "request_id", "left_anti")
    # Of requests that went on, only what the last step found counts.
    found = spark.read.parquet(f"{folder}/found")
    complete = found.where(F.col("rank") == count).groupBy("request_id").agg(F.min("step").alias("step"))
    last = found.join(complete.withColumnRenamed("step", "ended"), "request_id", "left")
    return last.where(F.col("step") == F.coalesce("ended", F.lit(len(GRIDS) - 1))).drop("step", "ended")
