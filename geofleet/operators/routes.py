"""Routes that several sensors travelled: sequences of map tiles in the same order.

A route can only be common if the two routes inside it that are one tile shorter are.
So routes grow by one tile at a time, from places where both parts are common, until
none is left. Each length is written out before the next, so a lost executor costs
part of one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geofleet.functions.geo import tile_x, tile_y
from geofleet.functions.time import utc_date
from geofleet.session import run_dir

DAY_US = 86_400_000_000


def tile_steps(readings: DataFrame, zoom: int, max_gap_hours: int = 24) -> DataFrame:
    """(sensor_id, place, tile): the tiles each sensor moved through, numbered in their order.

    A tile counts once until the sensor leaves it. After a gap of more than
    ``max_gap_hours`` a number is left out, so that nothing leads across. Windows hold
    one sensor and day; across days they meet one row per day.
    """
    lat, lon = F.col("geolocation.lat"), F.col("geolocation.lon")
    placed = readings.where(
        F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )
    tile = F.concat_ws("/", tile_x(lon, zoom), tile_y(lat, zoom))
    point = F.struct("event_time", lat.alias("lat"), lon.alias("lon"), tile.alias("tile"))
    points = placed.select("sensor_id", utc_date("event_time").alias("day"), point.alias("point"))

    by_day = Window.partitionBy("sensor_id").orderBy("day")
    ends = points.groupBy("sensor_id", "day").agg(F.max("point").alias("last"))
    ends = ends.select("sensor_id", "day", F.lag("last").over(by_day).alias("earlier"))
    in_day = Window.partitionBy("sensor_id", "day").orderBy("point")
    moved = points.withColumn("before", F.lag("point").over(in_day)).join(ends, ["sensor_id", "day"])
    before = F.coalesce("before", "earlier")
    gap = F.unix_micros("point.event_time") - F.unix_micros(before["event_time"]) > max_gap_hours * DAY_US // 24
    jump = F.when(before.isNull() | gap, 2).when(before["tile"] != F.col("point.tile"), 1).otherwise(0)
    steps = moved.select("sensor_id", "day", "point", jump.alias("jump")).where("jump > 0")

    totals = steps.groupBy("sensor_id", "day").agg(F.sum("jump").alias("total"))
    totals = totals.select("sensor_id", "day", (F.sum("total").over(by_day) - F.col("total")).alias("start"))
    place = F.sum("jump").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.withColumn("place", place).join(totals, ["sensor_id", "day"]).select(
        "sensor_id", (F.col("start") + F.col("place")).alias("place"), F.col("point.tile").alias("tile")
    )


def common_routes(readings: DataFrame, zoom: int, sensors: int) -> DataFrame:
    """Runs of two or more different tiles that at least so many sensors have in common: route, tiles, sensors, travels.

    ``route`` lists the tiles as x/y, ``travels`` counts how often it was travelled.
    Parts of a common route are common routes too.
    """
    spark, folder = readings.sparkSession, run_dir(readings.sparkSession, "routes")

    def keep_common(found: DataFrame, tiles: int) -> DataFrame:
        """Write the common ones of the routes found, and return where they were travelled."""
        found.write.parquet(f"{folder}/found-{tiles}")
        travelled = spark.read.parquet(f"{folder}/found-{tiles}")
        by_sensor = travelled.groupBy("route", "sensor_id").agg(F.count("*").alias("n"))
        counted = by_sensor.groupBy("route").agg(F.count("*").alias("sensors"), F.sum("n").alias("travels"))
        counted.where(F.col("sensors") >= sensors).write.parquet(f"{folder}/common/tiles={tiles}")
        return travelled.join(spark.read.parquet(f"{folder}/common/tiles={tiles}").select("route"), "route", "left_semi")

    tile_steps(readings, zoom).write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")
    travelled = steps.select("sensor_id", "place", F.col("tile").alias("route"), F.col("tile").alias("first"), F.col("tile").alias("last"))
    tiles = 1
    while tiles == 1 or not travelled.isEmpty():
        tiles += 1
        following = travelled.select("sensor_id", (F.col("place") - 1).alias("place"), F.col("route").alias("rest"), F.col("last").alias("end"))
        longer = travelled.join(following, ["sensor_id", "place"]).where(F.col("first") != F.col("end"))
        # The two parts overlap in all tiles but the first and the last.
        route = F.concat_ws(" ", "first", "rest")
        travelled = keep_common(longer.select("sensor_id", "place", route.alias("route"), "first", F.col("end").alias("last")), tiles)
    return spark.read.parquet(f"{folder}/common").select("route", F.col("tiles").cast("int").alias("tiles"), "sensors", "travels")
