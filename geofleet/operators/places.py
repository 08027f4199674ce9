"""Places where readings pile up: depots, yards, regular stops, whatever their shape.

A reading is dense if enough readings lie within reach of it; dense readings within
reach of each other share a place. The map is cut into cells so small that all points
of one are within reach of each other. A cell with enough readings is dense as a
whole, so crowded places need no comparison of single readings; and places grow from
cell to cell. Whether two cells touch is mostly told by their extent and their
outermost points.

What lies near a reading or a cell is looked up in squares that are several times as
wide as the reach. Most of what is looked up then goes to one or two squares, not to
all the small cells around it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geofleet.functions.geo import EARTH_RADIUS_M, great_circle_m
from geofleet.session import run_dir

DEGREE_M = math.radians(1) * EARTH_RADIUS_M
# Cells are joined within blocks of 2 to this power rows and columns.
BLOCK_BITS = 6
# Sides of the squares in which neighbours meet, by how far apart they may be.
SQUARE_REACHES = 4


class Cells:
    """Rows of cells whose sides are ``side_m`` at most. Each row has its own number of columns."""

    def __init__(self, side_m: float) -> None:
        self.side_m = side_m
        self.height = side_m / DEGREE_M
        self.last_row = math.ceil(180 / self.height) - 1

    def row(self, lat: Column) -> Column:
        return F.greatest(F.least(F.floor((lat + 90) / self.height), F.lit(self.last_row)), F.lit(0)).cast("int")

    def columns(self, row: Column) -> Column:
        """Number of columns in a row, by its edge nearer to the equator, where it is longest."""
        edge = F.least(F.abs(row * self.height - 90), F.abs((row + 1) * self.height - 90))
        return F.greatest(F.ceil(F.cos(F.radians(edge)) * 360 * DEGREE_M / self.side_m), F.lit(1)).cast("int")

    def column(self, lon: Column, row: Column) -> Column:
        return F.pmod(F.floor((lon + 180) / 360 * self.columns(row)).cast("int"), self.columns(row))


class Squares(Cells):
    """Cells in which things up to ``reach_m`` apart meet: one kind by where it is, the other by all it can reach."""

    def __init__(self, reach_m: float) -> None:
        super().__init__(SQUARE_REACHES * reach_m)
        self.reach = reach_m / EARTH_RADIUS_M

    def of(self, things: DataFrame, lat: Column, lon: Column) -> DataFrame:
        """Each row with the square that its point is in, as ``square_row`` and ``square_column``."""
        return things.withColumn("square_row", self.row(lat)).withColumn("square_column", self.column(lon, F.col("square_row")))

    def around(self, things: DataFrame, south: Column, north: Column, west: Column, east: Column) -> DataFrame:
        """Each row once for every square with points within reach of its box."""
        up = math.degrees(self.reach) + 1e-9
        narrow = F.cos(F.radians(F.greatest(F.abs(south), F.abs(north))))
        sideways = F.when(narrow <= math.sin(self.reach), 180.0).otherwise(F.degrees(F.asin(F.lit(math.sin(self.reach)) / narrow)) + 1e-9)
        rows = things.withColumn("square_row", F.explode(F.sequence(self.row(south - up), self.row(north + up))))
        count = self.columns(F.col("square_row"))
        first, last = (F.floor((lon + 180) / 360 * count).cast("int") for lon in (west - sideways, east + sideways))
        found = rows.withColumn("square_column", F.explode(F.sequence(first, F.least(last, first + count - 1))))
        return found.withColumn("square_column", F.pmod("square_column", count))


def _join_cells(table: pa.Table) -> pa.Table:
    """(cell, place): for each cell of the links (a, b) the smallest one it is connected to by them."""
    cells, ends = np.unique(np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]), return_inverse=True)
    a, b, places = ends[: len(table)], ends[len(table):], np.arange(len(cells))
    while True:
        lower, least = places.copy(), np.minimum(places[a], places[b])
        np.minimum.at(lower, places[a], least)
        np.minimum.at(lower, places[b], least)
        while (lower[lower] != lower).any():
            lower = lower[lower]
        if (lower == places).all():
            return pa.table({"cell": cells, "place": cells[places]})
        places = lower


def _lowest_labels(links: DataFrame, folder: str) -> DataFrame:
    """(cell, place): for each cell of ``links`` (a, b, in both directions) the smallest one it is connected to.

    Cells are first joined within blocks of the map, each in one step. What is left are
    links between blocks, so a place that winds over thousands of cells needs few rounds.
    """
    spark, step = links.sparkSession, 0
    number = lambda cell: F.shiftleft(F.col(f"{cell}.row").cast("long"), 32) + F.col(f"{cell}.column")
    block = lambda cell: F.struct(F.shiftright(f"{cell}.row", BLOCK_BITS), F.shiftright(f"{cell}.column", BLOCK_BITS))
    links.select(number("a").alias("a"), number("b").alias("b"), block("a").alias("block"), (block("a") == block("b")).alias("inside")).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    links.where("inside").select("block", "a", "b").groupBy("block").applyInArrow(_join_cells, "cell long, place long").write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    ends = [parts.select(F.col("cell").alias(end), F.col("place").alias(f"{end}_part")) for end in ("a", "b")]
    between = links.where("not inside").join(ends[0], "a").join(ends[1], "b").select(F.col("a_part").alias("a"), F.col("b_part").alias("b"))
    between.distinct().write.parquet(f"{folder}/between")
    between = spark.read.parquet(f"{folder}/between")
    labels = between.select(F.col("a").alias("cell"), F.col("a").alias("place")).distinct()
    while True:
        near = between.join(labels, between.b == labels.cell).groupBy("a").agg(F.min("place").alias("least"))
        lower = labels.join(near, labels.cell == near.a).select("cell", F.col("place").alias("old"), F.least("place", "least").alias("place"))
        further = labels.select(F.col("cell").alias("place"), F.col("place").alias("further"))
        lower.join(further, "place", "left").select("cell", "old", F.least("place", "further").alias("place")).write.parquet(f"{folder}/labels-{step}")
        following = spark.read.parquet(f"{folder}/labels-{step}")
        labels, step = following.select("cell", "place"), step + 1
        if following.where("place <> old").isEmpty():
            break
    whole = parts.withColumnRenamed("place", "part").join(labels.toDF("part", "whole"), "part", "left")
    cell = F.struct(F.shiftright("cell", 32).cast("int").alias("row"), F.col("cell").bitwiseAND(0xFFFFFFFF).cast("int").alias("column"))
    return whole.select(cell.alias("cell"), F.coalesce("whole", "part").alias("place"))


def gathering_places(readings: DataFrame, reach_m: float = 300.0, least: int = 5) -> DataFrame:
    """One row per place: lat, lon, readings, sensors, first_at, last_at.

    lat and lon are those of its dense reading with the least lat, then lon. Readings
    that are equal in sensor, time and point count once.
    """
    spark, folder, cells = readings.sparkSession, run_dir(readings.sparkSession, "places"), Cells(0.999 * reach_m / math.sqrt(2))
    lat, lon = F.col("geolocation.lat"), F.col("geolocation.lon")
    placed = readings.where(
        F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )
    placed.select("sensor_id", "event_time", (lat + 0.0).alias("lat"), (lon + 0.0).alias("lon")).distinct().write.parquet(f"{folder}/readings")
    once = spark.read.parquet(f"{folder}/readings")

    def may_touch(a: tuple[Column, ...], b: tuple[Column, ...]) -> Column:
        """Whether two boxes (south, north, west, east) lie within reach of each other, or so near that only their points can tell."""
        up = F.greatest(b[0] - a[1], a[0] - b[1], F.lit(0.0))
        turn = F.pmod(b[2] - a[2], F.lit(360.0))
        across = F.greatest(F.least(turn - (a[3] - a[2]), 360 - turn - (b[3] - b[2])), F.lit(0.0))
        narrow = F.cos(F.radians(F.least(F.greatest(*(F.abs(lat) for lat in (*a[:2], *b[:2]))), F.lit(90.0))))
        return F.hypot(up, F.when(across < 1, across * narrow).otherwise(0.0)) * DEGREE_M <= reach_m * 1.001

    squares, lat, lon = Squares(reach_m), F.col("lat"), F.col("lon")
    points = once.groupBy("lat", "lon").agg(F.count("*").alias("n")).withColumn("row", cells.row(lat)).withColumn("column", cells.column(lon, F.col("row")))
    crowds = points.groupBy("row", "column").agg(F.sum("n").alias("crowd"))
    points.join(crowds, ["row", "column"]).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    lonely = squares.around(points.where(F.col("crowd") < least).select("lat", "lon"), lat, lat, lon, lon)
    lonely = lonely.withColumnsRenamed({"lat": "at_lat", "lon": "at_lon"})
    # A square has few lonely points, but any number of others. The join holds those of its right side.
    met = squares.of(points.select("lat", "lon", "n"), lat, lon).join(lonely, ["square_row", "square_column"])
    # Most pairs are told apart by their latitude, which is cheaper than the distance.
    near = met.where((F.abs(lat - F.col("at_lat")) * DEGREE_M <= reach_m * 1.001) & (great_circle_m("at_lat", "at_lon", "lat", "lon") <= reach_m))
    found = near.groupBy(F.col("at_lat").alias("lat"), F.col("at_lon").alias("lon")).agg(F.sum("n").alias("near")).where(F.col("near") >= least)
    found = found.withColumn("row", cells.row(lat)).withColumn("column", cells.column(lon, F.col("row")))
    dense = points.where(F.col("crowd") >= least).select("row", "column", "lat", "lon").union(found.select("row", "column", "lat", "lon"))
    dense.select(F.struct("row", "column").alias("cell"), "lat", "lon").write.parquet(f"{folder}/dense")
    dense = spark.read.parquet(f"{folder}/dense")

    # +180 and -180 are one meridian; extents must not stretch around the world for it.
    west = F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon"))
    point, ways = F.struct("lat", "lon"), (F.col("lat"), west, F.col("lat") + west, F.col("lat") - west)
    dense.groupBy("cell").agg(
        F.min("lat").alias("south"), F.max("lat").alias("north"), F.min(west).alias("west"), F.max(west).alias("east"),
        F.array_distinct(F.array(*(pick(point, way) for way in ways for pick in (F.min_by, F.max_by)))).alias("outer"),
    ).write.parquet(f"{folder}/extents")
    extents = spark.read.parquet(f"{folder}/extents")
    sides = ("south", "north", "west", "east")
    box = lambda cell: tuple(F.col(f"{cell}.{side}") for side in sides)
    spot = (lat, lat, lon, lon)
    # A cell is in the square of its corner, which is no further from its points than the reach.
    squares, whole = Squares(2 * reach_m), F.struct("cell", *sides, "outer")
    looking = squares.around(extents, *(F.col(side) for side in sides)).select("square_row", "square_column", whole.alias("a"))
    others = squares.of(extents, F.col("south"), F.col("west")).select("square_row", "square_column", whole.alias("b"))
    touch = lambda p, q: great_circle_m(p["lat"], p["lon"], q["lat"], q["lon"]) <= reach_m
    sure = F.exists("a.outer", lambda p: F.exists("b.outer", lambda q: touch(p, q)))
    # A cell is paired with itself too, so that places of one cell have a link.
    pairs = looking.join(others, ["square_row", "square_column"]).where((F.col("a.cell") <= F.col("b.cell")) & may_touch(box("a"), box("b")))
    pairs = pairs.select("a", "b", sure.alias("sure")).withColumns({cell: F.col(cell).dropFields("outer") for cell in ("a", "b")})
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    unsure = pairs.where(~F.col("sure")).select("a", "b")
    ones = unsure.join(dense, F.col("a.cell") == F.col("cell")).where(may_touch(spot, box("b"))).select("a", "b", F.struct("lat", "lon").alias("one"))
    met = ones.join(dense, F.col("b.cell") == F.col("cell")).where(may_touch(spot, box("a"))).where(touch(F.col("one"), F.struct("lat", "lon")))
    links = pairs.where("sure").select("a.cell", "b.cell").union(met.select("a.cell", "b.cell").distinct()).toDF("a", "b")
    places = _lowest_labels(links.union(links.select("b", "a")), folder)

    members = once.join(dense, ["lat", "lon"]).join(places, "cell")
    by_sensor = members.groupBy("place", "sensor_id").agg(
        F.min(point).alias("corner"), F.count("*").alias("n"), F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
    )
    merged = by_sensor.groupBy("place").agg(
        F.min("corner").alias("corner"), F.sum("n").alias("readings"), F.count("*").alias("sensors"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    return merged.select("corner.lat", "corner.lon", "readings", "sensors", "first_at", "last_at")
