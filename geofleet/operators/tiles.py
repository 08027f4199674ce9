"""The map's history layer by Web Mercator tile: counts, pyramids, capped points,
sensor density.

Tiles are computed with built-in math on the JVM; every count is a hash
aggregation with a partial step, so a crowded tile does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofleet.functions.geo import tile_x, tile_y
from geofleet.operators.ranking import newest_first, top_hits


def with_tile(readings: DataFrame, zoom, point: str = "geolocation") -> DataFrame:
    """Add z, x and y of each point at the zoom; rows without a usable point are left out.

    ``zoom`` is an int or an integer column (one zoom per row).
    """
    lat, lon = F.col(f"{point}.lat"), F.col(f"{point}.lon")
    z = F.lit(int(zoom)) if isinstance(zoom, int) else zoom.cast("int")
    usable = readings.where(F.col(point).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))
    return usable.withColumn("z", z).withColumn("x", tile_x(lon, z)).withColumn("y", tile_y(lat, z))


def tile_counts(readings: DataFrame, zoom: int) -> DataFrame:
    """Readings in each occupied tile at one zoom level: z, x, y, readings."""
    return with_tile(readings, zoom).groupBy("z", "x", "y").agg(F.count(F.lit(1)).alias("readings"))


def tile_pyramid(readings: DataFrame, max_zoom: int = 12, min_zoom: int = 0) -> DataFrame:
    """Reading counts per occupied tile at every zoom from min_zoom to max_zoom.

    The table is scanned once: counts at the deepest zoom are rolled up to each
    coarser zoom by halving x and y, which gives the same tiles as the formula
    (the scale by 2^z is exact in floating point). The roll-up runs on tile
    counts, not on readings.
    """
    deepest = tile_counts(readings, max_zoom)
    levels = F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))).alias("level")
    rolled = deepest.select("x", "y", "readings", levels)
    shift = f"{int(max_zoom)} - level"
    return (
        rolled.select(
            F.col("level").cast("int").alias("z"),
            F.expr(f"shiftright(x, {shift})").cast("int").alias("x"),
            F.expr(f"shiftright(y, {shift})").cast("int").alias("y"),
            "readings",
        )
        .groupBy("z", "x", "y")
        .agg(F.sum("readings").cast("long").alias("readings"))
    )


def points_by_tile(passing: DataFrame, zoom: int, cap: int) -> DataFrame:
    """The newest ``cap`` readings of every occupied tile, ranked from 1.

    Planned as a partial per-task limit before the shuffle, then the final one:
    a tile holding a third of the table still moves at most ``cap`` rows per task.
    """
    tiled = with_tile(passing, zoom)
    ranked = top_hits(tiled, ["x", "y"], newest_first(with_sensor_id=True), cap)
    return ranked.select("x", "y", "rank", "event_id", "event_time", "sensor_id", "geolocation")


def latest_positions_by_tile(readings: DataFrame, zoom: int) -> DataFrame:
    """Sensors per tile by their newest reading that has a time and a point
    (a newest point with a NaN coordinate falls in no tile)."""
    placed = readings.where(F.col("event_time").isNotNull() & F.col("geolocation").isNotNull())
    newest = top_hits(placed, "sensor_id", newest_first(), 1, rank_col=None)
    return with_tile(newest, zoom).groupBy("z", "x", "y").agg(F.count(F.lit(1)).alias("sensors"))


def tile_sensor_estimates(readings: DataFrame, zoom: int) -> DataFrame:
    """Distinct sensors per occupied tile, for a density view of the fleet.

    Tiles are many and each holds few sensors, so a distinct-count sketch per
    tile (12 KB at one per cent error, whatever the tile holds) would outweigh
    the data. Counting distinct (tile, sensor) pairs with two partial
    aggregations is exact and needs only fixed-width buffers.
    """
    tiled = with_tile(readings.where(F.col("sensor_id").isNotNull()), zoom)
    pairs = tiled.groupBy("z", "x", "y", "sensor_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("z", "x", "y").agg(F.count(F.lit(1)).alias("sensors"))


def tile_counts_by_hour(readings: DataFrame, zoom: int) -> DataFrame:
    """Readings per occupied tile and UTC hour: the data behind the history layer's time slider."""
    timed = with_tile(readings.where(F.col("event_time").isNotNull()), zoom)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / F.lit(3600)) * F.lit(3600))
    return timed.groupBy("z", "x", "y", hour.alias("hour")).agg(F.count(F.lit(1)).alias("readings"))
