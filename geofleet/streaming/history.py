"""Reading counts per map tile and hour, kept up to date while readings stream in, late ones included.

An hour is open until readings a day later than its end were seen. Counts of open
hours are the running state: every micro-batch reads the state of the one before and
writes its own, so the state holds about a day of hours however long the stream runs.
When an hour closes, its counts leave the state for good. Readings that arrive after
that are kept in a table of their own, where they can be looked into, and still count.

Each batch writes only folders named after it and reads only those of earlier ones. A
batch that runs again after a stop replaces its folders with the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geofleet.operators.tiles import with_tile
from geofleet.schema import STORED_COLUMNS
from geofleet.sources.tables import newest_batch
from geofleet.streaming.runner import apply_trigger

HOUR_US = 3_600_000_000
COUNTS = "hour timestamp, z int, x int, y int, readings bigint"


def hour_of(time) -> Column:
    """Start of the UTC clock hour of an instant, whatever the session's time zone."""
    return F.timestamp_micros((F.floor(F.unix_micros(time) / F.lit(HOUR_US)) * HOUR_US).cast("long"))


def count_by_hour(readings: DataFrame, zoom: int) -> DataFrame:
    """(hour, z, x, y, readings) of all readings with a time and a point."""
    timed = with_tile(readings.where(F.col("event_time").isNotNull()), zoom).withColumn("hour", hour_of("event_time"))
    return timed.groupBy("hour", "z", "x", "y").agg(F.count("*").alias("readings"))


class TileHistoryWriter:
    """``foreachBatch`` function that moves the counts of a stream of readings on by one micro-batch."""

    def __init__(self, path: str, zoom: int, late_hours: int):
        self.path, self.zoom, self.late_us = path, zoom, late_hours * HOUR_US

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{kind}/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen, before = None, spark.createDataFrame([], COUNTS)
        if batch_id:
            seen = spark.read.parquet(f"{self.path}/seen/batch_id={batch_id - 1}").first()[0]
            before = spark.read.schema(COUNTS).parquet(f"{self.path}/open/batch_id={batch_id - 1}")
        closed = lambda hour, newest: F.lit(False) if newest is None else F.unix_micros(hour) + HOUR_US + self.late_us < newest
        readings = batch.select(*STORED_COLUMNS).where(F.col("event_time").isNotNull())
        late = F.coalesce(closed(hour_of("event_time"), seen), F.lit(False))
        self._write(readings.where(late), "late", batch_id)
        counts = before.union(count_by_hour(readings.where(~late), self.zoom)).groupBy("hour", "z", "x", "y").agg(F.sum("readings").alias("readings"))
        newest = readings.agg(F.max(F.unix_micros("event_time"))).first()[0]
        newest = max((t for t in (seen, newest) if t is not None), default=None)
        self._write(counts.where(closed(F.col("hour"), newest)), "closed", batch_id)
        self._write(counts.where(~closed(F.col("hour"), newest)), "open", batch_id)
        # Written last: with it the batch is complete.
        self._write(spark.createDataFrame([(newest,)], "newest long"), "seen", batch_id)


def start_tile_history(readings: DataFrame, path: str, checkpoint: str, zoom: int, late_hours: int = 24, trigger: dict | None = None) -> StreamingQuery:
    """Keep the tile history of a stream of stored readings under ``path``, a folder of its own for each checkpoint."""
    writer = readings.writeStream.foreachBatch(TileHistoryWriter(path, zoom, late_hours)).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def late_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings that came after their hour had closed, with the batch that brought them."""
    return spark.read.parquet(f"{path}/late")


def tile_history(spark: SparkSession, path: str, zoom: int) -> DataFrame:
    """(hour, z, x, y, readings) as of the last complete batch: closed hours, open hours and late readings."""
    last = newest_batch(spark, f"{path}/seen")
    if last is None:
        return spark.createDataFrame([], COUNTS)
    kept = lambda kind: spark.read.parquet(f"{path}/{kind}").where(F.col("batch_id") <= last)
    still_open = spark.read.schema(COUNTS).parquet(f"{path}/open/batch_id={last}")
    columns = [c.split()[0] for c in COUNTS.split(", ")]
    parts = still_open.union(kept("closed").select(*columns)).union(count_by_hour(kept("late"), zoom))
    return parts.groupBy(*columns[:-1]).agg(F.sum("readings").alias("readings"))
