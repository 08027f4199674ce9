"""Running state kept by streaming aggregations: live positions, counts, extents.

A streaming aggregation keeps one state row per key in the checkpointed state
store and, in ``update`` mode, emits only the keys that changed in each
micro-batch. Those changes are written with ``foreachBatch`` to a folder of
their own per batch (idempotent on replay); the current state is the newest
change of every key. A restart on the same checkpoint resumes the state and the
offsets, so rows are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geofleet.functions.time import utc_date
from geofleet.operators.filters import in_view
from geofleet.operators.ranking import newest_reading
from geofleet.operators.tiles import with_tile
from geofleet.sources.tables import newest_batch
from geofleet.streaming.runner import apply_trigger

# The whole state is stored after so many batches.
FOLD_EVERY = 100

def live_positions(readings: DataFrame, start=None, end=None, bounds=None) -> DataFrame:
    """Streaming latest position per sensor for fixed filters (one state row per sensor).

    A late reading older than the current one does not replace it.
    """
    passing = in_view(readings, start, end, bounds).where(
        F.col("event_time").isNotNull()
        & F.col("geolocation").isNotNull()
        & F.col("sensor_id").isNotNull()
        & ~F.isnan("geolocation.lat")
        & ~F.isnan("geolocation.lon")
    )
    return passing.groupBy("sensor_id").agg(F.max(newest_reading()).alias("newest")).select("newest.row.*")


def running_tile_counts(readings: DataFrame, zoom: int) -> DataFrame:
    """Streaming reading counts per occupied tile."""
    return with_tile(readings, zoom).groupBy("z", "x", "y").agg(F.count(F.lit(1)).alias("readings"))


def running_entity_counts(readings: DataFrame, start=None, end=None, bounds=None) -> DataFrame:
    """Streaming readings per sensor in view."""
    passing = in_view(readings, start, end, bounds).where(F.col("event_time").isNotNull())
    return passing.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings")
    )


def running_bounds(readings: DataFrame) -> DataFrame:
    """Streaming bounding box of all points (NaN ignored)."""
    lat, lon = F.col("geolocation.lat"), F.col("geolocation.lon")
    return readings.agg(
        F.min(F.when(~F.isnan(lat), lat)).alias("min_lat"),
        F.max(F.when(~F.isnan(lat), lat)).alias("max_lat"),
        F.min(F.when(~F.isnan(lon), lon)).alias("min_lon"),
        F.max(F.when(~F.isnan(lon), lon)).alias("max_lon"),
    )


class ChangeWriter:
    """``foreachBatch`` function storing a batch's changed state rows in their own folder.

    With ``keys``, the whole state is stored as well after every ``fold_every``
    batches. Readers then start from it and read only later changes, so the cost of
    reading the state doesn't grow with the age of the stream. A batch that runs
    again replaces what it wrote.
    """

    def __init__(self, path: str, keys: list[str] | None = None, fold_every: int = FOLD_EVERY):
        self.path = path
        self.keys = keys
        self.fold_every = fold_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/changes/batch_id={batch_id}")
        if self.keys and (batch_id + 1) % self.fold_every == 0:
            state = current_state(batch.sparkSession, self.path, self.keys, batch.columns)
            state.write.mode("overwrite").parquet(f"{self.path}/states/batch_id={batch_id}")
            # Readers use the stored state once this is there.
            batch.sparkSession.range(1).write.mode("overwrite").parquet(f"{self.path}/complete/batch_id={batch_id}")


def start_changes(
    aggregated: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None,
    keys: list[str] | None = None, fold_every: int = FOLD_EVERY, *, partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, storing each batch's changes under ``path``.

    ``keys`` are the columns that tell its rows apart; give them for a stream that runs long.
    ``partitions`` is the number of parts in which the state is kept, by default the session's
    number of shuffle partitions. Every batch opens and stores each part, even an empty one, so
    a state of few rows is best kept in as many parts as there are cores. A checkpoint keeps the
    number that it began with.
    """
    ws = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(ChangeWriter(path, keys, fold_every))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        ws = ws.queryName(name)
    ws = apply_trigger(ws, trigger)
    if partitions is None:
        return ws.start()
    # The stream takes its own copy of the session's settings when it starts.
    conf = aggregated.sparkSession.conf
    key = "spark.sql.shuffle.partitions"
    previous = conf.get(key)
    conf.set(key, str(partitions))
    try:
        return ws.start()
    finally:
        conf.set(key, previous)


def current_state(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest stored change of every key (or of the single row when ``keys`` is empty)."""
    changes = spark.read.parquet(f"{path}/changes")
    folded = newest_batch(spark, f"{path}/complete")
    if folded is not None:
        state = spark.read.parquet(f"{path}/states").where(F.col("batch_id") == folded)
        changes = changes.where(F.col("batch_id") > folded)
        if changes.isEmpty():
            return state.select(*columns)
        changes = changes.unionByName(state)
    if not keys:
        # A global aggregate: one change row per batch, so ranking them in one step is bounded by the batches.
        return changes.orderBy(F.col("batch_id").desc()).limit(1).select(*columns)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    newest = changes.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1)
    return newest.select(*columns)


def running_presence(readings: DataFrame) -> DataFrame:
    """Streaming first and last event time of each sensor on each UTC day.

    Between two readings of one day there is never more than a day, so this is all
    that is needed to tell longer silences, however late readings arrive.
    """
    heard = readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    return heard.groupBy("sensor_id", utc_date("event_time").alias("day")).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )


def silences(presence: DataFrame, hours: int = 24) -> DataFrame:
    """Times of more than ``hours`` (24 at least) in which a sensor sent nothing: sensor_id, silent_from, resumed_at.

    ``presence`` has the rows of ``running_presence``. A sensor that is still silent
    at the newest time of all has no ``resumed_at``. Late readings change the
    presence, and so end, shorten or split silences that were reported before.
    """
    if hours < 24:
        raise ValueError("silences within a day can't be told from the first and last times of days")
    longer = lambda start, end: F.unix_micros(end) - F.unix_micros(start) > hours * 3_600_000_000
    following = F.lead("first_time").over(Window.partitionBy("sensor_id").orderBy("day"))
    spans = presence.select("sensor_id", F.col("last_time").alias("silent_from"), following.alias("resumed_at"))
    newest = presence.agg(F.max("last_time").alias("now"))  # one row
    return spans.join(F.broadcast(newest), longer(F.col("silent_from"), F.coalesce("resumed_at", "now"))).drop("now")
