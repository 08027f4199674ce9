"""Continuous ingest: log topic -> decode -> validate -> typed table, with quarantine.

Stateless micro-batches; each batch is written with ``foreachBatch``:

1. the conformed batch is cached once, since it feeds two writes;
2. accepted rows replace the batch's own partition of the readings table and
   rejected rows that of the quarantine table, both keyed by the query's
   lasting id and the batch id.

The checkpoint keeps offsets and the commit log. After a stop or crash the
query resumes at the saved offsets; a batch that was written but not committed
runs again and replaces its own rows, so nothing is lost or stored twice.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geofleet.operators.ingest import accepted, conform_readings, decode_readings, rejected, with_geolocation_text
from geofleet.schema import READING_FIELDS
from geofleet.sinks.tables import create_readings_table, create_rejects_table, replace_batch, write_batch
from geofleet.sources.tables import spread
from geofleet.streaming.runner import apply_trigger, query_id_of, start_debug_sink

KEEP = ("partition", "offset")

# What the debug sink of the fan-out receives: the decoded fields and the 'lat,lon' text.
DEBUG_READING = (
    "event_id string, event_time string, sensor_id string, sensor_name string, sensor_type string, "
    "latitude double, longitude double, geolocation string"
)


def decoded_stream(records: DataFrame, topic: str, keep: tuple = KEEP) -> DataFrame:
    """Records of one topic decoded into the seven reading fields (no validation yet)."""
    return decode_readings(records.where(records["topic"] == topic), "value", keep)


class IngestWriter:
    """``foreachBatch`` function writing accepted and rejected rows of a batch.

    With ``topic`` the batch holds raw log records, decoded here after being
    spread over the cluster's cores; without it the batch is already decoded.
    """

    def __init__(
        self, readings_table: str, rejects_table: str, checkpoint: str, keep: tuple = KEEP, topic: str | None = None
    ):
        self.readings_table = readings_table
        self.rejects_table = rejects_table
        self.checkpoint = checkpoint
        self.keep = keep
        self.topic = topic
        self._query_id = None

    def write_id(self, spark: SparkSession, batch_id: int) -> str:
        if self._query_id is None:
            self._query_id = query_id_of(spark, self.checkpoint)
        return f"{self._query_id}-{batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_id = self.write_id(batch.sparkSession, batch_id)
        rows = spread(batch)
        if self.topic is not None:
            rows = decoded_stream(rows, self.topic, self.keep)
        conformed = conform_readings(rows, self.keep).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            replace_batch(accepted(conformed), self.readings_table, write_id)
            replace_batch(rejected(conformed, self.keep), self.rejects_table, write_id)
        finally:
            conformed.unpersist()


def start_ingest(
    records: DataFrame,
    readings_table: str,
    rejects_table: str,
    checkpoint: str,
    topic: str = "sensor-data",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start the ingest of a log stream into a readings table and its quarantine.

    Tables are created when missing. Runs until stopped, or once over what is
    available with ``trigger={"availableNow": True}``.
    """
    spark = records.sparkSession
    create_readings_table(spark, readings_table)
    create_rejects_table(spark, rejects_table)
    writer = IngestWriter(readings_table, rejects_table, checkpoint, topic=topic)
    ws = records.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        ws = ws.queryName(name)
    return apply_trigger(ws, trigger).start()


def ingest_batch(
    records: DataFrame,
    readings_table: str,
    rejects_table: str,
    topic: str = "sensor-data",
    value_col: str = "value",
    keep: tuple = KEEP,
    write_id: str | None = None,
) -> str:
    """Decode, validate and append every record of a topic in one batch run.

    Creates the tables when missing; each run appends a new batch and leaves
    stored rows alone. Returns the batch's write id. Pass the same ``write_id``
    when running a failed batch again: its rows in both tables are then
    replaced instead of added (dynamic partition overwrite on the session).

    The log is decoded once for each of the two writes: it does not change
    meanwhile, and a cache of a whole log would fill the executors' disks.
    """
    spark = records.sparkSession
    create_readings_table(spark, readings_table)
    create_rejects_table(spark, rejects_table)
    on_topic = records.where(records["topic"] == topic) if topic else records
    if "partition" not in records.columns:
        # Records without log coordinates (landed device messages) quarantine with null ones.
        on_topic = on_topic.withColumn("partition", F.lit(None).cast("int")).withColumn(
            "offset", F.lit(None).cast("long")
        )
    conformed = conform_readings(decode_readings(on_topic, value_col, keep), keep)
    write = write_batch if write_id is None else replace_batch
    write_id = write_id or uuid.uuid4().hex
    write(accepted(conformed), readings_table, write_id)
    write(rejected(conformed, keep), rejects_table, write_id)
    return write_id


def start_fan_out(
    records: DataFrame,
    readings_table: str,
    rejects_table: str,
    store_checkpoint: str,
    debug_name: str,
    debug_checkpoint: str,
    debug_format: str = "console",
    topic: str = "sensor-data",
    trigger: dict | None = None,
    debug_path: str | None = None,
) -> list[StreamingQuery]:
    """One decoded stream feeding a debug sink and the store sink.

    The two queries keep their own checkpoints and offsets, so each receives
    every record. Both handles are returned; wait on them with
    ``runner.await_all`` so that a failure of either is raised.
    """
    spark = records.sparkSession
    create_readings_table(spark, readings_table)
    create_rejects_table(spark, rejects_table)
    decoded = decoded_stream(records, topic)
    debug = with_geolocation_text(decoded).select(*READING_FIELDS, "geolocation")
    debug_query = start_debug_sink(debug, debug_name, debug_format, "append", debug_checkpoint, trigger, debug_path)
    store = decoded.writeStream.foreachBatch(IngestWriter(readings_table, rejects_table, store_checkpoint))
    store_query = apply_trigger(store.option("checkpointLocation", store_checkpoint), trigger).start()
    return [debug_query, store_query]
