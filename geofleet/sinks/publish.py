"""Publishing readings as JSON messages to a log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofleet.functions.json import encode_json
from geofleet.functions.time import iso_text
from geofleet.schema import STORED_COLUMNS


def encode_readings(readings: DataFrame) -> DataFrame:
    """One JSON message value per reading with all eight fields.

    Nulls are written as JSON null, event_time as UTC text with microseconds
    and no zone, geolocation as an object with lat and lon. Floats are written
    in their shortest form, which reads back as the same float.
    """
    cols = [F.col(c) for c in STORED_COLUMNS]
    cols[1] = iso_text("event_time").alias("event_time")
    return readings.select(encode_json(*cols).alias("value"))


def as_log_records(values: DataFrame, topic: str) -> DataFrame:
    """Keyless log records of one topic, ready for ``format("kafka")`` or a landed log."""
    return values.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"))


def publish(readings: DataFrame, topic: str, fmt: str = "parquet", path: str | None = None, options: dict | None = None) -> None:
    """Write one keyless JSON message per reading to a topic.

    With ``fmt="kafka"`` the records go to the broker named in ``options``;
    otherwise they are appended as files of log records (with partition,
    offset and broker time columns) under ``path``.
    """
    records = as_log_records(encode_readings(readings), topic)
    if fmt == "kafka":
        records.write.format("kafka").options(**(options or {})).save()
        return
    landed = records.select(
        "key",
        "value",
        "topic",
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    landed.write.mode("append").format(fmt).options(**(options or {})).save(path)
