"""The topic bridge as a stream: device messages forwarded to log topics as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geofleet.operators.joins import checked_broadcast
from geofleet.operators.routing import MAX_BROADCAST_ROUTES, route_with
from geofleet.streaming.runner import apply_trigger


def bridged_stream(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Routed log records of a message stream; the route table is static and size-checked."""
    r = checked_broadcast(routes.select("source_topic", "target_topic"), MAX_BROADCAST_ROUTES)
    out = route_with(messages, r)
    return out.select("topic", "key", "value")


def start_bridge(
    messages: DataFrame,
    routes: DataFrame,
    checkpoint: str,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Forward routed messages to their target topics until stopped.

    With ``fmt="kafka"`` each record goes to the topic in its ``topic`` column;
    otherwise records are appended as files under ``path``. Both sinks commit
    each micro-batch once with the checkpoint, so a restart neither loses nor
    repeats messages.
    """
    records = bridged_stream(messages, routes)
    ws = records.writeStream.format(fmt).options(**(options or {})).option("checkpointLocation", checkpoint)
    if fmt != "kafka":
        ws = ws.option("path", path)
    return apply_trigger(ws, trigger).start()


def read_bridged(spark, path: str) -> DataFrame:
    """Records the file form of the bridge has written (through its commit log)."""
    return spark.read.parquet(path).select("topic", F.col("key"), F.col("value"))
