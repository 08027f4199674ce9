"""Topic bridge: device messages on routed topics become log records of their target topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofleet.operators.joins import checked_broadcast

# Route tables are configuration; above this many rows they are joined with a
# shuffle instead of being broadcast.
MAX_BROADCAST_ROUTES = 100_000


def route_topics(
    messages: DataFrame, routes: DataFrame, topic_col: str = "topic", payload_col: str = "payload"
) -> DataFrame:
    """One log record per message whose topic equals a route's source topic exactly.

    The record's topic is the route's target, its key the source topic as UTF-8
    bytes and its value the payload bytes unchanged (null stays null). Messages
    on other topics are dropped; repeated messages give repeated records.
    """
    r = checked_broadcast(routes.select("source_topic", "target_topic"), MAX_BROADCAST_ROUTES)
    return route_with(messages, r, topic_col, payload_col)


def route_with(
    messages: DataFrame, routes: DataFrame, topic_col: str = "topic", payload_col: str = "payload"
) -> DataFrame:
    """Routing with a route table the caller has already sized (also for streams)."""
    joined = messages.join(routes, messages[topic_col] == routes["source_topic"])
    return joined.select(
        F.col("target_topic").alias("topic"),
        F.encode(F.col("source_topic"), "UTF-8").alias("key"),
        F.col(payload_col).alias("value"),
    )


def source_topics_for(routes: DataFrame, target_topic: str) -> DataFrame:
    """The device topics routed to one log topic."""
    return routes.where(F.col("target_topic") == F.lit(target_topic)).select("source_topic")
