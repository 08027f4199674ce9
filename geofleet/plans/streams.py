"""Streaming jobs over a folder of landed tables, run once over what is available.

In production the same functions run on a Kafka source with the default or a
processing-time trigger; here the log is a landed Parquet table read as a file
stream, and ``availableNow`` runs the query to the end of the data and stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from geofleet.plans import params as P
from geofleet.plans.store import run_tables
from geofleet.schema import LOG_RECORD, STORED_COLUMNS, STORED_READING
from geofleet.session import ensure_utc, run_dir
from geofleet.sources.log import LogSource, read_log_stream
from geofleet.sources.tables import scan
from geofleet.streaming.ingest import DEBUG_READING, start_fan_out, start_ingest
from geofleet.streaming.runner import await_all, finish, read_debug_sink, start_debug_sink
from geofleet.streaming.search_index import SEARCH_INDEX_FORMAT, connector_available, start_search_index_sink

AVAILABLE_NOW = {"availableNow": True}


def log_source(data_dir: str) -> LogSource:
    """The landed log table of a data folder as a file source.

    A stream takes a pattern for a single file as for a folder of part files;
    this one matches no other name.
    """
    return LogSource("parquet", path=f"{data_dir.rstrip('/')}/sensor_log.parque[t]")


def stream_ingest(spark, data_dir, topic=P.READINGS_TOPIC) -> DataFrame:
    """Ingest the log as a stream into a typed table; returns the stored rows."""
    ensure_utc(spark)
    readings_table, rejects_table = run_tables(spark, "stream_ingest")
    records = read_log_stream(spark, log_source(data_dir))
    checkpoint = run_dir(spark, "ingest-checkpoint")
    finish(start_ingest(records, readings_table, rejects_table, checkpoint, topic, AVAILABLE_NOW))
    return scan(spark, readings_table, STORED_COLUMNS)


def ingest_fan_out(spark, data_dir, topic=P.READINGS_TOPIC) -> DataFrame:
    """One decoded stream into a debug sink and the store; returns what the debug sink got."""
    ensure_utc(spark)
    readings_table, rejects_table = run_tables(spark, "ingest_fan_out")
    records = read_log_stream(spark, log_source(data_dir))
    debug_path = run_dir(spark, "fan-out-debug-out")
    queries = start_fan_out(
        records,
        readings_table,
        rejects_table,
        store_checkpoint=run_dir(spark, "fan-out-store"),
        debug_name=f"decoded_{uuid.uuid4().hex[:10]}",
        debug_checkpoint=run_dir(spark, "fan-out-debug"),
        debug_format="parquet",
        topic=topic,
        trigger=AVAILABLE_NOW,
        debug_path=debug_path,
    )
    await_all(spark, queries)
    return read_debug_sink(spark, debug_path, DEBUG_READING)


def raw_log_console(spark, data_dir, topic=P.READINGS_TOPIC) -> DataFrame:
    """Raw records of one topic streamed to a debug sink, unchanged."""
    records = read_log_stream(spark, log_source(data_dir), topics=[topic])
    name, path = f"raw_log_{uuid.uuid4().hex[:10]}", run_dir(spark, "raw-log-out")
    finish(start_debug_sink(records, name, "parquet", "append", run_dir(spark, "raw-log"), AVAILABLE_NOW, path))
    return read_debug_sink(spark, path, LOG_RECORD)


def search_index_sink(spark, data_dir, topic=P.READINGS_TOPIC, nodes: str | None = None) -> DataFrame:
    """Ingest the log straight into a search index; returns the documents written.

    Without ``nodes`` the documents are written as JSON lines under the shared
    folder and read back in the stored types.
    """
    ensure_utc(spark)
    records = read_log_stream(spark, log_source(data_dir))
    checkpoint = run_dir(spark, "search-index-checkpoint")
    if nodes and not connector_available(spark):
        raise RuntimeError("the search index connector is not on the classpath")
    if nodes:
        finish(start_search_index_sink(records, checkpoint, nodes=nodes, topic=topic, trigger=AVAILABLE_NOW))
        return spark.read.format(SEARCH_INDEX_FORMAT).option("es.nodes", nodes).load(P.READINGS_INDEX)
    out = run_dir(spark, "search-index-documents")
    finish(start_search_index_sink(records, checkpoint, path=out, topic=topic, trigger=AVAILABLE_NOW))
    return spark.read.schema(STORED_READING).json(out)
