"""The ingest stream written straight into an external search index.

Accepted readings go to the index as documents, one per row, without a
document id (so a repeated event id is indexed twice). The Elasticsearch
connector for Spark writes them when it is on the classpath; otherwise the same
documents are written as JSON lines, the form a bulk loader takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geofleet.operators.ingest import accepted, conform_readings
from geofleet.streaming.ingest import KEEP, decoded_stream
from geofleet.streaming.runner import apply_trigger

SEARCH_INDEX_FORMAT = "org.elasticsearch.spark.sql"


def connector_available(spark: SparkSession, fmt: str = SEARCH_INDEX_FORMAT) -> bool:
    """True when the search-index data source can be loaded in this session."""
    try:
        spark._jvm.java.lang.Class.forName(f"{fmt}.DefaultSource")
        return True
    except Exception:
        return False


def index_documents(records: DataFrame, topic: str = "sensor-data") -> DataFrame:
    """Accepted readings of a log stream or table, in the stored types, as index documents."""
    return accepted(conform_readings(decoded_stream(records, topic), KEEP))


def start_search_index_sink(
    records: DataFrame,
    checkpoint: str,
    index: str = "sensor-data",
    nodes: str | None = None,
    port: int = 9200,
    path: str | None = None,
    topic: str = "sensor-data",
    trigger: dict | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Index every accepted reading of a log stream until stopped.

    With ``nodes`` the documents go to the search index ``index`` (operation
    ``index``); the sink's own commit log and the checkpoint make a restart
    resume where it stopped. Without ``nodes`` they are written as JSON lines
    under ``path``.
    """
    docs = index_documents(records, topic)
    writer = docs.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if nodes:
        writer = (
            writer.format(SEARCH_INDEX_FORMAT)
            .option("es.nodes", nodes)
            .option("es.port", str(port))
            .option("es.resource", index)
            .option("es.write.operation", "index")
            .options(**(options or {}))
        )
    else:
        writer = writer.format("json").option("path", path).options(**(options or {}))
    return apply_trigger(writer, trigger).start()
