"""Starting, finishing and watching streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def apply_trigger(writer, trigger: dict | None):
    """``None`` runs until stopped with Spark's default trigger; otherwise e.g.
    ``{"availableNow": True}`` or ``{"processingTime": "1 minute"}``."""
    return writer.trigger(**trigger) if trigger else writer


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (available-now) query and raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
    return query


def await_all(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0) -> list[StreamingQuery]:
    """Wait until every one of these queries ends; the first failure stops the
    others and is raised. Only these queries are watched, not others of the session."""
    pending = list(queries)
    while pending:
        for q in list(pending):
            try:
                done = q.awaitTermination(poll_seconds)
            except Exception as error:
                for other in pending:
                    if other is not q:
                        other.stop()
                raise RuntimeError(f"streaming query {q.name or q.id} failed: {error}") from error
            if done:
                pending.remove(q)
    return queries


def query_id_of(spark: SparkSession, checkpoint: str) -> str:
    """The lasting id of the query that owns a checkpoint (kept across restarts)."""
    return spark.read.json(f"{checkpoint}/metadata").first()["id"]


def start_debug_sink(
    stream: DataFrame,
    name: str,
    fmt: str = "console",
    mode: str = "append",
    checkpoint: str | None = None,
    trigger: dict | None = None,
    path: str | None = None,
) -> StreamingQuery:
    """Show every micro-batch: ``console`` prints it; ``memory`` keeps it in a
    table named ``name`` in the driver (small streams only); a file format such
    as ``parquet`` writes it under ``path`` on the cluster, exactly once per
    batch, for reading back with ``read_debug_sink``."""
    writer = stream.writeStream.format(fmt).outputMode(mode).queryName(name)
    if fmt == "console":
        writer = writer.option("truncate", "false")
    elif fmt != "memory":
        writer = writer.option("path", path)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def read_debug_sink(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """What a file debug sink received: only batches its commit log lists."""
    return spark.read.format(fmt).schema(schema).load(path)
