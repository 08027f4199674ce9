"""Rewriting parts of a stored table while others write to it and read it.

A rewrite reads some of the table's partitions (a day of one batch each) and writes
their rows anew as one batch. Then a single small file in the table's rewrite log says
at once that the new batch holds and the old partitions don't. Readers who go through
``current_rows`` see the rows of either the old partitions or the new batch, never both
and never neither. A rewrite that stops midway leaves a batch that no log names, which
nobody sees. Replaced partitions stay on disk for queries that began before, until
``drop_replaced`` removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geofleet.operators.ranking import newest_first, top_hits
from geofleet.schema import STORED_COLUMNS
from geofleet.sinks.tables import DAY, WRITE_ID, create_readings_table, replace_batch, write_batch
from geofleet.streaming.runner import apply_trigger, query_id_of

REWRITTEN = "rewritten-"
NO_DAY = "none"
# Partitions dropped with one statement.
DROPPED_AT_ONCE = 500


def log_name(table: str) -> str:
    """The table that lists a table's replaced partitions."""
    return f"{table}_rewrites"


def _log(spark: SparkSession, table: str) -> DataFrame:
    """(old_day, old_write_id, new_write_id) of every finished rewrite."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log_name(table)} (old_day string, old_write_id string, new_write_id string) USING parquet")
    spark.catalog.refreshTable(log_name(table))
    return spark.table(log_name(table))


def _day() -> Column:
    return F.coalesce(F.col(DAY).cast("string"), F.lit(NO_DAY))


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows as they stand, with ``day`` and ``write_id``, also during a rewrite.

    The log is read first: a rewrite that ends in between is not seen yet, and the
    partitions it replaced are still there.
    """
    log = spark.createDataFrame(_log(spark, table).toArrow())
    spark.catalog.refreshTable(table)
    replaced = log.select(F.col("old_day").alias("__day"), F.col("old_write_id").alias("__id")).distinct()
    finished = log.select(F.col("new_write_id").alias("__id")).distinct()
    rows = spark.table(table)
    rows = rows.join(replaced, (_day() == F.col("__day")) & (F.col(WRITE_ID) == F.col("__id")), "left_anti")
    hidden = rows.where(F.col(WRITE_ID).startswith(REWRITTEN)).join(finished, F.col(WRITE_ID) == F.col("__id"), "left_semi")
    return rows.where(~F.col(WRITE_ID).startswith(REWRITTEN)).union(hidden)


def _complete() -> Column:
    """Whether a partition's batch is written to its end: batches of a stream are once the stream wrote a later one."""
    return F.col("batch").isNull() | (F.col("batch") < F.col("newest"))


def rewrite(spark: SparkSession, table: str, change: Callable[[DataFrame], DataFrame], days: Column | None = None, writers_stopped: bool = False, least: int = 1) -> int:
    """Replace the current rows of the chosen ``days`` (all without a condition) by ``change`` of them; returns the partitions replaced.

    Unless ``writers_stopped``, the newest batch of each stream is left out, since it
    may still be being written; so are days with fewer than ``least`` partitions. Only
    one rewrite of a table may run at a time.
    """
    rows = current_rows(spark, table)
    rows = rows.where(days) if days is not None else rows
    # Only partition values are read here. A stream's batches are named <query id>-<number>.
    number = F.regexp_extract(WRITE_ID, r"^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}-(\d+)$", 1)
    query = F.regexp_replace(WRITE_ID, r"-\d+$", "")
    parts = rows.select(_day().alias("old_day"), F.col(WRITE_ID).alias("old_write_id"), query.alias("query"), F.when(number != "", number.cast("long")).alias("batch")).distinct()
    newest = spark.table(table).select(query.alias("query"), F.when(number != "", number.cast("long")).alias("newest")).groupBy("query").agg(F.max("newest").alias("newest"))
    chosen = parts.join(newest, "query").where(F.lit(writers_stopped) | _complete()).select("old_day", "old_write_id")
    many = chosen.groupBy("old_day").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    new_id = REWRITTEN + uuid.uuid4().hex
    # Fixed now: batches that arrive during the rewrite are not part of it.
    chosen = spark.createDataFrame(chosen.join(many, "old_day", "left_semi").toArrow())
    count = chosen.count()
    if count:
        old = rows.join(chosen, (_day() == F.col("old_day")) & (F.col(WRITE_ID) == F.col("old_write_id")), "left_semi")
        write_batch(change(old.drop(DAY, WRITE_ID)), table, new_id)
        _log(spark, table)
        chosen.withColumn("new_write_id", F.lit(new_id)).coalesce(1).write.insertInto(log_name(table))
    return count


def compact(spark: SparkSession, table: str, writers_stopped: bool = False) -> int:
    """Merge the small files of all days that several batches wrote to. No row changes."""
    return rewrite(spark, table, lambda rows: rows, writers_stopped=writers_stopped, least=2)


def thin_old_readings(spark: SparkSession, table: str, cut: str) -> int:
    """Keep only each sensor's newest reading per UTC hour of the days before ``cut`` (a date).

    Rows without a sensor, a time or a point stay, and so does everything from the
    cut on, whose files are not touched.
    """
    lat, lon = F.col("geolocation.lat"), F.col("geolocation.lon")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    counts = F.coalesce(F.col("sensor_id").isNotNull() & finite(lat) & finite(lon), F.lit(False))

    def newest_of_hours(rows: DataFrame) -> DataFrame:
        hour = F.floor(F.unix_micros("event_time") / 3_600_000_000)
        kept = top_hits(rows.where(counts).withColumn("__hour", hour), ["sensor_id", "__hour"], newest_first(), 1, rank_col=None)
        return kept.select(*STORED_COLUMNS).union(rows.where(~counts).select(*STORED_COLUMNS))

    return rewrite(spark, table, newest_of_hours, F.col(DAY) < F.lit(cut).cast("date"), writers_stopped=True)


def drop_replaced(spark: SparkSession, table: str) -> None:
    """Remove the partitions that finished rewrites replaced. No query that began before the last rewrite may still run."""
    present = spark.table(table).select(_day().alias("old_day"), F.col(WRITE_ID).alias("old_write_id")).distinct()
    gone = _log(spark, table).join(present, ["old_day", "old_write_id"], "left_semi").select("old_day", "old_write_id").distinct()
    specs = [f"PARTITION ({DAY} = {'NULL' if day == NO_DAY else repr(day)}, {WRITE_ID} = '{old}')" for day, old in gone.toLocalIterator()]
    for start in range(0, len(specs), DROPPED_AT_ONCE):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(specs[start : start + DROPPED_AT_ONCE]))


def start_appends(readings: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of stored readings to a typed table, each micro-batch once, also if it runs again."""
    create_readings_table(readings.sparkSession, table)

    def append(batch: DataFrame, batch_id: int) -> None:
        replace_batch(batch.select(*STORED_COLUMNS), table, f"{query_id_of(batch.sparkSession, checkpoint)}-{batch_id}")

    return apply_trigger(readings.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint), trigger).start()
