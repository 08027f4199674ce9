"""Typed tables: create from a field mapping, write idempotently, clear, drop, describe.

Stored tables are managed Parquet tables with two partition columns after the
mapped fields:

* ``day``: the UTC date of the table's time field, so time-range queries read
  only the days in range;
* ``write_id``: one value per batch write. A stream's micro-batch always writes
  the same ``write_id`` (query id and batch id), and rewriting it replaces
  exactly its own files: a replayed batch is stored once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.functions.time import utc_date
from geofleet.schema import MAPPING_TYPES, STORED_COLUMNS, UNAGGREGATABLE_TYPES

DAY = "day"
WRITE_ID = "write_id"

READINGS_MAPPING = [
    ("event_id", "keyword"),
    ("event_time", "date"),
    ("sensor_id", "keyword"),
    ("sensor_name", "text"),
    ("sensor_type", "keyword"),
    ("latitude", "float"),
    ("longitude", "float"),
    ("geolocation", "geo_point"),
]

REJECTS_COLUMNS = [("partition", "int"), ("offset", "bigint"), ("value", "string"), ("reason", "string")]


def table_name(index_name: str) -> str:
    """Table name of an index: hyphens become underscores."""
    return index_name.replace("-", "_")


def positioned_mapping_of(field_mappings: DataFrame, index_name: str) -> list[tuple[int, str, str]]:
    """(position, field, type) of each field of one index, in position order.

    A mapping is configuration with one row per field, so it is brought to the
    driver to build the table's DDL.
    """
    rows = (
        field_mappings.where(F.col("index_name") == F.lit(index_name))
        .select("position", "field_name", "field_type")
        .distinct()
        .orderBy("position")
        .collect()
    )
    return [(r["position"], r["field_name"], r["field_type"]) for r in rows]


def mapping_of(field_mappings: DataFrame, index_name: str) -> list[tuple[str, str]]:
    """(field, type) pairs of one index, in position order."""
    return [(field, ftype) for _, field, ftype in positioned_mapping_of(field_mappings, index_name)]


def time_field_of(mapping: list[tuple[str, str]]) -> str | None:
    """The first date field by position, the table's time field."""
    return next((name for name, ftype in mapping if ftype == "date"), None)


def _q(name: str) -> str:
    return f"`{name}`"


def create_table(spark: SparkSession, name: str, mapping: list[tuple[str, str]]) -> bool:
    """Create an empty typed table from a field mapping unless it exists.

    Returns True when the table was created. An existing table is left as it is.
    """
    if spark.catalog.tableExists(name):
        return False
    cols = [f"{_q(field)} {MAPPING_TYPES[ftype]}" for field, ftype in mapping]
    parts = [WRITE_ID]
    if time_field_of(mapping):
        cols.append(f"{DAY} date")
        parts = [DAY, WRITE_ID]
    cols.append(f"{WRITE_ID} string")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet PARTITIONED BY ({', '.join(parts)})"
    )
    return True


def create_readings_table(spark: SparkSession, name: str) -> bool:
    """The typed readings table (sensor-data mapping)."""
    return create_table(spark, name, READINGS_MAPPING)


def create_rejects_table(spark: SparkSession, name: str) -> bool:
    """The quarantine table: record identity, payload text and reason."""
    if spark.catalog.tableExists(name):
        return False
    cols = ", ".join(f"{_q(c)} {t}" for c, t in REJECTS_COLUMNS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}, {WRITE_ID} string) USING parquet PARTITIONED BY ({WRITE_ID})")
    return True


def _storage_frame(df: DataFrame, table: str, write_id: str) -> DataFrame:
    spark = df.sparkSession
    target = [f.name for f in spark.table(table).schema.fields]
    data = [c for c in target if c not in (DAY, WRITE_ID)]
    out = [F.col(c) for c in data]
    if DAY in target:
        time_field = next(c for c in data if dict(spark.table(table).dtypes).get(c) == "timestamp")
        out.append(utc_date(time_field).alias(DAY))
    out.append(F.lit(write_id).alias(WRITE_ID))
    frame = df.select(*out)
    # Group each day's rows into files of the advisory size: adaptive execution
    # coalesces small days and splits a large one, instead of every task
    # writing a small file for every day it happens to hold.
    return frame.hint("rebalance", F.col(DAY)) if DAY in target else frame


def create_table_like(df: DataFrame, name: str) -> bool:
    """Create an empty table with the DataFrame's columns unless it exists.

    It is partitioned by ``day`` of its first timestamp column (when it has one)
    and by ``write_id``, like the mapped tables. Returns True when created.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        return False
    cols = [f"{_q(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields]
    has_time = any(f.dataType.simpleString() == "timestamp" for f in df.schema.fields)
    parts = [DAY, WRITE_ID] if has_time else [WRITE_ID]
    if has_time:
        cols.append(f"{DAY} date")
    cols.append(f"{WRITE_ID} string")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet PARTITIONED BY ({', '.join(parts)})"
    )
    return True


def write_batch(df: DataFrame, table: str, write_id: str | None = None) -> str:
    """Append a DataFrame to a typed table as one new batch; returns its write id.

    The table is created from the DataFrame's columns when it does not exist.
    Nothing already stored is replaced, merged or deduplicated.
    """
    create_table_like(df, table)
    write_id = write_id or uuid.uuid4().hex
    _storage_frame(df, table, write_id).write.insertInto(table, overwrite=False)
    return write_id


def replace_batch(df: DataFrame, table: str, write_id: str) -> None:
    """Write a batch so that writing the same ``write_id`` again replaces it.

    Dynamic partition overwrite touches only the partitions this batch writes.
    It is switched on for this write on the DataFrame's own session and the
    session's previous setting is put back afterwards.
    """
    create_table_like(df, table)
    conf = df.sparkSession.conf
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = conf.get(key, None)
    conf.set(key, "dynamic")
    try:
        _storage_frame(df, table, write_id).write.insertInto(table, overwrite=True)
    finally:
        if previous is None:
            conf.unset(key)
        else:
            conf.set(key, previous)


def remove_repeats(spark: SparkSession, name: str) -> None:
    """Keep one of all rows of a stored table that are equal in every column (null equals null, NaN equals NaN).

    The distinct rows are added as one new batch, in fewer and larger files, and
    only then are the earlier batches dropped. A run that fails in between leaves
    repeats, which the next run removes, but never loses a row. No stream or other
    job may write to the table meanwhile.
    """
    spark.catalog.refreshTable(name)
    stored = spark.table(name)
    parts = [c for c in (DAY, WRITE_ID) if c in stored.columns]
    earlier = stored.select(*(F.col(c).cast("string") for c in parts)).distinct().collect()  # read from the file names
    write_batch(stored.drop(*parts).distinct(), name)
    if earlier:
        value = lambda v: "NULL" if v is None else f"'{v}'"
        specs = (", ".join(f"{c} = {value(row[c])}" for c in parts) for row in earlier)
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(f"PARTITION ({spec})" for spec in specs))


def clear_table(spark: SparkSession, name: str) -> None:
    """Delete every row and keep the table and its schema. Checkpoints are untouched."""
    spark.sql(f"TRUNCATE TABLE {name}")


def drop_table(spark: SparkSession, name: str) -> bool:
    """Remove a table, rows and schema. A missing table is reported (False), not fatal."""
    existed = spark.catalog.tableExists(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return existed


def readings(spark: SparkSession, table: str) -> DataFrame:
    """The stored readings: the eight columns plus ``day`` for partition pruning
    (file listing refreshed, as streams write through sessions of their own)."""
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*STORED_COLUMNS, DAY)


def describe_fields(spark: SparkSession, table: str, mapping: list[tuple]) -> DataFrame:
    """Each mapped field: position, name, mapping type, column type as lower-case
    text, searchable (always) and aggregatable (not for analysed text).

    ``mapping`` holds (position, field, type), or (field, type) numbered from 1.
    """
    types = {f.name: f.dataType.simpleString() for f in spark.table(table).schema.fields}
    positioned = [m if len(m) == 3 else (i + 1, *m) for i, m in enumerate(mapping)]
    rows = [
        (position, field, ftype, types[field], True, ftype not in UNAGGREGATABLE_TYPES)
        for position, field, ftype in positioned
    ]
    return spark.createDataFrame(
        rows,
        "position int, field_name string, field_type string, data_type string, searchable boolean, aggregatable boolean",
    )


def create_view(spark: SparkSession, name: str, table: str, mapping: list[tuple[str, str]]) -> str | None:
    """Register a named view over a table; its time field (the first date field)
    is marked in the column's metadata. Returns the time field."""
    time_field = time_field_of(mapping)
    view = spark.table(table).select(*[F.col(_q(field)) for field, _ in mapping])
    if time_field:
        view = view.withMetadata(time_field, {"time_field": True})
    view.createOrReplaceTempView(name)
    return time_field
