"""Store jobs: ingest into typed tables, table set-up and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofleet.operators import aggregates as A
from geofleet.operators import routing
from geofleet.plans import params as P
from geofleet.schema import MAPPING_TYPES, STORED_COLUMNS, UNAGGREGATABLE_TYPES
from geofleet.session import ensure_utc, run_database
from geofleet.sinks import rewrites
from geofleet.sinks import tables as TB
from geofleet.sources.tables import read_table, scan, spread
from geofleet.streaming.ingest import ingest_batch


def run_tables(spark, label: str) -> tuple[str, str]:
    """Names of a readings table and its quarantine in a database of their own for this run."""
    db = run_database(spark, label)
    name = TB.table_name(P.READINGS_INDEX)
    return f"{db}.{name}", f"{db}.{name}_rejects"


def batch_ingest(spark, data_dir, topic=P.READINGS_TOPIC) -> DataFrame:
    """Decode, validate and append every logged reading to a new typed table."""
    ensure_utc(spark)
    readings_table, rejects_table = run_tables(spark, "batch_ingest")
    ingest_batch(spread(read_table(spark, data_dir, "sensor_log")), readings_table, rejects_table, topic)
    return scan(spark, readings_table, STORED_COLUMNS)


def ingest_rejects(spark, data_dir, topic=P.READINGS_TOPIC) -> DataFrame:
    """The quarantine written beside the readings table by a batch ingest."""
    ensure_utc(spark)
    readings_table, rejects_table = run_tables(spark, "ingest_rejects")
    ingest_batch(spread(read_table(spark, data_dir, "sensor_log")), readings_table, rejects_table, topic)
    return scan(spark, rejects_table, ("partition", "offset", "value", "reason"))


def device_to_index(spark, data_dir, target_topic=P.READINGS_TOPIC) -> DataFrame:
    """Device messages routed to the readings topic, then decoded, validated and stored."""
    ensure_utc(spark)
    messages = spread(read_table(spark, data_dir, "device_messages"))
    routes = read_table(spark, data_dir, "topic_routes").where(F.col("target_topic") == F.lit(target_topic))
    records = routing.route_topics(messages, routes)
    readings_table, rejects_table = run_tables(spark, "device_to_index")
    ingest_batch(records, readings_table, rejects_table, target_topic)
    return scan(spark, readings_table, STORED_COLUMNS)


def _stored_index(spark, data_dir, label: str) -> str:
    readings_table, _ = run_tables(spark, label)
    TB.create_readings_table(spark, readings_table)
    TB.write_batch(read_table(spark, data_dir, "sensor_index"), readings_table)
    return readings_table


def scan_index(spark, data_dir) -> DataFrame:
    """Store the readings as a typed table and read every row back."""
    return scan(spark, _stored_index(spark, data_dir, "scan_index"), STORED_COLUMNS)


def clear_table(spark, data_dir) -> DataFrame:
    """Store the readings, clear the table, and read it: no rows, same schema."""
    table = _stored_index(spark, data_dir, "clear_table")
    TB.clear_table(spark, table)
    return scan(spark, table, STORED_COLUMNS)


def remove_repeats(spark, data_dir) -> DataFrame:
    """Store the readings, remove repeated rows from the table, and read it."""
    table = _stored_index(spark, data_dir, "remove_repeats")
    TB.remove_repeats(spark, table)
    return scan(spark, table, STORED_COLUMNS)


def thin_old_readings(spark, data_dir, cut=P.THIN_BEFORE) -> DataFrame:
    """Store the readings, thin those before the cut to one per sensor and hour, and read the table."""
    table = _stored_index(spark, data_dir, "thin_old_readings")
    rewrites.thin_old_readings(spark, table, cut)
    rewrites.drop_replaced(spark, table)
    return scan(spark, table, STORED_COLUMNS)


def active_sensors(spark, data_dir, ranges=P.ACTIVE_RANGES) -> DataFrame:
    """Store a sketch of each day's sensors, and count active sensors over ranges of days from the stored sketches."""
    table = f"{run_database(spark, 'active_sensors')}.daily_sensors"
    TB.write_batch(A.daily_sensor_sketches(spread(read_table(spark, data_dir, "sensor_index"))).withColumnRenamed("day", "day_of_readings"), table)
    return A.active_sensors(scan(spark, table, ("day_of_readings", "sensors")).withColumnRenamed("day_of_readings", "day"), ranges)


def drop_table(spark, data_dir) -> DataFrame:
    """Store the readings as sensor_data, drop it, and report whether it is still there."""
    table = _stored_index(spark, data_dir, "drop_table")
    TB.drop_table(spark, table)
    exists = spark.catalog.tableExists(table)
    return spark.createDataFrame([(exists,)], "exists boolean")


def batch_append(spark, data_dir) -> DataFrame:
    """Append the readings twice to a table the first write creates."""
    readings_table, _ = run_tables(spark, "batch_append")
    readings = read_table(spark, data_dir, "sensor_index").select(*STORED_COLUMNS)
    for _ in range(2):
        TB.write_batch(readings, readings_table)
    return scan(spark, readings_table, STORED_COLUMNS)


def describe_fields(spark, data_dir, index=P.READINGS_INDEX) -> DataFrame:
    """Describe the stored readings table field by field, following its mapping."""
    positioned = TB.positioned_mapping_of(read_table(spark, data_dir, "field_mappings"), index)
    readings_table, _ = run_tables(spark, "describe_fields")
    TB.create_table(spark, readings_table, [(field, ftype) for _, field, ftype in positioned])
    TB.write_batch(read_table(spark, data_dir, "sensor_index"), readings_table)
    return TB.describe_fields(spark, readings_table, positioned)


def index_setup(spark, data_dir) -> DataFrame:
    """Create an empty typed table and a named view for every index mapping."""
    field_mappings = read_table(spark, data_dir, "field_mappings")
    db = run_database(spark, "index_setup")
    indexes = [r["index_name"] for r in field_mappings.select("index_name").distinct().collect()]
    rows = []
    for index in sorted(indexes):
        positioned = TB.positioned_mapping_of(field_mappings, index)
        mapping = [(field, ftype) for _, field, ftype in positioned]
        name = TB.table_name(index)
        TB.create_table(spark, f"{db}.{name}", mapping)
        types = {f.name: f.dataType.simpleString() for f in spark.table(f"{db}.{name}").schema}
        time_field = TB.create_view(spark, name, f"{db}.{name}", mapping)
        for position, field, ftype in positioned:
            rows.append(
                (index, position, field, ftype, types[field], True, ftype not in UNAGGREGATABLE_TYPES, field == time_field)
            )
    return spark.createDataFrame(
        rows,
        "index_name string, position int, field_name string, field_type string, data_type string, "
        "searchable boolean, aggregatable boolean, time_field boolean",
    )


# ---------------------------------------------------------------------------
# The same results in SQL over tables registered under their names.

_COLS = "event_id, event_time, sensor_id, sensor_name, sensor_type, latitude, longitude, geolocation"

STORED_ROWS_SQL = f"SELECT {_COLS} FROM sensor_index"
CLEARED_ROWS_SQL = f"SELECT {_COLS} FROM sensor_index WHERE false"
DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_COLS} FROM sensor_index"
DROPPED_SQL = "SELECT false AS exists"
APPENDED_TWICE_SQL = f"SELECT {_COLS} FROM sensor_index UNION ALL SELECT {_COLS} FROM sensor_index"

_DATA_TYPE = """CASE field_type WHEN 'keyword' THEN 'string' WHEN 'text' THEN 'string' WHEN 'date' THEN 'timestamp'
  WHEN 'float' THEN 'float' WHEN 'integer' THEN 'int' WHEN 'boolean' THEN 'boolean'
  WHEN 'geo_point' THEN 'struct<lat:double,lon:double>' END"""

FIELD_DESCRIPTION_SQL = f"""
SELECT DISTINCT position, field_name, field_type, {_DATA_TYPE} AS data_type, true AS searchable,
       field_type <> 'text' AS aggregatable
FROM field_mappings WHERE index_name = 'sensor-data'
"""

INDEX_SETUP_SQL = f"""
SELECT DISTINCT index_name, position, field_name, field_type, {_DATA_TYPE} AS data_type, true AS searchable,
       field_type <> 'text' AS aggregatable,
       coalesce(position = min(CASE WHEN field_type = 'date' THEN position END) OVER (PARTITION BY index_name), false)
         AS time_field
FROM field_mappings
"""

THINNED_ROWS_SQL = """
WITH rows AS (
  SELECT *, coalesce(event_time < TIMESTAMPTZ '2026-03-15 00:00:00+00' AND sensor_id IS NOT NULL
      AND isfinite(geolocation.lat) AND isfinite(geolocation.lon), false) AS old FROM sensor_index
)
SELECT event_id, event_time, sensor_id, sensor_name, sensor_type, latitude, longitude, geolocation FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, date_trunc('hour', event_time)
      ORDER BY event_time DESC, event_id DESC NULLS LAST, geolocation.lat DESC, geolocation.lon DESC, latitude DESC NULLS LAST,
      longitude DESC NULLS LAST, sensor_name DESC NULLS LAST, sensor_type DESC NULLS LAST) AS age FROM rows WHERE old
) WHERE age = 1
UNION ALL
SELECT event_id, event_time, sensor_id, sensor_name, sensor_type, latitude, longitude, geolocation FROM rows WHERE NOT old
"""
