"""Schemas of the reading as it moves from the wire to the store."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields a device publishes, in wire order.
READING_FIELDS = (
    "event_id",
    "event_time",
    "sensor_id",
    "sensor_name",
    "sensor_type",
    "latitude",
    "longitude",
)

# Decoded form: identifiers and time stay text, coordinates are JSON numbers.
WIRE_READING = T.StructType(
    [T.StructField(name, T.StringType()) for name in READING_FIELDS[:5]]
    + [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)

POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

# Stored form, following the sensor-data field mapping.
STORED_READING = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("geolocation", POINT),
    ]
)
STORED_COLUMNS = tuple(f.name for f in STORED_READING.fields)

# Records of a log topic, as Spark's Kafka source yields them.
LOG_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Messages landed from the device broker.
DEVICE_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("qos", T.IntegerType()),
        T.StructField("retained", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Index field types and the Spark column types they are stored as.
MAPPING_TYPES = {
    "keyword": "string",
    "text": "string",
    "date": "timestamp",
    "float": "float",
    "integer": "int",
    "boolean": "boolean",
    "geo_point": "struct<lat:double,lon:double>",
}

# Field types that are not aggregatable (analysed full text).
UNAGGREGATABLE_TYPES = ("text",)

# The log topic readings are stored from, and the default device topic.
READINGS_TOPIC = "sensor-data"

# A battery message as devices send it.
DEVICE_STATUS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("battery", T.IntegerType()),
        T.StructField("charging", T.BooleanType()),
    ]
)
