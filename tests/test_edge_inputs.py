"""Inputs at the edges of the rules: broken JSON, long epoch text, boxes around the world, tiny moves, part files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from geofleet.functions.json import parse_payload
from geofleet.functions.time import event_timestamp
from geofleet.plans import params, streams
from geofleet.plans.catalog import JOBS
from geofleet.schema import WIRE_READING


# Made up for the test: payloads with text after the object.
@pytest.mark.parametrize("text", ['{"event_id":"a"}}', '{"event_id":"a"}, "x":1', '{"event_id":"a"},{"event_id":"b"}', "[]", "5", "null", ""])
def test_only_one_whole_object_is_read(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(parse_payload("t", WIRE_READING).alias("r")).first()
    assert row.r is None


def test_event_times(spark):
    cases = {
        "0001772332398259": dt.datetime(2026, 3, 1, 2, 33, 18, 259000),
        "2026-03-04T12:00": dt.datetime(2026, 3, 4, 12),
        "2026-03-04 12:00+02:00": dt.datetime(2026, 3, 4, 10),
        "9" * 30: None,
        "2026-03-04T12": None,
        "1772332398259\n": None,
        "2026-03-04T12:00:01\n": None,
        "2026-03-04T12:00:01Z\n": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", F.unix_micros(event_timestamp("t")).alias("us"))
    for row in rows.collect():
        want = cases[row.t]
        assert row.us == (None if want is None else (want - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))


@pytest.mark.parametrize("name", ["stream_ingest", "ingest_fan_out", "raw_log_console", "search_index_sink"])
def test_log_in_part_files_gives_the_same_rows(spark, sf0001, tmp_path, name):
    spark.read.parquet(f"{sf0001}/sensor_log.parquet").repartition(3).write.parquet(f"{tmp_path}/sensor_log.parquet")
    count = JOBS[name](spark, str(tmp_path)).count()
    assert count == JOBS[name](spark, sf0001).count() > 0


def test_missing_connector_is_an_error(spark, sf0001):
    with pytest.raises(RuntimeError):
        streams.search_index_sink(spark, sf0001, nodes="nowhere")
    assert params.READINGS_TOPIC == "sensor-data"
