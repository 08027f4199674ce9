"""Streams equal their batch forms; replayed batches are stored once; state survives a restart."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from geofleet.plans import map as M
from geofleet.plans import store as ST
from geofleet.plans import streams as S
from geofleet.plans import tiles as TL
from geofleet.schema import STORED_COLUMNS, STORED_READING
from geofleet.session import run_database, run_dir
from geofleet.sinks.tables import create_readings_table
from geofleet.streaming import state
from geofleet.streaming.runner import finish
from tests.helpers import norm


def _rows(df):
    return Counter(norm(tuple(r)) for r in df.collect())


def test_stream_ingest_equals_batch(spark, sf001):
    assert _rows(S.stream_ingest(spark, sf001)) == _rows(ST.batch_ingest(spark, sf001))


def test_search_index_documents_equal_batch(spark, sf0001):
    assert _rows(S.search_index_sink(spark, sf0001)) == _rows(ST.batch_ingest(spark, sf0001))


def test_raw_log_console_is_the_topic(spark, sf001):
    got = S.raw_log_console(spark, sf001)
    want = spark.read.parquet(os.path.join(sf001, "sensor_log.parquet")).where("topic = 'sensor-data'")
    assert _rows(got) == _rows(want)


def _stream_state(spark, data_dir, build, keys, columns):
    readings = spark.read.parquet(os.path.join(data_dir, "sensor_index.parquet"))
    landing, checkpoint, out = run_dir(spark, "landing"), run_dir(spark, "ck"), run_dir(spark, "state")
    halves = readings.randomSplit([0.5, 0.5], seed=7)
    for i, half in enumerate(halves):
        half.write.parquet(f"{landing}/step-{i}")
        stream = spark.readStream.schema(STORED_READING).option("maxFilesPerTrigger", "1").parquet(f"{landing}/*")
        finish(state.start_changes(build(stream), out, checkpoint, {"availableNow": True}))
    return state.current_state(spark, out, keys, columns)


def test_live_positions_equal_map_refresh_after_restart(spark, sf001):
    from geofleet.plans import params as P

    got = _stream_state(
        spark, sf001, lambda s: state.live_positions(s, P.VIEW_START, P.VIEW_END, P.VIEW_BOUNDS), ["sensor_id"], list(STORED_COLUMNS)
    )
    assert _rows(got) == _rows(M.map_refresh(spark, sf001))


def test_running_counts_and_bounds_equal_batch(spark, sf001):
    from geofleet.operators import aggregates

    tiles = _stream_state(spark, sf001, lambda s: state.running_tile_counts(s, 10), ["z", "x", "y"], ["z", "x", "y", "readings"])
    assert _rows(tiles) == _rows(TL.tile_counts(spark, sf001))
    bounds = _stream_state(spark, sf001, state.running_bounds, [], ["min_lat", "max_lat", "min_lon", "max_lon"])
    readings = spark.read.parquet(os.path.join(sf001, "sensor_index.parquet"))
    assert _rows(bounds) == _rows(aggregates.data_bounds(readings.where("geolocation IS NOT NULL")))
    counts = _stream_state(
        spark, sf001, lambda s: state.running_entity_counts(s, "2026-03-22 00:00:00", "2026-03-29 00:00:00", (-82, 28, -81, 29)),
        ["sensor_id"], ["sensor_id", "readings"],
    )
    assert _rows(counts) == _rows(M.entity_counts(spark, sf001))


def test_batch_ingest_rerun_with_same_id_replaces(spark, sf0001):
    from geofleet.streaming.ingest import ingest_batch

    db = run_database(spark, "rerun_test")
    log = spark.read.parquet(os.path.join(sf0001, "sensor_log.parquet"))
    ingest_batch(log, f"{db}.r", f"{db}.rj", write_id="backfill-1")
    first = _rows(spark.table(f"{db}.r"))
    ingest_batch(log, f"{db}.r", f"{db}.rj", write_id="backfill-1")
    assert _rows(spark.table(f"{db}.r")) == first
    ingest_batch(log, f"{db}.r", f"{db}.rj")
    assert spark.table(f"{db}.r").count() == 2 * sum(first.values())


def decoded_stream_of(batch, topic, keep):
    from geofleet.streaming.ingest import decoded_stream

    return decoded_stream(batch, topic, keep)


def test_late_older_reading_does_not_replace_the_position(spark):
    import datetime as dt

    # Made-up readings of one sensor: the newest arrives first, an older one later.
    def reading(event_id, minute, lat):
        t = dt.datetime(2026, 3, 23, 12, minute)
        return (event_id, t, "s1", "probe", "gps", float(lat), -81.5, (float(lat), -81.5))

    landing, checkpoint, out = run_dir(spark, "late-landing"), run_dir(spark, "late-ck"), run_dir(spark, "late-state")
    for step, rows in enumerate([[reading("e2", 30, 28.6)], [reading("e1", 10, 28.4)], [reading("e3", 45, 28.7)]]):
        spark.createDataFrame(rows, STORED_READING).write.parquet(f"{landing}/step-{step}")
        stream = spark.readStream.schema(STORED_READING).option("maxFilesPerTrigger", "1").parquet(f"{landing}/*")
        query = state.start_changes(
            state.live_positions(stream, "2026-03-22 00:00:00", "2026-03-29 00:00:00", (-82, 28, -81, 29)),
            out, checkpoint, {"availableNow": True},
        )
        finish(query)
        current = state.current_state(spark, out, ["sensor_id"], list(STORED_COLUMNS)).collect()
        assert [r["event_id"] for r in current] == [["e2", "e2", "e3"][step]]


def test_await_all_ignores_other_failed_queries(spark, sf0001):
    from geofleet.streaming.runner import await_all, start_debug_sink

    def fail(batch, batch_id):
        raise RuntimeError("made-up failure of an unrelated query")

    source = spark.readStream.schema(STORED_READING).parquet(sf0001 + "/sensor_index*")
    broken = source.writeStream.foreachBatch(fail).option("checkpointLocation", run_dir(spark, "broken")).trigger(availableNow=True).start()
    try:
        broken.awaitTermination()
    except Exception:
        pass
    mine = start_debug_sink(source, "await_all_probe", "memory", "append", run_dir(spark, "mine"), {"availableNow": True})
    await_all(spark, [mine])
    assert spark.table("await_all_probe").count() == spark.read.parquet(sf0001 + "/sensor_index.parquet").count()


def test_console_debug_sink_shows_every_record(spark, sf0001):
    from geofleet.sources.log import LogSource, read_log_stream
    from geofleet.streaming.runner import start_debug_sink

    records = read_log_stream(spark, LogSource("parquet", path=sf0001, glob="sensor_log.parquet"), topics=["sensor-data"])
    query = finish(start_debug_sink(records.select("topic", "partition", "offset"), "console_probe", "console", "append",
                                    run_dir(spark, "console"), {"availableNow": True}))
    # The rows are printed by the JVM; the query's progress says how many records it read.
    read = sum(p["numInputRows"] for p in query.recentProgress)
    assert read == spark.read.parquet(f"{sf0001}/sensor_log.parquet").count()
