"""Decoding, validation and quarantine against the plain-Python rules, plus edge cases."""

from __future__ import annotations

import os
import struct
from collections import Counter
from geofleet.plans import store as ST
from tests import brute
from tests.helpers import norm


def _f32(x):
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]


def _expected_rows(path):
    acc, rej, times = Counter(), Counter(), Counter()
    for r in brute.log_records(path, "sensor-data"):
        f = brute.decode(r["value"])
        why = brute.reason(f)
        times[(r["partition"], r["offset"], f["event_time"], brute.event_time(f["event_time"]))] += 1
        if why:
            rej[(r["partition"], r["offset"], why)] += 1
            continue
        lat, lon = f["latitude"], f["longitude"]
        geo = None if lat is None or lon is None else (lat, lon)
        row = (f["event_id"], brute.event_time(f["event_time"]), f["sensor_id"], f["sensor_name"], f["sensor_type"], _f32(lat), _f32(lon), geo)
        acc[norm(row)] += 1
    return acc, rej, times


def test_device_to_index_matches_rules(spark, rules_dir):
    import pyarrow.parquet as pq

    routes = [r for r in pq.read_table(os.path.join(rules_dir, "topic_routes.parquet")).to_pylist() if r["target_topic"] == "sensor-data"]
    sources = {r["source_topic"] for r in routes}
    want = Counter()
    for r in pq.read_table(os.path.join(rules_dir, "device_messages.parquet")).to_pylist():
        if r["topic"] not in sources:
            continue
        f = brute.decode(r["payload"])
        if brute.reason(f):
            continue
        lat, lon = f["latitude"], f["longitude"]
        geo = None if lat is None or lon is None else (lat, lon)
        row = (f["event_id"], brute.event_time(f["event_time"]), f["sensor_id"], f["sensor_name"], f["sensor_type"], _f32(lat), _f32(lon), geo)
        want[norm(row)] += 1
    got = Counter(norm(tuple(r)) for r in ST.device_to_index(spark, rules_dir).collect())
    assert got == want
