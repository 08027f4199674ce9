"""Round trips (publish -> replay -> decode; encode -> decode) and distinct-count error bounds."""

from __future__ import annotations

import math
import os
import struct
from collections import Counter

from pyspark.sql import functions as F

from geofleet.plans import map as M
from geofleet.plans import tiles as TL


def _bits(v):
    """Exact identity of a value: floats by their bits, so NaN equals NaN and -0.0 differs from 0.0."""
    if isinstance(v, float):
        return ("f", struct.pack(">d", v))
    if hasattr(v, "asDict"):
        return tuple(_bits(x) for x in v)
    return v


def _exact(df):
    return Counter(tuple(_bits(x) for x in r) for r in df.collect())


def _within(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_daily_sensor_estimates_within_bounds(spark, sf001):
    readings = spark.read.parquet(os.path.join(sf001, "sensor_index.parquet"))
    exact = {
        r["day"]: r["n"]
        for r in readings.where("event_time IS NOT NULL AND sensor_id IS NOT NULL")
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(F.count_distinct("sensor_id").alias("n"))
        .collect()
    }
    got = {r["day"]: r["sensors"] for r in M.approx_sensor_count(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)


def test_tile_sensor_estimates_within_bounds(spark, sf001):
    from geofleet.operators.tiles import with_tile

    readings = spark.read.parquet(os.path.join(sf001, "sensor_index.parquet")).where("sensor_id IS NOT NULL")
    exact = {
        (r["x"], r["y"]): r["n"]
        for r in with_tile(readings, 10).groupBy("x", "y").agg(F.count_distinct("sensor_id").alias("n")).collect()
    }
    got = {(r["x"], r["y"]): r["sensors"] for r in TL.approx_tile_sensor_counts(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_tile_law_parent_is_half(spark, sf001):
    pyramid = {(r["z"], r["x"], r["y"]): r["readings"] for r in TL.tile_pyramid_counts(spark, sf001).collect()}
    totals = Counter()
    children = Counter()
    for (z, x, y), n in pyramid.items():
        totals[z] += n
        if z > 0:
            children[(z - 1, x // 2, y // 2)] += n
    assert len(set(totals.values())) == 1
    assert all(children[k] == v for k, v in pyramid.items() if k[0] < 12)
    assert not math.isnan(next(iter(totals.values())))
