"""Live state of a stream of readings: silences and tile history, with stops, late readings and repeated batches."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from geofleet import submit
from geofleet.schema import STORED_READING
from geofleet.streaming import history, state
from geofleet.streaming.runner import finish
from tests.helpers import spark_rows

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def reading(sensor, hours, lat=10.0):
    at = None if hours is None else START + dt.timedelta(hours=hours)
    return ("id", at, sensor, "name", "gps", lat, 20.0, None if lat is None else (lat, 20.0))


def plain_silences(rows):
    times = {}
    for _, at, sensor, *_ in rows:
        if at and sensor:
            times.setdefault(sensor, set()).add(at)
    newest, found = max(max(t) for t in times.values()), set()
    for sensor, seen in times.items():
        ordered = sorted(seen)
        for before, after in zip(ordered, [*ordered[1:], None]):
            if (after or newest) - before > dt.timedelta(hours=24):
                found.add((sensor, before.replace(tzinfo=None), after and after.replace(tzinfo=None)))
    return found


@pytest.fixture
def arrivals():
    """Batches of readings: some sensors go silent, later batches bring readings from within the silences."""
    pick = random.Random(2)
    steps = [[reading(f"s{pick.randrange(5)}", step * 60 + pick.choice([0, 1, 23.99, 24, 24.01, 50, 58]) - pick.choice([0, 0, 0, 70])) for _ in range(6)] for step in range(6)]
    steps[2] += [reading(None, 100), reading("s1", None), reading("quiet", 3, None), *steps[0]]
    steps[3] += [reading("exact", 0), reading("exact", 24), reading("over", 0), reading("over", 24.001)]
    return steps


def run_live(spark, folder, name, arrivals):
    """Start the job once for every step that landed, as after as many stops; yields after each."""
    for step, rows in enumerate(arrivals):
        spark.createDataFrame(rows, STORED_READING).write.parquet(f"{folder}/landing/step-{step}")
        submit.main(["live", name, "--path", f"{folder}/landing/*", "--output", f"{folder}/out", "--checkpoint", f"{folder}/checkpoint", "--available-now"], spark)
        yield step


def test_silences_are_corrected_by_late_readings(spark, tmp_path, monkeypatch, arrivals):
    monkeypatch.setattr(state.ChangeWriter.__init__, "__defaults__", (None, 2))
    monkeypatch.setattr(state.start_changes, "__defaults__", (None, None, None, 2))  # the state is folded every other batch
    seen = []
    for step in run_live(spark, tmp_path, "silences", arrivals):
        presence = state.current_state(spark, f"{tmp_path}/out", ["sensor_id", "day"], ["sensor_id", "day", "first_time", "last_time"])
        seen.append(set(spark_rows(state.silences(presence))))
        assert seen[-1] == plain_silences([r for rows in arrivals[: step + 1] for r in rows])
    assert any(before - after for before, after in zip(seen, seen[1:]))  # some were corrected
    assert (tmp_path / "out" / "complete").exists()


def test_tile_history_counts_late_readings_and_forgets_closed_hours(spark, tmp_path, arrivals):
    for step in run_live(spark, tmp_path, "tile_history", arrivals):
        rows = [r for some in arrivals[: step + 1] for r in some if r[1] and r[7]]
        want = Counter(r[1].replace(minute=0, second=0, microsecond=0, tzinfo=None) for r in rows)
        found = history.tile_history(spark, str(tmp_path / "out"), 10).collect()
        assert {r.hour: r.readings for r in found} == want and len(found) == len(want)
        newest = max(r[1] for r in rows).replace(tzinfo=None)
        still_open = spark.read.parquet(f"{tmp_path}/out/open/batch_id={step}").collect()
        assert all(r.hour + dt.timedelta(hours=25) >= newest for r in still_open)
    assert history.late_readings(spark, str(tmp_path / "out")).count() > 0


def test_a_repeated_batch_changes_nothing(spark, tmp_path, arrivals):
    writer = history.TileHistoryWriter(str(tmp_path), 10, 24)
    batches = [spark.createDataFrame(rows, STORED_READING) for rows in arrivals]
    for number, batch in enumerate(batches):
        writer(batch, number)
        before = spark_rows(history.tile_history(spark, str(tmp_path), 10))
        writer(batch, number)
        assert spark_rows(history.tile_history(spark, str(tmp_path), 10)) == before


def test_times_within_a_day_are_no_silence(spark):
    with pytest.raises(ValueError):
        state.silences(spark.createDataFrame([], "sensor_id string, day date, first_time timestamp, last_time timestamp"), 12)


def test_a_state_stored_with_the_last_batch_is_read_as_it_is(spark, tmp_path):
    writer, read = state.ChangeWriter(str(tmp_path), ["k"], fold_every=2), lambda: state.current_state(spark, str(tmp_path), ["k"], ["k", "n"])
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange")
    for batch_id, rows in enumerate([[(1, 1), (2, 1)], [(2, 2), (None, 1)]]):
        writer(spark.createDataFrame(rows, "k int, n int"), batch_id)
    assert set(spark_rows(read())) == {(1, 1), (2, 2), (None, 1)} and not shuffles(read())
    writer(spark.createDataFrame([(1, 3), (3, 1)], "k int, n int"), 2)
    assert set(spark_rows(read())) == {(1, 3), (2, 2), (3, 1), (None, 1)} and shuffles(read())


def test_the_state_is_kept_in_the_given_number_of_parts(spark, tmp_path, arrivals):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    parts = []
    for step, given in enumerate((3, 5)):  # the checkpoint keeps the first number
        spark.createDataFrame(arrivals[step], STORED_READING).write.parquet(f"{tmp_path}/landing/step-{step}")
        counts = state.running_tile_counts(spark.readStream.schema(STORED_READING).parquet(f"{tmp_path}/landing/*"), 10)
        run = finish(state.start_changes(counts, f"{tmp_path}/out", f"{tmp_path}/checkpoint", {"availableNow": True}, partitions=given))
        parts += [s["numShufflePartitions"] for p in run.recentProgress for s in p["stateOperators"]]
    assert set(parts) == {3}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    found = state.current_state(spark, f"{tmp_path}/out", ["z", "x", "y"], ["readings"])
    assert sum(r.readings for r in found.collect()) == sum(len(rows) for rows in arrivals[:2])
