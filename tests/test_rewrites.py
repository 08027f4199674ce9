"""Compaction and thinning of a stored table that is written to and read meanwhile."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geofleet.schema import STORED_COLUMNS, STORED_READING
from geofleet.session import run_database
from geofleet.sinks import rewrites
from geofleet.sinks.tables import write_batch
from tests.helpers import spark_rows


def rows_of(spark, table):
    return spark_rows(rewrites.current_rows(spark, table).select(*STORED_COLUMNS))


def files(spark, table):
    return rewrites.current_rows(spark, table).select(F.input_file_name()).distinct().count()


def test_compaction_while_a_stream_writes(spark, sf0001, tmp_path):
    table = f"{run_database(spark, 'compacted')}.readings"
    readings = spark.read.parquet(f"{sf0001}/sensor_index.parquet").select(*STORED_COLUMNS)
    parts = readings.randomSplit([1.0] * 6, 1)
    source = spark.readStream.schema(STORED_READING).option("maxFilesPerTrigger", "1").parquet(f"{tmp_path}/landing/*")
    parts[0].coalesce(1).write.parquet(f"{tmp_path}/landing/0")
    query, want = rewrites.start_appends(source, table, f"{tmp_path}/checkpoint"), Counter()
    try:
        for step, part in enumerate(parts):
            if step:
                part.coalesce(1).write.parquet(f"{tmp_path}/landing/{step}")
            query.processAllAvailable()
            want += spark_rows(part)
            before = rewrites.current_rows(spark, table).select(*STORED_COLUMNS)
            if step == 3:
                rewrites.compact(spark, table)
                assert spark_rows(before) == want  # a query from before the compaction
            assert rows_of(spark, table) == want
    finally:
        query.stop()
    many = files(spark, table)
    rewrites.compact(spark, table, writers_stopped=True)
    assert rows_of(spark, table) == want and files(spark, table) < many / 2
    rewrites.drop_replaced(spark, table)
    spark.catalog.refreshTable(table)
    # Without the replaced partitions, the table itself holds each row once.
    assert spark_rows(spark.table(table).select(*STORED_COLUMNS)) == want == rows_of(spark, table)
    assert rewrites.compact(spark, table, writers_stopped=True) == 0


def test_a_stopped_rewrite_changes_nothing(spark, monkeypatch):
    table = f"{run_database(spark, 'stopped')}.readings"
    day = dt.datetime(2026, 3, 1)
    for i in range(3):
        write_batch(spark.createDataFrame([(str(i), day, "s", None, None, None, None, (1.0, 1.0)), (None,) * 8], STORED_READING), table)
    want, log = rows_of(spark, table), rewrites.log_name

    def fail(name):
        raise RuntimeError("made up: stopped before the log was written")

    monkeypatch.setattr(rewrites, "write_batch", lambda *a: (write_batch(*a), monkeypatch.setattr(rewrites, "log_name", fail)))
    with pytest.raises(RuntimeError):
        rewrites.compact(spark, table, writers_stopped=True)
    monkeypatch.setattr(rewrites, "log_name", log)
    monkeypatch.setattr(rewrites, "write_batch", write_batch)
    assert rows_of(spark, table) == want and sum(want.values()) == 6
    assert rewrites.compact(spark, table, writers_stopped=True) == 6 and rows_of(spark, table) == want


def test_thinning_again_changes_nothing(spark, sf0001):
    table = f"{run_database(spark, 'thinned')}.readings"
    write_batch(spark.read.parquet(f"{sf0001}/sensor_index.parquet").select(*STORED_COLUMNS), table)
    late = lambda: rewrites.current_rows(spark, table).where("day >= '2026-03-15'").select(F.input_file_name()).distinct().collect()
    before, kept = late(), rows_of(spark, table)
    rewrites.thin_old_readings(spark, table, "2026-03-15")
    once = rows_of(spark, table)
    rewrites.thin_old_readings(spark, table, "2026-03-15")
    assert rows_of(spark, table) == once and sum(once.values()) < sum(kept.values()) and not once - kept
    assert sorted(late()) == sorted(before)  # these files were not rewritten
