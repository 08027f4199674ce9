"""geofleet: GPS telemetry on Apache Spark.

Ingests JSON location readings from log topics or landed files, in batch or as a
stream; decodes, validates and stores them in typed tables; and answers the
questions behind a live tracking map (latest position per device, history by map
tile, tracks, extents, searches) as plain DataFrame transformations.

Layout:

* ``geofleet.functions``  column expressions (JSON, geo, time, text)
* ``geofleet.operators``  DataFrame -> DataFrame operators (filters, ranking,
  aggregates, tiles, tracks, ingest, routing, map requests)
* ``geofleet.sources``    readers for log topics, landed messages and tables
* ``geofleet.sinks``      typed tables, idempotent batch writes, publishing
* ``geofleet.streaming``  Structured Streaming jobs built on the same operators
* ``geofleet.plans``      ready-made jobs over a folder of Parquet tables
* ``geofleet.submit``     ``spark-submit`` entry point for the long-running jobs
"""

__version__ = "0.1.0"
