"""Jobs for ``spark-submit``: the ingest stream, the topic bridge, live map state, and any ready-made query.

    spark-submit geofleet/submit.py ingest \\
        --format kafka --option kafka.bootstrap.servers=broker:9092 \\
        --topic sensor-data --table fleet.sensor_data --checkpoint /shared/checkpoints/ingest \\
        --trigger "1 minute"

    spark-submit geofleet/submit.py bridge \\
        --format parquet --path /landing/device_messages --routes /config/topic_routes.parquet \\
        --output-format kafka --sink-option kafka.bootstrap.servers=broker:9092 \\
        --checkpoint /shared/checkpoints/bridge

    spark-submit geofleet/submit.py live silences \\
        --path /landing/readings --output /shared/silences --checkpoint /shared/checkpoints/silences

    spark-submit geofleet/submit.py query map_refresh --data /data/fleet --output /results/map_refresh

The ingest, bridge and live jobs run until stopped (or, with ``--available-now``,
until the data at hand is processed) and resume from their checkpoints when
submitted again; ``query`` runs one ready-made job and writes its result.
"""

from __future__ import annotations

import argparse
import os
import sys


# Running states of the live map, with the columns that tell their rows apart.
LIVE_KEYS = {
    "silences": ["sensor_id", "day"],
    "positions": ["sensor_id"],
    "sensor_counts": ["sensor_id"],
    "tile_counts": ["z", "x", "y"],
}


def _options(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def _trigger(args) -> dict | None:
    if args.available_now:
        return {"availableNow": True}
    return {"processingTime": args.trigger} if args.trigger else None


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="geofleet")
    jobs = parser.add_subparsers(dest="job", required=True)

    ingest = jobs.add_parser("ingest", help="log topic -> typed readings table, with quarantine")
    ingest.add_argument("--format", default="kafka", help="kafka, or a file format of landed log records")
    ingest.add_argument("--path", help="folder of landed log records (file formats)")
    ingest.add_argument("--glob", help="file name pattern inside --path")
    ingest.add_argument("--topic", default="sensor-data")
    ingest.add_argument("--table", required=True, help="readings table; quarantine goes to <table>_rejects")
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--max-per-trigger", type=int, help="offsets (Kafka) or files per micro-batch")

    bridge = jobs.add_parser("bridge", help="device messages -> log records of routed topics")
    bridge.add_argument("--format", default="parquet", help="file format of landed device messages")
    bridge.add_argument("--path", required=True, help="folder of landed device messages")
    bridge.add_argument("--routes", required=True, help="Parquet table of topic routes")
    bridge.add_argument("--output-format", default="parquet", help="kafka, or a file format")
    bridge.add_argument("--output", help="folder of log records (file formats)")
    bridge.add_argument("--checkpoint", required=True)
    bridge.add_argument("--sink-option", action="append", help="sink option key=value")

    live = jobs.add_parser("live", help="stored readings -> state of the live map, kept up to date in a folder")
    live.add_argument("name", choices=[*LIVE_KEYS, "tile_history"], help="what to keep up to date")
    live.add_argument("--format", default="parquet", help="file format of landed readings")
    live.add_argument("--path", required=True, help="folder that readings land in")
    live.add_argument("--output", required=True, help="folder of the state, read with geofleet.streaming.state or .history")
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--zoom", type=int, default=10, help="map zoom of tile counts")

    query = jobs.add_parser("query", help="run a ready-made job over a folder of tables and write its result")
    query.add_argument("name", help="job name, e.g. map_refresh (see geofleet.plans.catalog)")
    query.add_argument("--data", required=True, help="folder of Parquet tables")
    query.add_argument("--output", required=True, help="where to write the result")
    query.add_argument("--output-format", default="parquet")

    for job in (ingest, bridge, live):
        job.add_argument("--option", action="append", help="source option key=value")
        job.add_argument("--trigger", help="processing-time trigger, e.g. '1 minute'")
        job.add_argument("--available-now", action="store_true", help="process what is there, then stop")
        job.add_argument("--no-wait", action="store_true", help="start and return instead of waiting")
    return parser.parse_args(argv)


def start_live(spark, args):
    """Start the stream that keeps one state of the live map up to date."""
    from geofleet.schema import STORED_READING
    from geofleet.streaming import history, state

    readings = spark.readStream.format(args.format).schema(STORED_READING).options(**_options(args.option)).load(args.path)
    if args.name == "tile_history":
        return history.start_tile_history(readings, args.output, args.checkpoint, args.zoom, trigger=_trigger(args))
    build = {
        "silences": state.running_presence,
        "positions": state.live_positions,
        "sensor_counts": state.running_entity_counts,
        "tile_counts": lambda rows: state.running_tile_counts(rows, args.zoom),
    }[args.name]
    return state.start_changes(build(readings), args.output, args.checkpoint, _trigger(args), keys=LIVE_KEYS[args.name])


def main(argv: list[str] | None = None, spark=None):
    """Run the job named on the command line; returns its streaming query, if any."""
    from geofleet.schema import DEVICE_MESSAGE
    from geofleet.session import build_session
    from geofleet.sources.log import LogSource, read_log_stream
    from geofleet.streaming.bridge import start_bridge
    from geofleet.streaming.ingest import start_ingest
    from geofleet.streaming.runner import finish

    args = parse(sys.argv[1:] if argv is None else argv)
    spark = spark or build_session(f"geofleet-{args.job}")
    if args.job == "query":
        from geofleet.plans.catalog import JOBS

        JOBS[args.name](spark, args.data).write.mode("errorifexists").format(args.output_format).save(args.output)
        return None
    options = _options(args.option)
    if args.job == "ingest":
        source = LogSource(args.format, path=args.path, glob=args.glob, options=options)
        records = read_log_stream(spark, source, [args.topic] if source.is_kafka else None, args.max_per_trigger)
        query = start_ingest(records, args.table, f"{args.table}_rejects", args.checkpoint, args.topic, _trigger(args))
    elif args.job == "live":
        query = start_live(spark, args)
    else:
        reader = spark.readStream.format(args.format).schema(DEVICE_MESSAGE).options(**options)
        messages = reader.load(args.path)
        routes = spark.read.parquet(args.routes)
        sink_options = _options(args.sink_option)
        query = start_bridge(messages, routes, args.checkpoint, args.output_format, args.output, sink_options, _trigger(args))
    if not args.no_wait:
        finish(query)
    return query


if __name__ == "__main__":
    # Run as a file from a checkout: make the package importable.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    main()
