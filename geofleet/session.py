"""Session settings and the shared folder jobs write their state to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "geofleet", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session configured the way the jobs expect.

    Time is UTC throughout, adaptive query execution re-plans joins and
    partition counts at run time (including skewed joins), streaming state
    (one row per sensor or tile) lives in RocksDB so it can outgrow executor
    memory, and the web UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Render and parse zone-less times as UTC in this session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a fresh folder of its own; a cluster session
    without one is refused, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="geofleet-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/geofleet/{label}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, label: str) -> str:
    """Create a database of its own for one run, stored under the shared folder."""
    name = f"geofleet_{label}_{uuid.uuid4().hex[:10]}"
    location = run_dir(spark, f"db-{label}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def allow_repeated_json_keys(spark: SparkSession) -> None:
    """Read JSON objects with a repeated key as valid, keeping the last value
    (as the schema-bound parser does), also when parsing into variants."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
