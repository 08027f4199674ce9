"""Log topics: records with key, value, topic, partition, offset and broker time.

A log is read from Kafka (``format="kafka"``) or from landed files with the same
columns (``format="parquet"`` and friends). Both yield Spark's Kafka record
schema, so every operator downstream is the same.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.functions.json import payload_text
from geofleet.schema import LOG_RECORD


@dataclass(frozen=True)
class LogSource:
    """Where a log lives.

    For Kafka: ``format="kafka"`` and ``options`` with ``kafka.bootstrap.servers``
    (topics are subscribed per read). For files: a format and ``path``; ``glob``
    narrows the folder to some files.
    """

    format: str
    path: str | None = None
    glob: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"


def _file_reader(reader, source: LogSource):
    reader = reader.format(source.format).options(**source.options)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader


def read_log(spark: SparkSession, source: LogSource, topics: list[str] | None = None, earliest: bool = True) -> DataFrame:
    """The records of a log as a batch, from the earliest offset of every partition."""
    if source.is_kafka:
        reader = spark.read.format("kafka").options(**source.options)
        reader = reader.option("subscribe", ",".join(topics or []))
        reader = reader.option("startingOffsets", "earliest" if earliest else "latest")
        return reader.load()
    df = _file_reader(spark.read, source).schema(LOG_RECORD).load(source.path)
    return df.where(F.col("topic").isin(topics)) if topics else df


def read_log_stream(
    spark: SparkSession,
    source: LogSource,
    topics: list[str] | None = None,
    max_per_trigger: int | None = None,
    starting: str = "latest",
) -> DataFrame:
    """The records of a log as a stream.

    Kafka starts at ``starting`` (Spark's default is ``latest``) and takes at
    most ``max_per_trigger`` offsets per micro-batch; files take at most that
    many files per micro-batch.
    """
    if source.is_kafka:
        reader = spark.readStream.format("kafka").options(**source.options)
        reader = reader.option("subscribe", ",".join(topics or [])).option("startingOffsets", starting)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    reader = _file_reader(spark.readStream, source).schema(LOG_RECORD)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    df = reader.load(source.path)
    return df.where(F.col("topic").isin(topics)) if topics else df


def replay(records: DataFrame, topic: str) -> DataFrame:
    """One row per record of a topic, key and value as UTF-8 text (invalid bytes
    replaced by U+FFFD; null stays null, empty stays empty)."""
    return records.where(F.col("topic") == F.lit(topic)).select(
        "topic",
        "partition",
        "offset",
        payload_text("key").alias("key"),
        payload_text("value").alias("value"),
        "timestamp",
    )
