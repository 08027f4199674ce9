"""Table readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table named ``name`` in a folder of tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def from_rows(spark: SparkSession, rows: list, columns: list[str]) -> DataFrame:
    """A small DataFrame from literal tuples and column names; types are inferred."""
    return spark.createDataFrame(rows, columns)


def scan(spark: SparkSession, table: str, columns: tuple | None = None) -> DataFrame:
    """Every row of a stored table, no predicate; optionally only some columns.

    The table's file listing is refreshed first: streams write through sessions
    of their own, and a replayed batch replaces files this session may have listed.
    """
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    return df.select(*columns) if columns else df


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder is there, in whatever store its path names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def newest_batch(spark: SparkSession, path: str) -> int | None:
    """The greatest ``batch_id`` that a folder of batches has, read from the folder names; None without one."""
    if not folder_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max("batch_id")).first()[0]


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a DataFrame that arrives in fewer partitions than the cluster has cores.

    A small table stored as one row group is scanned by one task, and per-row
    work pipelined after the scan (JSON parsing, tokenizing, text building)
    would run on one core. Below ``min_partitions`` (default: the default
    parallelism) the rows are dealt round-robin to that many partitions; a large
    input already arrives in many splits and is returned unchanged.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to partition counts keep the input as it is.
        return df
    return df.repartition(target) if current < target else df
