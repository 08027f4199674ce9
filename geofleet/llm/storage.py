"""Cutting long lineages with data in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geofleet.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the shared checkpoint folder.

    Later steps read them from there, also after an executor is lost.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
