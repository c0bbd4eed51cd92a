"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bucketmerge import config


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back: later steps reuse it, and a lost executor can't lose it."""
    path = config.scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
