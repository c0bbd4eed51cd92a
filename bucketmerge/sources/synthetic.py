"""Synthetic user tables: a key range with seeded generated columns.

Generation is a map-only projection over ``spark.range``: no shuffle, no
Python per row, and values depend only on (seed, key), so any partitioning
of the range yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmerge.functions import generators


def key_range(spark: SparkSession, start: int, end: int, key: str = "user_id", partitions: int | None = None) -> DataFrame:
    """Keys ``start`` to ``end - 1`` as a bigint column ``key``."""
    return spark.range(start, end, numPartitions=partitions).toDF(key)


def with_profile_columns(
    keys: DataFrame,
    given: list[str],
    family: list[str],
    nationalities: list[str],
    seed: int = 42,
    key: str = "user_id",
) -> DataFrame:
    """Add seeded ``name``, ``uuid`` and ``nationality`` columns to ``keys``."""
    return keys.withColumns(
        {
            "name": generators.name_col(key, given, family, seed),
            "uuid": generators.uuid_col(key, seed),
            "nationality": generators.nationality_col(key, nationalities, seed),
        }
    ).select(key, "name", "uuid", "nationality")


def synthetic_users(
    spark: SparkSession,
    start: int,
    end: int,
    name_words: DataFrame,
    nationality_list: DataFrame,
    seed: int = 42,
) -> DataFrame:
    """Stand-in user profiles for keys ``start`` to ``end - 1``."""
    given, family = generators.load_name_lists(name_words)
    nationalities, _ = generators.load_nationality_list(nationality_list)
    return with_profile_columns(key_range(spark, start, end), given, family, nationalities, seed)


def distinct_keys(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Distinct non-null keys of ``df``."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()
