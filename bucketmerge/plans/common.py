"""Pieces shared by the jobs: session set-up, stored tables, the merge source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketmerge import config
from bucketmerge.operators import changes, tables
from bucketmerge.sources import read_profile_updates, read_user_profiles

KEY = "user_id"
BUCKETS = 4
VALUE_COLUMNS = ["name", "uuid", "nationality"]


def job_database(spark: SparkSession) -> str:
    """Prepare the session and create the job's own database."""
    config.prepare_session(spark)
    return config.fresh_database(spark)


def store(spark: SparkSession, df: DataFrame, db: str, name: str, buckets: int = BUCKETS, properties=None, one_file: bool = True) -> str:
    """Store ``df`` as ``db.name`` in ``buckets`` buckets on user_id."""
    full = f"{db}.{name}"
    tables.store_bucketed(spark, df, full, KEY, buckets, properties, one_file)
    return full


def latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge source: each user's latest change (null keys left out)."""
    return changes.latest_per_key(read_profile_updates(spark, data_dir), KEY)


def stored_profiles(spark: SparkSession, data_dir: str, db: str, name: str = "user_profiles", properties=None, buckets: int = BUCKETS) -> str:
    """The profile table stored in buckets on user_id."""
    return store(spark, read_user_profiles(spark, data_dir), db, name, buckets, properties)


def stored_latest_changes(spark: SparkSession, data_dir: str, db: str, buckets: int = BUCKETS) -> str:
    """The merge source stored in buckets on user_id."""
    return store(spark, latest_changes(spark, data_dir), db, "latest_changes", buckets)
