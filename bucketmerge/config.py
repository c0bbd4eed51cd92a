"""Session settings and the shared working folder.

Jobs that store tables or checkpoints need a folder every executor can see.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read
from the session and never replaced.  Only a local session without the
setting gets a fresh temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the layout-aware jobs rely on when their plans are executed.
# They only widen what Spark may do without a shuffle, so they are safe
# to leave on for the whole session.
SESSION_SETTINGS = {
    # Event times are stored in UTC; calendar days and hours are UTC days.
    "spark.sql.session.timeZone": "UTC",
    # Read bucketed tables as one partition per bucket.
    "spark.sql.sources.bucketing.enabled": "true",
    # Join on the bucket key plus more columns without re-shuffling.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Join a table in n buckets with one in k*n buckets without a shuffle.
    "spark.sql.bucketing.coalesceBucketsInJoin.enabled": "true",
    # Runtime re-planning and skew splitting for shuffled joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_SETTINGS`` to ``spark`` and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and streaming checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local
    session without it gets a new temporary folder (and sets it as the
    checkpoint folder); a cluster session without it is an error, since a
    machine-local folder would not be seen by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="bucketmerge-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_database(spark: SparkSession, prefix: str = "bm") -> str:
    """Create a new, uniquely named database under the shared folder.

    Each job run stores its tables in a database of its own, so runs never
    see each other's tables.
    """
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = f"{work_root(spark)}/bucketmerge/{name}.db"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder (nothing is created)."""
    return f"{work_root(spark)}/bucketmerge/{label}-{uuid.uuid4().hex[:12]}"
