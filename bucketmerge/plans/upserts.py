"""Upsert jobs: load changes into the stored profile table and report on it.

Every source merged here is first reduced to one row per user, so the
merges say so (``one_row_per_key=True``).
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmerge import config
from bucketmerge.operators import changes, joins, merge, tables, versioned_tables
from bucketmerge.plans.common import (
    BUCKETS,
    KEY,
    VALUE_COLUMNS,
    job_database,
    latest_changes,
    store,
    stored_latest_changes,
    stored_profiles,
)
from bucketmerge.sources import (
    PROFILE_COLUMNS,
    read_load_batches,
    read_profile_updates,
    read_user_profiles,
)

log = logging.getLogger(__name__)


def merge_upsert(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Upsert each user's latest change into the stored profile table.

    Both sides are stored in ``buckets`` buckets on user_id, so the full outer join,
    the cardinality guard and the write run bucket by bucket without a
    shuffle.  Returns the stored table after the merge.
    """
    db = job_database(spark)
    target = stored_profiles(spark, data_dir, db, buckets=buckets)
    source = stored_latest_changes(spark, data_dir, db, buckets)
    merge.merge_into(spark, target, spark.table(source), KEY, one_row_per_key=True)
    return spark.table(target)


def merge_update_matched(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge with only the update clause: matched rows take the source's
    values; nothing is inserted.  Computed lazily as a left join."""
    db = job_database(spark)
    target = stored_profiles(spark, data_dir, db, buckets=buckets)
    source = stored_latest_changes(spark, data_dir, db, buckets)
    return merge.upsert(spark.table(target), spark.table(source), KEY, update=True, insert=False, one_row_per_key=True)


def merge_insert_unmatched(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge with only the insert clause: existing rows stay as they are and
    changes for users the table lacks are added."""
    db = job_database(spark)
    target = stored_profiles(spark, data_dir, db, buckets=buckets)
    source = stored_latest_changes(spark, data_dir, db, buckets)
    return merge.upsert(spark.table(target), spark.table(source), KEY, update=False, insert=True)


def merge_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys that several raw feed rows would update: the keys that
    make a merge of the raw (unreduced) feed fail."""
    job_database(spark)
    return merge.merge_conflicts(
        read_user_profiles(spark, data_dir), read_profile_updates(spark, data_dir), KEY
    ).select(KEY, "source_rows")


def merge_conflict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw feed row of a key that would break a merge of the raw feed
    (a stored key with more than one feed row), for quarantine or review.

    Conflicting keys are one row each, but the feed rows of a hot key are
    many, so the rows are matched with a salted join that spreads hot keys
    over several tasks.
    """
    job_database(spark)
    feed = read_profile_updates(spark, data_dir)
    conflicts = merge.merge_conflicts(read_user_profiles(spark, data_dir), feed, KEY)
    rows = joins.salted_join(feed.select("update_id", "batch_id", KEY, "changed_at"), conflicts, KEY, "inner")
    return rows.select("update_id", "batch_id", KEY, "changed_at", "source_rows")


def merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of what an upsert of the latest changes does to the table."""
    job_database(spark)
    return merge.merge_summary(read_user_profiles(spark, data_dir), latest_changes(spark, data_dir), KEY, VALUE_COLUMNS)


def change_capture_from_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records (insert / update / unchanged) an upsert produces."""
    job_database(spark)
    return merge.change_records(
        read_user_profiles(spark, data_dir),
        latest_changes(spark, data_dir),
        KEY,
        VALUE_COLUMNS,
        ["update_id", "changed_at"],
    )


def changed_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored row an upsert updates, which columns change."""
    job_database(spark)
    return merge.changed_columns(read_user_profiles(spark, data_dir), latest_changes(spark, data_dir), KEY, VALUE_COLUMNS)


def merge_touched_buckets_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the hot account's latest change, rewriting only its bucket.

    The table keeps each bucket in a folder of its own (partitioned by the
    bucket id, bucketed on user_id inside), so the merge replaces one folder
    and the other buckets' files stay as they are.
    """
    db = job_database(spark)
    name = f"{db}.user_profiles"
    tables.create_bucket_partitioned_table(spark, name, read_user_profiles(spark, data_dir).schema, KEY, BUCKETS)
    tables.append(read_user_profiles(spark, data_dir), name, fanout=False, bucket_value_column="bucket")
    source = latest_changes(spark, data_dir).where(F.col(KEY) == 1000)
    merge.merge_into_touched_buckets(spark, name, source, KEY, bucket_column="bucket", one_row_per_key=True)
    return spark.table(name).select(*PROFILE_COLUMNS)


def profile_upsert_job(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """The loader: validate keys, reduce the feed, upsert into user_profiles.

    Feed rows without a key go to a quarantine table; the rest are reduced
    to each user's latest change, stored in the target's buckets and merged
    with the cardinality guard.  The target keeps its layout and properties;
    a failed run leaves it unchanged.
    """
    db = job_database(spark)
    target = stored_profiles(spark, data_dir, db, buckets=buckets)
    feed = read_profile_updates(spark, data_dir)
    quarantine = f"{db}.profile_updates_quarantine"
    feed.where(F.col(KEY).isNull()).withColumn("reason", F.lit("null_user_id")).write.format("parquet").saveAsTable(quarantine)
    source = store(spark, changes.latest_per_key(feed.where(F.col(KEY).isNotNull()), KEY), db, "latest_changes", buckets)
    merge.merge_into(spark, target, spark.table(source), KEY, one_row_per_key=True)
    return spark.table(target)


def profile_as_of(spark: SparkSession, data_dir: str, instant: dt.datetime | None = None) -> DataFrame:
    """The profile table as it stood at ``instant`` (default 2026-10-15
    00:00 UTC): the stored table upserted with each user's latest change
    made at or before that instant."""
    if instant is None:
        instant = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)
    job_database(spark)
    source = changes.latest_as_of(read_profile_updates(spark, data_dir), instant, KEY)
    return merge.upsert(read_user_profiles(spark, data_dir), source, KEY, one_row_per_key=True)


def batch_apply_order(load_log: DataFrame, committed: bool) -> DataFrame:
    """Batches whose latest attempt is (or is not) committed, with what
    orders them when they are applied: earliest arrival, then batch id."""
    latest = (
        load_log.groupBy("batch_id")
        .agg(
            F.max(F.struct("attempt", "status")).alias("_last"),
            F.min("received_at").alias("received_at"),
        )
        .where((F.col("_last.status") == "committed") == F.lit(committed))
    )
    order = F.struct("received_at", "batch_id")
    return latest.select("batch_id", "received_at", order.alias("apply_order"))


def replay_committed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the profile table from the stored table and the committed
    batches, applied in arrival order.

    Applying batches one by one leaves each user with the latest change of
    the last batch holding it, so the replay is one reduction of the
    committed rows followed by one merge.
    """
    job_database(spark)
    order = batch_apply_order(read_load_batches(spark, data_dir), committed=True)
    source = changes.latest_by_batch_order(read_profile_updates(spark, data_dir), order, KEY)
    return merge.upsert(read_user_profiles(spark, data_dir), source, KEY, one_row_per_key=True)


def pending_batches_for_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches whose latest attempt is not committed, with the next attempt."""
    job_database(spark)
    log_rows = read_load_batches(spark, data_dir)
    return (
        log_rows.groupBy("batch_id")
        .agg(F.max(F.struct("attempt", "status")).alias("_last"), F.min("received_at").alias("received_at"))
        .where(~F.col("_last.status").eqNullSafe(F.lit("committed")))
        .select(
            "batch_id",
            F.col("_last.attempt").alias("last_attempt"),
            F.col("_last.status").alias("last_status"),
            (F.col("_last.attempt") + 1).alias("next_attempt"),
            "received_at",
        )
    )


def apply_pending_batches(spark: SparkSession, target: str, feed: DataFrame, log_table: str) -> None:
    """Merge the batches that ``log_table`` has not committed into ``target``, one
    by one in arrival order, and log an attempt for each.

    ``target`` is a versioned table: a batch only writes the rows of its users
    and commits them in one step.  A batch that fails leaves the target as it was, is logged as
    ``failed`` and stops the run; the batches before it stay committed.  The
    pending rows of ``feed`` are split by batch once; several tasks write a
    large batch.
    """
    pending = batch_apply_order(spark.table(log_table), committed=False)
    pending_feed = config.scratch_path(spark, "pending-batches")
    salt = F.pmod(F.xxhash64("update_id"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    feed.join(pending.select("batch_id"), "batch_id", "left_semi").repartition("batch_id", salt).write.partitionBy("batch_id").parquet(pending_feed)
    changed = spark.read.schema(feed.schema).parquet(pending_feed)
    attempts = spark.table(log_table).groupBy("batch_id").agg(
        (F.max("attempt") + 1).cast("int").alias("attempt"),
        F.first("target_table").alias("target_table"),
        F.first("file_path").alias("file_path"),
    )
    # One row per batch that waits, as few as the loader is behind.
    for batch in pending.join(attempts, "batch_id").orderBy("apply_order").collect():
        started, status = dt.datetime.now(dt.timezone.utc), "committed"
        try:
            source = changes.latest_per_key(changed.where(F.col("batch_id") == batch.batch_id), KEY)
            versioned_tables.merge_version(spark, target, source.select(*PROFILE_COLUMNS), one_row_per_key=True, only_changed=True)
        except Exception:
            status = "failed"
            raise
        finally:
            row = (batch.batch_id, batch.attempt, batch.target_table, batch.file_path, batch.received_at, started, dt.datetime.now(dt.timezone.utc), status)
            spark.createDataFrame([row], spark.table(log_table).schema).write.insertInto(log_table)


def resume_profile_upserts(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Restart the loader: apply the batches not yet committed on top of the
    stored table, in arrival order, and log an attempt for each in a copy of the
    load log (``apply_pending_batches``)."""
    db = job_database(spark)
    target, log_table = f"{db}.user_profiles", f"{db}.load_batches"
    versioned_tables.create_versioned_table(spark, read_user_profiles(spark, data_dir), target, KEY, buckets)
    read_load_batches(spark, data_dir).write.format("parquet").saveAsTable(log_table)
    apply_pending_batches(spark, target, read_profile_updates(spark, data_dir), log_table)
    return spark.table(target)


def merge_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same upsert with a shuffled join and with a co-located bucket
    join, each into its own table, and compare the stored results.

    Rows are compared as multisets: both results are counted per distinct row in
    one aggregation.  Wall times are logged.
    """
    db = job_database(spark)
    source = stored_latest_changes(spark, data_dir, db)
    results, seconds = {}, []
    for mode in ("shuffled", "colocated"):
        target = stored_profiles(spark, data_dir, db, name=f"user_profiles_{mode}")
        start = time.perf_counter()
        merge.merge_into(spark, target, spark.table(source), KEY, strategy=mode, one_row_per_key=True)
        elapsed = time.perf_counter() - start
        log.info("merge in %s mode took %.3f s", mode, elapsed)
        seconds.append((mode, elapsed))
        results[mode] = spark.table(target)
    # Wall times of both runs, kept next to their results.
    spark.createDataFrame(seconds, "mode string, wall_seconds double").write.format("parquet").saveAsTable(f"{db}.merge_mode_timings")

    def counted(df: DataFrame, a: int, b: int) -> DataFrame:
        return df.select(*PROFILE_COLUMNS, F.lit(a).alias("_a"), F.lit(b).alias("_b"))

    both = counted(results["shuffled"], 1, 0).unionByName(counted(results["colocated"], 0, 1))
    cmp = both.groupBy(*PROFILE_COLUMNS).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b")).agg(
        F.coalesce(F.sum("_a"), F.lit(0)).alias("shuffled_rows"),
        F.coalesce(F.sum("_b"), F.lit(0)).alias("colocated_rows"),
        F.count(F.when(F.col("_a") != F.col("_b"), 1)).alias("_diffs"),
    )
    same = F.col("_diffs") == 0
    return cmp.select(
        F.explode(
            F.array(
                F.struct(F.lit("shuffled").alias("mode"), F.col("shuffled_rows").cast("bigint").alias("result_rows"), same.alias("same_as_other")),
                F.struct(F.lit("colocated").alias("mode"), F.col("colocated_rows").cast("bigint").alias("result_rows"), same.alias("same_as_other")),
            )
        ).alias("r")
    ).select("r.*")
