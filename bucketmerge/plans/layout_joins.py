"""Joins of the stored profiles with the latest changes, one per layout.

Every join returns the same rows whatever its strategy; the jobs differ in
how the two sides are stored and therefore in what Spark has to move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmerge.functions.buckets import bucket_file_pattern, bucket_id
from bucketmerge.operators import joins
from bucketmerge.plans.common import (
    BUCKETS,
    KEY,
    job_database,
    latest_changes,
    store,
    stored_latest_changes,
    stored_profiles,
)
from bucketmerge.sources import PROFILE_COLUMNS, read_profile_updates, read_user_profiles


def _uuid_pair(joined: DataFrame, t: DataFrame, s: DataFrame, how: str) -> DataFrame:
    key = F.coalesce(t[KEY], s[KEY]) if how == "full" else t[KEY]
    return joined.select(key.alias(KEY), t["uuid"].alias("target_uuid"), s["uuid"].alias("source_uuid"))


def _pair_join(t: DataFrame, s: DataFrame, how: str, strategy: str) -> DataFrame:
    if strategy in ("shuffled", "colocated"):
        t, s = t.hint("merge"), s.hint("merge")
    elif strategy == "colocated_hash":
        s = s.hint("shuffle_hash")
    return _uuid_pair(t.join(s, t[KEY] == s[KEY], how), t, s, how)


def join_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of the profiles and the latest changes that ignores
    storage layout: both sides are hash-partitioned by key, sort-merge
    joined, and never broadcast."""
    job_database(spark)
    t = read_user_profiles(spark, data_dir)
    s = latest_changes(spark, data_dir)
    return _pair_join(t, s, "full", "shuffled")


def join_colocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of two tables in the same 4 buckets, bucket by bucket
    with no exchange."""
    db = job_database(spark)
    t = spark.table(stored_profiles(spark, data_dir, db))
    s = spark.table(stored_latest_changes(spark, data_dir, db))
    return _pair_join(t, s, "full", "colocated")


def join_colocated_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-located full outer join that hashes each bucket of the source
    instead of sorting: no exchange and no sort."""
    db = job_database(spark)
    t = spark.table(stored_profiles(spark, data_dir, db))
    s = spark.table(stored_latest_changes(spark, data_dir, db))
    return _pair_join(t, s, "full", "colocated_hash")


def join_sparse_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-located full outer join with a source that fills one bucket only
    (the hot account's latest change)."""
    db = job_database(spark)
    t = spark.table(stored_profiles(spark, data_dir, db))
    source = latest_changes(spark, data_dir).where(F.col(KEY) == 1000)
    s = spark.table(store(spark, source, db, "hot_account_changes"))
    return _pair_join(t, s, "full", "colocated")


def join_extra_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join on user_id and nationality of two tables bucketed on
    user_id alone; co-partitioning on a subset of the keys avoids the
    shuffle."""
    db = job_database(spark)
    t = spark.table(stored_profiles(spark, data_dir, db))
    s = spark.table(stored_latest_changes(spark, data_dir, db))
    t, s = t.hint("merge"), s.hint("merge")
    j = t.join(s, (t[KEY] == s[KEY]) & (t["nationality"] == s["nationality"]), "inner")
    return j.select(t[KEY], t["nationality"], t["uuid"].alias("target_uuid"), s["uuid"].alias("source_uuid"))


def join_coalesced_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of a 4-bucket table with an 8-bucket table; Spark reads
    the 8 buckets as 4 groups, so neither side is shuffled."""
    db = job_database(spark)
    t = spark.table(stored_profiles(spark, data_dir, db))
    s = spark.table(stored_latest_changes(spark, data_dir, db, buckets=8))
    return _pair_join(t, s, "inner", "colocated")


def join_one_side_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join of the bucketed table with unstored latest changes; only
    the changes are shuffled, into the table's bucket partitioning."""
    db = job_database(spark)
    t = spark.table(stored_profiles(spark, data_dir, db))
    # Hash the (reduced, one row per user) changes into the table's bucket
    # partitioning; the table's buckets then line up with it unmoved.
    s = latest_changes(spark, data_dir).repartition(BUCKETS, KEY)
    return _pair_join(t, s, "left", "colocated")


def join_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join of every raw feed row to the profiles, where one account
    holds a large share of the feed: its rows are salted over several tasks
    and its profile rows copied to each."""
    job_database(spark)
    feed = read_profile_updates(spark, data_dir).select("update_id", KEY)
    profiles = read_user_profiles(spark, data_dir).select(
        KEY, F.col("name").alias("target_name"), F.col("uuid").alias("target_uuid")
    )
    return joins.salted_join(feed, profiles, KEY, "left").select("update_id", KEY, "target_name", "target_uuid")


def join_skewed_buckets(spark: SparkSession, data_dir: str, split_bytes: int = 1 << 30) -> DataFrame:
    """``join_skewed`` of two stored tables, without moving either: the bucket that
    the hot account fills is read in pieces, the others are joined bucket by bucket."""
    db = job_database(spark)
    feed = store(spark, read_profile_updates(spark, data_dir).select("update_id", KEY), db, "profile_updates")
    profiles = read_user_profiles(spark, data_dir).select(KEY, F.col("name").alias("target_name"), F.col("uuid").alias("target_uuid"))
    joined = joins.skewed_bucket_join(spark, feed, store(spark, profiles, db, "user_profiles"), KEY, "left", split_bytes)
    return joined.select("update_id", KEY, "target_name", "target_uuid")


def profiles_with_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles that at least one feed row refers to (semi join)."""
    job_database(spark)
    keys = read_profile_updates(spark, data_dir).select(KEY)
    return read_user_profiles(spark, data_dir).join(keys, KEY, "left_semi")


def profiles_without_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles no feed row refers to, null keys included (anti join)."""
    job_database(spark)
    keys = read_profile_updates(spark, data_dir).where(F.col(KEY).isNotNull()).select(KEY)
    profiles = read_user_profiles(spark, data_dir)
    return profiles.join(keys, profiles[KEY] == keys[KEY], "left_anti")


def bucket_pruned_lookup(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    """Stored profiles of the users changed on ``day``, reading only the
    buckets that can hold them.

    The bucket ids of the keys (at most the bucket count) are collected and
    turned into a filter on the data-file names, which Spark applies while
    listing files, so other buckets' files are never opened.
    """
    db = job_database(spark)
    table = stored_profiles(spark, data_dir, db)
    keys = (
        read_profile_updates(spark, data_dir)
        .where((F.to_date("changed_at") == F.lit(day)) & F.col(KEY).isNotNull())
        .select(KEY)
        .distinct()
    )
    buckets = [r[0] for r in keys.select(bucket_id(KEY, BUCKETS)).distinct().collect()]
    if not buckets:
        return spark.table(table).where(F.lit(False))
    stored = spark.table(table).where(F.col("_metadata.file_name").rlike(bucket_file_pattern(buckets)))
    return stored.join(keys, KEY, "left_semi").select(*PROFILE_COLUMNS)
