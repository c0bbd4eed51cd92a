"""Jobs that look at accounts as a whole: which belong together, what each looked like and when it changed, the curated table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmerge.functions.text import category_lookup, uuid_key
from bucketmerge.operators import changes, components
from bucketmerge.operators.joins import salted_join
from bucketmerge.plans.common import KEY, VALUE_COLUMNS, job_database, latest_changes, store
from bucketmerge.plans.quality import cleanse_profiles
from bucketmerge.sources import PROFILE_COLUMNS, read_nationalities, read_profile_updates, read_user_profiles


def shared_uuid_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that have held the same UUID, directly or through others.

    All UUIDs that an account ever had count, from the stored table and from the feed,
    ignoring case, dashes and outer white space; text that is no UUID links nobody.
    """
    job_database(spark)
    uuid = uuid_key("uuid")
    rows = read_user_profiles(spark, data_dir).select(KEY, "uuid").unionByName(read_profile_updates(spark, data_dir).select(KEY, "uuid"))
    holdings = rows.select(KEY, F.when(uuid.rlike(r"^[0-9a-f]{32}\z"), uuid).alias("uuid"))
    members = components.connected_components(components.star_links(holdings, KEY, "uuid")).select(F.col("key").alias(KEY), F.col("component").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_users"))
    return salted_join(members, sizes, "group_id", "inner").select(KEY, "group_id", "group_users")


def profile_history_as_of(spark: SparkSession, data_dir: str, instant: dt.datetime = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Each user's profile version valid at ``instant`` beside the stored row.

    ``origin`` says where an as-of rebuild takes the row from: ``updated`` (the version,
    in place of the stored row), ``inserted`` (the version alone) or ``kept``.
    """
    job_database(spark)
    history = changes.validity_history(read_profile_updates(spark, data_dir), KEY)
    at = F.lit(instant)
    valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    valid = valid.select(F.col(KEY).alias("_user"), "update_id", "valid_from", "valid_to", *VALUE_COLUMNS)
    stored = read_user_profiles(spark, data_dir).select(KEY, F.lit(True).alias("_stored"), *[F.col(c).alias(f"stored_{c}") for c in VALUE_COLUMNS])
    joined = stored.join(valid, F.col(KEY) == F.col("_user"), "full")
    origin = F.when(F.col("_user").isNull(), "kept").when(F.col("_stored").isNull(), "inserted").otherwise("updated")
    return joined.select(F.coalesce(KEY, "_user").alias(KEY), origin.alias("origin"), "update_id", "valid_from", "valid_to", *VALUE_COLUMNS, *[f"stored_{c}" for c in VALUE_COLUMNS])


def profile_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a profile value in the feed, with the value before and after it.

    A user's first change is compared with its stored row.
    """
    job_database(spark)
    return changes.value_changes(read_profile_updates(spark, data_dir), read_user_profiles(spark, data_dir), VALUE_COLUMNS, KEY)


def curated_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile table that others read: one row per user, in canonical text.

    A user's candidates are its latest change or, without any, its stored rows. Where
    they still differ once standardised, nobody can tell which is right: all of them go
    to ``<database>.curated_quarantine`` as they were, as do rows without a user_id.
    """
    return curate(spark, data_dir, job_database(spark))


def curate(spark: SparkSession, data_dir: str, db: str) -> DataFrame:
    """``curated_profiles_job`` with its tables in database ``db``."""
    stored, feed = read_user_profiles(spark, data_dir), read_profile_updates(spark, data_dir)
    latest = latest_changes(spark, data_dir).select(*PROFILE_COLUMNS)
    untouched = stored.where(F.col(KEY).isNotNull()).join(latest.select(KEY), KEY, "left_anti")
    candidates = latest.unionByName(untouched.select(*PROFILE_COLUMNS))
    lookup = category_lookup(read_nationalities(spark, data_dir), "nationality", "nationality_id")
    values = F.struct(*VALUE_COLUMNS)
    per_user = cleanse_profiles(candidates, lookup).groupBy(KEY).agg(F.min(values).alias("_v"), (F.min(values) == F.max(values)).alias("_agree"))
    users = spark.table(store(spark, per_user, db, "curated_candidates"))
    disputed = candidates.join(users.where("not _agree").select(KEY), KEY, "left_semi").withColumn("reason", F.lit("candidates differ"))
    keyless = stored.select(*PROFILE_COLUMNS).unionByName(feed.select(*PROFILE_COLUMNS)).where(F.col(KEY).isNull()).withColumn("reason", F.lit("null user_id"))
    disputed.unionByName(keyless).write.format("parquet").saveAsTable(f"{db}.curated_quarantine")
    return spark.table(store(spark, users.where("_agree").select(KEY, "_v.*"), db, "curated_profiles"))
