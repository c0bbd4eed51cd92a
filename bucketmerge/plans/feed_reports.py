"""Reports on the change feed and its load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketmerge.functions.text import canonical_category, category_lookup, is_strict_uuid_v4
from bucketmerge.operators import changes
from bucketmerge.plans.common import KEY, job_database, latest_changes
from bucketmerge.sources import (
    read_load_batches,
    read_nationalities,
    read_profile_updates,
    read_user_profiles,
)

DAY_SECONDS = 86_400


def latest_update_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed reduced to each user's latest change, the merge source."""
    job_database(spark)
    return latest_changes(spark, data_dir).select(
        KEY, "update_id", "batch_id", "name", "uuid", "nationality", "changed_at"
    )


def dedupe_redelivered_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message once, with its number of delivered copies."""
    job_database(spark)
    return changes.dedupe_messages(read_profile_updates(spark, data_dir)).select(
        "update_id", "batch_id", KEY, "name", "uuid", "nationality", "changed_at", "copies"
    )


def profile_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity history of every user's profile, one version per change."""
    job_database(spark)
    return changes.validity_history(read_profile_updates(spark, data_dir)).select(
        "update_id", KEY, "name", "uuid", "nationality", "valid_from", "valid_to", "is_current"
    )


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message (copies removed)."""
    return changes.dedupe_messages(read_profile_updates(spark, data_dir), copies_column=None)


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: arrival time, messages, the greatest lag between change and
    arrival, and messages more than a day late."""
    job_database(spark)
    arrivals = read_load_batches(spark, data_dir).groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
    # One row per batch: adaptive execution broadcasts it once its measured
    # size is under the broadcast threshold.
    msgs = _messages(spark, data_dir).join(arrivals, "batch_id", "left")
    lag = F.floor(
        (F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(1_000_000)
    ).cast("bigint")
    return msgs.withColumn("_lag", lag).groupBy("batch_id").agg(
        F.first("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("updates"),
        F.max("_lag").alias("max_lag_seconds"),
        F.count(F.when(F.col("_lag") > DAY_SECONDS, 1)).alias("late_updates"),
    )


LAG_QUANTILES = [0.5, 0.9, 0.99]


def feed_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: messages, approximate 50th, 90th and 99th
    percentiles and the maximum of their lag (arrival minus change time, in
    whole seconds), to size the streaming watermark from the data.

    Percentiles come from ``percentile_approx`` (bounded memory per day,
    rank error under 0.01% of the day's messages).
    """
    job_database(spark)
    arrivals = read_load_batches(spark, data_dir).groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
    msgs = _messages(spark, data_dir).join(arrivals, "batch_id")
    lag = F.floor((F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(1_000_000)).cast("bigint")
    per_day = msgs.withColumn("_lag", lag).groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.percentile_approx("_lag", LAG_QUANTILES, 10_000).alias("_p"),
        F.max("_lag").alias("max_lag_seconds"),
    )
    return per_day.select(
        "day",
        "updates",
        F.col("_p")[0].alias("p50_lag_seconds"),
        F.col("_p")[1].alias("p90_lag_seconds"),
        F.col("_p")[2].alias("p99_lag_seconds"),
        "max_lag_seconds",
    )


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows, messages, copies, keyless rows, users, and how many
    of them the profile table already has."""
    job_database(spark)
    feed = read_profile_updates(spark, data_dir)
    per_batch = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("update_id").alias("updates"),
        F.count(F.when(F.col(KEY).isNull(), 1)).alias("null_key_rows"),
    )
    known = read_user_profiles(spark, data_dir).select(KEY).where(F.col(KEY).isNotNull()).distinct()
    users = feed.where(F.col(KEY).isNotNull()).select("batch_id", KEY).distinct()
    users = users.join(known.withColumn("_known", F.lit(1)), KEY, "left")
    per_users = users.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("_known").alias("existing_users"),
    )
    return per_batch.join(per_users, "batch_id", "left").select(
        "batch_id",
        "rows",
        "updates",
        (F.col("rows") - F.col("updates")).alias("copies"),
        "null_key_rows",
        F.coalesce("users", F.lit(0)).alias("users"),
        F.coalesce("existing_users", F.lit(0)).alias("existing_users"),
        (F.coalesce("users", F.lit(0)) - F.coalesce("existing_users", F.lit(0))).alias("new_users"),
    )


def updates_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, changed users and keyless messages per UTC day."""
    job_database(spark)
    msgs = _messages(spark, data_dir).withColumn("day", F.to_date("changed_at"))
    return msgs.groupBy("day").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_distinct(KEY).alias("users"),
        F.count(F.when(F.col(KEY).isNull(), 1)).alias("null_key_updates"),
    )


def batch_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged batch: attempts, outcome, timing and its feed rows."""
    job_database(spark)
    log_rows = read_load_batches(spark, data_dir)
    status = log_rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status") == "committed").alias("committed"),
        F.max(F.struct("attempt", "status")).alias("_last"),
        F.min("started_at").alias("first_started_at"),
        F.max("finished_at").alias("last_finished_at"),
    )
    feed = read_profile_updates(spark, data_dir).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.count_distinct("update_id").alias("feed_updates")
    )
    return status.join(feed, "batch_id", "left").select(
        "batch_id",
        "attempts",
        F.coalesce("committed", F.lit(False)).alias("committed"),
        F.col("_last.status").alias("final_status"),
        "first_started_at",
        "last_finished_at",
        (F.col("attempts") > 1).alias("retried"),
        F.coalesce("feed_rows", F.lit(0)).alias("feed_rows"),
        F.coalesce("feed_updates", F.lit(0)).alias("feed_updates"),
    )


def updates_per_user(feed: DataFrame) -> DataFrame:
    """Distinct messages per non-null user: two partial aggregations, so a
    hot user is pre-counted in every map task."""
    return (
        feed.where(F.col(KEY).isNotNull())
        .select(KEY, "update_id")
        .distinct()
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("updates"))
    )


def top_updated_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most messages, ties by smaller id."""
    job_database(spark)
    top = updates_per_user(read_profile_updates(spark, data_dir)).orderBy(F.desc("updates"), F.asc(KEY)).limit(k)
    # The window numbers the k rows left after the top-k, in one small task.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("updates"), F.asc(KEY))).cast("int").alias("rank"),
        KEY,
        "updates",
    )


def feed_violations(feed: DataFrame, nationality_lookup: dict[str, str]) -> DataFrame:
    """Messages that may not reach the profile table, with the first failed
    check: ``null_user_id``, ``bad_uuid`` or ``unknown_nationality``."""
    reason = (
        F.when(F.col(KEY).isNull(), "null_user_id")
        .when(F.col("uuid").isNotNull() & ~is_strict_uuid_v4("uuid"), "bad_uuid")
        .when(
            F.col("nationality").isNotNull() & canonical_category("nationality", nationality_lookup).isNull(),
            "unknown_nationality",
        )
    )
    return feed.withColumn("reason", reason)


def update_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every distinct message: failing ones go, with their reason, to
    a quarantine table; passing ones to the table the merge reads.  Returns
    the quarantined messages."""
    db = job_database(spark)
    lookup = category_lookup(read_nationalities(spark, data_dir), "nationality", "nationality_id")
    checked = feed_violations(_messages(spark, data_dir), lookup)
    checked.where(F.col("reason").isNotNull()).write.format("parquet").saveAsTable(f"{db}.profile_updates_quarantine")
    checked.where(F.col("reason").isNull()).drop("reason").write.format("parquet").saveAsTable(f"{db}.profile_updates_valid")
    return spark.table(f"{db}.profile_updates_quarantine").select("update_id", "batch_id", KEY, "reason")
