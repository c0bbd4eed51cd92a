"""Data-quality jobs over the profile table and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmerge.functions.text import (
    canonical_category,
    category_lookup,
    clean_name,
    clean_uuid,
    name_key,
    uuid_key,
)
from bucketmerge.operators import sketches
from bucketmerge.plans.common import KEY, job_database
from bucketmerge.plans.feed_reports import updates_per_user
from bucketmerge.sources import read_nationalities, read_profile_updates, read_user_profiles

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def cleanse_profiles(profiles: DataFrame, nationality_lookup: dict[str, str]) -> DataFrame:
    """Profiles with canonical text: NFC names with single inner spaces,
    canonical UUIDs, list spellings of nationalities; invalid becomes null."""
    return profiles.select(
        KEY,
        clean_name("name").alias("name"),
        clean_uuid("uuid").alias("uuid"),
        canonical_category("nationality", nationality_lookup).alias("nationality"),
    )


def profile_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored profile with its text in canonical form."""
    job_database(spark)
    lookup = category_lookup(read_nationalities(spark, data_dir), "nationality", "nationality_id")
    return cleanse_profiles(read_user_profiles(spark, data_dir), lookup)


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by more than one stored row, and how many distinct
    versions those rows carry."""
    job_database(spark)
    profiles = read_user_profiles(spark, data_dir).where(F.col(KEY).isNotNull())
    versions = profiles.groupBy(KEY, "name", "uuid", "nationality").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        versions.groupBy(KEY)
        .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
    )


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every column of both tables."""
    job_database(spark)
    parts = [
        sketches.column_profile(read_user_profiles(spark, data_dir), "user_profiles"),
        sketches.column_profile(read_profile_updates(spark, data_dir), "profile_updates"),
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "column_name", "rows", "nulls", F.col("distinct").cast("bigint").alias("distinct_values"))


def approx_distinct_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``column_quality_profile`` with HyperLogLog++ distinct counts."""
    job_database(spark)
    parts = [
        sketches.column_profile(read_user_profiles(spark, data_dir), "user_profiles", exact=False),
        sketches.column_profile(read_profile_updates(spark, data_dir), "profile_updates", exact=False),
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "column_name", "rows", "nulls", F.col("distinct").cast("double").alias("approx_distinct"))


def uuid_collision_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """UUIDs held by two or more users once case, dashes and spaces are
    ignored."""
    job_database(spark)
    profiles = read_user_profiles(spark, data_dir).where(F.col("uuid").isNotNull() & F.col(KEY).isNotNull())
    pairs = profiles.select(uuid_key("uuid").alias("uuid_key"), KEY).distinct()
    return (
        pairs.groupBy("uuid_key")
        .agg(F.count(F.lit(1)).alias("users"), F.min(KEY).alias("min_user_id"))
        .where(F.col("users") >= 2)
    )


def nationality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stored rows per list nationality (zeros included), with
    unknown and missing values pooled under null."""
    job_database(spark)
    nat = read_nationalities(spark, data_dir)
    lookup = category_lookup(nat, "nationality", "nationality_id")
    profiles = read_user_profiles(spark, data_dir)
    counts = profiles.groupBy(canonical_category("nationality", lookup).alias("nationality")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = profiles.count()
    categories = nat.select("nationality").distinct().unionByName(
        spark.range(1).select(F.lit(None).cast("string").alias("nationality"))
    )
    grid = categories.join(counts, categories["nationality"].eqNullSafe(counts["nationality"]), "left").select(
        categories["nationality"], F.coalesce(counts["rows"], F.lit(0)).cast("bigint").alias("rows")
    )
    return grid.select("nationality", "rows", (F.col("rows") / F.lit(float(total) if total else None)).alias("share"))


def duplicate_person_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct users sharing a normalised name and nationality."""
    job_database(spark)
    lookup = category_lookup(read_nationalities(spark, data_dir), "nationality", "nationality_id")
    people = read_user_profiles(spark, data_dir).where(F.col(KEY).isNotNull()).select(
        KEY,
        name_key("name").alias("name_key"),
        canonical_category("nationality", lookup).alias("nationality"),
    )
    people = people.where(F.col("name_key").isNotNull() & F.col("nationality").isNotNull()).distinct()
    return (
        people.groupBy("name_key", "nationality")
        .agg(F.count(F.lit(1)).alias("users"), F.min(KEY).alias("min_user_id"))
        .where(F.col("users") >= 2)
    )


def approx_top_updated_users(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Users holding at least 1% of the feed's keyed rows, from one pass
    with 2,000 Misra-Gries counters per partition."""
    job_database(spark)
    feed = read_profile_updates(spark, data_dir).where(F.col(KEY).isNotNull())
    return sketches.heavy_hitters(feed, KEY, share, k=2000)


def approx_distinct_users_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per batch."""
    job_database(spark)
    return read_profile_updates(spark, data_dir).groupBy("batch_id").agg(
        F.approx_count_distinct(KEY, 0.01).cast("double").alias("distinct_users")
    )


def approx_updates_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of messages per user (rank error well under
    0.1% of the users)."""
    job_database(spark)
    counts = updates_per_user(read_profile_updates(spark, data_dir))
    qs = counts.agg(F.percentile_approx("updates", QUANTILES, 10_000).alias("v"))
    return qs.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.value").cast("bigint").alias("updates_per_user"))
