"""Table lifecycle jobs: scan, create, properties, append, drop, reload,
compaction, re-bucketing, bucket reports and schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bucketmerge.functions.buckets import bucket_id
from bucketmerge.operators import tables
from bucketmerge.plans.common import BUCKETS, KEY, job_database, stored_profiles
from bucketmerge.sources import (
    file_schema,
    PROFILE_SCHEMA,
    read_profile_updates,
    read_table_settings,
    read_user_profiles,
)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored profile table read by its qualified name, so its 4-bucket
    layout on user_id is known to later joins."""
    db = job_database(spark)
    return spark.table(stored_profiles(spark, data_dir, db)).alias("t")


def create_bucketed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table with the profile columns in 4 buckets on
    user_id and describe its columns; a second create fails."""
    db = job_database(spark)
    name = f"{db}.user_profiles_new"
    schema = file_schema(spark, data_dir, "user_profiles")
    tables.create_bucketed_table(spark, name, schema, KEY, BUCKETS)
    return tables.describe_columns(spark, name)


def set_table_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a stored table's options from the settings table and read them
    back; the rows are untouched."""
    db = job_database(spark)
    table = stored_profiles(spark, data_dir, db)
    props = tables.settings_for(read_table_settings(spark, data_dir), "user_profiles")
    tables.set_properties(spark, table, props)
    return tables.properties_frame(spark, table)


def append_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the profile columns of every feed row to the stored table,
    bound by name, one file per bucket, without deduplication."""
    db = job_database(spark)
    table = stored_profiles(spark, data_dir, db)
    tables.append(read_profile_updates(spark, data_dir), table, fanout=False)
    return spark.table(table)


def append_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append with one open writer per bucket, as the table's fanout
    setting (taken from the settings table) asks; rows are not sorted."""
    db = job_database(spark)
    props = tables.settings_for(read_table_settings(spark, data_dir), "user_profiles")
    table = stored_profiles(spark, data_dir, db, properties=props)
    tables.append(read_profile_updates(spark, data_dir), table)
    return spark.table(table)


def drop_table_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the profiles twice, drop the copy with its files (twice; the
    second drop does nothing) and list the tables left."""
    db = job_database(spark)
    stored_profiles(spark, data_dir, db)
    stored_profiles(spark, data_dir, db, name="user_profiles_staging")
    tables.drop_table(spark, f"{db}.user_profiles_staging")
    tables.drop_table(spark, f"{db}.user_profiles_staging")
    return spark.sql(f"SHOW TABLES IN {db}").where(~F.col("isTemporary")).select(
        F.col("tableName").alias("table_name")
    )


def reload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profiles into a table, then reload it with the feed's
    profile columns: drop, create in buckets, set properties, append."""
    db = job_database(spark)
    name = f"{db}.profiles_reloaded"
    props = tables.settings_for(read_table_settings(spark, data_dir), "user_profiles")
    tables.reload_table(spark, name, read_user_profiles(spark, data_dir), PROFILE_SCHEMA, KEY, BUCKETS, props)
    tables.reload_table(spark, name, read_profile_updates(spark, data_dir), PROFILE_SCHEMA, KEY, BUCKETS, props)
    return spark.table(name)


def compact(spark: SparkSession, table: str) -> DataFrame:
    """Compact a stored table to one file per bucket and return its rows."""
    tables.compact_table(spark, table)
    return spark.table(table)


def rebucket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the profile table into the bucket count the settings declare
    for its wide copy, and show each row with its new bucket."""
    db = job_database(spark)
    source = stored_profiles(spark, data_dir, db)
    declared = tables.settings_for(read_table_settings(spark, data_dir), "user_profiles_wide")
    n = int(declared.get("num_buckets", BUCKETS))
    column = declared.get("bucket_column", KEY)
    target = tables.rebucket_table(spark, source, f"{db}.user_profiles_wide", n, column)
    return target.withColumn("bucket", bucket_id(column, n))


def bucket_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct key of the profiles and the feed with its bucket of 4."""
    job_database(spark)
    keys = read_user_profiles(spark, data_dir).select(KEY).unionByName(
        read_profile_updates(spark, data_dir).select(KEY)
    ).distinct()
    return keys.select(KEY, bucket_id(KEY, BUCKETS).alias("bucket"))


def bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct keys per bucket of 4, for both tables, empty
    buckets included."""
    job_database(spark)

    def per_bucket(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select(KEY)
            .groupBy(bucket_id(KEY, BUCKETS).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("keys"))
            .withColumn("table_name", F.lit(name))
        )

    counts = per_bucket(read_user_profiles(spark, data_dir), "user_profiles").unionByName(
        per_bucket(read_profile_updates(spark, data_dir), "profile_updates")
    )
    grid = spark.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).select(
        "bucket", F.explode(F.array(F.lit("user_profiles"), F.lit("profile_updates"))).alias("table_name")
    )
    return grid.join(counts, ["table_name", "bucket"], "left").select(
        "table_name",
        "bucket",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
    )


def schema_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's columns with the profile table's by name."""
    job_database(spark)
    rows = tables.schema_alignment(
        file_schema(spark, data_dir, "profile_updates"), file_schema(spark, data_dir, "user_profiles")
    )
    return spark.createDataFrame(
        rows, "column_name string, target_type string, source_type string, status string"
    )
