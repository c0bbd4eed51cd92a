"""Copies of the profile table and its feed for tests, without personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketmerge.functions import generators
from bucketmerge.operators.joins import salted_join
from bucketmerge.plans.common import KEY, job_database, store
from bucketmerge.plans.generation import SEED
from bucketmerge.sources import UPDATE_SCHEMA, read_name_words, read_profile_updates, read_user_profiles


def shuffled_numbers(keys: DataFrame, key: str, seed: int) -> DataFrame:
    """Each distinct non-null ``key`` with its ``number`` from 1, in the order of a seeded hash.

    Keys are numbered within the first four hex digits of their hash, which spread them
    evenly; each such group then starts where the one before ends.
    """
    digest = generators.seeded_hash(key, "user", seed)
    hashed = keys.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_hash", digest).withColumn("_group", F.substring("_hash", 1, 4))
    sizes = hashed.groupBy("_group").agg(F.count(F.lit(1)).alias("_size"))
    # One row per group, so at most 16**4 rows reach this window and the broadcast.
    before = F.sum("_size").over(Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_group", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_group").orderBy("_hash", key))
    return hashed.withColumn("_place", place).join(F.broadcast(starts), "_group").select(key, (F.col("_start") + F.col("_place")).alias("number"))


def _unless_null(column: str, value: Column) -> Column:
    return F.when(F.col(column).isNotNull(), value)


def masked(rows: DataFrame, numbers: DataFrame, given: list[str], family: list[str], seed: int) -> DataFrame:
    """``rows`` with stand-ins for user_id, name and uuid. Equal values get equal stand-ins, nulls stay null."""
    name = _unless_null("name", generators.name_col("name", given, family, seed))
    uuid = _unless_null("uuid", generators.uuid_col("uuid", seed))
    numbered = salted_join(rows, numbers, KEY, "left")
    return numbered.withColumns({KEY: F.col("number"), "name": name, "uuid": uuid}).select(*rows.columns)


def masked_test_tables(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Store masked copies of the profile table and of its feed; returns the rows of both.

    Joins on user_id pair the same rows as before, and repeated keys, repeated rows and
    hot accounts stay. The numbers that stand for users are worked out on the way and
    never stored. Whoever knows ``seed`` can check a guessed value against its stand-in,
    so tables that leave the team need a secret one.
    """
    return mask_tables(spark, data_dir, job_database(spark), seed)


def mask_tables(spark: SparkSession, data_dir: str, db: str, seed: int = SEED) -> DataFrame:
    """``masked_test_tables`` with its tables, ``user_profiles`` and ``profile_updates``, in database ``db``."""
    sources = {"user_profiles": read_user_profiles(spark, data_dir), "profile_updates": read_profile_updates(spark, data_dir)}
    given, family = generators.load_name_lists(read_name_words(spark, data_dir))
    numbers = shuffled_numbers(sources["user_profiles"].select(KEY).unionByName(sources["profile_updates"].select(KEY)), KEY, seed)
    profiles, updates = (spark.table(store(spark, masked(rows, numbers, given, family, seed), db, name, one_file=False)).withColumn("table_name", F.lit(name)) for name, rows in sources.items())
    feed_only = {f.name: F.lit(None).cast(f.dataType) for f in UPDATE_SCHEMA.fields if f.name not in profiles.columns}
    both = profiles.withColumns(feed_only).unionByName(updates)
    return both.select("table_name", KEY, "name", "uuid", "nationality", "update_id", "batch_id", "changed_at")
