"""Generation jobs: seeded stand-in profiles, SQL generator functions, and
the original end-to-end job that generates, loads and merges two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmerge.functions import generators
from bucketmerge.operators import merge, tables
from bucketmerge.plans.common import BUCKETS, KEY, job_database
from bucketmerge.sources import PROFILE_SCHEMA, read_name_words, read_nationalities, read_user_profiles
from bucketmerge.sources.synthetic import distinct_keys, key_range, with_profile_columns

SEED = 42
# Key range and seeds of the original job: keys 1 to 999,999, target made
# with seed 1, source with seed 2.
RANGE_START, RANGE_END = 1, 1_000_000
TARGET_SEED, SOURCE_SEED = 1, 2
FANOUT = {tables.FANOUT_PROPERTY: "true"}


def _lists(spark: SparkSession, data_dir: str):
    given, family = generators.load_name_lists(read_name_words(spark, data_dir))
    nationalities, weights = generators.load_nationality_list(read_nationalities(spark, data_dir))
    return given, family, nationalities, weights


def _profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_keys(read_user_profiles(spark, data_dir), KEY)


def stand_in_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys for a stand-in user table as large as the stored one: 1 to its number of rows."""
    return key_range(spark, 1, read_user_profiles(spark, data_dir).count() + 1, KEY)


def synthetic_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded name, uuid and nationality for each stored key."""
    job_database(spark)
    given, family, nationalities, _ = _lists(spark, data_dir)
    return with_profile_columns(_profile_keys(spark, data_dir), given, family, nationalities, SEED)


def generate_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded version-4 style UUID for each stored key."""
    job_database(spark)
    return _profile_keys(spark, data_dir).select(KEY, generators.uuid_col(KEY, SEED).alias("uuid"))


def generate_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded person name from the word lists for each stored key."""
    job_database(spark)
    given, family = generators.load_name_lists(read_name_words(spark, data_dir))
    return _profile_keys(spark, data_dir).select(KEY, generators.name_col(KEY, given, family, SEED).alias("name"))


def generate_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded, uniformly drawn nationality for each stored key."""
    job_database(spark)
    nationalities, _ = generators.load_nationality_list(read_nationalities(spark, data_dir))
    return _profile_keys(spark, data_dir).select(
        KEY, generators.nationality_col(KEY, nationalities, SEED).alias("nationality")
    )


def generate_weighted_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded nationality drawn in proportion to the list's weights."""
    job_database(spark)
    nationalities, weights = generators.load_nationality_list(read_nationalities(spark, data_dir))
    return _profile_keys(spark, data_dir).select(
        KEY, generators.weighted_nationality_col(KEY, nationalities, weights, SEED).alias("nationality")
    )


def sql_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register randomUUID, randomName and randomNationality as SQL
    functions and fill a profile from each stored key with plain SQL."""
    job_database(spark)
    given, family, nationalities, _ = _lists(spark, data_dir)
    generators.register_generators(spark, given, family, nationalities, SEED)
    _profile_keys(spark, data_dir).createOrReplaceTempView("profile_keys")
    return spark.sql(
        "SELECT user_id, randomName(user_id) AS name, randomUUID(user_id) AS uuid, "
        "randomNationality(user_id) AS nationality FROM profile_keys"
    )


def load_synthetic_users(
    spark: SparkSession, name: str, start: int, end: int, seed: int, lists, properties=None
) -> None:
    """Drop ``name`` with its files, create it in 4 buckets on user_id, set
    ``properties`` and append generated users for keys ``start`` to
    ``end - 1`` (one file per bucket).  The columns are filled by calling
    the generators registered as SQL functions for ``seed``."""
    given, family, nationalities, _ = lists
    names = generators.register_generators(spark, given, family, nationalities, seed)
    uuid_fn, name_fn, nationality_fn = names
    keys = key_range(spark, start, end)
    users = keys.select(
        KEY,
        F.call_function(name_fn, F.col(KEY)).alias("name"),
        F.call_function(uuid_fn, F.col(KEY)).alias("uuid"),
        F.call_function(nationality_fn, F.col(KEY)).alias("nationality"),
    )
    tables.drop_table(spark, name)
    tables.create_bucketed_table(spark, name, PROFILE_SCHEMA, KEY, BUCKETS)
    tables.set_properties(spark, name, properties or {})
    tables.append(users, name)


def synthetic_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate users 1 to 999,999 with seed 1 into a fresh 4-bucket table
    and read them back."""
    db = job_database(spark)
    name = f"{db}.users"
    load_synthetic_users(spark, name, RANGE_START, RANGE_END, TARGET_SEED, _lists(spark, data_dir))
    return spark.table(name)


def run_pipeline(spark: SparkSession, data_dir: str, join_mode: str) -> DataFrame:
    """Generate a target (seed 1) and a source (seed 2) over one key range,
    load each into a 4-bucket table (fanout on for the target), and upsert
    the source into the target with ``join_mode`` (``colocated``: bucket by
    bucket, no shuffle; ``shuffled``: layout ignored, both sides hashed by
    key, no broadcast).  Returns the stored target."""
    db = job_database(spark)
    lists = _lists(spark, data_dir)
    source, target = f"{db}.users", f"{db}.users_target"
    load_synthetic_users(spark, source, RANGE_START, RANGE_END, SOURCE_SEED, lists)
    load_synthetic_users(spark, target, RANGE_START, RANGE_END, TARGET_SEED, lists, FANOUT)
    # The generated source has one row per key: no hot keys to look for.
    merge.merge_into(spark, target, spark.table(source), KEY, strategy=join_mode, one_row_per_key=True)
    return spark.table(target)


def synthetic_source_target_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole original job with the co-located join."""
    return run_pipeline(spark, data_dir, "colocated")


def upsert_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole original job with the join mode it applies by default: a
    shuffled sort-merge join that ignores the bucket layout and never
    broadcasts.  Same rows as ``synthetic_source_target_merge``."""
    return run_pipeline(spark, data_dir, "shuffled")
