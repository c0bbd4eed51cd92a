"""Parquet readers for the profile table, its change feed and their logs.

Every reader compares the file's own schema with the declared one, so a file
with a missing or retyped column is refused instead of read as nulls.  Reads are lazy: filters and column selections of the
caller reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bucketmerge.operators.tables import check_bindable

# The stored profile table: user_id is the merge key and the bucket column.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("nationality", T.StringType()),
    ]
)
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]

# One change message: the full new profile of one user.
UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

# One attempt to load one feed batch into a table.
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("setting", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

NATIONALITY_SCHEMA = T.StructType(
    [
        T.StructField("nationality_id", T.IntegerType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

NAME_WORDS_SCHEMA = T.StructType(
    [
        T.StructField("word_id", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("word", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def file_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    """The columns that table ``name`` really has."""
    return spark.read.parquet(table_path(data_dir, name)).schema


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    check_bindable(file_schema(spark, data_dir, name), schema)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "user_profiles", PROFILE_SCHEMA)


def read_profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "profile_updates", UPDATE_SCHEMA)


def read_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "load_batches", LOAD_LOG_SCHEMA)


def read_table_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "table_settings", SETTINGS_SCHEMA)


def read_nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "nationality_list", NATIONALITY_SCHEMA)


def read_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "name_words", NAME_WORDS_SCHEMA)
