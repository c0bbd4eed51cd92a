import os

import pytest
from pyspark.sql import functions as F

from bucketmerge.functions.buckets import bucket_id
from bucketmerge.operators import tables
from bucketmerge.sources import PROFILE_SCHEMA
from tests.helpers import bag, plan_text


def test_bucket_ids_match_spark_bucketing(spark):
    keys = spark.createDataFrame([(k,) for k in range(1, 9)] + [(None,)], "k bigint")
    got = [r.b for r in keys.select(bucket_id("k", 4).alias("b")).collect()]
    assert got == [1, 0, 3, 0, 0, 1, 3, 0, 2]


def test_append_writes_one_file_per_bucket_matching_bucket_id(spark, db):
    name = f"{db}.profiles"
    tables.create_bucketed_table(spark, name, PROFILE_SCHEMA, "user_id", 4)
    rows = spark.range(1, 1001).select(
        F.col("id").alias("user_id"), F.lit("n").alias("name"), F.lit("u").alias("uuid"), F.lit("x").alias("nationality")
    )
    tables.append(rows, name)
    files = tables.table_files(spark, name).collect()
    assert sorted(f.bucket for f in files) == [0, 1, 2, 3]
    check = spark.table(name).select(
        bucket_id("user_id", 4).alias("b"),
        F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{5})\.c\d+", 1).cast("int").alias("f"),
    )
    assert check.where(F.col("b") != F.col("f")).count() == 0


def test_create_refuses_existing_table(spark, db):
    name = f"{db}.once"
    tables.create_bucketed_table(spark, name, PROFILE_SCHEMA, "user_id", 4)
    with pytest.raises(Exception):
        tables.create_bucketed_table(spark, name, PROFILE_SCHEMA, "user_id", 4)
    assert spark.table(name).count() == 0
    assert tables.table_layout(spark, name).num_buckets == 4


def test_append_binds_by_name_and_refuses_missing_column(spark, db):
    name = f"{db}.bind"
    tables.create_bucketed_table(spark, name, PROFILE_SCHEMA, "user_id", 4)
    df = spark.createDataFrame([("b", 7, "u", "x", 1)], "NAME string, user_id bigint, uuid string, nationality string, extra int")
    tables.append(df, name)
    assert spark.table(name).collect()[0].asDict() == {"user_id": 7, "name": "b", "uuid": "u", "nationality": "x"}
    with pytest.raises(ValueError):
        tables.append(df.drop("uuid"), name)
    with pytest.raises(ValueError):
        tables.append(df.withColumn("user_id", F.col("user_id").cast("string")), name)


def test_fanout_append_has_no_sort(spark, db):
    name = f"{db}.fanout"
    tables.create_bucketed_table(spark, name, PROFILE_SCHEMA, "user_id", 4, {tables.FANOUT_PROPERTY: "true"})
    rows = spark.range(100).select(
        F.col("id").alias("user_id"), F.lit("n").alias("name"), F.lit("u").alias("uuid"), F.lit("x").alias("nationality")
    )
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "4")
    try:
        plan = spark.sql(f"EXPLAIN INSERT INTO {name} SELECT /*+ REPARTITION(4, user_id) */ * FROM VALUES (1L, 'a', 'b', 'c') AS v(user_id, name, uuid, nationality)").first()[0]
    finally:
        spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    assert "Sort " not in plan
    tables.append(rows, name)
    assert spark.table(name).count() == 100
    assert len(tables.table_files(spark, name).collect()) == 4


def test_drop_purge_removes_files_and_is_repeatable(spark, db):
    name = f"{db}.gone"
    tables.store_bucketed(spark, spark.range(10).withColumnRenamed("id", "user_id"), name, "user_id", 4)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    tables.drop_table(spark, name)
    tables.drop_table(spark, name)
    assert not os.path.exists(location.replace("file:", ""))


def test_properties_survive_rewrites(spark, db):
    name = f"{db}.props"
    tables.store_bucketed(spark, spark.range(10).withColumnRenamed("id", "user_id"), name, "user_id", 4)
    tables.set_properties(spark, name, {"format": "parquet", "merge_key": "user_id"})
    tables.append(spark.range(10, 20).withColumnRenamed("id", "user_id"), name)
    tables.compact_table(spark, name)
    assert tables.table_properties(spark, name) == {"format": "parquet", "merge_key": "user_id"}
    assert spark.table(name).count() == 20
    assert len(tables.table_files(spark, name).collect()) == 4


def test_compaction_keeps_rows_and_leaves_one_file_per_bucket(spark, db):
    name = f"{db}.fragmented"
    tables.create_bucketed_table(spark, name, PROFILE_SCHEMA, "user_id", 4)
    # Made-up rows with a repeated row and a null key.
    rows = [(i, f"n{i}", None, "x") for i in range(30)] + [(3, "n3", None, "x"), (None, "z", "u", None)]
    df = spark.createDataFrame(rows, PROFILE_SCHEMA)
    for part in range(3):
        tables.append(df.where(F.coalesce(F.col("user_id"), F.lit(0)) % 3 == part), name)
    assert len(tables.table_files(spark, name).collect()) > 4
    tables.compact_table(spark, name)
    assert len(tables.table_files(spark, name).collect()) == 4
    assert bag(spark.table(name).collect()) == bag(rows)


def test_schema_alignment():
    from pyspark.sql import types as T

    src = T.StructType([T.StructField("USER_ID", T.LongType()), T.StructField("name", T.IntegerType()), T.StructField("x", T.StringType())])
    tgt = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("uuid", T.StringType())])
    rows = {r[0]: r[3] for r in tables.schema_alignment(src, tgt)}
    assert rows == {"user_id": "match", "name": "type_differs", "uuid": "missing_in_source", "x": "extra_in_source"}
    with pytest.raises(ValueError):
        tables.check_bindable(src, tgt)


def hidden(spark, name):
    """A property as stored in the catalog; SHOW TBLPROPERTIES hides some values."""
    session = spark._jsparkSession.sessionState().catalog()
    table = spark._jvm.org.apache.spark.sql.catalyst.TableIdentifier(name.split(".")[1], spark._jvm.scala.Option.apply(name.split(".")[0]))
    properties = session.getTableMetadata(table).properties()
    return lambda key: properties.apply(key)


def test_rewrites_keep_hidden_and_option_properties(spark, db):
    name = f"{db}.secretive"
    tables.store_bucketed(spark, spark.range(10).withColumnRenamed("id", "user_id"), name, "user_id", 4)
    # Made-up values; the first looks like a secret to Spark.
    tables.set_properties(spark, name, {"partner.token": "abc", "option.mode": "fast"})
    tables.compact_table(spark, name)
    stored = hidden(spark, name)
    assert (stored("partner.token"), stored("option.mode")) == ("abc", "fast")
    with pytest.raises(ValueError):
        tables.rebucket_table(spark, name, f"{db}.copy", 8, "user_id")


@pytest.mark.parametrize("stop_at", range(1, 6))
def test_a_stop_while_committing_leaves_the_old_or_the_new_table(spark, db, monkeypatch, stop_at):
    name = f"{db}.stopped{stop_at}"
    tables.store_bucketed(spark, spark.range(10).withColumnRenamed("id", "user_id"), name, "user_id", 4)
    calls = []

    def stopping(original):
        def step(*args):
            calls.append(args)
            if len(calls) == stop_at:
                raise KeyboardInterrupt
            return original(*args)

        return step

    with monkeypatch.context() as m:
        for step in ("_set_location", "set_properties", "_drop_replaced", "table_location"):
            m.setattr(tables, step, stopping(getattr(tables, step)))
        with pytest.raises(KeyboardInterrupt):
            tables.rewrite_table(spark, name, spark.range(100, 103).withColumnRenamed("id", "user_id"))
    assert spark.table(name).count() in (3, 10)
    tables.rewrite_table(spark, name, spark.range(100, 105).withColumnRenamed("id", "user_id"))
    assert spark.table(name).count() == 5


def test_drop_removes_replaced_files_too(spark, db):
    name = f"{db}.twice"
    tables.store_bucketed(spark, spark.range(10).withColumnRenamed("id", "user_id"), name, "user_id", 4)
    folders = [tables.table_location(spark, name)]
    for _ in range(2):
        tables.compact_table(spark, name)
        folders.append(tables.table_location(spark, name))
    exist = [os.path.exists(f.replace("file:", "")) for f in folders]
    assert exist == [False, True, True]
    tables.drop_table(spark, name)
    assert not any(os.path.exists(f.replace("file:", "")) for f in folders)


def test_several_tasks_write_a_large_bucket(spark, db):
    name = f"{db}.large"
    rows = spark.range(0, 40_000, 1, 8).select(F.lit(7).cast("long").alias("user_id"), F.sha2(F.col("id").cast("string"), 256).alias("name"))
    with tables.session_settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k"}):
        tables.store_bucketed(spark, rows, name, "user_id", 4, one_file=False)
    files = tables.table_files(spark, name).collect()
    assert len(files) > 1 and len({f.bucket for f in files}) == 1
    assert spark.table(name).distinct().count() == 40_000


def test_buckets_are_written_without_a_sort(spark, db, monkeypatch):
    name, settings = f"{db}.unsorted", []
    original = tables.session_settings
    monkeypatch.setattr(tables, "session_settings", lambda spark, s: settings.append(s) or original(spark, s))
    tables.store_bucketed(spark, spark.range(100).withColumnRenamed("id", "user_id"), name, "user_id", 4)
    assert {"spark.sql.maxConcurrentOutputFileWriters": "1"} in settings
    assert len(tables.table_files(spark, name).collect()) == 4


@pytest.fixture()
def large_append(spark, tmp_path, monkeypatch):
    """Rows from files that count as large buckets, and the writes made: open files and plan of each."""
    # Made-up rows: a frequent key, repeated rows, null keys and null values.
    rows = [(7, f"n{i % 50}", None, "x") for i in range(200)] + [(i, f"n{i}", "u", None) for i in range(100)] + [(None, "z", "u", "x")] * 2
    spark.createDataFrame(rows, PROFILE_SCHEMA).write.parquet(f"{tmp_path}/rows")
    writes, original = [], tables.insert_by_bucket
    monkeypatch.setattr(tables, "GATHER_BYTES", 10, raising=False)
    monkeypatch.setattr(tables, "insert_by_bucket", lambda df, name, n=1: writes.append((n, plan_text(df))) or original(df, name, n))
    return spark.read.parquet(f"{tmp_path}/rows"), rows, writes


def test_the_file_of_a_large_bucket_is_gathered_without_a_shuffle(spark, db, large_append):
    df, rows, writes = large_append
    name = f"{db}.gathered"
    tables.create_bucketed_table(spark, name, PROFILE_SCHEMA, "user_id", 4)
    for times in (1, 2):
        tables.append(df, name)
        assert "Exchange" not in writes[-1][1]
        assert sorted(f.bucket for f in tables.table_files(spark, name).collect()) == sorted([0, 1, 2, 3] * times)
        assert bag(spark.table(name).collect()) == bag(rows * times)
    assert [t.name for t in spark.catalog.listTables(db)] == ["gathered"]
    writes.clear()
    tables.compact_table(spark, name)
    assert len(writes) == 1  # the stored buckets are read where they lie
    assert len(tables.table_files(spark, name).collect()) == 4 and bag(spark.table(name).collect()) == bag(rows * 2)


def test_fanout_appends_gather_large_buckets_without_a_sort(spark, db, large_append):
    df, rows, writes = large_append
    name = f"{db}.fanned"
    tables.create_bucketed_table(spark, name, PROFILE_SCHEMA, "user_id", 4, {tables.FANOUT_PROPERTY: "true"})
    tables.append(df, name)
    assert "Exchange" not in writes[-1][1]
    assert all(open_files == 4 and "Sort " not in plan for open_files, plan in writes)
    assert len(tables.table_files(spark, name).collect()) == 4 and bag(spark.table(name).collect()) == bag(rows)


def test_reloads_gather_large_buckets_and_leave_nothing_of_earlier_loads(spark, db, large_append):
    df, rows, writes = large_append
    name = f"{db}.reloaded"
    for load in (df.withColumn("name", F.lit("earlier")), df):
        tables.reload_table(spark, name, load, PROFILE_SCHEMA, "user_id", 4, {"format": "parquet"})
        assert "Exchange" not in writes[-1][1]
    assert len(tables.table_files(spark, name).collect()) == 4 and bag(spark.table(name).collect()) == bag(rows)
    assert tables.table_properties(spark, name) == {"format": "parquet"}
    assert [t.name for t in spark.catalog.listTables(db)] == ["reloaded"]


def test_rows_from_a_folder_with_a_space_can_be_appended(spark, db, tmp_path):
    spark.range(10).withColumnRenamed("id", "user_id").write.parquet(f"{tmp_path}/new rows")
    rows = spark.read.parquet(f"{tmp_path}/new rows")
    assert tables.stored_bytes(rows) > 0
    assert tables.store_bucketed(spark, rows, f"{db}.spaced", "user_id", 4).count() == 10
