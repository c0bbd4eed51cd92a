import pytest
from pyspark.sql import functions as F

from bucketmerge.operators import joins, tables
from tests.helpers import bag, final_plan, plan_text


@pytest.fixture()
def sides(spark, db):
    left = spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") % 7).alias("g"), F.lit("l").alias("lv"))
    right = spark.range(200, 600).select(F.col("id").alias("k"), (F.col("id") % 7).alias("g"), F.lit("r").alias("rv"))
    t4 = tables.store_bucketed(spark, left, f"{db}.left4", "k", 4)
    s4 = tables.store_bucketed(spark, right, f"{db}.right4", "k", 4)
    s8 = tables.store_bucketed(spark, right, f"{db}.right8", "k", 8)
    return left, right, t4, s4, s8


def test_strategies_return_the_same_rows(spark, sides):
    left, right, t4, s4, _ = sides
    expected = bag(left.join(right, ["k"], "full").collect())
    for strategy in joins.STRATEGIES:
        assert bag(joins.join_on(t4, s4, ["k"], "full", strategy).collect()) == expected


def test_colocated_join_has_no_exchange(sides):
    _, _, t4, s4, _ = sides
    plan = plan_text(joins.join_on(t4, s4, ["k"], "full", "colocated"))
    assert "Exchange" not in plan and "SortMergeJoin" in plan


def test_colocated_hash_join_has_no_exchange_and_no_sort(sides):
    _, _, t4, s4, _ = sides
    plan = plan_text(joins.join_on(t4, s4, ["k"], "full", "colocated_hash"))
    assert "Exchange" not in plan and "Sort " not in plan and "ShuffledHashJoin" in plan


def test_shuffled_join_exchanges_both_sides_and_never_broadcasts(spark, sides):
    left, right, _, _, _ = sides
    plan = final_plan(joins.join_on(left, right, ["k"], "full", "shuffled"))
    assert plan.count("Exchange hashpartitioning") >= 2
    assert "Broadcast" not in plan


def test_extra_key_and_coalesced_buckets_avoid_shuffle(spark, sides):
    from bucketmerge import config

    config.prepare_session(spark)
    _, _, t4, s4, s8 = sides
    assert "Exchange" not in plan_text(t4.hint("merge").join(s4.hint("merge"), ["k", "g"]))
    assert "Exchange" not in plan_text(joins.join_on(t4, s8, ["k"], "inner", "colocated"))


def test_salted_join_equals_plain_join(spark):
    # Made-up skewed feed: key 5 holds half of the rows; null keys included.
    big = spark.createDataFrame(
        [(i, 5 if i % 2 else i % 50) for i in range(4000)] + [(9000 + i, None) for i in range(5)],
        "id bigint, k bigint",
    )
    small = spark.createDataFrame([(k, f"p{k}") for k in range(0, 40)] + [(5, "dup")], "k bigint, p string")
    got = joins.salted_join(big, small, "k", "left", rows_per_task=200)
    assert bag(got.collect()) == bag(big.join(small, "k", "left").collect())
    assert bag(joins.salted_join(big, small, "k", "inner").collect()) == bag(big.join(small, "k").collect())


def tasks_with(df, key):
    return df.where(F.col("k") == key).select(F.spark_partition_id()).distinct().count()


@pytest.fixture()
def small_partitions(spark):
    """So few rows would otherwise be read and put together by one task."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "2000"}
    with tables.session_settings(spark, settings):
        yield


def test_salted_join_spreads_a_hot_key(spark, small_partitions):
    big = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 5).otherwise(F.col("id") % 50).alias("k"))
    small = spark.createDataFrame([(k, f"p{k}") for k in range(40)], "k bigint, p string")
    assert tasks_with(joins.salted_join(big, small, "k", "left", rows_per_task=200), 5) >= 4
    assert tasks_with(big.join(small.hint("merge"), "k", "left"), 5) == 1


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("copy_bytes", [0, 1 << 20])
def test_skewed_buckets_are_joined_in_pieces(spark, db, small_partitions, how, copy_bytes):
    big = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 5).when(F.col("id") % 501 != 0, F.col("id") % 50).alias("k"))
    small = spark.createDataFrame([(k, f"p{k}") for k in range(40)] + [(5, "dup"), (None, "none")], "k bigint, p string")
    tables.create_bucketed_table(spark, f"{db}.big", big.schema, "k", 8)
    for i in range(4):  # a table that grew: several files per bucket
        tables.append(big.where(F.pmod(F.hash("id"), F.lit(4)) == i), f"{db}.big")
    tables.store_bucketed(spark, small, f"{db}.small", "k", 8)
    sizes = {b: sum(n for _, n in files) for b, files in tables.bucket_files(spark, f"{db}.big").items()}
    got = joins.skewed_bucket_join(spark, f"{db}.big", f"{db}.small", "k", how, max(sizes.values()) - 1, copy_bytes)
    assert bag(got.select("id", "k", "p").collect()) == bag(big.join(small, "k", how).select("id", "k", "p").collect())
    assert tasks_with(got, 5) >= 4
    if copy_bytes:
        plan = final_plan(got)
        assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" in plan and "BroadcastHashJoin" in plan


def test_even_buckets_are_joined_as_they_are(spark, db, sides):
    left, right, *_ = sides
    got = joins.skewed_bucket_join(spark, f"{db}.left4", f"{db}.right4", "k")
    assert bag(got.collect()) == bag(left.join(right, "k", "left").collect()) and "Exchange" not in plan_text(got)
