from pyspark.sql import functions as F

from bucketmerge.functions import generators
from bucketmerge.sources import read_name_words, read_nationalities
from bucketmerge.sources.synthetic import key_range, with_profile_columns


def lists(spark, data_root):
    d = f"{data_root}/sf0.001"
    given, family = generators.load_name_lists(read_name_words(spark, d))
    nats, weights = generators.load_nationality_list(read_nationalities(spark, d))
    return given, family, nats, weights


def test_uuid_known_value_and_format(spark):
    df = key_range(spark, 1, 2001).select("user_id", generators.uuid_col("user_id", 42).alias("u"))
    first = df.where("user_id = 1").first().u
    assert first == "29346855-1382-432d-8388-6ca50cccce94"
    bad = df.where(~F.col("u").rlike(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-8[0-9a-f]{3}-[0-9a-f]{12}$"))
    assert bad.count() == 0
    assert df.select("u").distinct().count() == 2000


def test_seeded_int_matches_python_md5(spark):
    import hashlib

    got = key_range(spark, 1, 2).select(generators.seeded_int("user_id", "name", 42)).first()[0]
    assert got == int(hashlib.md5(b"42:name:1").hexdigest()[:8], 16) == 1908260354


def test_same_rows_at_any_partition_count(spark, data_root):
    given, family, nats, _ = lists(spark, data_root)
    a = with_profile_columns(key_range(spark, 1, 3000, partitions=1), given, family, nats, 7)
    b = with_profile_columns(key_range(spark, 1, 3000, partitions=13), given, family, nats, 7)
    assert sorted(a.collect()) == sorted(b.collect())


def test_names_are_two_list_words_and_nationalities_from_list(spark, data_root):
    given, family, nats, _ = lists(spark, data_root)
    df = with_profile_columns(key_range(spark, 1, 2000), given, family, nats, 42).toPandas()
    parts = df["name"].str.split(" ", n=1, expand=False)
    assert all(p[0] in set(given) and p[1] in set(family) for p in parts)
    assert set(df["nationality"]) <= set(nats)


def test_sql_functions_equal_column_expressions(spark, data_root):
    given, family, nats, _ = lists(spark, data_root)
    generators.register_generators(spark, given, family, nats, 42)
    key_range(spark, 1, 500).createOrReplaceTempView("gen_keys")
    via_sql = spark.sql(
        "SELECT user_id, randomName(user_id) AS name, randomUUID(user_id) AS uuid, "
        "randomNationality(user_id) AS nationality FROM gen_keys"
    )
    via_cols = with_profile_columns(key_range(spark, 1, 500), given, family, nats, 42)
    assert sorted(via_sql.collect()) == sorted(via_cols.collect())


def test_weighted_draw_follows_weights(spark, data_root):
    _, _, nats, weights = lists(spark, data_root)
    n = 200_000
    df = key_range(spark, 1, n + 1).select(generators.weighted_nationality_col("user_id", nats, weights, 42).alias("x"))
    shares = {r.x: r["count"] / n for r in df.groupBy("x").count().collect()}
    total = sum(weights)
    for name, w in zip(nats, weights):
        assert abs(shares.get(name, 0.0) - w / total) < 0.01


def test_weighted_draw_edges(spark):
    # Zero weight is never drawn; the first category whose running sum
    # exceeds u*W wins.
    df = key_range(spark, 1, 5000).select(
        generators.weighted_nationality_col("user_id", ["a", "b", "c"], [1.0, 0.0, 1.0], 3).alias("x")
    )
    assert {r.x for r in df.distinct().collect()} == {"a", "c"}
