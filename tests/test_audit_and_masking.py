"""Changes of values with what they replace, and masked copies of the tables."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from bucketmerge.operators import changes
from bucketmerge.operators.tables import table_layout
from bucketmerge.plans import masking
from bucketmerge.sources import PROFILE_SCHEMA, UPDATE_SCHEMA, read_profile_updates, read_user_profiles
from tests.helpers import bag

T0 = dt.datetime(2026, 10, 1, 23, 58, 30)


def test_value_changes_against_a_loop(spark):
    # Made-up feed: one busy user with changes within a second, a minute, over midnight and weeks apart.
    gaps = [0, 0, 1, 20, 70, 3000, 90_000, 0, 5, 2_000_000, 59, 61]
    names = ["a", "a", None, "b", "B", "b", "b ", "b", None, None, "c", "a"]
    rows, at = [], T0
    for i, (gap, name) in enumerate(zip(gaps, names, strict=True)):
        at += dt.timedelta(seconds=gap)
        rows.append((100 - i if gap else 200 + i, i, 7, name, "u", None, at))
    rows += [(1, 0, 8, "x", None, "n", T0), (2, 0, 9, "same", "v", None, T0), (3, 0, None, "nobody", None, None, T0)]
    stored = [(7, "a", "u", None), (8, "x", "one", "n"), (8, "x", "two", None), (9, "same", "v", None), (None, "nobody", None, None)]

    now = {7: ("a", "u", None), 8: ("x", None, None), 9: ("same", "v", None)}
    want = []
    for uid, _, user, *values, time in sorted((r for r in rows if r[2]), key=lambda r: (r[6], r[0])):
        want += [(uid, user, time, c, old, new) for c, old, new in zip(("name", "uuid", "nationality"), now[user], values, strict=True) if old != new]
        now[user] = values

    feed = spark.createDataFrame(rows + rows[3:5], UPDATE_SCHEMA)
    got = changes.value_changes(feed, spark.createDataFrame(stored, PROFILE_SCHEMA), ["name", "uuid", "nationality"])
    assert bag(got.collect()) == bag(want)
    assert changes.value_changes(feed.limit(0), spark.createDataFrame(stored, PROFILE_SCHEMA), ["name"]).count() == 0


def test_masked_tables_join_as_before(spark, db, data_root):
    folder = f"{data_root}/sf0.001"
    masked = masking.mask_tables(spark, folder, db)
    profiles, feed = read_user_profiles(spark, folder), read_profile_updates(spark, folder)

    def pairs(left, right):
        joined = left.join(right.select("user_id", "update_id"), "user_id")
        return Counter(r[0] for r in joined.select("update_id").collect())

    assert pairs(spark.table(f"{db}.user_profiles"), spark.table(f"{db}.profile_updates")) == pairs(profiles, feed)
    known = {r[0] for r in profiles.select("uuid").union(feed.select("uuid")).where("uuid is not null").collect()}
    assert not known & {r[0] for r in masked.select("uuid").collect()}
    numbers = [r[0] for r in masked.where("user_id is not null").select("user_id").distinct().orderBy("user_id").collect()]
    assert numbers == list(range(1, len(numbers) + 1))
    # Two tables are stored, and nothing that leads from a number back to its user.
    assert {t.name for t in spark.catalog.listTables(db)} == {"user_profiles", "profile_updates"}
    assert all(table_layout(spark, f"{db}.{t}").num_buckets == 4 for t in ("user_profiles", "profile_updates"))


def test_numbers_follow_the_hash(spark):
    keys = spark.range(1, 3001).select(F.when(F.col("id") % 7 > 0, F.col("id")).alias("user_id"))
    got = masking.shuffled_numbers(keys.union(keys), "user_id", 5).orderBy("number").collect()
    hashed = keys.where("user_id is not null").orderBy(F.md5(F.concat(F.lit("5:user:"), F.col("user_id").cast("string"))))
    assert [(r.user_id, r.number) for r in got] == [(r.user_id, i) for i, r in enumerate(hashed.collect(), 1)]
