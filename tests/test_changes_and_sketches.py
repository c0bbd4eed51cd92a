import datetime as dt
from collections import Counter


from pyspark.sql import functions as F

from bucketmerge.operators import changes, sketches
from bucketmerge.sources import UPDATE_SCHEMA
from tests.helpers import bag

T0 = dt.datetime(2026, 10, 1, 12, 0)


def feed(spark, rows):
    return spark.createDataFrame(rows, UPDATE_SCHEMA)


def msg(uid, batch, user, minutes, name="n"):
    return (uid, batch, user, name, None, None, T0 + dt.timedelta(minutes=minutes))


# Made-up feed: a tie on changed_at, a copy, a null key and a late row.
ROWS = [
    msg(1, 10, 7, 0, "a"),
    msg(2, 10, 7, 5, "b"),
    msg(3, 11, 7, 5, "c"),
    msg(3, 11, 7, 5, "c"),
    msg(4, 11, None, 1, "z"),
    msg(5, 12, 8, 90, "x"),
    msg(6, 12, 8, -3000, "old"),
]


def test_latest_per_key_breaks_ties_by_update_id(spark):
    out = changes.latest_per_key(feed(spark, ROWS)).collect()
    assert {(r.user_id, r.update_id) for r in out} == {(7, 3), (8, 5)}


def test_dedupe_counts_copies(spark):
    out = {r.update_id: r.copies for r in changes.dedupe_messages(feed(spark, ROWS)).collect()}
    assert out == {1: 1, 2: 1, 3: 2, 4: 1, 5: 1, 6: 1}


def brute_force_history(rows):
    versions = {}
    for r in rows:
        if r[2] is not None:
            versions[r[0]] = r
    expected = []
    by_user = {}
    for r in versions.values():
        by_user.setdefault(r[2], []).append(r)
    for vs in by_user.values():
        vs.sort(key=lambda r: (r[6], r[0]))
        for i, r in enumerate(vs):
            nxt = vs[i + 1][6] if i + 1 < len(vs) else None
            expected.append((r[0], nxt, nxt is None))
    return expected


def test_validity_history_matches_brute_force(spark):
    rows = list(ROWS)
    # Many versions of one user across several hours, with equal times.
    rows += [msg(100 + i, 13, 9, (i // 2) * 37) for i in range(40)]
    got = changes.validity_history(feed(spark, rows)).select("update_id", "valid_to", "is_current").collect()
    assert bag(got) == bag(brute_force_history(rows))


def test_validity_history_of_a_burst(spark):
    rows = list(ROWS)
    # A burst: 60 versions of one user, three at each time and several times
    # within a minute, plus copies and versions in the hours around it.
    rows += [msg(200 + i, 14, 9, 120 + (i // 3) / 4) for i in range(60)]
    rows += [msg(200 + i, 14, 9, 120 + (i // 3) / 4) for i in range(0, 60, 7)]
    rows += [msg(300 + i, 15, 9, 60 + 50 * i) for i in range(6)]
    got = changes.validity_history(feed(spark, rows)).select("update_id", "valid_to", "is_current").collect()
    assert bag(got) == bag(brute_force_history(rows))


def test_latest_by_batch_order_takes_last_batch(spark):
    order = spark.createDataFrame([(10, 2), (11, 1), (12, 3)], "batch_id bigint, apply_order int")
    out = changes.latest_by_batch_order(feed(spark, ROWS), order).collect()
    # User 7: batch 10 is applied after batch 11, so update 2 wins.
    assert {(r.user_id, r.update_id) for r in out} == {(7, 2), (8, 5)}


def test_heavy_hitters_against_exact_counts(spark):
    # One hot key with a third of the rows, a few warm ones and a long tail.
    values = [1] * 30000 + [2] * 1200 + [3] * 950 + [4] * 700 + list(range(1000, 67000))
    df = spark.createDataFrame([(v,) for v in values], "k bigint").repartition(7)
    got = {r.k: r.estimated_rows for r in sketches.heavy_hitters(df, "k", 0.01, 2000).collect()}
    n = len(values)
    exact = Counter(values)
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_heavy_hitters_with_empty_partitions_and_text_items(spark):
    values = ["a"] * 50 + ["b"] * 30 + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(12)
    got = {r.k: r.estimated_rows for r in sketches.heavy_hitters(df, "k", 0.2, 10).collect()}
    assert set(got) == {"a", "b"}


def test_column_profile_exact(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "a "), (None, "A")], "x bigint, s string")
    got = {r.column_name: (r.rows, r.nulls, r.distinct) for r in sketches.column_profile(df, "t").collect()}
    assert got == {"x": (4, 1, 2), "s": (4, 1, 3)}
