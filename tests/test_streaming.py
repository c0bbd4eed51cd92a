import datetime as dt
import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from bucketmerge import config
from bucketmerge.operators import tables
from bucketmerge.sources import PROFILE_SCHEMA, UPDATE_SCHEMA
from bucketmerge.streaming import feed_stream
from tests.helpers import bag

T0 = dt.datetime(2026, 10, 10, 0, 0)


def msg(uid, batch, user, hours, name):
    return (uid, batch, user, name, None, None, T0 + dt.timedelta(hours=hours))


# Made-up arrival of three load batches: a copy inside batch 1, a row of
# batch 3 that is two days older than batch 2's newest change (late), and
# a row without a key.
BATCHES = [
    [msg(1, 1, 7, 0, "a"), msg(1, 1, 7, 0, "a"), msg(2, 1, 8, 1, "b")],
    [msg(3, 2, 7, 30, "c"), msg(4, 2, None, 31, "n")],
    [msg(5, 3, 8, -20, "late"), msg(6, 3, 9, 32, "d")],
]


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def paths(spark):
    root = f"{config.work_root(spark)}/stream-test-{uuid.uuid4().hex[:8]}"
    return f"{root}/landing", f"{root}/out", f"{root}/checkpoint"


def land(spark, landing, rows):
    spark.createDataFrame(rows, UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_dedupe_drops_late_rows_and_copies_across_restarts(spark):
    landing, out, ckpt = paths(spark)
    for rows in BATCHES:
        land(spark, landing, rows)
        feed_stream.run_dedupe(spark, landing, out, ckpt)
    # A restart with nothing new changes nothing.
    feed_stream.run_dedupe(spark, landing, out, ckpt)
    got = {r.update_id for r in feed_stream.read_dedupe_output(spark, out).collect()}
    assert got == {1, 2, 3, 4, 6}


def test_hourly_counts(spark):
    landing, out, ckpt = paths(spark)
    for rows in BATCHES:
        land(spark, landing, rows)
        feed_stream.run_hourly_counts(spark, landing, out, ckpt)
    got = {(r.window_start, r.updates, r.users) for r in feed_stream.hourly_counts(spark, out).collect()}
    assert got == {(at(0), 1, 1), (at(1), 1, 1), (at(30), 1, 1), (at(31), 1, 0), (at(32), 1, 1)}


def test_hourly_counts_move_only_the_columns_they_count(spark, monkeypatch):
    landing, out, ckpt = paths(spark)
    moved, on_time = [], feed_stream.on_time
    land(spark, landing, BATCHES[0])
    # The checkpoint was begun with all columns of the feed.
    feed_stream._for_kept(spark, landing, ckpt, lambda kept, epoch_id: kept.count())
    monkeypatch.setattr(feed_stream, "on_time", lambda batch, *a: moved.append(batch.columns) or on_time(batch, *a))
    land(spark, landing, [*BATCHES[0][:1], *BATCHES[1]])  # a copy comes again
    feed_stream.run_hourly_counts(spark, landing, out, ckpt)
    assert {(r.window_start, r.updates, r.users) for r in feed_stream.hourly_counts(spark, out).collect()} == {(at(30), 1, 1), (at(31), 1, 0)}
    assert moved and all(set(columns) == {"update_id", "user_id", "changed_at", *feed_stream.ARRIVAL} for columns in moved)


def test_latest_state_and_profile_upsert(spark):
    config.prepare_session(spark)
    db = config.fresh_database(spark, prefix="stream")
    landing, _, ckpt = paths(spark)
    state = f"{db}.latest"
    for rows in BATCHES:
        land(spark, landing, rows)
        feed_stream.run_latest_state(spark, landing, state, ckpt)
    got = {(r.user_id, r.update_id) for r in feed_stream.read_latest_state(spark, state).collect()}
    assert got == {(7, 3), (8, 2), (9, 6)}

    target = f"{db}.profiles"
    tables.store_bucketed(
        spark, spark.createDataFrame([(7, "old", None, None), (7, "old", None, None), (None, "x", None, None)], PROFILE_SCHEMA),
        target, "user_id", 4,
    )
    landing2, _, ckpt2 = paths(spark)
    for rows in BATCHES:
        land(spark, landing2, rows)
        feed_stream.run_profile_upsert(spark, landing2, target, f"{db}.quarantine", ckpt2)
    feed_stream.run_profile_upsert(spark, landing2, target, f"{db}.quarantine", ckpt2)
    rows = bag(r for r in spark.table(target).select("user_id", "name").collect())
    # User 8's last micro-batch holds the late row, so it wins.
    assert rows == bag([(7, "c"), (7, "c"), (None, "x"), (8, "late"), (9, "d")])
    assert spark.table(f"{db}.quarantine").where(F.col("update_id") == 4).count() == 1


def test_profile_upsert_rewrites_only_touched_buckets(spark):
    from bucketmerge.functions.buckets import bucket_id

    config.prepare_session(spark)
    db = config.fresh_database(spark, prefix="stream")
    target = f"{db}.profiles_by_bucket"
    tables.create_bucket_partitioned_table(spark, target, PROFILE_SCHEMA, "user_id", 4)
    # Made-up stored profiles spread over all four buckets.
    start = spark.createDataFrame([(k, "old", None, None) for k in range(1, 41)], PROFILE_SCHEMA)
    tables.append(start, target, fanout=False, bucket_value_column="bucket")
    before = {r.file_path for r in tables.table_files(spark, target).collect()}
    landing, _, ckpt = paths(spark)
    land(spark, landing, [msg(1, 1, 7, 0, "new")])
    feed_stream.run_profile_upsert(spark, landing, target, f"{db}.quarantine", ckpt)
    touched = spark.range(1).select(bucket_id(F.lit(7).cast("bigint"), 4)).first()[0]
    after = {r.file_path for r in tables.table_files(spark, target).collect()}
    assert {f for f in before if f"bucket={touched}/" not in f} <= after
    rows = bag(spark.table(target).select("user_id", "name").collect())
    assert rows == bag([(k, "new" if k == 7 else "old") for k in range(1, 41)])


def test_watermark_survives_restarts_whatever_the_session_says(spark):
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    spark.conf.set(key, "false")
    try:
        landing, out, ckpt = paths(spark)
        for rows in BATCHES:
            land(spark, landing, rows)
            feed_stream.run_dedupe(spark, landing, out, ckpt)
    finally:
        spark.conf.unset(key)
    got = {r.update_id for r in feed_stream.read_dedupe_output(spark, out).collect()}
    assert 5 not in got


def test_a_backlog_gives_the_same_rows_as_one_run_per_batch(spark):
    config.prepare_session(spark)
    db = config.fresh_database(spark, prefix="stream")
    results = []
    for backlog in (False, True):
        target, state = f"{db}.profiles_{backlog}", f"{db}.state_{backlog}"
        tables.create_bucket_partitioned_table(spark, target, PROFILE_SCHEMA, "user_id", 4)
        landing, out, ckpt = paths(spark)

        def run():
            feed_stream.run_dedupe(spark, landing, f"{out}/kept", f"{ckpt}/kept")
            feed_stream.run_hourly_counts(spark, landing, f"{out}/hours", f"{ckpt}/hours")
            feed_stream.run_latest_state(spark, landing, state, f"{ckpt}/state")
            feed_stream.run_profile_upsert(spark, landing, target, f"{db}.bad_{backlog}", f"{ckpt}/upsert")

        for rows in BATCHES:
            land(spark, landing, rows)
            if not backlog:
                run()
        run()
        frames = (
            feed_stream.read_dedupe_output(spark, f"{out}/kept"),
            feed_stream.hourly_counts(spark, f"{out}/hours"),
            feed_stream.read_latest_state(spark, state),
            spark.table(target),
        )
        results.append([bag(f.collect()) for f in frames])
    assert results[0] == results[1]
    assert {r[1] for r in results[1][3]} == {"c", "late", "d"}


def test_a_backlog_is_worked_off_in_one_micro_batch(spark):
    landing, out, ckpt = paths(spark)
    for rows in BATCHES:
        land(spark, landing, rows)
    feed_stream.run_dedupe(spark, landing, out, ckpt)
    assert {r.update_id for r in feed_stream.read_dedupe_output(spark, out).collect()} == {1, 2, 3, 4, 6}
    epochs = spark.read.parquet(out).select("epoch").distinct().count()
    assert epochs == 1


def data_epochs(spark, checkpoint):
    return spark.read.parquet(f"{checkpoint}/newest").where("newest is not null").count()


def test_latest_changes_of_a_backlog_take_one_micro_batch(spark, db):
    landing, _, ckpt = paths(spark)
    for rows in BATCHES:
        land(spark, landing, rows)
    feed_stream.run_latest_state(spark, landing, f"{db}.latest", ckpt)
    assert {(r.user_id, r.update_id) for r in feed_stream.read_latest_state(spark, f"{db}.latest").collect()} == {(7, 3), (8, 2), (9, 6)}
    assert data_epochs(spark, ckpt) == 1


def test_hourly_counts_of_a_backlog_take_one_micro_batch(spark):
    landing, out, ckpt = paths(spark)
    for rows in BATCHES:
        land(spark, landing, rows)
    feed_stream.run_hourly_counts(spark, landing, out, ckpt)
    assert {(r.window_start, r.updates) for r in feed_stream.hourly_counts(spark, out).collect()} == {(at(h), 1) for h in (0, 1, 30, 31, 32)}
    assert data_epochs(spark, ckpt) == 1


def test_a_backlog_is_merged_into_the_profiles_once(spark, db, monkeypatch):
    merges = []
    original = feed_stream.merge.merge_into_touched_buckets
    monkeypatch.setattr(feed_stream.merge, "merge_into_touched_buckets", lambda *a, **k: merges.append(a) or original(*a, **k))
    target = f"{db}.profiles"
    tables.create_bucket_partitioned_table(spark, target, PROFILE_SCHEMA, "user_id", 4)
    landing, _, ckpt = paths(spark)
    for rows in BATCHES:
        land(spark, landing, rows)
    feed_stream.run_profile_upsert(spark, landing, target, f"{db}.quarantine", ckpt)
    assert bag(spark.table(target).select("user_id", "name").collect()) == bag([(7, "c"), (8, "late"), (9, "d")])
    assert len(merges) == 1


def land_together(spark, landing):
    """One file with all load batches; their ids don't follow their arrival."""
    ids = {1: 3, 2: 1, 3: 2}
    rows = [(m[0], ids[m[1]], *m[2:], at(m[1])) for batch in BATCHES for m in batch]
    schema = T.StructType([*UPDATE_SCHEMA.fields, T.StructField("received_at", T.TimestampType())])
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(landing)


def test_load_batches_of_one_file_are_told_apart_for_late_rows(spark, db):
    landing, _, ckpt = paths(spark)
    land_together(spark, landing)
    feed_stream.run_latest_state(spark, landing, f"{db}.latest", ckpt)
    assert {(r.user_id, r.update_id) for r in feed_stream.read_latest_state(spark, f"{db}.latest").collect()} == {(7, 3), (8, 2), (9, 6)}


def test_load_batches_of_one_file_are_told_apart_for_hourly_counts(spark):
    landing, out, ckpt = paths(spark)
    land_together(spark, landing)
    feed_stream.run_hourly_counts(spark, landing, out, ckpt)
    assert {(r.window_start, r.updates) for r in feed_stream.hourly_counts(spark, out).collect()} == {(at(h), 1) for h in (0, 1, 30, 31, 32)}


def test_the_last_load_batch_of_a_file_wins_in_the_profiles(spark, db):
    target = f"{db}.profiles"
    tables.create_bucket_partitioned_table(spark, target, PROFILE_SCHEMA, "user_id", 4)
    landing, _, ckpt = paths(spark)
    land_together(spark, landing)
    feed_stream.run_profile_upsert(spark, landing, target, f"{db}.quarantine", ckpt)
    assert bag(spark.table(target).select("user_id", "name").collect()) == bag([(7, "c"), (8, "late"), (9, "d")])
    assert [r.batch_id for r in spark.table(f"{db}.quarantine").collect()] == [1]


def test_hourly_counts_keep_no_more_state_partitions_than_cores(spark):
    landing, out, ckpt = paths(spark)
    for rows in BATCHES:
        land(spark, landing, rows)
    with tables.session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        feed_stream.run_hourly_counts(spark, landing, out, ckpt)
    states = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.delta").load(f"{ckpt}/state")
    partitions = states.select(F.regexp_extract("path", r"/state/0/(\d+)/", 1)).distinct().count()
    assert 0 < partitions <= spark.sparkContext.defaultParallelism
    assert {(r.window_start, r.updates) for r in feed_stream.hourly_counts(spark, out).collect()} == {(at(h), 1) for h in (0, 1, 30, 31, 32)}


def test_profile_upsert_keeps_only_the_reduced_source_for_its_merge(spark, db, monkeypatch):
    kept, original = [], feed_stream.merge.merge_into_touched_buckets
    monkeypatch.setattr(feed_stream.merge, "merge_into_touched_buckets", lambda s, t, source, *a, **k: kept.append((source.storageLevel.useMemory, source.count())) or original(s, t, source, *a, **k))
    target = f"{db}.profiles"
    tables.create_bucket_partitioned_table(spark, target, PROFILE_SCHEMA, "user_id", 4)
    landing, _, ckpt = paths(spark)
    for rows in BATCHES:
        land(spark, landing, rows)
    feed_stream.run_profile_upsert(spark, landing, target, f"{db}.quarantine", ckpt)
    assert kept == [(True, 3)]
    assert bag(spark.table(target).select("user_id", "name").collect()) == bag([(7, "c"), (8, "late"), (9, "d")])
