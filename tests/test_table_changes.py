"""What the jobs that change the profile table promise beyond their rows."""

import datetime as dt

import pytest

from bucketmerge.operators import components
from bucketmerge.plans import accounts, table_changes, upserts
from bucketmerge.plans.common import latest_changes
from bucketmerge.sources import PROFILE_COLUMNS, read_profile_updates, read_user_profiles
from tests.helpers import bag


@pytest.fixture()
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_repaired_table_equals_one_upsert(spark, db, data_root):
    folder = f"{data_root}/sf0.01"
    repaired = table_changes.repair_stale_overwrites(spark, folder, db)
    assert repaired.count() > 0
    assert bag(spark.table(f"{db}.user_profiles").collect()) == bag(upserts.merge_upsert(spark, folder).collect())


def test_second_sync_finds_nothing_to_do(spark, db, folder):
    table = table_changes.versioned_profiles(spark, folder, db)
    export = latest_changes(spark, folder).select(*PROFILE_COLUMNS)
    first = spark.table(table_changes.sync_with_export(spark, table, export, f"{db}.first"))
    assert {r.action for r in first.select("action").distinct().collect()} >= {"update", "insert", "delete"}
    assert bag(spark.table(table).collect()) == bag(first.where("action <> 'delete'").drop("action").collect())
    second = spark.table(table_changes.sync_with_export(spark, table, export, f"{db}.second"))
    assert {r.action for r in second.select("action").distinct().collect()} == {"unchanged"}
    with pytest.raises(Exception, match="MERGE_CARDINALITY_VIOLATION"):
        table_changes.sync_with_export(spark, table, export.unionByName(export), f"{db}.third")


def test_versions_of_a_history_rebuild_the_table(spark, folder):
    rows = accounts.profile_history_as_of(spark, folder).collect()
    side = lambda r: "stored_" if r.origin == "kept" else ""
    rebuilt = bag([(r.user_id, *[r[side(r) + c] for c in ("name", "uuid", "nationality")]) for r in rows])
    assert rebuilt == bag(upserts.profile_as_of(spark, folder).collect())


def test_every_candidate_left_out_is_quarantined(spark, db, data_root):
    folder = f"{data_root}/sf0.01"
    curated = accounts.curate(spark, folder, db)
    quarantine = spark.table(f"{db}.curated_quarantine")
    reasons = {r.reason: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    keyless = read_user_profiles(spark, folder).where("user_id is null").count() + read_profile_updates(spark, folder).where("user_id is null").count()
    assert reasons["null user_id"] == keyless
    disputed = quarantine.where("reason = 'candidates differ'")
    users = {r.user_id for r in disputed.collect()}
    assert users and reasons["candidates differ"] >= 2 * len(users)
    every = read_user_profiles(spark, folder).select("user_id").union(read_profile_updates(spark, folder).select("user_id")).where("user_id is not null").distinct()
    assert {r.user_id for r in every.collect()} == users | {r.user_id for r in curated.collect()}


def test_components_of_a_long_chain_and_a_widely_held_value(spark):
    chain = [(i * 7919 % 10007, (i + 1) * 7919 % 10007) for i in range(400)]
    hub = [(20_000 + i, "same") for i in range(3000)]
    holdings = spark.createDataFrame(hub + [(None, "same"), (50_000, None)], "k long, v string")
    stars = components.star_links(holdings, "k", "v")
    assert stars.count() == 2999
    links = stars.unionByName(spark.createDataFrame(chain + [(60_000, 60_001), (60_001, 60_000), (7, 7)], "a long, b long"))
    got = {r.key: r.component for r in components.connected_components(links).collect()}
    want = {k: 0 for pair in chain for k in pair} | {k: 20_000 for k, _ in hub} | {60_000: 60_000, 60_001: 60_000}
    assert got == want
    assert components.connected_components(links.where("false")).count() == 0
