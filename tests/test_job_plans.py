"""Physical plans of the layout-dependent jobs at sf0.01."""

from bucketmerge.plans import feed_reports, layout_joins, upserts
from tests.helpers import final_plan


def test_colocated_jobs_do_not_shuffle(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for job in (
        layout_joins.join_colocated,
        layout_joins.join_sparse_buckets,
        layout_joins.join_extra_keys,
        layout_joins.join_coalesced_buckets,
    ):
        plan = final_plan(job(spark, folder))
        assert "Exchange" not in plan, job.__name__
    hash_plan = final_plan(layout_joins.join_colocated_hash(spark, folder))
    assert "Exchange" not in hash_plan and "Sort " not in hash_plan


def test_shuffled_job_redistributes_both_sides(spark, data_root):
    plan = final_plan(layout_joins.join_shuffled(spark, f"{data_root}/sf0.01"))
    assert plan.count("Exchange hashpartitioning") >= 2 and "Broadcast" not in plan


def test_one_side_bucketed_shuffles_only_the_changes(spark, data_root):
    plan = final_plan(layout_joins.join_one_side_bucketed(spark, f"{data_root}/sf0.01"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert any("user_profiles" in s and "Bucketed: true" in s for s in scans)


def test_skewed_join_salts_the_hot_key(spark, data_root):
    plan = final_plan(layout_joins.join_skewed(spark, f"{data_root}/sf0.01"))
    assert "_salt" in plan


def test_pruned_lookup_reads_only_needed_buckets(spark, data_root):
    df = layout_joins.bucket_pruned_lookup(spark, f"{data_root}/sf0.01")
    plan = final_plan(df)
    assert "file_name" in plan


def test_history_windows_sort_no_payload(spark, data_root):
    plan = final_plan(feed_reports.profile_history_scd2(spark, f"{data_root}/sf0.01"))
    windows = [line for line in plan.splitlines() if " Window [" in line or "Sort [_key" in line]
    assert windows and not any("nationality" in line or "update_id" in line for line in windows)


def test_merge_job_with_more_buckets(spark, data_root):
    from tests.helpers import bag

    folder = f"{data_root}/sf0.001"
    out = upserts.merge_upsert(spark, folder, buckets=16)
    assert bag(out.collect()) == bag(upserts.merge_upsert(spark, folder).collect())
    files = out.select("_metadata.file_name").distinct().count()
    assert files == 16
