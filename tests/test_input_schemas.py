import pytest

from bucketmerge.functions.text import UUID_PATTERN
from bucketmerge.operators import tables
from bucketmerge.plans import table_jobs, upserts
from bucketmerge.sources import table_path


@pytest.fixture()
def feed_without_uuid(spark, data_root, tmp_path):
    """A copy of the tables whose feed file lacks a column."""
    for name in ("user_profiles", "profile_updates", "table_settings", "load_batches"):
        df = spark.read.parquet(table_path(f"{data_root}/sf0.001", name))
        df.drop("uuid" if name == "profile_updates" else "").write.parquet(table_path(str(tmp_path), name))
    return str(tmp_path)


def test_a_feed_without_a_column_is_refused(spark, feed_without_uuid):
    for job in (table_jobs.append_bucketed, upserts.merge_upsert):
        with pytest.raises(ValueError, match="missing_in_source"):
            job(spark, feed_without_uuid)
    found = {r.column_name: r.status for r in table_jobs.schema_alignment_check(spark, feed_without_uuid).collect()}
    assert found["uuid"] == "missing_in_source"


def test_a_uuid_ends_where_the_text_ends(spark):
    uuid = "0" * 8 + "-0000-4000-8000-" + "0" * 12
    df = spark.createDataFrame([(uuid,), (uuid + "\n",)], "u string")
    assert [r[0] for r in df.select(df.u.rlike(UUID_PATTERN)).collect()] == [True, False]
