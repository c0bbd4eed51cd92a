"""Jobs that change the stored profile table in versions: each commits whole or not at all.

Every job stores the profiles as a versioned table in buckets on user_id
(``operators.versioned_tables``) and returns what its contract with readers is: the
table afterwards, or a report on the change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmerge import config
from bucketmerge.operators import changes, merge, tables
from bucketmerge.operators import versioned_tables as versioned
from bucketmerge.plans.common import BUCKETS, KEY, VALUE_COLUMNS, job_database, latest_changes, store
from bucketmerge.plans.upserts import batch_apply_order
from bucketmerge.sources import PROFILE_COLUMNS, read_load_batches, read_profile_updates, read_table_settings, read_user_profiles


def versioned_profiles(spark: SparkSession, data_dir: str, db: str, buckets: int = BUCKETS) -> str:
    """The profile table as a versioned table with the options that ``table_settings`` declares for it."""
    name = f"{db}.user_profiles"
    properties = tables.settings_for(read_table_settings(spark, data_dir), "user_profiles")
    versioned.create_versioned_table(spark, read_user_profiles(spark, data_dir), name, KEY, buckets, properties)
    return name


def _by_commit(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Feed rows of committed batches, and all others."""
    feed = read_profile_updates(spark, data_dir)
    committed = batch_apply_order(read_load_batches(spark, data_dir), committed=True).select("batch_id")
    return feed.join(committed, "batch_id", "left_semi").select(*feed.columns), feed.join(committed, "batch_id", "left_anti").select(*feed.columns)


def merge_until_committed(spark: SparkSession, table: str, source: DataFrame, base: int, attempts: int = 10) -> int:
    """Upsert ``source``; if another change was committed since ``base``, merge again into the new table."""
    for _ in range(attempts):
        try:
            return versioned.merge_version(spark, table, source, base=base, one_row_per_key=True)
        except versioned.TableChanged:
            base = versioned.latest_version(spark, table)
    raise versioned.TableChanged(f"{table} changed during each of {attempts} attempts")


def concurrent_profile_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A backfill of the committed batches and a live load of the others, both started from the same table.

    The backfill commits first. The live loader's commit is refused, since the table is
    no longer the one it read, and it merges again: neither loses an update.
    """
    db = job_database(spark)
    table = versioned_profiles(spark, data_dir, db)
    backfill, live = (spark.table(store(spark, changes.latest_per_key(rows, KEY).select(*PROFILE_COLUMNS), db, name)) for rows, name in zip(_by_commit(spark, data_dir), ("backfill", "live"), strict=True))
    read = versioned.latest_version(spark, table)
    merge_until_committed(spark, table, backfill, read)
    merge_until_committed(spark, table, live, read)
    return spark.table(table)


def schema_evolution_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest changes with all their columns: those that the stored table lacks are added in the same commit."""
    db = job_database(spark)
    table = versioned_profiles(spark, data_dir, db)
    source = store(spark, latest_changes(spark, data_dir), db, "latest_changes")
    versioned.merge_version(spark, table, spark.table(source), one_row_per_key=True)
    return spark.table(table)


def overwritten_changes(feed: DataFrame, load_log: DataFrame) -> DataFrame:
    """Users whose last applied change is not their latest one, with both, from one pass over the feed.

    Batches are applied in order of arrival (those without a log entry first), each
    reduced to a user's latest change in it.
    """
    arrival = load_log.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
    time = [F.col("changed_at"), F.col("update_id")]
    both = (
        feed.where(F.col(KEY).isNotNull()).join(arrival, "batch_id", "left").groupBy(KEY)
        .agg(F.max(F.struct("received_at", "batch_id", *time)).alias("applied"), F.max(F.struct(*time, *VALUE_COLUMNS)).alias("latest"))
    )
    stale = both.where(F.col("applied.update_id") != F.col("latest.update_id"))
    named = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("applied", "latest") for c in ("update_id", "changed_at")]
    return stale.select(KEY, *named, *[f"latest.{c}" for c in VALUE_COLUMNS])


def stale_overwrite_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore profiles that a late, older change overwrote while batches were loaded one by one; returns the restored ones."""
    return repair_stale_overwrites(spark, data_dir, job_database(spark))


def repair_stale_overwrites(spark: SparkSession, data_dir: str, db: str) -> DataFrame:
    """``stale_overwrite_repair`` with its tables in database ``db``. The stored table starts as the loader left it."""
    feed, load_log = read_profile_updates(spark, data_dir), read_load_batches(spark, data_dir)
    order = feed.select("batch_id").distinct().join(load_log.groupBy("batch_id").agg(F.min("received_at").alias("received_at")), "batch_id", "left")
    applied = changes.latest_by_batch_order(feed, order.withColumn("apply_order", F.struct("received_at", "batch_id")), KEY)
    table = versioned_profiles(spark, data_dir, db)
    versioned.merge_version(spark, table, spark.table(store(spark, applied.select(*PROFILE_COLUMNS), db, "applied_changes")), one_row_per_key=True)
    repairs = spark.table(store(spark, overwritten_changes(feed, load_log), db, "repairs"))
    versioned.merge_version(spark, table, repairs.select(*PROFILE_COLUMNS), one_row_per_key=True)
    return repairs


def full_export_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored table into line with a full export (every user's latest change); returns what happened to each row."""
    db = job_database(spark)
    table = versioned_profiles(spark, data_dir, db)
    export = spark.table(store(spark, latest_changes(spark, data_dir).select(*PROFILE_COLUMNS), db, "full_export"))
    return spark.table(sync_with_export(spark, table, export, f"{db}.sync_report"))


def sync_with_export(spark: SparkSession, table: str, export: DataFrame, report: str) -> str:
    """Update, add and delete rows of ``table`` in one commit so that it holds what ``export`` does.

    ``report`` is a new table for the actions: ``update``, ``insert``, ``delete`` or
    ``unchanged`` for each stored and each added row. The commit reads it, so both agree.
    An export with two rows of one key is refused.
    """
    base = versioned.latest_version(spark, table)
    stored = versioned.read_version(spark, table, base)
    counted = export.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows"), F.max(F.struct(*VALUE_COLUMNS)).alias("_new"))
    new = counted.withColumnRenamed(KEY, "_user").hint("merge")
    joined = stored.withColumn("_old", F.struct(*VALUE_COLUMNS)).hint("merge").join(new, F.col(KEY) == F.col("_user"), "full")
    guard = F.when(F.col("_rows") > 1, F.raise_error(F.lit(merge.CARDINALITY_ERROR))).otherwise(F.lit(True))
    action = F.when(F.col("_user").isNull(), "delete").when(F.col("_old").isNull(), "insert").when(F.col("_old") != F.col("_new"), "update").otherwise("unchanged")
    rows = joined.where(guard).select(F.coalesce(KEY, "_user").alias(KEY), action.alias("action"), F.coalesce("_new", "_old").alias("_v")).select(KEY, "action", "_v.*")
    tables.store_bucketed(spark, rows, report, KEY, tables.table_layout(spark, f"{table}__data").num_buckets)
    kept = spark.table(report).where("action <> 'delete'").drop("action")
    versioned.change_table(spark, table, lambda _: kept, base=base)
    return report


def change_totals(feed: DataFrame) -> DataFrame:
    """Per user: distinct changes, and the first and last time of one. Copies count once."""
    each = feed.where(F.col(KEY).isNotNull()).select(KEY, "update_id", "changed_at").distinct()
    return each.groupBy(KEY).agg(F.count(F.lit(1)).alias("changes"), F.min("changed_at").alias("first_changed_at"), F.max("changed_at").alias("last_changed_at"))


def create_change_totals(spark: SparkSession, feed: DataFrame, name: str, buckets: int = BUCKETS) -> None:
    """Store the totals of ``feed`` as versioned table ``name`` and, in ``<name>_batches``, the batches that each version holds."""
    empty = change_totals(feed.where("false")).withColumn("new_changes", F.lit(0).cast("long"))
    versioned.create_versioned_table(spark, empty, name, KEY, buckets)
    spark.createDataFrame([], "commit string, batch_id long").write.format("parquet").partitionBy("commit").saveAsTable(f"{name}_batches")
    refresh_change_totals(spark, name, feed, as_new=False)


def held_batches(spark: SparkSession, name: str) -> DataFrame:
    """The batches that the newest totals include."""
    commit = versioned.version_note(spark, name, versioned.latest_version(spark, name))
    return spark.table(f"{name}_batches").where(F.col("commit") == F.lit(commit)).select("batch_id")


def refresh_change_totals(spark: SparkSession, name: str, feed: DataFrame, as_new: bool = True) -> None:
    """Add the batches of ``feed`` that the totals don't hold yet; without any, nothing changes.
    ``new_changes`` says how many of a user's changes this added (0 unless ``as_new``).

    The list of held batches is written first, under a new commit id. It counts only
    once the totals' new version, which carries that id, is committed: a stop in
    between leaves the old totals with their old list.
    """
    base = versioned.latest_version(spark, name)
    held = held_batches(spark, name)
    new = feed.join(held, "batch_id", "left_anti")
    if new.isEmpty():
        return
    commit = uuid.uuid4().hex
    batches = held.unionByName(new.select("batch_id").distinct())
    batches.select("batch_id", F.lit(commit).alias("commit")).write.insertInto(f"{name}_batches")
    fresh = change_totals(new)

    def extended(stored: DataFrame) -> DataFrame:
        more = fresh.select(F.col(KEY).alias("_user"), *[F.col(c).alias(f"_{c}") for c in fresh.columns[1:]]).hint("merge")
        both = stored.hint("merge").join(more, F.col(KEY) == F.col("_user"), "full")
        added = F.coalesce("_changes", F.lit(0))
        return both.select(
            F.coalesce(KEY, "_user").alias(KEY), (F.coalesce("changes", F.lit(0)) + added).alias("changes"), (added if as_new else F.lit(0).cast("long")).alias("new_changes"),
            F.least("first_changed_at", "_first_changed_at").alias("first_changed_at"), F.greatest("last_changed_at", "_last_changed_at").alias("last_changed_at"),
        )

    versioned.change_table(spark, name, extended, base=base, note=commit)


def user_change_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored change totals per user: first those of the committed batches, then extended by all other batches."""
    name = f"{job_database(spark)}.change_totals"
    create_change_totals(spark, _by_commit(spark, data_dir)[0], name)
    refresh_change_totals(spark, name, read_profile_updates(spark, data_dir))
    return spark.table(name).select(KEY, "changes", "new_changes", "first_changed_at", "last_changed_at")


def versioned_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed one event day at a time, each day as a version of the table; returns what each day changed."""
    db = job_database(spark)
    return backfill_days(spark, versioned_profiles(spark, data_dir, db), read_profile_updates(spark, data_dir))


def backfill_days(spark: SparkSession, table: str, feed: DataFrame) -> DataFrame:
    """Upsert each day's latest changes into ``table`` in turn. A failed day leaves the version before it in force."""
    by_day = config.scratch_path(spark, "changes-by-day")
    feed.where(F.col(KEY).isNotNull()).withColumn("day", F.to_date("changed_at")).repartition("day", F.pmod(F.xxhash64("update_id"), F.lit(16))).write.partitionBy("day").parquet(by_day)
    dated = spark.read.parquet(by_day)
    reports, table_rows = [], spark.table(table).count()
    for day in [r.day for r in dated.select("day").distinct().orderBy("day").collect()]:  # one row per calendar day
        base = versioned.latest_version(spark, table)
        source = changes.latest_per_key(dated.where(F.col("day") == day).drop("day"), KEY).select(*PROFILE_COLUMNS).persist()
        # A merge changes no rows but those of the day's users. The report and the merge share one read of them.
        stored = versioned.rows_of_keys(spark, table, source, base).persist()
        try:
            summary = merge.merge_summary(stored, source, KEY, VALUE_COLUMNS).select("updated_rows", "changed_rows", "inserted_rows").first()
            version = versioned.merge_version(spark, table, source, base=base, one_row_per_key=True, only_changed=True, replaced=stored)
        finally:
            stored.unpersist()
            source.unpersist()
        table_rows += summary.inserted_rows
        reports.append((version, day, summary.updated_rows, summary.changed_rows, summary.inserted_rows, table_rows))
    return spark.createDataFrame(reports, "version long, day date, updated_rows long, changed_rows long, inserted_rows long, table_rows long")
