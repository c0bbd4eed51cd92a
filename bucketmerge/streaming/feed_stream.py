"""Streaming versions of the feed jobs.

The change feed lands as Parquet files in a folder, each with one or more whole load
batches.  A micro-batch takes many files, the oldest first, and treats their load batches
as if they had come one by one, so results don't depend on how many had landed when a job
ran and a long backlog doesn't cost a micro-batch or a file per load batch.  Each job is a streaming query over that folder with a
checkpoint, so it can be stopped and restarted at any time: Spark's offset
and commit logs make every landed file count exactly once, and the state of
stateful operators (deduplication keys, the event-time watermark) is
restored from the checkpoint.

Late data: a row is late if it is more than 24 hours older than the greatest
change time in the load batches before its own.  ``withWatermark("changed_at", "24 hours")``
applies that between micro-batches and lets the stateful deduplication, which passes
each message id on once, forget old ids; ``on_time`` applies it batch by batch.  Copies
of a message carry the same load batch.

Sinks are exactly-once: they write each epoch idempotently (an epoch replayed
after a failure overwrites its own output or re-applies the same upsert).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bucketmerge.operators import changes, merge, tables
from bucketmerge.sources import UPDATE_SCHEMA

KEY = "user_id"
WATERMARK = "24 hours"
BATCH_BYTES = 1 << 30
# When a row arrived: files are in order of their time, then path; the load batches of a file
# in order of ``received_at``, if it has that column, then batch id.
ARRIVAL = ["_landed_at", "_file", "_received_at", "batch_id"]


def read_feed_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing folder as a stream of change messages, with the feed's
    declared schema (files are never inferred) and each row's ``ARRIVAL``."""
    schema = T.StructType([*UPDATE_SCHEMA.fields, T.StructField("received_at", T.TimestampType())])
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(landing_dir)
    # A batch without a time comes last.
    received = F.coalesce("received_at", F.lit("9999-12-31").cast("timestamp"))
    arrival = (F.col("_metadata.file_modification_time"), F.col("_metadata.file_path"), received)
    return stream.select(*UPDATE_SCHEMA.names, *[c.alias(name) for c, name in zip(arrival, ARRIVAL[:3], strict=True)])


def kept_messages(stream: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Messages on time for the micro-batch's watermark, each message id once.

    Copies of a message are identical, so deduplicating on the id and the
    event time keeps state per message until the watermark passes it.
    """
    return stream.withWatermark("changed_at", delay).dropDuplicates(["update_id", "changed_at"])


def on_time(batch: DataFrame, epoch_id: int, newest_dir: str, delay: str = WATERMARK) -> DataFrame:
    """The rows of a micro-batch that are not late for the load batches before their own.

    ``newest_dir`` keeps the greatest change time of each epoch, for the epochs after it. The limits of
    an epoch's load batches lie beside it, where every executor finds them.
    """
    loads = batch.groupBy(*ARRIVAL).agg(F.max("changed_at").alias("_newest")).persist()
    try:
        loads.agg(F.max("_newest").alias("newest")).write.mode("overwrite").parquet(f"{newest_dir}/epoch={epoch_id}")
        epochs = batch.sparkSession.read.schema("newest timestamp, epoch long").parquet(newest_dir)
        earlier = epochs.where(F.col("epoch") < epoch_id).agg(F.max("newest")).first()[0]
        # One row per load batch reaches this window.
        before = F.max("_newest").over(Window.orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1))
        limits = loads.select(F.col("_file").alias("_in"), F.col("batch_id").alias("_load"), (F.greatest(before, F.lit(earlier).cast("timestamp")) - F.expr(f"INTERVAL {delay}")).alias("_limit"))
        limits.write.mode("overwrite").parquet(f"{newest_dir}-limits/epoch={epoch_id}")
    finally:
        loads.unpersist()
    limits = batch.sparkSession.read.schema(limits.schema).parquet(f"{newest_dir}-limits/epoch={epoch_id}")
    late = F.coalesce(F.col("changed_at") < F.col("_limit"), F.lit(False))
    own = (F.col("_file") == F.col("_in")) & F.col("batch_id").eqNullSafe(F.col("_load"))
    return batch.join(F.broadcast(limits), own).where(~late).select(*[c for c in batch.columns if c not in ARRIVAL[:3]])


def _for_kept(spark: SparkSession, landing_dir: str, checkpoint: str, write: Callable[[DataFrame, int], None], once: bool = True, columns: list[str] = UPDATE_SCHEMA.names) -> None:
    """Give each micro-batch's kept messages to ``write``, with the epoch's number.

    With ``once``, each message id is passed on once, which takes state per message.
    Only ``columns``, which must include the message's id, load batch and time, are read, moved and cached.
    """

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            write(on_time(batch, epoch_id, f"{checkpoint}/newest"), epoch_id)
        finally:
            batch.unpersist()

    stream = read_feed_stream(spark, landing_dir).select(*columns, *ARRIVAL[:3])
    _run(spark, (kept_messages(stream) if once else stream).writeStream.foreachBatch(write_epoch), checkpoint)


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    """Run a query until everything landed so far is processed.

    No-data micro-batches stay on: after the last data batch of a run Spark
    then commits one more batch that records the advanced watermark, so a
    restarted query drops late rows exactly as an uninterrupted one would.
    Without it a restart would resume with the watermark of the previous
    batch and let late rows through.

    Where several stateful operators may follow each other, Spark compares late
    rows with the watermark of one micro-batch earlier.  These queries have one
    such operator, so that is turned off and a run over many files drops the same
    rows as a run per file.

    Every partition of a state costs files and a task in each micro-batch, however
    few rows it has, and adaptive execution doesn't merge small ones.  So a new
    query gets at most one per core; a restarted one keeps the number it began with.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    }
    with tables.session_settings(spark, settings):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_dedupe(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str) -> None:
    """Process all landed, unprocessed files: pass on each kept message once
    to ``output_dir/epoch=<id>`` (columns update_id, batch_id, user_id,
    changed_at), overwriting a replayed epoch."""

    def write_epoch(kept: DataFrame, epoch_id: int) -> None:
        kept.select("update_id", "batch_id", KEY, "changed_at").write.mode("overwrite").parquet(f"{output_dir}/epoch={epoch_id}")

    _for_kept(spark, landing_dir, checkpoint, write_epoch)


def read_dedupe_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Messages passed on so far."""
    return spark.read.parquet(output_dir).drop("epoch")


def run_hourly_counts(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str) -> None:
    """Process all landed, unprocessed files into per-epoch partial counts.

    Each micro-batch's kept messages are counted per (UTC hour, user) and
    written to ``output_dir/epoch=<id>``, overwriting a replayed epoch.
    """

    def write_epoch(kept: DataFrame, epoch_id: int) -> None:
        # An empty epoch (one that only advances the watermark) still writes
        # its empty folder, so a replay finds the same output.
        partial = kept.groupBy(F.date_trunc("hour", "changed_at").alias("window_start"), KEY).agg(
            F.count(F.lit(1)).alias("updates")
        )
        partial.write.mode("overwrite").parquet(f"{output_dir}/epoch={epoch_id}")

    _for_kept(spark, landing_dir, checkpoint, write_epoch, columns=["update_id", "batch_id", KEY, "changed_at"])


def hourly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Final hourly counts from the partial counts written so far: kept
    messages and distinct non-null users per UTC hour of event time."""
    partial = spark.read.parquet(output_dir)
    return partial.groupBy("window_start").agg(
        F.sum("updates").cast("bigint").alias("updates"),
        F.count_distinct(KEY).alias("users"),
    ).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "updates",
        "users",
    )


def run_latest_state(
    spark: SparkSession, landing_dir: str, state_table: str, checkpoint: str, num_buckets: int = 4
) -> None:
    """Process all landed, unprocessed files into the per-user latest-change
    table ``state_table`` (created if absent: bucketed on user_id, one
    folder per bucket).

    Each micro-batch's kept, keyed messages are reduced to one row per user;
    only the buckets holding those users are read, combined with them
    (keeping per user the greater change by changed_at, then update_id) and
    replaced.  Replaying an epoch combines the same rows again, which
    changes nothing.
    """
    columns = [KEY, "update_id", "name", "uuid", "nationality", "changed_at"]

    def keep_latest(stored: DataFrame, new: DataFrame) -> DataFrame:
        return changes.latest_per_key(stored.unionByName(new.select(*stored.columns)), KEY)

    def merge_epoch(kept: DataFrame, epoch_id: int) -> None:
        if not kept.isEmpty():
            new = changes.latest_per_key(kept.select(*columns), KEY)
            merge.rewrite_touched_buckets(kept.sparkSession, state_table, new, KEY, keep_latest)

    if not spark.catalog.tableExists(state_table):
        schema = T.StructType([UPDATE_SCHEMA[c] for c in columns])
        tables.create_bucket_partitioned_table(spark, state_table, schema, KEY, num_buckets)
    # Copies of a message don't change which one is the latest.
    _for_kept(spark, landing_dir, checkpoint, merge_epoch, once=False)
    # Micro-batches run in a session of their own; drop this session's
    # cached file listing of the rewritten table.
    spark.catalog.refreshTable(state_table)


def read_latest_state(spark: SparkSession, state_table: str) -> DataFrame:
    """The per-user latest changes kept by ``run_latest_state``."""
    return spark.table(state_table).drop("bucket")


def run_profile_upsert(
    spark: SparkSession, landing_dir: str, target_table: str, quarantine_table: str, checkpoint: str
) -> None:
    """Upsert every landed, unprocessed file into ``target_table``.

    Per micro-batch: rows without a key go to ``quarantine_table``; the rest
    are reduced to each user's latest change in the last load batch that holds the user,
    which is what merging batch by batch leaves, and merged into the bucketed target.  A target partitioned by bucket id (see
    ``tables.create_bucket_partitioned_table``) has only the touched
    buckets rewritten; a plain bucketed target is rewritten as a whole.  A user's
    final values come from the last load batch holding it.  Re-applying a
    replayed epoch gives the same table, and the quarantine write of an
    epoch replaces its own earlier rows.
    """

    def upsert_epoch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        if batch.isEmpty():
            return
        bad = batch.where(F.col(KEY).isNull()).select(*UPDATE_SCHEMA.names).withColumn("epoch", F.lit(epoch_id))
        if not session.catalog.tableExists(quarantine_table):
            bad.limit(0).write.format("parquet").partitionBy("epoch").saveAsTable(quarantine_table)
        with tables.session_settings(session, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            bad.write.insertInto(quarantine_table, overwrite=True)
        # One row per key is kept for the merge, not the whole micro-batch.
        source = changes.latest_per_key(batch, KEY, (*ARRIVAL, "changed_at", "update_id")).select(*UPDATE_SCHEMA.names).persist()
        try:
            if "bucket" in tables.table_layout(session, target_table).partition_columns:
                merge.merge_into_touched_buckets(session, target_table, source, KEY, one_row_per_key=True)
            else:
                merge.merge_into(session, target_table, source, KEY, strategy="target_layout", one_row_per_key=True)
        finally:
            source.unpersist()

    _run(spark, read_feed_stream(spark, landing_dir).writeStream.foreachBatch(upsert_epoch), checkpoint)
    spark.catalog.refreshTable(target_table)
