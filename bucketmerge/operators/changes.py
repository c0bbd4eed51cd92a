"""Reductions of a change feed: copies removed, latest change per key,
validity history, what each change changed.

A feed row carries the full new profile of one key.  Redelivered messages
are exact copies (same message id), so deduplication groups by every
column.  All reductions are hash aggregations with map-side partial
aggregation: a key holding a large share of the feed is reduced inside each
map task before anything is shuffled, so no task ever receives all of a hot
key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_messages(feed: DataFrame, id_column: str = "update_id", copies_column: str | None = "copies") -> DataFrame:
    """One row per message id, with the number of copies delivered.

    Copies are identical, so grouping by all columns keeps each message
    once; rows with a null key are kept like any other message.
    """
    cols = [id_column] + [c for c in feed.columns if c != id_column]
    out = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    if copies_column is None:
        return out.drop("_copies")
    return out.withColumnRenamed("_copies", copies_column)


def latest_per_key(
    feed: DataFrame,
    key: str = "user_id",
    order_by: tuple[str, ...] = ("changed_at", "update_id"),
) -> DataFrame:
    """Keep, per non-null ``key``, the row greatest by ``order_by``.

    Implemented as ``max`` over a struct whose leading fields are the order
    columns, so it is one aggregation with partial aggregation on the map
    side (a hot key costs one row per map task in the shuffle).  Rows with a
    null key are left out.  Copies of one message are identical, so ties on
    the whole order never pick different values.
    """
    payload = [c for c in feed.columns if c != key and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in payload])
    return (
        feed.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in feed.columns if c != key])
        .select(*feed.columns)
    )


def latest_as_of(feed: DataFrame, instant, key: str = "user_id", time_column: str = "changed_at") -> DataFrame:
    """``latest_per_key`` over the changes made at or before ``instant``."""
    return latest_per_key(feed.where(F.col(time_column) <= F.lit(instant)), key)


def latest_by_batch_order(
    feed: DataFrame,
    batch_order: DataFrame,
    key: str = "user_id",
    batch_column: str = "batch_id",
) -> DataFrame:
    """The change each key ends with when batches are applied in order.

    ``batch_order`` maps ``batch_column`` to a sortable ``apply_order``;
    feed rows of batches it lacks are ignored.  Applying batches one after
    another, each reduced to its latest change per key, leaves every key
    with the latest change of the last batch that holds it; this computes
    that in one aggregation instead of one merge per batch.  The batch order
    has one row per batch; adaptive execution broadcasts it once its
    measured size is under the broadcast threshold, and joins it by key
    otherwise.
    """
    ordered = feed.join(batch_order.select(batch_column, "apply_order"), batch_column)
    cols = feed.columns
    packed = F.struct(
        F.col("apply_order"), F.col("changed_at"), F.col("update_id"),
        *[F.col(c) for c in cols if c not in (key, "changed_at", "update_id")],
    )
    return (
        ordered.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols if c != key])
        .select(*cols)
    )


def validity_history(
    feed: DataFrame,
    key: str = "user_id",
    time_column: str = "changed_at",
    id_column: str = "update_id",
) -> DataFrame:
    """Type-2 history: one version per distinct message with a non-null key.

    ``valid_from`` is the change time, ``valid_to`` the change time of the
    key's next version (ordered by time, then message id), null for the last
    version, which is the only one with ``is_current``.  A change without a
    time ends nothing and has no end.

    Windows only see one row per key and change time, without the payload.
    They are cut by the clock: one finds the next time within a minute,
    another, over one row per key and minute, the first time of the next
    minute that has any.  So a key with very many changes is spread over its
    minutes, however many rows it has.  Versions then look up the end of
    their change time; those with equal times are spread by message, and
    adaptive execution splits that join where one time has very many.
    """
    keyed = feed.where(F.col(key).isNotNull())
    times = (
        keyed.where(F.col(time_column).isNotNull())
        .groupBy(F.col(key).alias("_key"), F.col(time_column).alias("_time"))
        .agg(F.max(id_column).alias("_last_id"))
        .withColumn("_minute", F.date_trunc("minute", "_time"))
    )
    minutes = times.groupBy("_key", "_minute").agg(F.min("_time").alias("_first"))
    next_minute = F.lead("_first").over(Window.partitionBy("_key").orderBy("_minute"))
    next_time = F.lead("_time").over(Window.partitionBy("_key", "_minute").orderBy("_time"))
    ends = (
        times.withColumn("_next", next_time)
        .join(minutes.select("_key", "_minute", next_minute.alias("_later")), ["_key", "_minute"])
        .select("_key", "_time", "_last_id", F.coalesce("_next", "_later").alias("_end"))
    )
    versions = dedupe_messages(keyed, id_column, None)
    joined = versions.join(ends, (F.col(key) == F.col("_key")) & (F.col(time_column) == F.col("_time")), "left")
    # Of versions with equal times only the last one lasts.
    valid_to = F.when(F.col(id_column) == F.col("_last_id"), F.col("_end")).otherwise(F.col(time_column))
    payload = [c for c in feed.columns if c not in (key, time_column, id_column)]
    return joined.select(
        id_column,
        key,
        *payload,
        F.col(time_column).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _previous_id(rows: DataFrame, key: str, slices: tuple[str, ...]) -> DataFrame:
    """``rows`` (key, _time, _id) with ``_previous``, the id before each one of its key by (time, id).

    A window sees one slice of a key's time, here ``slices[0]``. The last rows of the
    slices are linked in the same way over longer slices, at last over all that are left.
    """
    before = F.lag("_id").over(Window.partitionBy(key, *(["_slice"] if slices else [])).orderBy("_time", "_id"))
    if not slices:
        return rows.withColumn("_previous", before)
    sliced = rows.withColumn("_slice", F.date_trunc(slices[0], "_time"))
    last = sliced.groupBy(key, "_slice").agg(F.max(F.struct("_time", "_id")).alias("_last"))
    linked = _previous_id(last.select(key, F.col("_slice").alias("_time"), F.col("_last._id").alias("_id")), key, slices[1:])
    earlier = linked.select(F.col(key).alias("_key"), F.col("_time").alias("_start"), F.col("_previous").alias("_earlier"))
    joined = sliced.withColumn("_own", before).join(earlier, (F.col(key) == F.col("_key")) & F.col("_slice").eqNullSafe(F.col("_start")), "left")
    return joined.select(key, "_time", "_id", F.coalesce("_own", "_earlier").alias("_previous"))


def value_changes(
    feed: DataFrame,
    stored: DataFrame,
    columns: list[str],
    key: str = "user_id",
    time_column: str = "changed_at",
    id_column: str = "update_id",
) -> DataFrame:
    """One row per message and column of ``columns`` whose value it changes, with the value before and after.

    The value before is that of the key's previous message by time (those without one
    come first), then id; for its first message, the one in ``stored``. Keys that
    ``stored`` lacks had nulls, as had columns in which a key's stored rows differ.
    Messages without a key are left out, copies count once, and text is compared exactly.

    Only ids and times pass through windows, cut by minute, then by day. The values
    are fetched by message id, so a key with very many changes is spread like any others.
    """
    messages = feed.where(F.col(key).isNotNull()).dropDuplicates([id_column])
    links = _previous_id(messages.select(key, F.col(time_column).alias("_time"), F.col(id_column).alias("_id")), key, ("minute", "day"))
    agreed = [F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c)).alias(c) for c in columns]
    first = stored.where(F.col(key).isNotNull()).groupBy(key).agg(*agreed)
    # Values before a message are found under the previous message's id or, without one, under the key.
    before = messages.select(F.col(id_column).alias("_from"), F.lit(False).alias("_stored"), F.struct(*columns).alias("_old")).unionByName(
        first.select(F.col(key).alias("_from"), F.lit(True).alias("_stored"), F.struct(*columns).alias("_old"))
    )
    linked = messages.join(links.select(F.col("_id").alias(id_column), "_previous"), id_column)
    sought = linked.withColumn("_from", F.coalesce("_previous", key)).withColumn("_stored", F.col("_previous").isNull())
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old.{c}").alias("old_value"), F.col(c).alias("new_value")) for c in columns])
    differing = F.filter(pairs, lambda p: ~p.old_value.eqNullSafe(p.new_value))
    return sought.join(before, ["_from", "_stored"], "left").select(id_column, key, time_column, F.inline(differing))
