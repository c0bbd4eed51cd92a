"""Equi-joins on a key, with the physical strategy chosen by the caller.

The strategy never changes the rows returned, only how Spark moves them:

* ``colocated``: both sides are tables in the same buckets on the key (or
  bucket counts dividing each other); Spark joins bucket by bucket with no
  exchange.
* ``colocated_hash``: as ``colocated`` but with a hash table per bucket,
  so neither side is sorted.
* ``shuffled``: both sides are hash-partitioned by key and sort-merge
  joined; neither side is broadcast, whatever its size.
* ``salted``: for a side where a few keys hold a large share of the rows;
  those keys are spread over several tasks (see ``salted_join``).

``skewed_bucket_join`` is for tables in equal buckets of which a few are far larger
than the rest: only those are read in pieces, and no table is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmerge.functions.buckets import bucket_file_pattern
from bucketmerge.operators import tables

STRATEGIES = ("colocated", "colocated_hash", "shuffled")


def join_on(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner", strategy: str = "colocated") -> DataFrame:
    """Join ``left`` and ``right`` on equal ``on`` columns (nulls never match).

    Key columns appear once, taken from whichever side has the row.
    """
    if strategy in ("shuffled", "colocated"):
        # Sort-merge join; a small side is not broadcast either, so the plan
        # stays the one the layout gives at any size.
        left, right = left.hint("merge"), right.hint("merge")
    elif strategy == "colocated_hash":
        right = right.hint("shuffle_hash")
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return left.join(right, on, how)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join where some keys of ``big`` hold far more rows than others.

    Keys with more than ``rows_per_task`` rows (by default the rows of
    ``big`` over the shuffle partitions) are hot; there are at most as many
    as tasks, so their list is broadcast.  A hot key's ``big`` rows are spread over
    ``ceil(rows / rows_per_task)`` salts by a hash of the whole row, and its
    ``small`` rows are copied once per salt; other keys keep salt 0.  Rows
    without a key match nothing and are spread in the same way.  The
    join on (key, salt) then gives each task a bounded slice of a hot key.
    ``how`` is ``inner`` or ``left`` (rows of ``big`` are kept).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    spark = big.sparkSession
    total = big.count()
    if rows_per_task is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows_per_task = max(1, math.ceil(total / max(parts, 1)))
    hot = (
        big.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > rows_per_task)
        .select(key, F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_task))).cast("int").alias("_salts"))
    )
    hot = F.broadcast(hot)
    row_hash = F.hash(*[F.col(c) for c in big.columns])
    big_salted = big.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col(key).isNull(), row_hash).when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_salts")))
    ).drop("_salts")
    small_salted = small.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("_salts") - 1)
            )
        ),
    ).drop("_salts")
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")


def skewed_bucket_join(
    spark: SparkSession,
    big: str,
    small: str,
    key: str,
    how: str = "left",
    split_bytes: int = 1 << 30,
    copy_bytes: int = 64 << 20,
) -> DataFrame:
    """Join tables ``big`` and ``small``, stored in the same buckets on ``key``,
    where some buckets of ``big`` are too large for one task.

    Buckets with up to ``split_bytes`` of files are joined bucket by bucket.  A
    larger one is read in as many pieces as its files have, and each piece meets
    a copy of ``small``'s bucket, so several tasks share even a single key.  No
    row of either table is shuffled.  Only where that copy would exceed
    ``copy_bytes`` of files, the two buckets are joined by ``salted_join``
    instead.  ``how`` is ``inner`` or ``left`` (rows of ``big`` are kept).
    """
    if how not in ("inner", "left"):
        raise ValueError("skewed_bucket_join supports inner and left joins")
    big_files, small_files = tables.bucket_files(spark, big), tables.bucket_files(spark, small)
    size = {bucket: sum(n for _, n in files) for bucket, files in big_files.items()}
    copied = {bucket: sum(n for _, n in files) for bucket, files in small_files.items()}
    large = sorted(bucket for bucket, n in size.items() if n > split_bytes)
    a, b = spark.table(big), spark.table(small)
    if not large:
        return join_on(a, b, [key], how)
    rest = ~F.col("_metadata.file_name").rlike(bucket_file_pattern(large))
    out = join_on(a.where(rest), b.where(rest), [key], how)
    by_copy = [bucket for bucket in large if copied.get(bucket, 0) <= copy_bytes]
    for buckets in (by_copy, [bucket for bucket in large if bucket not in by_copy]):
        if buckets:
            # Read by path: Spark then cuts the files as it does any other.
            pieces = spark.read.schema(a.schema).parquet(*[path for bucket in buckets for path, _ in big_files[bucket]])
            paths = [path for bucket in buckets for path, _ in small_files.get(bucket, [])]
            partner = spark.read.schema(b.schema).parquet(*paths) if paths else spark.createDataFrame([], b.schema)
            joined = pieces.join(F.broadcast(partner), key, how) if buckets is by_copy else salted_join(pieces, partner, key, how)
            out = out.unionByName(joined)
    return out
