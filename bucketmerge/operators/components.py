"""Connected components of links between keys, for any number and size of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmerge import config
from bucketmerge.operators.joins import salted_join


def star_links(holdings: DataFrame, key: str, value: str) -> DataFrame:
    """Links (a, b) between keys that hold the same ``value``: each to the smallest of them.

    A value held by n keys gives n - 1 links instead of one per pair. Nulls link nothing.
    Values that only one key holds are left out first, in one aggregation.
    """
    held = holdings.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value)
    smallest = _stored(held.groupBy(value).agg(F.min(key).alias("b"), F.max(key).alias("_last")).where(F.col("b") != F.col("_last")).select(value, "b"))
    shared = _stored(held.join(smallest, value, "left_semi").select(key, value).distinct())
    return salted_join(shared, smallest, value, "inner").where(F.col(key) != F.col("b")).select(F.col(key).alias("a"), "b")


def _stored(links: DataFrame) -> DataFrame:
    path = config.scratch_path(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _to_smallest(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` (only the larger ones, unless ``keep_smaller``) to the smallest of them and ``a``."""
    least = links.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))
    joined = salted_join(links, least, "a", "inner")
    if keep_smaller:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    else:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest key that each linked key can be reached from: columns ``key`` and ``component``.

    ``links`` has integer columns ``a`` and ``b`` in any direction, repeated or not.
    Every round first links each key's larger neighbours to its smallest one, then its
    smaller neighbours (the alternating star method), until nothing changes; a chain
    gets shorter by a constant factor a round. Links are stored after each round, so a
    lost executor repeats no earlier one. Keys with very many links are split over
    tasks.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).select("a", "b")
    state = (F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long")))
    links = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, links.agg(*state).first()
    while before != now:
        both_ways = _stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        larger = _stored(_to_smallest(both_ways, keep_smaller=False))
        links = _stored(_to_smallest(larger, keep_smaller=True))
        before, now = now, links.agg(*state).first()
    members = links.select(F.col("a").alias("key"), F.col("b").alias("component"))
    return members.unionByName(links.select(F.col("b").alias("key"), F.col("b").alias("component")).distinct())
