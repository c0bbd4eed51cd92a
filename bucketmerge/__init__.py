"""bucketmerge: keep large keyed tables up to date with stock Spark.

The package stores DataFrames as hash-bucketed Parquet tables, joins tables
that share a bucket layout without a shuffle, upserts change feeds into
stored tables with SQL ``MERGE`` row semantics, and reports on the feed and
the tables.  Everything is built from the DataFrame and SQL APIs, so Catalyst
plans every job and the work is spread over the cluster.

Layout:

* ``sources``    readers for the profile table, its change feed and its logs
* ``functions``  column expressions: seeded generators, bucket ids, text rules
* ``operators``  table DDL and writes, joins, merge, change-feed reductions,
                 data-quality checks and sketches
* ``plans``      whole jobs, each a function of ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the feed jobs
"""

__all__ = ["config"]
