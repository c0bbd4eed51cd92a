"""Whole jobs over the profile table and its change feed.

Each job is a function ``(spark, data_dir) -> DataFrame``: it reads the
tables it needs from ``data_dir`` (one Parquet file per table), stores what
it has to store in a database of its own under the session's shared folder,
and returns its result lazily where it can.
"""
