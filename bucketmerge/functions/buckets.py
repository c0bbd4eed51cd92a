"""Bucket ids as Spark's bucketed writer assigns them.

Spark puts a row of a table ``CLUSTERED BY (k) INTO n BUCKETS`` in bucket
``pmod(hash(k), n)``: MurmurHash3 x86_32 with seed 42 over the key's bytes
(a bigint as its low then its high 32-bit word), as a signed integer, taken
modulo n and made non-negative.  A null key hashes to the seed, so it lands
in bucket ``42 mod n``.  Computing the id with the same expression keeps
reports, pruning and partial rewrites in step with the files on disk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_id(key: Column | str, num_buckets: int) -> Column:
    """The bucket, of ``num_buckets``, that a stored row with ``key`` is in."""
    if num_buckets < 1:
        raise ValueError("num_buckets must be positive")
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.hash(key), F.lit(num_buckets)).cast("int")


def bucket_file_pattern(buckets: list[int]) -> str:
    """Regex matching the data-file names Spark writes for ``buckets``.

    Bucketed writers end each file name with ``_<bucket, 5 digits>.c000``.
    """
    ids = "|".join(f"{b:05d}" for b in sorted(set(buckets)))
    return rf"_({ids})\.c\d+"
