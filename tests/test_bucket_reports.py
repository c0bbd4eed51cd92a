"""Bucket reports against a plain Python MurmurHash3 (x86, 32-bit)."""

import struct
from collections import Counter

from bucketmerge.plans import table_jobs
from bucketmerge.sources import read_profile_updates, read_user_profiles

MASK = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & MASK


def murmur3_long(key: int, seed: int = 42) -> int:
    """MurmurHash3 x86_32 of a bigint as its low then high 32-bit word."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed
    for word in struct.unpack("<II", struct.pack("<q", key)):
        k = (word * c1) & MASK
        k = _rotl(k, 15)
        k = (k * c2) & MASK
        h ^= k
        h = _rotl(h, 13)
        h = (h * 5 + 0xE6546B64) & MASK
    h ^= 8
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(key, n=4):
    return 42 % n if key is None else murmur3_long(key) % n


def test_python_hash_gives_the_known_buckets():
    assert [bucket(k) for k in range(1, 9)] == [1, 0, 3, 0, 0, 1, 3, 0]


def test_bucket_assign_and_distribution(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.user_id: r.bucket for r in table_jobs.bucket_assign(spark, folder).collect()}
    profiles = [r.user_id for r in read_user_profiles(spark, folder).select("user_id").collect()]
    feed = [r.user_id for r in read_profile_updates(spark, folder).select("user_id").collect()]
    assert got == {k: bucket(k) for k in set(profiles) | set(feed)}

    expected = {}
    for name, keys in (("user_profiles", profiles), ("profile_updates", feed)):
        rows = Counter(bucket(k) for k in keys)
        distinct = Counter(bucket(k) for k in set(keys) if k is not None)
        for b in range(4):
            expected[(name, b)] = (rows.get(b, 0), distinct.get(b, 0))
    dist = table_jobs.bucket_distribution(spark, folder).collect()
    assert {(r.table_name, r.bucket): (r.rows, r.keys) for r in dist} == expected


def test_rebucket_keeps_rows_and_uses_eight_buckets(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = table_jobs.rebucket_table(spark, folder).collect()
    assert all(r.bucket == bucket(r.user_id, 8) for r in out)
    stored = read_user_profiles(spark, folder).collect()
    assert Counter(tuple(r[:4]) for r in out) == Counter(tuple(r) for r in stored)
