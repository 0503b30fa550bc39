"""Deterministic key hashing for sampling and bucketing, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(key: Column, seed: int = 42) -> Column:
    """Return a portable hash in 0..2^32-1: the first eight hex digits of the MD5 of ``seed:key``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_held_out(key: Column, n_buckets: int = 5, seed: int = 42) -> Column:
    """Check whether the row is in the holdout set, which contains about ``1 / n_buckets`` of the keys."""
    return draw(key, seed) % n_buckets == 0


def bucket(n_buckets: int | Column, *keys: Column | str) -> Column:
    """Assign a bucket in 0..n_buckets-1 using a fast hash of the keys, for distributing rows."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")
