"""Deterministic hash-based sampling and bucketing, stable across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from domuscope.profiles import SEED, TEST_SHARE


def seeded_hash(key: Column, seed: int = SEED) -> Column:
    """Return the hex MD5 of ``<seed>:<key>``, a pseudorandom sort key that other tools can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def seeded_hash_int(key: Column, seed: int = SEED) -> Column:
    """Return the first eight hex digits of :func:`seeded_hash` as an integer below 2 ** 32."""
    return F.conv(F.substring(seeded_hash(key, seed), 1, 8), 16, 10).cast("long")


def is_held_out(key: Column, share: float = TEST_SHARE, seed: int = SEED) -> Column:
    """Return true for a deterministic fraction of keys, approximately ``share``."""
    return seeded_hash_int(key, seed) < share * 2**32


def hash_bucket(num_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash ``cols`` to a uniformly distributed bucket id from 0 to ``num_buckets`` - 1."""
    return F.pmod(F.xxhash64(*cols), F.lit(num_buckets)).cast("int")
