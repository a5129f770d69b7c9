"""Seeded key-hash train/test assignment.

``randomSplit`` depends on partitioning even when seeded. Hashing the row key
instead makes the split a pure function of the key: it is the same on any
cluster, any partitioning and any engine that has MD5, and repeated keys stay on
one side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 11
DEFAULT_TRAIN_PER_10000 = 6000


def key_digest(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """First 8 hex digits of MD5 over ``'<seed>:<key>'`` as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def key_bucket(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """The digest of a key modulo 10000."""
    return key_digest(key, seed) % F.lit(10000)


def is_train(key: Column, seed: int = DEFAULT_SEED, train_per_10000: int = DEFAULT_TRAIN_PER_10000) -> Column:
    """True for rows assigned to training (about ``train_per_10000`` in 10,000)."""
    return key_bucket(key, seed) < F.lit(train_per_10000)
