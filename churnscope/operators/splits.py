"""Reproducible user splits from a hash of the user key.

``h`` is the first 8 hex digits of MD5('<salt>:' + user_id) read as an
unsigned integer over 2^32. It depends only on the user id, never on row
order, partitioning or the other users, so a user keeps their split when
the data grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.config import SPLIT_SEED, SPLIT_TRAIN, SPLIT_VALIDATION


def unit_hash(user_id: Column, salt: str) -> Column:
    """Hash of the user key in [0, 1)."""
    hexdigits = F.substring(F.md5(F.concat(F.lit(f"{salt}:"), user_id)), 1, 8)
    return F.conv(hexdigits, 16, 10).cast("double") / F.lit(float(2 ** 32))


def split_of(h: Column, train: float = SPLIT_TRAIN, validation: float = SPLIT_VALIDATION) -> Column:
    return F.when(h < train, F.lit("train")).when(h < validation, F.lit("validation")).otherwise(F.lit("test"))


def user_split(users: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """user_id, h and split (train 60%, validation 20%, test 20%)."""
    h = unit_hash(F.col("user_id"), str(seed))
    return users.select("user_id").distinct().select("user_id", h.alias("h")).withColumn("split", split_of(F.col("h")))


def nested_split(users: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """60/40 by one salt, then the 40 halved by a second salt."""
    h1 = unit_hash(F.col("user_id"), str(seed))
    h2 = unit_hash(F.col("user_id"), f"{seed}b")
    split = F.when(h1 < SPLIT_TRAIN, F.lit("train")).when(h2 < 0.5, F.lit("validation")).otherwise(F.lit("test"))
    return users.select("user_id").distinct().select("user_id", split.alias("split"))


def fold_of(user_id: Column, folds: int = 3, seed: int = SPLIT_SEED) -> Column:
    """Cross-validation fold 0..folds-1 from a separately salted hash."""
    return F.floor(unit_hash(user_id, f"{seed}f") * folds).cast("int")
