"""Train/test splits of the labelled messages.

* ``random_split`` draws once per row from a seeded generator per partition,
  so membership depends on the partitioning; store the result before reading
  it twice.
* ``keyed_split`` assigns each row by the MD5 digest of ``"<seed>:<key>"``:
  the first 8 hex digits as an unsigned integer, modulo 100, below the
  training percentage means training. It is a per-row expression, so the
  split is the same under any partitioning and on every re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"


def digest_number(text: Column) -> Column:
    """The first 8 hex digits of a text's MD5 digest as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_number(key: Column | str, seed: int = 42) -> Column:
    """The number that decides about a row: that of ``<seed>:<key>``."""
    col = F.col(key) if isinstance(key, str) else key
    return digest_number(F.concat(F.lit(f"{seed}:"), col.cast("string")))


def keyed_bucket(key: Column | str, seed: int = 42) -> Column:
    """``0..99``: the keyed number modulo 100."""
    return F.pmod(keyed_number(key, seed), F.lit(100))


def keyed_side(key: Column | str, seed: int = 42, train_percent: int = 80) -> Column:
    """'train' when the keyed bucket is below ``train_percent``, else 'test'."""
    return F.when(keyed_bucket(key, seed) < train_percent, F.lit(TRAIN)).otherwise(F.lit(TEST))


def keyed_split(df: DataFrame, key: str = "msg_id", seed: int = 42,
                train_percent: int = 80) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') from the hash of seed and key."""
    return df.withColumn("split", keyed_side(key, seed, train_percent))


def random_split(df: DataFrame, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') from one seeded draw per row."""
    return df.withColumn("split", F.when(F.rand(seed) < train_share, F.lit(TRAIN)).otherwise(F.lit(TEST)))
