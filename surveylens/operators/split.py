"""Repeatable holdout split by hashing.

A row is a test row when the MD5 of ``seed:key...`` falls in the lowest
``fraction`` of the hash range. The test compares the first eight hex digits
with a threshold, which needs no shuffle, no random state and no knowledge of
partitioning: the same rows fall on the same side on any cluster, and rows with
equal keys (copies) always share a side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_threshold(fraction: float) -> str:
    """Eight-hex-digit threshold below which ``fraction`` of uniform hashes fall."""
    return format(int(round(fraction * 16 ** 8)), "08x")


def holdout_flag(keys: list[str], seed: int, fraction: float) -> Column:
    """True for the test side of the split."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return F.substring(F.md5(text), 1, 8) < F.lit(hash_threshold(fraction))
