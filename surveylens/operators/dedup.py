"""Picking one row per key without sorting or collecting a group.

Both operators reduce with ``max``/``min`` over a struct whose first fields
are the ordering key: an associative aggregate that Spark combines on the map
side, so a key with millions of rows costs one partial row per map task. The
input is read once and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one_per_key(df: DataFrame, key: str, best: Column, fields: list[str], count_as: str | None) -> DataFrame:
    counted = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    picked = df.groupBy(key).agg(best.alias("_best"), *counted)
    named = picked.select(key, *[F.col(f"_best.{c}").alias(c) for c in fields], *([count_as] if count_as else []))
    return named.select(*df.columns, *([count_as] if count_as else []))


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the highest ``order``; ties resolve on the other columns."""
    rest = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in rest]))
    return _one_per_key(df, key, best, [order] + rest, None)


def first_received(df: DataFrame, key: str, order: list[str], count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the one first in ``order`` (ascending); ties resolve on the other columns.

    With ``count_as``, the number of rows of the key is added.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest]))
    return _one_per_key(df, key, best, order + rest, count_as)
