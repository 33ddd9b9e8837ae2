"""Pairs of neighbouring rows of one key, without one task per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbouring_pairs(rows: DataFrame, key: str, order: list[str], chunk: Column, value: str) -> DataFrame:
    """(earlier, later): ``value`` of every two rows of ``key`` that follow each other in ``order``.

    ``chunk`` must not fall along ``order``, for example the date of a timestamp. Rows
    are first paired within chunks; the first and last row of each chunk then link
    it to the next one. A key with very many rows is thus spread over its chunks.
    """
    cut = rows.select(F.col(key).alias("key"), chunk.alias("chunk"), F.struct(*order, F.col(value).alias("value")).alias("row"))
    inner = cut.select(F.col("row.value").alias("earlier"),
                       F.lead("row").over(Window.partitionBy("key", "chunk").orderBy("row")).alias("next"))
    ends = cut.groupBy("key", "chunk").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    across = ends.select(F.col("last.value").alias("earlier"),
                         F.lead("first").over(Window.partitionBy("key").orderBy("chunk")).alias("next"))
    return inner.unionByName(across).where(F.col("next").isNotNull()).select("earlier", F.col("next.value").alias("later"))
