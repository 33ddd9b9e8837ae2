"""Counts of key pairs and their share within a group.

The rows are aggregated first (partial aggregation on the map side, then one
shuffle of aggregated rows), and only the small aggregate goes through the
window that attaches the group total. A hot key therefore never lands whole in
one task: each map task sends at most one row per key pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_pairs(df: DataFrame, keys: list[str], count_name: str = "n_rows") -> DataFrame:
    """Rows per observed combination of ``keys``; rows with any null key are dropped."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def share_within(df: DataFrame, group_keys: list[str], part_keys: list[str],
                 count_name: str = "n_rows", share_name: str = "share") -> DataFrame:
    """Count rows per (group_keys + part_keys) and divide by the group's total.

    Rows with a null in any key count in no numerator or denominator. Shares
    within one group sum to 1.
    """
    counts = count_pairs(df, group_keys + part_keys, count_name)
    total = F.sum(count_name).over(Window.partitionBy(*group_keys))
    return counts.withColumn(share_name, F.col(count_name) / total)
