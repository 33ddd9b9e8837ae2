"""Global 1-based rank of distinct values without a single-partition window.

A window ordered over the whole table runs in one task. Instead the values are
range-partitioned and sorted within partitions (a distributed sort), each row
gets its index within its partition, and a table with one row per partition
(its row count, so its size is bounded by the partition count, not the data)
turns those into global offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order_col: str, rank_name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_name``: the row's 1-based position by ascending ``order_col``.

    ``order_col`` must be distinct across rows (rank of distinct values). The
    ranged frame is checkpointed so that the offsets and the rows come from
    the same partitioning, even if tasks are retried.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from surveylens.session import checkpoint_dir

    checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(n, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ranged = ranged.withColumn("_part", F.shiftright("_rid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    offsets = (
        ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)))
        .select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    )
    # One row per partition: a size bounded by the partition count.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(rank_name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_rid", "_part", "_local", "_offset")
    )
