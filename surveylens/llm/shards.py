"""Placement of records in weighted shards by rendezvous hashing of a stable key.

Every shard bids ``-weight / ln(u)`` for a record, with ``u`` a hash of key and
shard as a fraction of one; the highest bid takes the record. A shard's bids do
not depend on the other shards, so a new shard only takes records into itself,
and a removed one only gives its own away. No state and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylens.session import checkpoint_dir

#: Runs per shard in which positions are counted apart: a run then holds rows / (shards x RUNS) rows.
RUNS = 256


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of ``key``; shards of weight 0 take nothing, a null key is a key like others."""
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must hold a positive number and no negative one")

    def bid(shard: int, weight: float) -> Column:
        drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
        return F.struct((F.lit(-float(weight)) / F.log((drawn + 0.5) / float(1 << 53))).alias("bid"), F.lit(shard).alias("shard"))

    bids = [bid(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def number_rows(rows: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Add ``slot``: the row's place in its shard, from 0 without gaps, in a hashed order of ``key``.

    A shard may be far larger than a task, so it is cut into ``RUNS`` runs by a
    hash of ``key`` and of the partition the row is read in, which also splits a
    key that repeats. Places are counted within runs and shifted by the sizes of
    the runs before. Rows and sizes come from one checkpoint, so they agree.
    """
    checkpoint_dir(rows.sparkSession)
    cut = rows.withColumn("_run", F.pmod(F.xxhash64(key, F.spark_partition_id()), F.lit(RUNS)).cast("int")).checkpoint()
    earlier = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy(F.col(shard).alias("_shard"), F.col("_run").alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    within = F.row_number().over(Window.partitionBy(shard, "_run").orderBy(F.xxhash64(key), key)) - 1
    return (cut.withColumn("_within", within)
            .join(offsets, (F.col(shard) == F.col("_shard")) & (F.col("_run") == F.col("_part")))
            .withColumn(slot, (F.col("_before") + F.col("_within")).cast("long"))
            .drop("_run", "_within", "_shard", "_part", "_before"))


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its size, checksum, shard, place in the shard, and its shard after one more is added.

    The added shard weighs as much as the mean of the others. A null text counts
    as empty; rows with equal keys share a shard; an empty table gives no rows.
    Other columns of ``docs`` are not read.
    """
    grown = [*weights, sum(weights) / len(weights)]
    content = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key), (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col(key), weights).alias("shard"),
        shard_of(F.col(key), grown).alias("grown_shard"))
    return number_rows(placed, "shard", key)
