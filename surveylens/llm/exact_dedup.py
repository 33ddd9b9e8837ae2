"""Exact de-duplication of an arriving batch against an immutable snapshot.

The snapshot's distinct digests are dealt into buckets, each with a static binary
fuse filter. Distinct digests of the batch are screened by the filter of their
bucket: most are new and done with, and only the rest is joined to the stored
digests. Copies within the batch are grouped by themselves before that. Texts that
share a digest are finally grouped by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylens.llm.fuse_filter import FuseFilter, build_filters
from surveylens.session import checkpoint_dir

#: Distinct digests per bucket, on average.
BUCKET = 100_000
#: A digest is frequent if it holds over one part in so many of all copies; so there are fewer frequent ones than this.
FREQUENT = 1000
#: Repeated digests that are sent to every task at most, eight bytes each; beyond that, texts are combined before they are screened.
MOST_REPEATED = 1_000_000


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _screen(new: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    if not len(stored):
        return new.assign(known=False)
    row = stored.iloc[0]
    held = FuseFilter(int(row["seed"]), int(row["segment"]), np.frombuffer(row["slots"], np.uint8))
    return new.assign(known=held.may_hold(new["probe"].to_numpy().view(np.uint64)) if len(new) else False)


def _with_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` with what ``counts`` holds for their digest, if anything.

    Rows of frequent digests stay where they are, so no task receives a large group of copies.
    """
    copies = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") > copies / FREQUENT)
    others = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    return rows.join(F.broadcast(frequent), "digest").unionByName(others.join(counts, "digest", "left"))


def deduplicate(snapshot: DataFrame, batch: DataFrame, key: str = "doc_id", text: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``snapshot`` and ``batch``: its ``digest``, ``keep_id``, ``group_size`` and whether it is ``kept``.

    Of equal texts the row with the largest key stays. A null text equals an empty
    one; rows without a key stay only if no equal text has one; a row that
    repeats with its key shares that row's fate. Different texts with one digest are told apart by
    their bytes. Other columns are not read.
    """
    spark = batch.sparkSession
    checkpoint_dir(spark)
    content = F.coalesce(F.col(text), F.lit(""))

    def rows(docs: DataFrame, stored: bool) -> DataFrame:
        return docs.select(F.col(key).alias("key"), digest(content).alias("digest"), F.lit(stored).alias("stored"))

    marked = rows(snapshot, True).unionByName(rows(batch, False)).checkpoint()
    classes = marked.groupBy("stored", "digest").agg(F.max("key").alias("keep"), F.count(F.lit(1)).alias("n")).checkpoint()
    buckets = F.lit(-(-classes.count() // BUCKET) or 1)
    dealt = classes.withColumn("probe", F.xxhash64("digest")).withColumn("bucket", F.pmod("probe", buckets))
    filters = build_filters(dealt.where("stored").select("bucket", "probe"))
    arriving = dealt.where("NOT stored").drop("stored")
    screened = (arriving.groupBy("bucket").cogroup(filters.groupBy("bucket"))
                .applyInPandas(_screen, arriving.withColumn("known", F.lit(True)).schema).select("digest", "keep", "n", "known").checkpoint())
    exact = (classes.where("stored").select("digest", "keep", "n").unionByName(screened.where("known").drop("known"))
             .groupBy("digest").agg(F.max("keep").alias("keep"), F.sum("n").alias("n")))
    shared = exact.unionByName(screened.where("NOT known").drop("known")).where("n > 1").checkpoint()

    texts = snapshot.select(F.col(key).alias("key"), content.alias("bytes")).unionByName(batch.select(F.col(key).alias("key"), content.alias("bytes")))
    texts = texts.withColumn("digest", digest(F.col("bytes")))
    suspected = texts
    if shared.count() <= MOST_REPEATED:
        repeated = F.broadcast(shared.select(F.xxhash64("digest").alias("probe")))
        suspected = texts.withColumn("probe", F.xxhash64("digest")).join(repeated, "probe", "left_semi").drop("probe")
    # Copies are combined before the shuffle, so a large group of them reaches it as a few rows.
    by_bytes = (suspected.groupBy("digest", "bytes")
                .agg(F.max("key").alias("keep"), F.count(F.lit(1)).alias("n")).join(shared.select("digest"), "digest"))
    clashes = by_bytes.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest").checkpoint()
    found = _with_counts(marked, shared)
    if not clashes.isEmpty():
        own = by_bytes.join(clashes, "digest").withColumnRenamed("bytes", "held")
        apart = (texts.join(own, ["digest"]).where("bytes = held")
                 .select("key", "digest", "keep", "n"))
        found = found.join(clashes, "digest", "left_anti").select("key", "digest", "keep", "n").unionByName(apart)
    keep = F.when(F.col("n") > 1, F.col("keep")).otherwise(F.col("key"))
    return found.select(F.col("key").alias(key), "digest", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                        F.col("key").eqNullSafe(keep).alias("kept"))
