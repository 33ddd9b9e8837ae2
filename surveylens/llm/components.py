"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylens.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node that can be reached.

    Each round links the larger neighbours of a node to its smallest one, then its
    smaller neighbours, until nothing changes; the number of rounds grows with the
    logarithm of the graph's size. Only minima are aggregated, so a node with very
    many links is no burden to one task. Loops and repeated links do no harm.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .where("node <> root").distinct().checkpoint())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.join(lowest.withColumn("low", F.least("low", "node")), "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = (small.unionByName(least.withColumnRenamed("low", "root")).where("node <> root").distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("root").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.unionByName(roots)
