"""Mixing of sources to target weights by pivotal dependent rounding.

Each source gets a target number of words; its documents then want a common,
fractional number of copies. The whole part is granted to all. The fractions are
rounded in pairs: words move at random from one document to the other until one
of the two is decided (its extra copy is in or out), and the other goes on to
the next pair. The moves leave the expected number of copies of every document
and the source's sum of words unchanged, but for the last document, which is
drawn. Pairs are formed within groups of bounded size; the one undecided document
of each group goes up a reduction tree.

A source's longest documents are rounded first. What they miss or exceed is then
shared by the shorter ones, so a source misses its target by about one short document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylens.session import checkpoint_dir

#: Documents rounded in one group, on average in the first level and at most in later ones.
GROUP = 256
#: A source is rounded in three classes of documents; the shorter ones hold these shares of its words.
SHORTER = (0.5, 0.1)


def source_targets(sizes: DataFrame, weights: Sequence[float], limit: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, take ``weights`` in turn and share the
    sum of all sizes by weight. A target stops at ``limit`` times its source's
    size and the rest is shared again. The common level that solves this is found
    from running sums over the sources in the order in which they reach their limit.
    """
    every = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1
    ranked = (sizes.withColumn("_weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))
              .withColumn("_most", F.col("source_size") * float(limit)))
    by_level = every.orderBy(F.col("_most") / F.col("_weight"), F.asc_nulls_last("source"))
    below = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("_most").over(below), F.lit(0.0)))
             / F.sum("_weight").over(onward))
    solved = (ranked.withColumn("_level", level)
              .withColumn("_fits", F.col("_level") * F.col("_weight") <= F.col("_most")))
    common = F.max(F.when(F.col("_fits"), F.col("_level"))).over(every)
    return (solved.withColumn("target", F.least(F.col("_most"), F.coalesce(common * F.col("_weight"), F.col("_most"))))
            .drop("_weight", "_most", "_level", "_fits"))


def _paired(units: Column, seed: int) -> Column:
    """Round an array of (key, part, size) in sequence: the last undecided one, and the decided with ``extra`` 0 or 1."""

    def step(state: Column, new: Column) -> Column:
        held = state["held"]
        moves = F.struct(
            F.least((1 - held["part"]) * held["size"], new["part"] * new["size"]).alias("gain"),
            F.least(held["part"] * held["size"], (1 - new["part"]) * new["size"]).alias("loss"),
            (F.pmod(F.xxhash64(held["key"], new["key"], F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)).alias("drawn"))

        def decided(unit: Column, extra: int) -> Column:
            return F.concat(state["done"], F.array(F.struct(unit["key"].alias("key"), F.lit(extra).alias("extra"))))

        def kept(unit: Column, part: Column, done: Column) -> Column:
            return F.struct(F.struct(unit["key"].alias("key"), part.alias("part"), unit["size"].alias("size")).alias("held"),
                            done.alias("done"))

        def after(m: Column) -> Column:
            gains = m["drawn"] * (m["gain"] + m["loss"]) < m["loss"]
            up = F.when((1 - held["part"]) * held["size"] <= new["part"] * new["size"],
                        kept(new, new["part"] - m["gain"] / new["size"], decided(held, 1))
                        ).otherwise(kept(held, held["part"] + m["gain"] / held["size"], decided(new, 0)))
            down = F.when(held["part"] * held["size"] <= (1 - new["part"]) * new["size"],
                          kept(new, new["part"] + m["loss"] / new["size"], decided(held, 0))
                          ).otherwise(kept(held, held["part"] - m["loss"] / held["size"], decided(new, 1)))
            return F.when(gains, up).otherwise(down)

        return F.element_at(F.transform(F.array(moves), after), 1)

    first = units[0]
    start = F.struct(F.struct(first["key"].alias("key"), first["part"].alias("part"), first["size"].alias("size")).alias("held"),
                     F.slice(F.transform(units, lambda u: F.struct(u["key"].alias("key"), F.lit(0).alias("extra"))), 1, 0).alias("done"))
    return F.aggregate(F.slice(units, 2, F.size(units)), start, step)


def round_parts(units: DataFrame, seed: int = 7, group: int = GROUP) -> DataFrame:
    """Decide ``extra`` (0 or 1) for each (source, key) of ``units`` (source, key, size > 0, part, n_units of its source)."""
    spark = units.sparkSession
    checkpoint_dir(spark)
    most = units.agg(F.max("n_units")).first()[0] or 0
    groups = F.ceil(F.col("n_units") / float(group)).cast("long")
    level = units.select("source", "key", "part", "size",
                         F.pmod(F.xxhash64("key", F.lit(seed + 1)), groups).alias("place"))
    decided, left = [], -(-most // group)
    while True:
        unit = F.struct(F.xxhash64("key", F.lit(seed)).alias("order"), "key", "part", "size")
        rounded = (level.groupBy("source", "place").agg(F.sort_array(F.collect_list(unit)).alias("units"))
                   .select("source", "place", _paired(F.col("units"), seed).alias("state"))
                   .checkpoint())
        decided.append(rounded.select("source", F.explode("state.done").alias("d")).select("source", "d.key", "d.extra"))
        if left <= 1:
            last = F.pmod(F.xxhash64("state.held.key", F.lit(seed + 2)), F.lit(1 << 40)) / float(1 << 40)
            decided.append(rounded.select("source", "state.held.key", (last < F.col("state.held.part")).cast("int").alias("extra")))
            break
        level = rounded.select("source", "state.held.key", "state.held.part", "state.held.size",
                               F.floor(F.col("place") / group).alias("place"))
        left = -(-left // group)
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out


def _copies(units: DataFrame, seed: int) -> DataFrame:
    """``copies`` of each of ``units`` (source, key, size, rate, n_units): the whole part of ``rate`` and its fraction rounded."""
    parts = units.withColumn("part", F.col("rate") - F.floor("rate")).where("size > 0 AND part > 0")
    extra = (round_parts(parts.select("source", "key", "size", "part", "n_units"), seed)
             .select(F.col("source").alias("_s"), F.col("key").alias("_k"), "extra"))
    same = F.col("key").eqNullSafe(F.col("_k")) & F.col("source").eqNullSafe(F.col("_s"))
    return units.join(extra, same, "left").select(
        "source", "key", "size", (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), limit: float = 3, key: str = "doc_id",
                text: str = "text", source: str = "source", seed: int = 7) -> DataFrame:
    """One row per document with ``copies``: how often the mix takes it (0 to ``limit``, rounded up).

    Also returns its ``size`` in words, its source's ``source_size`` and
    ``target``, and ``taken`` (size times copies). Rows of one source that share
    a key (or have none) are taken together. Documents without words get the
    whole part of their copies; a null source is a source; an empty table gives
    no rows. The same table and seed give the same mix on any partitioning.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size")).checkpoint()
    units = sized.groupBy("source", "key").agg(F.sum("size").alias("size"))
    totals = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_units"),
                                         F.percentile("size", F.array(*map(F.lit, SHORTER)), F.col("size")).alias("_bounds"))
    wanted = (source_targets(totals, weights, limit)
              .withColumnRenamed("source", "_source").checkpoint())
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    # 0 for the longest documents of a source; a source without words has the last class only.
    longer = F.filter("_bounds", lambda bound: F.col("size") <= bound)
    classed = (units.join(wanted, same_source)
               .select("source", "key", "size", "n_units", "target", F.when(F.col("source_size") > 0, F.size(longer)).otherwise(len(SHORTER)).alias("class"))
               .checkpoint())
    decided = None
    for number in range(len(SHORTER) + 1):
        open_words = classed.where(F.col("class") >= number).groupBy("source").agg(F.sum("size").alias("left"), F.lit(0).cast("long").alias("taken"))
        if decided is not None:
            open_words = open_words.unionByName(
                decided.groupBy("source").agg(F.lit(0).cast("long").alias("left"), F.sum(F.col("size") * F.col("copies")).alias("taken")))
        sums = open_words.groupBy(F.col("source").alias("_source")).agg(F.sum("left").alias("_left"), F.sum("taken").alias("_taken"))
        rate = F.coalesce(F.try_divide(F.col("target") - F.col("_taken"), F.col("_left")), F.lit(0.0))
        due = classed.where(F.col("class") == number).join(sums, same_source).select(
            "source", "key", "size", "n_units", F.least(F.lit(float(limit)), F.greatest(F.lit(0.0), rate)).alias("rate"))
        now = _copies(due, seed + 3 * number).checkpoint()
        decided = now if decided is None else decided.unionByName(now)
    decided = decided.select(F.col("source").alias("_s"), F.col("key").alias("_k"), "copies")
    return (sized.join(wanted, same_source)
            .join(decided, F.col("key").eqNullSafe(F.col("_k")) & F.col("source").eqNullSafe(F.col("_s")))
            .select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                    "copies", (F.col("size") * F.col("copies")).alias("taken")))


def take_copies(docs: DataFrame, mix: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it; the columns stay."""
    chosen = (mix.where("copies > 0").groupBy(key, source).agg(F.max("copies").alias("_copies"))
              .select(F.col(key).alias("_k"), F.col(source).alias("_s"), "_copies"))
    same = docs[key].eqNullSafe(chosen["_k"]) & docs[source].eqNullSafe(chosen["_s"])
    return (docs.join(chosen, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[docs[c] for c in docs.columns]))
