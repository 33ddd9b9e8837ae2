"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints that differ in few bits must agree on whole blocks of bits: with
``bits`` differences over ``bits + 3`` blocks, three blocks at least are equal.
Distinct fingerprints are joined on every choice of three blocks, the Hamming
distance of each candidate pair is verified, and links are followed to groups.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylens.llm import words
from surveylens.llm.components import connected_components
from surveylens.session import checkpoint_dir

SEED = 42
#: Fingerprints with equal blocks up to which each is compared with each.
CROWD = 64


def fingerprints(texts: pa.Array, size: int = 3) -> np.ndarray:
    """A 64-bit SimHash of each text's shingles of ``size`` words, A-Z lower-cased.

    A bit is set if more than half of the shingles' hashes (XXH64 of the words
    joined by a space) have it. A text with fewer words is one shingle; one without
    words has the fingerprint 0.
    """
    out = [np.zeros(0, np.int64)]
    for part in words.slices(texts, 2 << 20):
        split = words.split(part, lower=True)
        count = np.diff(split.starts)
        shingles = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
        ends = np.concatenate([[0], np.cumsum(shingles)])
        first = np.arange(ends[-1]) - np.repeat(ends[:-1] - split.starts[:-1], shingles)
        last = np.minimum(first + size, np.repeat(split.starts[1:], shingles)) - 1
        lengths = pc.binary_length(split.vocabulary).to_numpy(zero_copy_only=False)[split.codes]
        begins = np.concatenate([[0], np.cumsum(lengths + 1)]).astype(np.int64)
        spelled = split.vocabulary.take(pa.array(split.codes))
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(spelled)], pa.int32()), spelled), " ")[0].as_buffer().to_pybytes()
        digest = xxhash.xxh64_intdigest
        hashed = np.fromiter((digest(text[a:b], SEED) for a, b in zip(begins[first].tolist(), (begins[last + 1] - 1).tolist())),
                             np.uint64, len(first))
        ones = np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.zeros((len(part), 64), np.int64)
        full = np.flatnonzero(shingles)
        if len(full):
            votes[full] = np.add.reduceat(ones, ends[:-1][full], axis=0, dtype=np.int64)
        major = np.packbits(votes * 2 > shingles[:, None], axis=1, bitorder="little")
        out.append(np.ascontiguousarray(major).view(np.int64)[:, 0])
    return np.concatenate(out)


def fingerprint_column(text: Column, size: int = 3) -> Column:
    """The fingerprint of each whole text as a signed 64-bit number."""

    @F.arrow_udf("long")
    def of(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield pa.array(fingerprints(part, size), pa.int64())

    return of(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def block_masks(bits: int) -> list[int]:
    """Masks over every choice of three of ``bits + 3`` blocks that make up 64 bits."""
    n = bits + 3
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in itertools.combinations(blocks, 3)]


def close_links(distinct: DataFrame, bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` which differ in at most ``bits`` bits (1 or 2).

    Where more than ``crowd`` fingerprints share blocks, comparing each with each
    would grow with the square of their number. There, fingerprints meet at the
    values that lie one bit from them: two are within two bits of each other just
    when they have such a value in common, and no value has more than 65 of them.
    """
    if bits not in (1, 2):
        raise ValueError("bits must be 1 or 2")
    masks = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m).alias("mask")) for i, m in enumerate(block_masks(bits))])
    keyed = (distinct.select("fp", F.explode(masks).alias("m"))
             .select("fp", F.col("m.choice").alias("choice"), F.col("fp").bitwiseAND(F.col("m.mask")).alias("key"), F.col("m.mask").alias("mask")))
    shared = keyed.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = keyed.join(shared, ["choice", "key"]).checkpoint()
    few = met.where(F.col("n") <= crowd)
    left, right = (few.select("choice", "key", F.col("fp").alias(side)) for side in ("a", "b"))
    pairs = (left.join(right, ["choice", "key"]).where("a < b")
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits).select("a", "b"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    near = (met.where(F.col("n") > crowd).select("fp", "mask").distinct()
            .select("fp", F.explode(F.filter(flips, lambda f: f.bitwiseAND(F.col("mask")) == 0)).alias("flip"))
            .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value")).distinct())
    at_value = Window.partitionBy("value")
    if bits == 1:
        met_near = near.withColumn("a", F.max(F.when(F.col("fp") == F.col("value"), F.col("fp"))).over(at_value))
    else:
        met_near = near.withColumn("a", F.min("fp").over(at_value))
    return pairs.unionByName(met_near.where("a <> fp").select("a", F.col("fp").alias("b")))


def group_near_duplicates(docs: DataFrame, size: int = 3, bits: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its ``fingerprint`` and ``component_id``, the smallest key that links lead to.

    Documents with equal fingerprints are linked, and so are those without words.
    Rows without a key take part but never name a group, unless it has no other
    rows: then its component is null. Other columns of ``docs`` are not read.
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(key), fingerprint_column(F.col(text), size).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(key).alias("lowest")).checkpoint()
    roots = connected_components(close_links(distinct.select("fp"), bits))
    joined = distinct.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    names = joined.groupBy("root").agg(F.min("lowest").alias("component_id"))
    classes = joined.select("fp", "root").join(names, "root").select("fp", "component_id")
    return marked.join(classes, F.col("fingerprint") == F.col("fp")).select(key, "fingerprint", "component_id")
