"""Choosing training documents that resemble a target text, by importance resampling.

Documents and target texts are described by hashed word n-grams. A bucket of the
hash gains weight when its n-grams are more frequent in the target than in the
corpus; a document weighs the sum over its n-grams. Gumbel noise on top of the
weights turns the choice of the highest scores into sampling without replacement.

The n-grams come from one overlapped regular-expression scan over text whose
separators are collapsed to single spaces: every match is the span of up to
``LONGEST`` words from one word on, and the shorter n-grams are its beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from operator import methodcaller
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.llm import words
from surveylens.operators.ranking import global_rank
from surveylens.session import partitions_for, work_path

BUCKETS = 10_000
LONGEST = 3
#: Words whose n-grams are hashed at once.
_BLOCK = 1 << 18
# A to Z become lower case; ASCII letters, digits and all bytes beyond ASCII form words; the rest separates them.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Spans of up to LONGEST words, from a word's first letter to a word's last. Texts are a line each.
_RUN = regex.compile(rb"(?<![^ \n])[^ \n]++(?: [^ \n]++){0,%d}(?![^ \n])" % (LONGEST - 1))
_FEATURES = "struct<n_words:long,n_features:long,buckets:binary>"


def _scan(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and n-grams of each text, and the buckets of all n-grams, text by text."""
    plain = [b" ".join(t.translate(_PLAIN).split()) for t in pc.fill_null(texts, "").cast(pa.binary()).to_pylist()]
    held = np.array([bool(p) for p in plain], bool)
    lines = [p for p in plain if p]
    data = b"\n".join(lines)
    spans = np.fromiter(chain.from_iterable(map(methodcaller("span"), _RUN.finditer(data, overlapped=True))), np.int64).reshape(-1, 2)
    start, end = spans[:, 0], spans[:, 1]
    # One byte lies between a word and the next, so a word ends one before the next one's start.
    after = np.concatenate([start[1:] - 1, np.full(LONGEST, len(data) + 1)])
    after[len(start) - 1:len(start)] = len(data)
    buckets = np.full((len(start), LONGEST), -1, np.int32)
    for low in range(0, len(start), _BLOCK):
        for size in range(LONGEST):
            stop = after[low + size:min(low + _BLOCK, len(start)) + size]
            fits = np.flatnonzero(stop <= end[low:low + _BLOCK])
            parts = map(data.__getitem__, map(slice, start[low + fits].tolist(), stop[fits].tolist()))
            buckets[low + fits, size] = np.fromiter(map(crc32, parts), np.uint32, len(fits)) % BUCKETS
    firsts = np.searchsorted(start, np.concatenate([[0], np.cumsum([len(line) + 1 for line in lines])]).astype(np.int64))
    n_words, n_features = np.zeros(len(plain), np.int64), np.zeros(len(plain), np.int64)
    n_words[held] = np.diff(firsts)
    found = np.concatenate([[0], np.cumsum((buckets >= 0).sum(axis=1))])
    n_features[held] = np.diff(found[firsts])
    return n_words, n_features, buckets[buckets >= 0].astype(np.uint16)


def features(texts: pa.Array) -> pa.StructArray:
    """Per text its number of words and n-grams, and each n-gram's bucket as 16 bits, repeats included."""
    parts = []
    for part in words.slices(texts):
        n_words, n_features, buckets = _scan(part)
        offsets = np.concatenate([[0], np.cumsum(n_features * 2)]).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(buckets.tobytes())])
        parts.append(pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_features), packed], ["n_words", "n_features", "buckets"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("buckets", pa.binary())]))


def feature_column(text: Column) -> Column:
    """``features`` of each whole text; a null text has none."""

    @F.arrow_udf(_FEATURES)
    def of(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield features(part)

    return of(text)


def count_buckets(described: DataFrame) -> np.ndarray:
    """How many n-grams of all rows fall into each bucket; every task sends one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for held in batch.column(0):
                total += np.bincount(np.frombuffer(held.as_buffer(), np.uint16), minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = described.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain: a thousand times the logarithm of its share in the target over that in the corpus, both smoothed by one."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _weight_column(spark: SparkSession, gains: np.ndarray, buckets: Column) -> Column:
    shared = spark.sparkContext.broadcast(gains)

    @F.arrow_udf("long")
    def weigh(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield pa.array([int(shared.value[np.frombuffer(held.as_buffer(), np.uint16)].sum()) for held in part], pa.int64())

    return weigh(buckets)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: n_features, weight, score and ``rank`` (1, 2, ... by falling score) if it is drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded
    down; ties go to the smaller key. The noise depends on ``seed`` and the key alone,
    so a rerun draws the same. A null text has no words and weight 0; a null key draws
    its noise like an empty one; repeated rows are ranked one after the other; an empty
    target or corpus is smoothed like any other. Other columns are not read.

    Texts are scanned once: their buckets, about as many bytes as the text, are written
    to the session's work folder, since a weight needs the counts of the whole corpus.
    """
    spark = docs.sparkSession
    path = work_path(spark, "corpus", "ngrams", unique=True)
    found = docs.select(F.col(key).alias("key"), feature_column(F.col(text)).alias("found"))
    found.select("key", "found.*").write.parquet(path)
    described = spark.read.parquet(path)
    wanted = target.select(feature_column(F.col(text)).alias("found")).select("found.buckets")
    gains = bucket_gains(count_buckets(described), count_buckets(wanted))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = (described.withColumn("weight", _weight_column(spark, gains, F.col("buckets"))).drop("buckets")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn)))))
    eligible = scored.where(F.col("n_words") >= least_words)
    n = described.where(F.col("n_words") >= least_words).count()
    ranked = global_rank(eligible.withColumn("_order", F.struct(-F.col("score"), "key")), "_order", "rank", partitions_for(spark, n)).drop("_order")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= percent * n // 100, F.col("rank")))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("key").alias(key), "n_features", "weight", "score", "rank", "n_words")
