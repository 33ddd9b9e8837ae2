"""Removal of passages that an earlier document already holds.

A window is a run of consecutive words. Each has an anchor, the least hash among
the short word runs inside it, which about one window in five shares with none of
its neighbours. Anchors that only one document has rule out most of the text with
little to shuffle. The windows of the others are then compared by two hashes over all
documents, and every word in a window that a document with a smaller key has too is
removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylens.llm import words
from surveylens.llm.fuse_filter import FilterSet, FuseFilter, build_filters
from surveylens.session import checkpoint_dir

WINDOW = 13
#: Words in the runs whose hashes serve as anchors.
RUN = 5
#: Keys of documents that are sent to every task at most.
MOST_KEYS = 2_000_000
#: Shared anchors that go into a filter for every task at most (nine bits each); more are joined to the documents.
MOST_ANCHORS = 16_000_000
#: Anchors per filter, on average; each is built in one task.
FILTER_ANCHORS = 1_000_000
#: A window is frequent if it holds over one part in so many of all repeats; so there are fewer frequent ones than this.
FREQUENT = 1000


def _rolled(hashed: np.ndarray, size: int, first: int = 0) -> np.ndarray:
    """A hash of every ``size`` consecutive words; another ``first`` coefficient gives another hash."""
    places = max(0, len(hashed) - size + 1)
    total = np.zeros(places, np.uint64)
    for at in range(size):
        total += hashed[at:at + places] * words.COEFFICIENTS[first + at]
    return words.mixed(total)


def _windows(split: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word, anchor and word hashes of every window that lies within one document."""
    hashed = words.hashes(split.vocabulary)[split.codes]
    least, span = _rolled(hashed, RUN), 1
    while 2 * span <= WINDOW - RUN + 1:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = WINDOW - RUN + 1 - span
    least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
    doc = split.document
    inside = np.flatnonzero(doc[:len(least)] == doc[WINDOW - 1:WINDOW - 1 + len(least)]) if len(doc) >= WINDOW else np.zeros(0, np.int64)
    return doc[inside], inside, least[inside] if len(inside) else np.zeros(0, np.uint64), hashed


def _lists(doc: np.ndarray, values: pa.Array, size: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(size + 1)), pa.int32()), values)


def _anchors(text: Column) -> Column:
    """The anchors of each text's windows, each named once per run of windows that share it."""

    @F.arrow_udf("array<long>")
    def of(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            found = [pa.array([], pa.list_(pa.int64()))]
            for piece in words.slices(part):
                doc, _, anchor, _ = _windows(words.split(piece))
                new = np.ones(len(doc), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
                found.append(_lists(doc[new], pa.array(anchor[new].view(np.int64)), len(piece)))
            yield pa.concat_arrays(found)

    return of(text)


_PLACES = "array<struct<first:int,window:long,second:long>>"
_PLACE = pa.struct([("first", pa.int32()), ("window", pa.int64()), ("second", pa.int64())])


def _paired(doc: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return words.mixed(anchor + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _hashed(texts: pa.Array, wanted: Callable[[np.ndarray, np.ndarray, int, int], np.ndarray]) -> pa.Array:
    """First word and both hashes of each text's windows for whose document, anchor and place in ``texts`` ``wanted`` is true."""
    found, at = [pa.array([], pa.list_(_PLACE))], 0
    for piece in words.slices(texts):
        split = words.split(piece)
        doc, first, anchor, hashed = _windows(split)
        hit = wanted(doc, anchor, at, len(piece))
        at += len(piece)
        doc, first = doc[hit], first[hit]
        both = [pa.array((_rolled(hashed, WINDOW, at)[first] if len(first) else np.zeros(0, np.uint64)).view(np.int64)) for at in (0, WINDOW)]
        rows = pa.StructArray.from_arrays([pa.array((first - split.starts[doc]).astype(np.int32)), *both], fields=list(_PLACE))
        found.append(_lists(doc, rows, len(piece)))
    return pa.concat_arrays(found)


def _windows_by_filter(text: Column, shared: Broadcast) -> Column:
    """The windows of each text whose anchor may be in the filter ``shared``."""

    @F.arrow_udf(_PLACES)
    def of(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            yield _hashed(texts, lambda doc, anchor, at, size: shared.value.may_hold(anchor))

    return of(text)


def _windows_by_list(text: Column, anchors: Column) -> Column:
    """The windows of each text whose anchor is in the row's ``anchors``."""

    @F.arrow_udf(_PLACES)
    def of(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in parts:
            def listed(doc: np.ndarray, anchor: np.ndarray, at: int, size: int, lists: pa.Array = lists) -> np.ndarray:
                own = lists.slice(at, size)
                owner = np.repeat(np.arange(size), pc.fill_null(own.value_lengths(), 0).to_numpy(zero_copy_only=False))
                return np.isin(_paired(doc, anchor), _paired(owner, own.flatten().to_numpy(zero_copy_only=False).view(np.uint64)))

            yield _hashed(texts, listed)

    return of(text, anchors)


def _without(text: Column, firsts: Column, copy: Column) -> Column:
    """Each text without the words of the windows that start at ``firsts``: word counts and the SHA-256 of the words left.

    A ``copy`` loses every word if it is long enough to hold a window.
    """

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept_sha256:string>")
    def of(parts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, starts, copies in parts:
            total, removed, digests, at = [], [], [], 0
            for piece in words.slices(texts):
                own = starts.slice(at, len(piece))
                whole = copies.slice(at, len(piece)).to_numpy(zero_copy_only=False)
                at += len(piece)
                split = words.split(piece)
                begins = own.flatten().to_numpy(zero_copy_only=False) + np.repeat(
                    split.starts[:-1], pc.fill_null(own.value_lengths(), 0).to_numpy(zero_copy_only=False))
                change = np.zeros(len(split.codes) + 1, np.int64)
                np.add.at(change, begins, 1)
                np.add.at(change, begins + WINDOW, -1)
                n = np.diff(split.starts)
                kept = (np.cumsum(change)[:-1] == 0) & ~np.repeat(whole & (n >= WINDOW), n)
                before = np.concatenate([[0], np.cumsum(kept)])[split.starts]
                spelled = split.vocabulary.take(pa.array(split.codes[kept]))
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(before, pa.int32()), spelled), " ")
                total.append(n)
                removed.append(n - np.diff(before))
                digests += [hashlib.sha256(x.as_buffer()).hexdigest() for x in joined]
            join = lambda x: pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64())
            yield pa.StructArray.from_arrays([join(total), join(removed), pa.array(digests, pa.string())], ["n_words", "n_removed", "kept_sha256"])

    return of(text, firsts, copy)


def _split(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose (key, content) is among ``keys``, and the others.

    Up to ``MOST_KEYS`` keys are sent to every task, so that only the texts in
    question are shuffled later; beyond that both sides are shuffled.
    """
    on = ["key", "content"]
    chosen = keys.select(*on)
    if keys.count() <= MOST_KEYS:
        chosen = F.broadcast(chosen)
    return rows.join(chosen, on, "left_semi"), rows.join(chosen, on, "left_anti")


def _anchor_filter(anchors: DataFrame, n: int) -> FilterSet:
    """A filter of the ``n`` anchors, built in tasks; the driver receives about nine bits of each."""
    buckets = 1 << max(0, -(-n // FILTER_ANCHORS) - 1).bit_length()
    built = build_filters(anchors.select(F.col("anchor").alias("probe"), F.col("anchor").bitwiseAND(F.lit(buckets - 1).cast("long")).alias("bucket")))
    filters: list[FuseFilter | None] = [None] * buckets
    for row in built.toLocalIterator():
        filters[row["bucket"]] = FuseFilter(row["seed"], row["segment"], np.frombuffer(row["slots"], np.uint8))
    return FilterSet(filters)


def _later(windows: DataFrame) -> DataFrame:
    """The windows that a row with a smaller key holds too.

    The smallest key of a frequent window is sent to every task, and its rows are
    spread over all tasks of the join that serves the others.
    """
    same = ["window", "second"]
    repeated = windows.groupBy(*same).agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high").checkpoint()
    places = repeated.agg(F.sum("n")).first()[0] or 0
    frequent = repeated.where(F.col("n") > places / FREQUENT).select(*same, F.col("low").alias("known"))
    part = F.when(F.col("known").isNotNull(), F.xxhash64("key", "content", "first")).otherwise(F.lit(0).cast("long"))
    spread = windows.join(F.broadcast(frequent), same, "left").where("known IS NULL OR known < key").withColumn("part", part)
    others = repeated.select(*same, "low", F.lit(0).cast("long").alias("part"))
    return spread.join(others, [*same, "part"], "left").where(F.coalesce("known", "low") < F.col("key"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", most_anchors: int = MOST_ANCHORS) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed``, and ``kept_sha256`` of the words left, joined by one space.

    Windows are judged on the texts as they come in, not on what is left of them.
    A copy of an earlier text loses all its words at once and takes no part in the
    comparison. Null and short texts lose nothing; rows that share a key take no
    words from each other; rows without a key neither lose words nor take them.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    # Two hashes with different seeds tell texts apart.
    same = ["content", "second"]
    known = rows.where(F.col("key").isNotNull() & F.col("text").isNotNull())
    named = known.select("key", "content", F.xxhash64(F.lit(1), F.col("text")).alias("second"))
    equal = named.groupBy(*same).agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    copies = (named.join(equal, same).where("low < key")
              .select("key", "content").distinct().checkpoint())
    originals = _split(known, copies)[1]

    named = originals.select("key", F.explode(_anchors(F.col("text"))).alias("anchor"))
    shared = named.groupBy("anchor").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("anchor")
    shared = shared.checkpoint()
    n_shared = shared.count()
    if n_shared <= most_anchors:
        kept = docs.sparkSession.sparkContext.broadcast(_anchor_filter(shared, n_shared))
        places = _windows_by_filter(F.col("text"), kept)
        windows = originals.select("key", "content", F.explode(places).alias("w"))
    else:
        suspected = named.join(shared, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
        windows = (originals.join(suspected, "key")
                   .select("key", "content", F.explode(_windows_by_list(F.col("text"), F.col("anchors"))).alias("w")))
    windows = windows.select("key", "content", "w.first", "w.window", "w.second")
    repeated = _later(windows).groupBy("key", "content").agg(F.collect_set("first").alias("firsts"))
    marks = repeated.withColumn("copy", F.lit(False)).unionByName(
        copies.withColumn("firsts", F.array().cast("array<int>")).withColumn("copy", F.lit(True))).checkpoint()

    marked, clean = _split(rows, marks)
    judged = marked.join(marks, ["key", "content"]).select("key", _without(F.col("text"), F.col("firsts"), F.col("copy")).alias("left")).unionByName(
        clean.select("key", _without(F.col("text"), F.array().cast("array<int>"), F.lit(False)).alias("left")))
    return judged.select(F.col("key").alias(key), "left.n_words", "left.n_removed", "left.kept_sha256")
