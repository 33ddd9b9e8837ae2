"""Random forests grown level by level, each level one Spark job over all training rows.

Features are cut into bins once, so that a row takes about thirty bytes. For each level,
tasks count classes per node, candidate feature and bin; the counts are added up per tree
and part of its nodes, where the splits with the lowest Gini impurity are chosen. Only
the splits reach the driver. All counts are whole numbers, and a row's part in each
tree's bootstrap sample follows from a hash of the row, so the same rows give the same
trees wherever they are stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Copies of a row are drawn together, at most so many at a time.
COPIES = 16
#: Rows whose way through a tree is followed at a time, so that they stay in the processor's cache.
STRIDE = 32_768
#: Rows that are sorted at a time to count their values.
CHUNK = 200_000
#: Nodes whose splits are chosen in one call.
NODES = 256


@dataclass(frozen=True)
class Tree:
    """Nodes in order of depth. A leaf is its own child; the right child follows the left one."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    counts: np.ndarray

    @property
    def is_leaf(self) -> np.ndarray:
        return self.child == np.arange(len(self.child))

    @property
    def share(self) -> np.ndarray:
        """Share of each class among the tree's training rows in each node."""
        return self.counts / np.maximum(1, self.counts.sum(axis=1, keepdims=True))

    def cut(self, depth: int) -> Tree:
        """The tree as it was before it grew deeper than ``depth``."""
        n = int(np.searchsorted(self.depth, depth, side="right"))
        last = self.depth[:n] == depth
        return Tree(np.where(last, 0, self.feature[:n]), np.where(last, 0.0, self.threshold[:n]), np.where(last, np.arange(n), self.child[:n]), self.depth[:n], self.counts[:n])

    @property
    def importances(self) -> np.ndarray:
        """How much the splits on each feature lower the Gini impurity, as shares of the whole."""
        impure = self.counts.sum(axis=1) * (1 - (self.share ** 2).sum(axis=1))
        at = np.flatnonzero(~self.is_leaf)
        found = np.bincount(self.feature[at], impure[at] - impure[self.child[at]] - impure[self.child[at] + 1], minlength=int(self.feature.max(initial=0)) + 1)
        return found / (found.sum() or 1.0)

    @property
    def toDebugString(self) -> str:
        rows = zip(self.feature, self.threshold.tolist(), self.child, self.counts.tolist())
        return f"Tree of {len(self.child)} nodes\n" + "\n".join(f"{i}: feature {f} <= {t!r} -> {c} {n}" for i, (f, t, c, n) in enumerate(rows))


@dataclass(frozen=True)
class Forest:
    """Trees that were grown together."""

    trees: list[Tree]

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def cut(self, depth: int) -> Forest:
        return Forest([tree.cut(depth) for tree in self.trees])


class Walker:
    """Follows rows through trees by the bins of their features, which are cut at the trees' own thresholds."""

    def __init__(self, trees: list[Tree], n_features: int):
        asked = [[tree.threshold[~tree.is_leaf & (tree.feature == f)] for tree in trees] for f in range(n_features)]
        self.edges = [np.unique(np.concatenate(found)) for found in asked]
        self.dtype = np.min_scalar_type(max(map(len, self.edges)) + 1)
        self.trees = []
        for tree in trees:
            place = np.full(len(tree.child), np.iinfo(self.dtype).max, self.dtype)
            for f, edges in enumerate(self.edges):
                at = np.flatnonzero(~tree.is_leaf & (tree.feature == f))
                place[at] = np.searchsorted(edges, tree.threshold[at])
            self.trees.append((tree.feature, place, tree.child, tree.share, int(tree.depth.max())))

    def votes(self, values: np.ndarray) -> np.ndarray:
        """For each row of feature values, the sum of the trees' class shares."""
        cells = to_bins(values, self.edges, self.dtype)
        out = np.zeros((len(values), self.trees[0][3].shape[1]))
        for feature, place, child, share, depth in self.trees:
            out += share.take(walk(cells, feature, place, child, depth), axis=0)
        return out

    def explain(self, values: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mean share of each row's ``label`` (a class number) at the roots, and what each feature adds to it on the way to the leaves."""
        cells = to_bins(values, self.edges, self.dtype)
        flat, start = cells.ravel(), np.arange(len(cells)) * cells.shape[1]
        base, given = np.zeros(len(values)), np.zeros(values.size)
        for feature, place, child, share, depth in self.trees:
            flat_share, n = share.ravel(), share.shape[1]
            node = np.zeros(len(values), np.int64)
            now = flat_share[label]
            base += now
            for _ in range(depth):
                asked = start + feature[node]
                node = child[node] + (flat[asked] > place[node])
                then = flat_share[node * n + label]
                given[asked] += then - now
                now = then
        return base / len(self.trees), given.reshape(values.shape) / len(self.trees)


def to_bins(values: np.ndarray, edges: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Per row and feature, the number of ``edges`` below the value."""
    return np.stack([np.searchsorted(e, values[:, f]).astype(dtype) for f, e in enumerate(edges)], axis=1)


def walk(cells: np.ndarray, feature: np.ndarray, place: np.ndarray, child: np.ndarray, depth: int) -> np.ndarray:
    """The node that each row reaches after ``depth`` steps from the root.

    All positions are valid; ``clip`` only saves numpy a check of each.
    """
    node = np.zeros(len(cells), np.int64)
    for a in range(0, len(cells) if depth else 0, STRIDE):
        part = cells[a:a + STRIDE]
        flat, start = part.ravel(), np.arange(len(part)) * cells.shape[1]
        at = node[a:a + STRIDE]
        for _ in range(depth):
            right = flat.take(start + feature.take(at, mode="clip"), mode="clip") > place.take(at, mode="clip")
            np.add(child.take(at, mode="clip"), right, out=at)
    return node


def matrix(values: pa.Array) -> np.ndarray:
    """An Arrow array of equally long lists as a table of rows."""
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


# ---------------------------------------------------------------- bins


def _steps(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of ``values``, equal where these differ by less than a two-thousandth."""
    bits = (values.astype(np.float32) + np.float32(0)).view(np.int32).astype(np.int64)
    return np.where(bits < 0, -(bits & 0x7FFFFFFF), bits) >> 12


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of the first column, many batches at a time."""
    held, n = [], 0
    for batch in batches:
        if len(batch):
            held.append(matrix(batch.column(0)))
            n += len(batch)
        if n >= CHUNK:
            yield np.concatenate(held)
            held, n = [], 0
    if held:
        yield np.concatenate(held)


def bin_edges(rows: DataFrame, features: Column, n_features: int, max_bins: int) -> list[np.ndarray]:
    """Per feature, up to ``max_bins`` - 1 thresholds that part the rows about evenly, from counts of all rows.

    A feature with few values gets a threshold between any two of them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _chunks(batches):
            found = []
            for f in range(n_features):
                ordered = np.sort(values[:, f])
                steps = _steps(ordered)
                first = np.append(0, np.flatnonzero(steps[1:] != steps[:-1]) + 1)
                after = np.append(first[1:], len(steps))
                found.append((np.full(len(first), f, np.int32), steps[first], after - first, ordered[first], ordered[after - 1]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["feature", "step", "n", "low", "high"])

    counted = rows.select(features.alias("values")).mapInArrow(count, "feature int, step long, n long, low double, high double")
    # A feature has a bounded number of steps, however many rows there are.
    table = counted.groupBy("feature", "step").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).toArrow().sort_by(
        [("feature", "ascending"), ("step", "ascending")])
    feature, n, low, high = (table[c].to_numpy() for c in ("feature", "n", "low", "high"))
    edges = []
    for f in range(n_features):
        at = np.flatnonzero(feature == f)
        between = (high[at[:-1]] + low[at[1:]]) / 2
        if len(between) >= max_bins:
            below = np.cumsum(n[at])
            between = between[np.unique(np.searchsorted(below[:-1], below[-1] * np.arange(1, max_bins) / max_bins).clip(0, len(between) - 1))]
        edges.append(between)
    return edges


# ---------------------------------------------------------------- growth


def _poisson() -> np.ndarray:
    """How often 0 to ``COPIES`` copies of a row are drawn in all, for each of 65,536 equally likely numbers."""
    u = (np.arange(65536) + 0.5) / 65536
    return np.stack([np.searchsorted(np.cumsum([math.exp(-c) * c ** k / math.factorial(k) for k in range(60)]), u).astype(np.uint8)
                     for c in range(COPIES + 1)])


def _mixed(numbers: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = numbers + np.uint64(salt * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _to_binary(cells: np.ndarray) -> pa.Array:
    """One binary value per row of a table of numbers."""
    width = cells.shape[1] * cells.itemsize
    return pa.Array.from_buffers(pa.binary(), len(cells), [None, pa.py_buffer(np.arange(len(cells) + 1, dtype=np.int32) * np.int32(width)), pa.py_buffer(cells.tobytes())])


def _from_binary(values: pa.Array) -> bytes:
    """All values of a binary array without nulls, one after another."""
    first, last = (np.frombuffer(values.buffers()[1], np.int32)[values.offset + i] for i in (0, len(values)))
    return values.buffers()[2][int(first):int(last)].to_pybytes()


def packed_rows(rows: DataFrame, features: Column, label: Column, place: Column, edges: list[np.ndarray], partitions: int) -> DataFrame:
    """The rows in blocks: of each row a hash, its bins, its class number and how many copies it stands for."""
    dtype = np.min_scalar_type(max(map(len, edges)) + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = to_bins(matrix(batch.column("values")), edges, dtype)
            yield pa.RecordBatch.from_arrays([batch.column("place"), _to_binary(cells), batch.column("label")], ["place", "cells", "label"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                joined = _from_binary(batch.column("cells"))
                numbers = [batch.column(c).to_numpy(zero_copy_only=False).astype(t).tobytes() for c, t in (("place", np.int64), ("label", np.uint8), ("copies", np.uint8))]
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in (numbers[0], joined, *numbers[1:])], ["place", "cells", "label", "copies"])

    binned = rows.select(features.alias("values"), label.cast("int").alias("label"), place.alias("place")).mapInArrow(cut, "place long, cells binary, label int")
    counted = binned.groupBy("place", "cells", "label").agg(F.count(F.lit(1)).alias("n"))
    # A row with very many copies is dealt out like different rows.
    parts = counted.withColumn("part", F.explode(F.sequence(F.lit(0), F.expr(f"(n - 1) div {COPIES}"))))
    dealt = parts.select(F.when(F.col("part") == 0, F.col("place")).otherwise(F.xxhash64("place", "part")).alias("place"), "cells", "label",
                         F.least(F.col("n") - F.col("part") * COPIES, F.lit(COPIES)).cast("int").alias("copies"))
    return dealt.repartition(partitions, "place").mapInArrow(pack, "place binary, cells binary, label binary, copies binary")


@dataclass(frozen=True)
class _Level:
    """One tree while it grows: its nodes so far, and for those to be split the candidate features and where their counts start."""

    number: int
    feature: np.ndarray
    place: np.ndarray
    child: np.ndarray
    depth: int
    slot: np.ndarray
    candidates: np.ndarray
    starts: np.ndarray


def _strips(cells: np.ndarray, label: np.ndarray, n_classes: int, stride: int) -> list[np.ndarray]:
    """Bin and class of each row as one number, feature after feature, for ``stride`` rows at a time; the last strip is filled up with zeros."""
    dtype = np.min_scalar_type((np.iinfo(cells.dtype).max + 1) * n_classes)
    strips = []
    for a in range(0, len(cells), stride):
        strip = np.zeros((cells.shape[1], stride), dtype)
        part = cells[a:a + stride]
        strip[:, :len(part)] = part.T.astype(dtype) * dtype.type(n_classes) + label[a:a + stride]
        strips.append(strip.ravel())
    return strips


def _count_level(levels: list[_Level], n_classes: int, n_features: int, dtype: np.dtype, seed: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Class counts per node, candidate feature and bin over the rows of one task."""
    blocks = [[column[0].as_py() for column in batch.slice(i, 1).columns] for batch in batches for i in range(len(batch))]
    if not blocks:
        return
    place, cells, label, copies = (np.frombuffer(b"".join(part), t) for part, t in zip(zip(*blocks), (np.uint64, dtype, np.uint8, np.uint8)))
    times, repeated, stride = _poisson(), np.flatnonzero(copies > 1), min(STRIDE, len(place))
    strips = _strips(cells.reshape(-1, n_features), label, n_classes, stride)
    weight = np.zeros(len(strips) * stride, np.uint8)
    keys = np.empty(max(8 * stride, *(int(level.starts[-1]) * n_classes for level in levels)), np.int64)
    word = None
    for level in levels:
        if word is None or word[0] != level.number // 4:
            word = (level.number // 4, _mixed(place, seed * 1_000_003 + level.number // 4).view(np.uint16).reshape(-1, 4))
        drawn = word[1][:, level.number % 4]
        weight[:len(place)] = times[1].take(drawn, mode="clip")
        weight[repeated] = times[copies[repeated], drawn[repeated]]
        size, k = int(level.starts[-1]) * n_classes, level.candidates.shape[1]
        feature, child = level.feature * stride, level.child
        # A row goes right if its bin, whatever its class, is above the node's place; none is above a leaf's.
        most = np.where(level.place == np.iinfo(dtype).max, np.iinfo(strips[0].dtype).max, level.place.astype(np.int64) * n_classes + n_classes - 1).astype(strips[0].dtype)
        asked = [(level.candidates[:, j] * stride, level.starts[j:-1:k] * n_classes) for j in range(k)]
        found, n = np.zeros(size, np.int64), 0
        for strip, drawn in zip(strips, weight.reshape(-1, stride)):
            # Rows drawn most often come first: those drawn again are then counted again as a slice.
            more = stride - np.cumsum(np.bincount(drawn))
            rows = np.argsort(~drawn, kind="stable")[:more[0]]
            at = np.zeros(len(rows), np.int64)
            for _ in range(level.depth):
                right = strip.take(feature.take(at, mode="clip") + rows, mode="clip") > most.take(at, mode="clip")
                at = child.take(at, mode="clip")
                at += right
            slot = level.slot.take(at, mode="clip")
            going = slot >= 0
            if not going.all():
                going = np.flatnonzero(going)
                slot, rows, more = slot.take(going), rows.take(going), np.searchsorted(going, more)
            needed = k * int(more.sum())
            if n + needed > len(keys):
                found += np.bincount(keys[:n], minlength=size)
                keys, n = keys if needed <= len(keys) else np.empty(needed, np.int64), 0
            for features, starts in asked:
                key = starts.take(slot, mode="clip")
                key += strip.take(features.take(slot, mode="clip") + rows, mode="clip")
                for m in more:
                    keys[n:n + m] = key[:m]
                    n += m
        found += np.bincount(keys[:n], minlength=size)
        at = np.flatnonzero(found != 0)
        n = found[at].astype(np.uint32)
        ends = level.starts[::NODES * k] * n_classes
        parts = np.searchsorted(at, np.append(ends[ends < size], size))
        for part, (a, b) in enumerate(zip(parts[:-1], parts[1:])):
            if b > a:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([level.number], pa.int32()), pa.array([part], pa.int32()), pa.array([(at[a:b] - ends[part]).astype(np.uint32).tobytes()], pa.binary()),
                     pa.array([n[a:b].tobytes()], pa.binary())], ["tree", "part", "at", "n"])


def _best_splits(level: _Level, part: int, n_classes: int, at: np.ndarray, n: np.ndarray, least: int) -> pa.Table:
    """The best split of each node in one part of a tree's level; feature -1 where none lowers the impurity."""
    k = level.candidates.shape[1]
    starts = level.starts[part * NODES * k:(part + 1) * NODES * k + 1]
    starts = starts - starts[0]
    counts = np.bincount(at, n, int(starts[-1]) * n_classes).reshape(-1, n_classes)
    sizes = np.diff(starts)
    before = np.vstack([np.zeros(n_classes), counts.cumsum(axis=0)])
    left = before[1:] - np.repeat(before[starts[:-1]], sizes, axis=0)
    total = (before[starts[1:]] - before[starts[:-1]])[::k]
    right = np.repeat(total, sizes.reshape(-1, k).sum(axis=1), axis=0) - left
    n_left, n_right = left.sum(axis=1), right.sum(axis=1)
    pure = (left ** 2).sum(axis=1) / np.maximum(n_left, 1) + (right ** 2).sum(axis=1) / np.maximum(n_right, 1)
    pure[(n_left < least) | (n_right < least)] = -1
    firsts = starts[:-1:k]
    best = np.maximum.reduceat(pure, firsts)
    hits = np.flatnonzero(pure == np.repeat(best, sizes.reshape(-1, k).sum(axis=1)))
    chosen = hits[np.searchsorted(hits, firsts)]
    splits = best > (total ** 2).sum(axis=1) / np.maximum(total.sum(axis=1), 1) * (1 + 1e-12)
    segment = np.searchsorted(starts, chosen, side="right") - 1
    nodes = np.arange(len(firsts))
    feature = np.where(splits, level.candidates[part * NODES + nodes, segment - nodes * k], -1)
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(c.astype(np.int64).ravel()), n_classes).cast(pa.list_(pa.int64())) for c in (left[chosen], total)]
    return pa.table([pa.array(np.full(len(nodes), level.number, np.int32)), pa.array((part * NODES + nodes).astype(np.int32)), pa.array(feature.astype(np.int32)),
                     pa.array((chosen - starts[segment]).astype(np.int32)), *lists], ["tree", "slot", "feature", "place", "left_counts", "counts"])


def grow(packed: DataFrame, edges: list[np.ndarray], n_classes: int, numbers: range, seed: int, max_depth: int, per_split: int, least: int) -> Forest:
    """The trees of the given ``numbers``, on bootstrap samples of the ``packed_rows``; a tree depends on no other and, up to its depth, not on ``max_depth``."""
    spark, n_features = packed.sparkSession, len(edges)
    widths = np.array([len(e) + 1 for e in edges])
    dtype = np.min_scalar_type(int(widths.max()))
    never = np.iinfo(dtype).max
    grown = {t: {"feature": np.zeros(1, np.int64), "place": np.full(1, never, dtype), "child": np.zeros(1, np.int64), "depth": np.zeros(1, np.int64),
                 "counts": np.zeros((1, n_classes), np.int64)} for t in numbers}
    due = {t: np.zeros(1, np.int64) for t in numbers}
    for depth in range(max_depth):
        levels = []
        for t, nodes in due.items():
            if len(nodes):
                slot = np.full(len(grown[t]["child"]), -1)
                slot[nodes] = np.arange(len(nodes))
                candidates = np.random.default_rng([seed, t, depth]).random((len(nodes), n_features)).argsort(axis=1)[:, :per_split]
                levels.append(_Level(t, grown[t]["feature"], grown[t]["place"], grown[t]["child"], depth, slot, candidates, np.append(0, widths[candidates].cumsum())))
        if not levels:
            break
        shared = spark.sparkContext.broadcast(levels)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _count_level(shared.value, n_classes, n_features, dtype, seed, batches)

        def split(key: tuple, table: pa.Table) -> pa.Table:
            level = next(v for v in shared.value if v.number == key[0].as_py())
            at, n = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32) for c in ("at", "n"))
            return _best_splits(level, key[1].as_py(), n_classes, at, n, least)

        found = (packed.mapInArrow(count, "tree int, part int, at binary, n binary").groupBy("tree", "part")
                 .applyInArrow(split, "tree int, slot int, feature int, place int, left_counts array<long>, counts array<long>").toArrow()
                 .sort_by([("tree", "ascending"), ("slot", "ascending")]))
        shared.unpersist()
        tree, slot, feature, place = (found[c].to_numpy() for c in ("tree", "slot", "feature", "place"))
        left, total = (found[c].combine_chunks().flatten().to_numpy().reshape(-1, n_classes) for c in ("left_counts", "counts"))
        for t in due:
            rows = slice(*np.searchsorted(tree, [t, t + 1]))
            known, nodes = grown[t], due[t][slot[rows]]
            if depth == 0:
                known["counts"][nodes] = total[rows]
            splits = np.flatnonzero(feature[rows] >= 0)
            at, first = nodes[splits], len(known["child"])
            known["feature"][at], known["place"][at] = feature[rows][splits], place[rows][splits]
            known["child"][at] = first + 2 * np.arange(len(at))
            below = np.stack([left[rows][splits], total[rows][splits] - left[rows][splits]], axis=1).reshape(-1, n_classes)
            new = np.arange(first, first + len(below))
            for name, values in (("feature", np.zeros(len(new), np.int64)), ("place", np.full(len(new), never, dtype)), ("child", new),
                                 ("depth", np.full(len(new), depth + 1)), ("counts", below)):
                known[name] = np.concatenate([known[name], values])
            due[t] = new[((below > 0).sum(axis=1) > 1) & (below.sum(axis=1) >= 2 * least)]
    trees = []
    for known in grown.values():
        threshold = np.zeros(len(known["child"]))
        for f, e in enumerate(edges):
            at = np.flatnonzero((known["feature"] == f) & (known["place"] != never))
            threshold[at] = e[known["place"][at]]
        trees.append(Tree(known["feature"], threshold, known["child"], known["depth"], known["counts"]))
    return Forest(trees)


# ---------------------------------------------------------------- use and storage

NODE_SCHEMA = "forest int, tree int, node int, feature int, threshold double, child int, depth int, counts array<long>"


def node_table(forests: list[Forest]) -> pa.Table:
    """All nodes of the forests; their number is bounded by the trees and their depth, not by the data."""
    parts = []
    for i, forest in enumerate(forests):
        for j, tree in enumerate(forest.trees):
            n = len(tree.child)
            counts = pa.FixedSizeListArray.from_arrays(pa.array(tree.counts.ravel()), tree.counts.shape[1]).cast(pa.list_(pa.int64()))
            numbers = [pa.array(np.asarray(v, np.int32)) for v in (np.full(n, i), np.full(n, j), np.arange(n), tree.feature, tree.child, tree.depth)]
            parts.append(pa.table([*numbers[:4], pa.array(tree.threshold), *numbers[4:], counts],
                                  ["forest", "tree", "node", "feature", "threshold", "child", "depth", "counts"]))
    return pa.concat_tables(parts)


def read_forests(nodes: DataFrame) -> list[Forest]:
    """The forests of a stored ``node_table``."""
    table = nodes.toArrow().sort_by([("forest", "ascending"), ("tree", "ascending"), ("node", "ascending")]).combine_chunks()
    forest, tree, node = (table[c].to_numpy() for c in ("forest", "tree", "node"))
    counts = table["counts"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
    columns = [table[c].to_numpy() for c in ("feature", "threshold", "child", "depth")]
    found: dict[int, list[Tree]] = {}
    roots = np.flatnonzero(node == 0)
    for a, b in zip(roots, np.append(roots[1:], len(node))):
        feature, threshold, child, depth = (c[a:b] for c in columns)
        found.setdefault(int(forest[a]), []).append(Tree(feature.astype(np.int64), threshold, child.astype(np.int64), depth.astype(np.int64), counts[a:b]))
    return [Forest(trees) for _, trees in sorted(found.items())]
