"""Passages of test items in training documents, found by spaced-seed hashing.

A seed is a fixed mask over consecutive words: it hashes some of them and ignores
the rest. The two masks are chosen so that any 13 aligned words with at most two
replaced still agree on all hashed words of one mask somewhere. Equal hashes of a
document and a test item give an alignment, and the words around it are compared
to verify an overlap of at least 13 words of which four in five agree.

An item of fewer than 13 words has to be there as a whole, with four in five words
agreeing too; masks of its own length find every such copy. Items of up to four
words are found as exact copies. In scripts written without spaces every character
counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.llm import words

WINDOW = 13
SIMILARITY = 0.8
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
#: A character of a script written without spaces, with its marks.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*)"
#: Text bytes of test items that one broadcast index covers; more items make more indexes.
INDEX_BYTES = 32 << 20
_LEAKS = "array<struct<item:string,first:long,last:long,agreed:long>>"


def _plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words in lower case without punctuation, where each text starts, and each word's place in its text."""
    split = words.split(pc.replace_substring_regex(texts, _UNSPACED, r" \1 "))
    spelled = pc.replace_substring_regex(pc.utf8_lower(split.vocabulary), r"[^\pL\pN]+", "")
    full = pc.greater(pc.binary_length(spelled), 0).to_numpy(zero_copy_only=False)[split.codes]
    kept = np.concatenate([[0], np.cumsum(full)])
    place = np.arange(len(split.codes)) - np.repeat(split.starts[:-1], np.diff(split.starts))
    return words.hashes(spelled)[split.codes[full]], kept[split.starts], place[full]


def _seeds(hashed: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The seed hash at each place where the whole mask fits."""
    size = max(0, len(hashed) - max(mask))
    total = np.zeros(size, np.uint64)
    for at in mask:
        total += hashed[at:at + size] * words.COEFFICIENTS[at]
    return total


def _gaps(seeds: np.ndarray, text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How far before each place the same seed stands in the same text; 0 if it does not."""
    order = np.lexsort((place, text, seeds))
    same = (seeds[order][1:] == seeds[order][:-1]) & (text[order][1:] == text[order][:-1])
    gap = np.zeros(len(seeds), np.int64)
    gap[order[1:]] = np.where(same, np.diff(place[order]), 0)
    return gap


def _meetings(keys: np.ndarray, gaps: np.ndarray, at: np.ndarray, seeds: np.ndarray, own_gaps: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in test items and in texts that share a seed, once per alignment of repeated words.

    If the seed also stands the same distance before both places, that earlier meeting
    gives the same alignment, so this one is left out. Text that repeats itself thus
    gives as many meetings as it has words, not their square. ``keys`` and ``gaps`` are sorted together.
    """
    distinct, first = np.unique(keys, return_index=True)
    if not len(distinct) or not len(seeds):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rank = np.minimum(np.searchsorted(distinct, seeds), len(distinct) - 1)
    known = np.flatnonzero(distinct[rank] == seeds)
    rank, gap, hits = rank[known], own_gaps[known], hits[known]
    ends = np.append(first[1:], len(keys))
    both = np.repeat(np.arange(len(distinct)), ends - first) * (1 << 32) + gaps
    # A place without an earlier one meets all.
    wanted = rank * (1 << 32) + gap
    low = np.where(gap > 0, np.searchsorted(both, wanted), ends[rank])
    high = np.where(gap > 0, np.searchsorted(both, wanted, side="right"), ends[rank])
    start, n = np.concatenate([first[rank], high]), np.concatenate([low - first[rank], ends[rank] - high])
    return at[np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())], np.repeat(np.concatenate([hits, hits]), n)


def short_masks(length: int) -> list[tuple[int, ...]]:
    """Masks over a whole item of fewer than 13 words, one of which avoids the replaced words wherever these are.

    The words form five blocks, and each mask leaves out as many blocks as words may be replaced.
    """
    replaced = length - int(np.ceil(SIMILARITY * length))
    blocks = [block.tolist() for block in np.array_split(np.arange(length), 5)]
    return [tuple(chain(*kept)) for kept in combinations(blocks, 5 - replaced)]


@dataclass
class SeedIndex:
    """The seeds of a bounded set of test items, by mask: sorted hashes with the place of each.

    ``exact`` tells of each mask whether it covers every word of its items.
    """

    items: list[str]
    tokens: np.ndarray
    starts: np.ndarray
    masks: list[tuple[int, ...]] = field(default_factory=list)
    seeds: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    maybe: list[np.ndarray] = field(default_factory=list)
    exact: list[bool] = field(default_factory=list)

    @classmethod
    def of(cls, items: list[str], texts: pa.Array) -> SeedIndex:
        tokens, starts, _ = _plain(texts)
        index = cls(items, tokens, starts)
        length = np.diff(starts)
        own = np.repeat(np.arange(len(items)), length)
        for mask in MASKS:
            fits = np.flatnonzero(own[:max(0, len(own) - max(mask))] == own[max(mask):])
            index._add(mask, fits[length[own[fits]] >= WINDOW])
        for n in range(1, WINDOW):
            for mask in short_masks(n):
                index._add(mask, starts[:-1][length == n], len(mask) == n)
        return index

    def _add(self, mask: tuple[int, ...], place: np.ndarray, exact: bool = False) -> None:
        if not len(place):
            return
        seeds = np.zeros(len(place), np.uint64)
        for at in mask:
            seeds += self.tokens[place + at] * words.COEFFICIENTS[at]
        gap = _gaps(seeds, np.searchsorted(self.starts, place, side="right"), place)
        order = np.lexsort((gap, seeds))
        maybe = np.zeros(1 << 20, bool)
        maybe[seeds >> np.uint64(44)] = True
        self.masks.append(mask)
        self.seeds.append((seeds[order], gap[order], place[order]))
        self.maybe.append(maybe)
        self.exact.append(exact)

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Per text, the best verified overlap with each test item: first and last word, and how many words agree."""
        out: list[list[dict]] = []
        for part in words.slices(texts):
            hashed, starts, place = _plain(part)
            doc = np.repeat(np.arange(len(part)), np.diff(starts))
            aligned = [np.zeros((0, 2), np.int64)]
            for mask, (keys, gaps, at), maybe, exact in zip(self.masks, self.seeds, self.maybe, self.exact):
                seeds = _seeds(hashed, mask)
                hits = np.flatnonzero(maybe[seeds >> np.uint64(44)])
                hits = hits[doc[hits] == doc[hits + max(mask)]]
                token, here = _meetings(keys, gaps, at, seeds[hits], _gaps(seeds[hits], doc[hits], hits), hits)
                found = np.stack([doc[here] * len(self.items) + np.searchsorted(self.starts, token, side="right") - 1, here - token], axis=1)
                # Exact copies are all equally good, so the first of each item will do.
                aligned.append(found[np.unique(found[:, 0], return_index=True)[1]] if exact else found)
            best: dict[int, tuple[int, int, int]] = {}
            for pair, shift in np.unique(np.concatenate(aligned), axis=0):
                d, item = divmod(int(pair), len(self.items))
                a = max(starts[d], self.starts[item] + shift)
                b = min(starts[d + 1], self.starts[item + 1] + shift)
                if b - a <= best.get(pair, (0, 0, 0))[2]:
                    continue
                found = self._overlap(hashed[a:b] == self.tokens[a - shift:b - shift], int(self.starts[item + 1] - self.starts[item]))
                if found and found[2] > best.get(pair, (0, 0, 0))[2]:
                    best[pair] = (int(place[a + found[0]]), int(place[a + found[1]]), found[2])
            listed: list[list[dict]] = [[] for _ in range(len(part))]
            for pair, (first, last, agreed) in best.items():
                d, item = divmod(int(pair), len(self.items))
                listed[d].append({"item": self.items[item], "first": first, "last": last, "agreed": agreed})
            out += listed
        return out

    @staticmethod
    def _overlap(same: np.ndarray, length: int) -> tuple[int, int, int] | None:
        """The span of all windows of 13 words (or of a shorter item's words) with enough agreement, and its agreeing words."""
        window = min(WINDOW, length)
        if len(same) < window:
            return None
        total = np.concatenate([[0], np.cumsum(same)])
        good = np.flatnonzero(total[window:] - total[:-window] >= SIMILARITY * window)
        if not len(good):
            return None
        first, last = int(good[0]), int(good[-1]) + window - 1
        return first, last, int(total[last + 1] - total[first])


def _leaks_by(index: Broadcast, text: Column) -> Column:
    kind = pa.list_(pa.struct([("item", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("agreed", pa.int64())]))

    @F.arrow_udf(_LEAKS)
    def look(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield pa.array(index.value.leaks(part), kind)

    return look(text)


def leak_column(spark: SparkSession, benchmark: DataFrame, text: Column, item: str = "item_id", item_text: str = "text") -> Column:
    """The test items of which each whole text holds a passage, as an array of item, first, last (word places) and agreed.

    The items are indexed in groups of at most about ``INDEX_BYTES`` of text, each
    sent to every task, whatever the number of items. Null and empty texts or
    items share nothing; repeated items are reported once each. An item without an
    id is looked for like any other and reported with a null id.
    """
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).cast("string"), F.col(item_text))
    size = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    groups = -(-size // INDEX_BYTES)
    found = []
    for group in range(groups):
        table = items.where(F.pmod(F.xxhash64(item, item_text), F.lit(groups)) == group).dropDuplicates().toArrow().combine_chunks()
        if not len(table):
            continue
        texts = table.column(1).combine_chunks()
        index = SeedIndex.of(table.column(0).to_pylist(), texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
        found.append(_leaks_by(spark.sparkContext.broadcast(index), text))
    return F.concat(*found) if found else F.array().cast(_LEAKS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per document and test item of which it holds a passage; clean documents give none."""
    kind = benchmark.schema[item].dataType
    found = docs.select(F.col(key), F.explode(leak_column(docs.sparkSession, benchmark, F.col(text), item)).alias("leak"))
    words_long = F.col("leak.last") - F.col("leak.first") + 1
    return found.select(key, F.col("leak.item").cast(kind).alias(item), F.col("leak.first").alias("first_word"),
                        F.col("leak.last").alias("last_word"), F.col("leak.agreed").alias("agreed_words"),
                        F.least(F.lit(1.0), F.col("leak.agreed") / words_long).alias("similarity"))
