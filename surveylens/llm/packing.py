"""Packing of tokenized documents into training sequences of several context sizes.

A document goes to the shortest context that holds it; of a longer one than the
longest context, whole windows are cut off first. The contexts are packed from long
to short. A sequence starts with the longest piece of its context, the gap is
filled with the longest pieces of shorter contexts that fit, and only when none fits
is a piece cut. So sequences are full, and most documents stay in one piece.

Every task packs the documents it reads, a few megabytes of text at a time, and
hands what does not fill a sequence on to the next few. No row is shuffled.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from surveylens.llm import words

CONTEXTS = (256, 512, 1024, 2048)
#: Tokens of one training step on average; the sequences packed together are dealt evenly to steps.
STEP_TOKENS = 16 * 2048
#: Words whose ids a Python worker remembers, in about 150 bytes each.
MOST_WORDS = 1 << 21
# Sequences are numbered within a task; the bits above hold the task's number.
_TASK_BITS = 33


class WordCoder:
    """Token ids of texts by way of their words, each of which the tokenizer sees once.

    The tokenizer has to treat words between white space apart. Known words are kept
    over texts, up to ``MOST_WORDS``; then the memory starts afresh.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, "<u4")

    def _numbers(self, vocabulary: list[str]) -> np.ndarray:
        """The number of each word, new ones being tokenized first."""
        if len(self._number) + len(vocabulary) > MOST_WORDS:
            self._forget()
        new = [w for w in vocabulary if w not in self._number]
        found = [e.ids for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self._number.update(zip(new, range(len(self._number), len(self._number) + len(new))))
        self._lengths = np.append(self._lengths, np.fromiter(map(len, found), np.int64, len(found)))
        self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(found), "<u4"))
        return np.fromiter(map(self._number.__getitem__, vocabulary), np.int64, len(vocabulary))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, each text closed by ``end``, and where each text starts."""
        split = words.split(texts)
        coded = self._numbers(split.vocabulary.to_numpy(zero_copy_only=False).tolist())[split.codes]
        lengths = np.append(self._lengths, 1)
        flat = np.append(self._ids, np.uint32(end))
        codes = np.insert(coded, split.starts[1:], len(self._lengths))
        n = lengths[codes]
        ends = np.cumsum(n)
        ids = flat[np.repeat((np.cumsum(lengths) - lengths)[codes] - ends + n, n) + np.arange(n.sum())]
        return ids, np.concatenate([[0], ends[split.starts[1:] + np.arange(len(texts))]])


@lru_cache(maxsize=1)
def _coder(definition: str) -> WordCoder:
    # The cores of a machine are shared out by Spark.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCoder(Tokenizer.from_str(definition))


@dataclass
class Piece:
    """A run of a document's ids."""

    key: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.key, self.start, self.ids[:at], self.doc_tokens), Piece(self.key, self.start + at, self.ids[at:], self.doc_tokens))


class Pool:
    """Pieces by length, with the lengths present as the bits of one number."""

    def __init__(self, longest: int) -> None:
        self.longest, self.tokens, self._present = longest, 0, 0
        self._pieces: list[list[Piece]] = [[] for _ in range(longest + 1)]

    def add(self, piece: Piece) -> None:
        """Route a piece to its length; whole windows of the longest context are cut off before."""
        while len(piece.ids) > self.longest:
            window, piece = piece.cut(self.longest)
            self._put(window)
        self._put(piece)

    def _put(self, piece: Piece) -> None:
        size = len(piece.ids)
        self._pieces[size].append(piece)
        self._present |= 1 << size
        self.tokens += size

    def take(self, most: int) -> Piece | None:
        """The longest piece of at most ``most`` tokens."""
        size = (self._present & ((2 << most) - 1)).bit_length() - 1
        if size < 1:
            return None
        piece = self._pieces[size].pop()
        if not self._pieces[size]:
            self._present ^= 1 << size
        self.tokens -= size
        return piece

    def holds_above(self, size: int) -> bool:
        return self._present >> (size + 1) > 0


def pack(pool: Pool, contexts: Sequence[int], last: bool) -> list[list[Piece]]:
    """Full sequences from the pool, each as long as one of ``contexts``.

    What is left is less than the longest sequence and stays in the pool. With ``last`` it is
    packed too, into sequences of ever smaller powers of two, so that nothing is padded.
    """
    tiers = sorted(contexts, reverse=True)
    if last:
        tiers += [1 << i for i in range(tiers[-1].bit_length() - 2, -1, -1)]
    packed = []
    for tier, context in enumerate(tiers):
        shorter = tiers[tier + 1] if tier + 1 < len(tiers) and not (last and context <= min(contexts)) else 0
        while pool.tokens >= (context if last else pool.longest) and pool.holds_above(shorter):
            sequence, gap = [], context
            while gap:
                piece = pool.take(gap)
                if piece is None:
                    piece, rest = pool.take(pool.longest).cut(gap)
                    pool.add(rest)
                sequence.append(piece)
                gap -= len(piece.ids)
            packed.append(sequence)
    return packed


def deal_steps(sizes: Sequence[int], step_tokens: int) -> list[int]:
    """The step of each sequence: from long to short, each goes to the step with the fewest tokens so far."""
    loads = [(0, step) for step in range(max(1, round(sum(sizes) / step_tokens)))]
    steps = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, step = loads[0]
        steps[i] = step
        heapq.heapreplace(loads, (load + sizes[i], step))
    return steps


def pack_documents(docs: DataFrame, tokenizer_path: str, end: int, contexts: Sequence[int] = CONTEXTS, step_tokens: int = STEP_TOKENS,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    ``ids`` holds the token ids as little-endian 32-bit numbers, ``start`` the
    document's ids before them, ``doc_tokens`` all of its ids with the closing ``end``.
    ``sequence_id`` and ``offset`` say where the piece stands, ``context`` how long its
    sequence is and ``step`` with which others it is trained. ``contexts`` are powers of
    two; each task closes with a few shorter sequences, down to one token.

    A null or empty text consists of ``end`` alone. Rows that repeat, or share or lack a
    key, are packed one by one. An empty table gives no rows. Other columns are not read.
    """
    if any(c < 1 or c & (c - 1) for c in contexts):
        raise ValueError("contexts must be powers of two")
    kind = docs.schema[key].dataType.simpleString()
    # The definition is a few megabytes, whatever the size of the table.
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(definition.value)
        base = TaskContext.get().partitionId() << _TASK_BITS
        pool, key_type, sequences, steps = Pool(max(contexts)), None, 0, 0

        def rows(packed: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequences, steps
            sizes = [sum(len(p.ids) for p in sequence) for sequence in packed]
            dealt = deal_steps(sizes, step_tokens)
            out = []
            for number, (sequence, size, step) in enumerate(zip(packed, sizes, dealt), sequences):
                offset = 0
                for p in sequence:
                    out.append((p.key, p.start, p.ids.tobytes(), p.doc_tokens, base + number, offset, size, base + steps + step))
                    offset += len(p.ids)
            sequences += len(packed)
            steps += max(dealt) + 1
            kinds = [key_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                              ["key", "start", "ids", "doc_tokens", "sequence_id", "offset", "context", "step"])

        for batch in batches:
            keys, key_type, at = batch.column(0).to_pylist(), batch.column(0).type, 0
            for part in words.slices(batch.column(1)):
                ids, starts = coder.encode(part, end)
                for k, low, high in zip(keys[at:at + len(part)], starts.tolist(), starts[1:].tolist()):
                    pool.add(Piece(k, 0, ids[low:high], high - low))
                at += len(part)
                if packed := pack(pool, contexts, last=False):
                    yield rows(packed)
        if packed := pack(pool, contexts, last=True):
            yield rows(packed)

    packed = docs.select(F.col(key), F.col(text)).mapInArrow(
        run, f"key {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step long")
    return packed.withColumnRenamed("key", key)
