"""Whitespace words of Arrow text columns as integer codes over a small vocabulary.

Only about one word in eight is new within a few megabytes of text, so work on
spelling (hashing, character n-grams) is done once per distinct word of a
slice and spread to all places by code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once inside a task; one longer document forms its own slice.
SLICE_BYTES = 4 << 20
_PLACES = 256
COEFFICIENTS = np.random.default_rng(20240229).integers(1, 2**63, _PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """``codes[starts[d]:starts[d + 1]]`` are the words of document ``d``, as positions in ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.StringArray

    @property
    def document(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts of at most ``limit`` bytes (a longer text stands alone)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield texts.slice(at, to - at)
        at = to


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Words between the characters U+0020 and U+0009 to U+000D; a null text has none.

    ``lower`` lower-cases A to Z first and leaves other letters as they are.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    starts = before[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)]
    coded = pc.dictionary_encode(words.filter(full))
    return Words(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), starts, coded.dictionary)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_view(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``words`` in a row, and where each word starts (one entry more than words)."""
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    joined = pa.concat_arrays([words]) if words.offset else words
    first = np.frombuffer(joined.buffers()[1], np.int32, 1)[0] if len(joined) else 0
    data = joined.buffers()[2]
    text = np.frombuffer(data, np.uint8)[first:first + starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return text, starts


def hashes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word's UTF-8 bytes; the same word hashes alike in every task."""
    text, starts = byte_view(words)
    lengths = np.diff(starts)
    place = np.arange(len(text)) - np.repeat(starts[:-1], lengths)
    factor = COEFFICIENTS[place % _PLACES] * (2 * (place // _PLACES) + 1).astype(np.uint64)
    total = np.concatenate([[np.uint64(0)], np.cumsum((text.astype(np.uint64) + np.uint64(1)) * factor, dtype=np.uint64)])
    return mixed(total[starts[1:]] - total[starts[:-1]] + lengths.astype(np.uint64))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each run ``starts[d]:starts[d + 1]``; an empty run sums to 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]
