"""Subword text classifier: learned vectors of hashed words and character n-grams, averaged per document.

A document's vector is the mean over its words of their own hashed vector and
those of their character n-grams, and of one vector for each word that repeats the
word before; a softmax layer turns it into class
probabilities. Vectors and layer are learned together by stochastic gradient
descent in numpy on a bounded sample of labelled documents. As the layer is
linear, a fitted model reduces to one number per hash bucket for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from surveylens.llm import words

BUCKETS = 1 << 17
#: The bucket of "same word as the one before", which counts as often as a word has n-grams.
REPEAT = BUCKETS
REPEAT_WEIGHT = 10.0
GRAMS = (3, 4)
_FACTORS = words.COEFFICIENTS[:max(GRAMS)]


def subwords(vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of each word and of its n-grams of bytes, edges marked, and the word that each bucket belongs to."""
    text, starts = words.byte_view(pc.binary_join_element_wise("<", vocabulary, ">", ""))
    lengths = np.diff(starts)
    left = np.repeat(starts[1:], lengths) - np.arange(len(text))
    owner = np.repeat(np.arange(len(vocabulary)), lengths)
    hashed, owners = [words.hashes(vocabulary)], [np.arange(len(vocabulary))]
    wide = text.astype(np.uint64) + np.uint64(1)
    for n in GRAMS:
        places = max(0, len(text) - n + 1)
        rolled = np.full(places, n, np.uint64)
        for i in range(n):
            rolled += wide[i:places + i] * _FACTORS[i]
        inside = left[:places] >= n
        hashed.append(words.mixed(rolled[inside]))
        owners.append(owner[:places][inside])
    return (np.concatenate(hashed) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def _repeats(split: words.Words) -> np.ndarray:
    """Per document, how many words equal the word before them."""
    same = np.zeros(len(split.codes))
    same[1:] = split.codes[1:] == split.codes[:-1]
    first = split.starts[:-1]
    same[first[first < len(same)]] = 0
    return words.sums(same, split.starts)


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text, the buckets of its words and n-grams and how often each occurs."""
    found = []
    for part in words.slices(texts, 1 << 20):
        split = words.split(part)
        buckets, owners = subwords(split.vocabulary)
        order = np.argsort(owners, kind="stable")
        buckets, starts = buckets[order], np.searchsorted(owners[order], np.arange(len(split.vocabulary) + 1))
        repeats = _repeats(split) * REPEAT_WEIGHT
        for d in range(len(part)):
            codes, counts = np.unique(split.codes[split.starts[d]:split.starts[d + 1]], return_counts=True)
            sizes = starts[codes + 1] - starts[codes]
            at = np.repeat(starts[codes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            total = np.bincount(buckets[at], np.repeat(counts, sizes)) if len(at) else np.zeros(0)
            used = np.flatnonzero(total)
            found.append((np.append(used, REPEAT).astype(np.int32), np.append(total[used], repeats[d]).astype(np.float32)))
    return found


@dataclass
class SubwordModel:
    """``weight[b]`` is the log-odds of class 1 that bucket ``b`` adds before averaging; ``bias`` is that of a text without words."""

    weight: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of class 1 per text; null and empty texts get the bias alone."""
        odds = [np.zeros(0)]
        for part in words.slices(texts):
            split = words.split(part)
            buckets, owners = subwords(split.vocabulary)
            value = np.bincount(owners, self.weight[buckets], len(split.vocabulary))
            size = np.bincount(owners, minlength=len(split.vocabulary))
            repeats = _repeats(split) * REPEAT_WEIGHT
            total = words.sums(value[split.codes], split.starts) + repeats * self.weight[REPEAT]
            count = words.sums(size[split.codes], split.starts) + repeats
            odds.append(total / np.maximum(count, 1) + self.bias)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -30, 30)))


def fit(sample: Sequence[tuple[int, np.ndarray, np.ndarray]], dimensions: int = 8, epochs: int = 6, rate: float = 0.3,
        seed: int = 5) -> SubwordModel:
    """Learn vectors and softmax layer from (class 0 or 1, buckets, counts) by stochastic gradient descent.

    Steps on the vectors are divided by the squared norm of the averaging weights,
    so long and short documents move the model alike. Without rows of both classes
    the model gives every text the share of class 1.
    """
    rng = np.random.default_rng(seed)
    share = (sum(y for y, _, _ in sample) + 1) / (len(sample) + 2)
    vectors = rng.normal(0, 0.1, (BUCKETS + 1, dimensions)).astype(np.float32)
    layer = rng.normal(0, 0.5, (dimensions, 2))
    bias = np.log([1 - share, share])
    steps = epochs * len(sample) if len({y for y, _, _ in sample}) == 2 else 0
    step = 0
    while step < steps:
        for i in rng.permutation(len(sample)):
            y, buckets, counts = sample[i]
            pace = rate * (1 - step / steps)
            step += 1
            if not counts.any():
                continue
            mean = counts / counts.sum()
            vector = mean @ vectors[buckets]
            odds = vector @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[y] -= 1
            vectors[buckets] -= np.outer(mean * (pace / (mean @ mean)), layer @ error).astype(np.float32)
            layer -= pace * 0.1 * np.outer(vector, error)
            bias -= pace * 0.1 * error
    return SubwordModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32) if steps else np.zeros(BUCKETS + 1, np.float32),
                        float(bias[1] - bias[0]))
