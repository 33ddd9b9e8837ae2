"""Toxicity scores: logistic regression on hashed word n-grams and skip-grams, trained by FTRL-proximal.

A feature is the presence of a word (whole or by its first letters), of two words in a row, or of two words with
one between. FTRL-proximal gives every coordinate its own learning rate and
keeps weights at exactly zero until evidence outweighs the L1 penalty, so a
fitted model is a short list of buckets and weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from surveylens.llm import words

BUCKETS = 1 << 20
#: Words also count by so many first letters, so that their inflected forms share weights.
STEMS = (3, 4, 5)
_EDGE = r"^[^\pL\pN]+|[^\pL\pN]+$"


def _hashed(split: words.Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words, stems, pairs and skip-pairs, each with the document it stands in."""
    plain = pc.replace_substring_regex(pc.utf8_lower(split.vocabulary), _EDGE, "")
    word = words.hashes(plain)[split.codes]
    doc = split.document
    found = [(word, doc)]
    for letters in STEMS:
        stem = words.mixed(words.hashes(pc.utf8_slice_codeunits(plain, 0, letters)) + np.uint64(letters))
        found.append((stem[split.codes], doc))
    for gap in (1, 2):
        if len(word) > gap:
            same = doc[:-gap] == doc[gap:]
            pair = words.mixed(word[:-gap] * np.uint64(2 * gap + 1) + word[gap:])
            found.append((pair[same], doc[:-gap][same]))
    return [((h % np.uint64(BUCKETS)).astype(np.int64), d) for h, d in found]


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text, the distinct buckets of its features, each with the value 1."""
    found = []
    for part in words.slices(texts, 1 << 20):
        pairs = _hashed(words.split(part))
        both = np.unique(np.concatenate([d * BUCKETS + h for h, d in pairs]))
        ends = np.searchsorted(both, np.arange(len(part) + 1) * BUCKETS)
        found += [((own := (both[a:b] % BUCKETS).astype(np.int32)), np.ones(len(own), np.float32)) for a, b in zip(ends, ends[1:])]
    return found


@dataclass
class SparseModel:
    """The buckets with a weight other than zero, in order, their weights, and the log-odds of a text without any."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of class 1 per text; null and empty texts get the bias alone."""
        dense = np.zeros(BUCKETS, np.float32)
        dense[self.buckets] = self.weights
        odds = [np.zeros(0)]
        for part in words.slices(texts):
            hits = []
            for hashed, doc in _hashed(words.split(part)):
                used = np.flatnonzero(dense[hashed])
                hits.append(doc[used] * BUCKETS + hashed[used])
            present = np.unique(np.concatenate(hits))
            odds.append(np.bincount(present // BUCKETS, dense[present % BUCKETS], len(part)) + self.bias)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -30, 30)))


def _ftrl(sample: Sequence[tuple[int, np.ndarray]], epochs: int, alpha: float, beta: float, l1: float, l2: float,
          seed: int) -> np.ndarray:
    """One weight per bucket and, in the last place, the bias, which has no penalty."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == BUCKETS, 0.0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(sample)):
            y, buckets = sample[i]
            at = np.append(buckets, BUCKETS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(np.arange(BUCKETS + 1))


def fit(sample: Sequence[tuple[int, np.ndarray, np.ndarray]], l1: float = 10.0, refit_l1: float = 3.0, alpha: float = 1.0, documents: int = 5, seed: int = 5) -> SparseModel:
    """Train on (class 0 or 1, distinct buckets, ones) in two passes of FTRL-proximal.

    The first has a strong L1 penalty and chooses the features; the second trains
    only those, with a light one, so that their weights are not held down. Buckets
    seen in fewer than ``documents`` rows are left out at once, as they would serve
    to memorize those rows. Without a sample every text scores one half.
    """
    spread = np.zeros(BUCKETS, np.int64)
    for _, buckets, _ in sample:
        spread[buckets] += 1
    rows = [(y, buckets[spread[buckets] >= documents]) for y, buckets, _ in sample]
    chosen = _ftrl(rows, epochs=3, alpha=1.0, beta=1.0, l1=l1, l2=0.1, seed=seed)[:-1] != 0
    rows = [(y, buckets[chosen[buckets]]) for y, buckets in rows]
    weights = _ftrl(rows, epochs=10, alpha=alpha, beta=1.0, l1=refit_l1, l2=0.01, seed=seed)
    used = np.flatnonzero(weights[:-1])
    return SparseModel(used, weights[used].astype(np.float32), float(weights[-1]))
