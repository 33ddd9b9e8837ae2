"""Binary fuse filters: static sets of 64-bit keys in about nine bits each, without false negatives."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from surveylens.llm.words import mixed


@dataclass
class FuseFilter:
    """Each key has three slots in neighbouring segments; their bytes XOR to the key's fingerprint."""

    seed: int
    segment: int
    slots: np.ndarray

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        hashed = mixed(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
        first = ((hashed >> np.uint64(32)) * np.uint64(size // segment - 2)) >> np.uint64(32)
        inner = mixed(hashed)
        places = np.stack([(first + np.uint64(i)) * np.uint64(segment) + ((inner >> np.uint64(20 * i)) & np.uint64(segment - 1)) for i in range(3)])
        return places.astype(np.int64), (inner >> np.uint64(56)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """A filter of all ``keys`` (uint64; repeats count once).

        Slots with one key left are peeled off, all at once in each round; the bytes
        are then set in reverse, when all other slots of a key are final. A seed that
        leaves keys unpeeled is replaced.
        """
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = 1 << min(18, int(np.log(n) / np.log(3.33) + 2.25))
        wanted = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        size = (max(1, int(np.ceil(wanted / segment))) + 2) * segment
        for seed in range(1, 1000):
            places, prints = cls._places(keys, seed, segment, size)
            count = np.bincount(places.ravel(), minlength=size)
            owners = np.zeros(size, np.int64)
            for row in places:
                np.add.at(owners, row, np.arange(len(keys)))
            rounds, left = [], len(keys)
            while left:
                single = np.flatnonzero(count == 1)
                if not len(single):
                    break
                peeled, first = np.unique(owners[single], return_index=True)
                rounds.append((peeled, single[first]))
                for row in places:
                    np.subtract.at(count, row[peeled], 1)
                    np.subtract.at(owners, row[peeled], peeled)
                left -= len(peeled)
            if not left:
                slots = np.zeros(size, np.uint8)
                for peeled, slot in reversed(rounds):
                    slots[slot] = 0
                    slots[slot] = prints[peeled] ^ slots[places[0, peeled]] ^ slots[places[1, peeled]] ^ slots[places[2, peeled]]
                return cls(seed, segment, slots)
        raise RuntimeError("no seed gave a filter")

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the set, and for about one in 256 others."""
        places, prints = self._places(keys, self.seed, self.segment, len(self.slots))
        return (self.slots[places[0]] ^ self.slots[places[1]] ^ self.slots[places[2]]) == prints


def build_filters(keys: DataFrame) -> DataFrame:
    """A filter per ``bucket`` of the keys in ``probe`` (both long), as the columns seed, segment and slots; each is built in a task."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        built = FuseFilter.build(rows["probe"].to_numpy().view(np.uint64))
        return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "seed": [built.seed], "segment": [built.segment], "slots": [built.slots.tobytes()]})

    return keys.groupBy("bucket").applyInPandas(build, "bucket long, seed long, segment long, slots binary")


@dataclass
class FilterSet:
    """Filters of keys that are dealt by their lowest bits; a bucket without keys has no filter."""

    filters: list[FuseFilter | None]

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the set, and for about one in 256 others."""
        found = np.zeros(len(keys), bool)
        bucket = keys & np.uint64(len(self.filters) - 1)
        for number, held in enumerate(self.filters):
            if held:
                own = np.flatnonzero(bucket == number)
                found[own] = held.may_hold(keys[own])
        return found
