"""Minimal perfect hashing: n known keys take the slots 0 to n-1."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.shingles import mix


def _hashes(keys: pa.Array, seed: int) -> np.ndarray:
    return pd.util.hash_array(keys.to_numpy(zero_copy_only=False), hash_key=f"{seed:016d}", categorize=False)


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(hashes + np.uint64(level)) % np.uint64(size)


@dataclass
class PerfectHash:
    """Levels of bits (Limasset et al., "Fast and Scalable Minimal Perfect
    Hashing for Massive Key Sets", 2017).

    A key that has its bit of a level to itself sets it; the others go on to
    the next level.  A key's slot is the number of set bits before its own.
    Any other key finds a slot too, or none, so the keys are kept to compare.
    """

    seed: int
    sizes: list[int]
    bits: np.ndarray
    keys: pa.Array

    @classmethod
    def build(cls, keys: pa.Array) -> PerfectHash:
        """The hash of distinct binary keys."""
        for seed in count():
            hashes = _hashes(keys, seed)
            if len(np.unique(hashes)) == len(hashes):
                break
        sizes, levels, slots = [], [], np.zeros(len(keys), dtype=np.int64)
        left, taken = np.arange(len(keys)), 0
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            place = _places(hashes[left], len(sizes), size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            own = alone[place]
            slots[left[own]] = taken + (np.cumsum(alone) - 1)[place[own]]
            taken += int(alone.sum())
            left = left[~own]
            sizes.append(size)
            levels.append(alone)
        packed = np.packbits(np.concatenate(levels), bitorder="little") if levels else np.zeros(0, np.uint8)
        return cls(seed, sizes, packed.view(np.uint64), keys.take(pa.array(np.argsort(slots))))

    def __post_init__(self) -> None:
        self._before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64) - np.bitwise_count(self.bits)

    def find(self, keys: pa.Array) -> np.ndarray:
        """Each key's slot, or -1 if it is none of the known ones."""
        hashes = _hashes(keys, self.seed)
        slots = np.full(len(keys), -1)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = _places(hashes[left], level, size) + np.uint64(start)
            word, bit = (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))
            own = (self.bits[word] & bit) != 0
            lower = np.bitwise_count(self.bits[word] & (bit - np.uint64(1)))
            slots[left[own]] = (self._before[word] + lower)[own]
            left = left[~own]
            start += size
        found = np.flatnonzero(slots >= 0)
        same = pc.equal(self.keys.take(pa.array(slots[found])), keys.take(pa.array(found)))
        slots[found[~same.to_numpy(zero_copy_only=False).astype(bool)]] = -1
        return slots
