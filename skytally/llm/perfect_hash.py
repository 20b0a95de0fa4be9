"""A minimal perfect hash function for one shard of distinct digests.

See Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Keys are hashed into a
bit array; a key with no collision sets its bit, and colliding keys are rehashed into a smaller array. A key's slot is
the rank of its bit (the number of set bits before it). This uses between three and four bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps the n keys that it was built from onto the slots 0 to n - 1. A key is a row of unsigned 64-bit words."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            size = _BITS_PER_KEY * len(keys)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate(levels)).tobytes() if levels else b"",
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to -1 or another key's slot, so callers must verify the match."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + _hash_positions(keys[pending], level, size)
            is_resolved = bits[positions]
            slots[pending[is_resolved]] = ranks[positions[is_resolved]]
            pending = pending[~is_resolved]
            level_offset = level_offset + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    state = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        state = (state ^ word) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(32)
    return (state % np.uint64(size)).astype(np.int64)
