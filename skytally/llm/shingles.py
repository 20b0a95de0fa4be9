"""Task-local operations on word shingle sets: hashing, MinHash, and pairwise comparison of a bounded number of sets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import xxhash

# Number of matrix rows or columns materialized at a time. Bounds the matrix size regardless of text length.
_BLOCK_SIZE = 2048


def hash_shingles(text: str, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of ``shingle_size`` words.

    Text is lowercased and split on whitespace. A text with fewer words, even an empty one, produces a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().encode().split()), np.uint64
    )
    hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 1), np.uint64)
    for offset in range(min(shingle_size, len(word_hashes))):
        hashes ^= hashes >> np.uint64(29)
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + len(hashes)]
        )
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def generate_hash_permutations(num_permutations: int, seed: int) -> np.ndarray:
    """Generate odd multipliers, each defining a permutation of the 32-bit hash space."""
    return np.array(
        [
            xxhash.xxh32_intdigest(f"{seed}:{i}".encode()) | 1
            for i in range(num_permutations)
        ],
        np.uint32,
    )


def compute_minhash_tokens(
    shingles: np.ndarray, permutations: np.ndarray
) -> np.ndarray:
    """Return the MinHash for each permutation. Two sets collide with probability equal to their Jaccard similarity."""
    tokens = (shingles >> np.uint64(32)).astype(np.uint32)
    blocks = (
        tokens[start : start + _BLOCK_SIZE]
        for start in range(0, len(tokens), _BLOCK_SIZE)
    )
    return reduce(
        np.minimum,
        (np.multiply.outer(block, permutations).min(axis=0) for block in blocks),
    )


def build_adjacency_matrix(
    shingle_sets: Sequence[np.ndarray], threshold: float
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets whose exact Jaccard similarity is at least ``threshold``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersection_counts = _count_intersections(shingle_sets)
    return np.array(
        [
            overlap / (size + sizes - overlap) >= threshold
            for size, overlap in zip(sizes, intersection_counts)
        ]
    )


def _count_intersections(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the sets' incidence matrix by its transpose."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    set_indices = np.repeat(np.arange(len(shingle_sets), dtype=np.int32), sizes)[
        np.argsort(shingles)
    ]
    shingles.sort()

    # A shingle that occurs in only one set contributes to no intersection, so it needs no column.
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = set_indices[is_shared]
    column_indices = np.cumsum(is_first[is_shared], dtype=np.int32) - 1
    num_columns = int(column_indices[-1]) + 1 if len(column_indices) else 0

    intersection_counts = np.zeros((len(shingle_sets), len(shingle_sets)), np.int32)
    for start in range(0, num_columns, _BLOCK_SIZE):
        block_slice = slice(
            *np.searchsorted(column_indices, [start, start + _BLOCK_SIZE])
        )
        incidence = np.zeros(
            (len(shingle_sets), min(_BLOCK_SIZE, num_columns - start)), np.float32
        )
        incidence[set_indices[block_slice], column_indices[block_slice] - start] = 1
        np.add(
            intersection_counts,
            incidence @ incidence.T,
            out=intersection_counts,
            casting="unsafe",
        )
    np.fill_diagonal(intersection_counts, sizes)
    return intersection_counts


def find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest node index in its connected component."""
    component_ids = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if component_ids[node] < 0 else []
        while len(frontier):
            component_ids[frontier] = node
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (component_ids < 0)
            )
    return component_ids
