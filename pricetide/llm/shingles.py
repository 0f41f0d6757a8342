"""Shingling, min-max hash signatures, and exact Jaccard comparison of a bounded number of sets within one task."""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetide.llm.batches import sizes_to_offsets, run_start_mask
from pricetide.llm.words import SPARK_SEED, Hashes, hash_ngrams, hash_words, xxhash64

PERMUTATIONS_PER_BAND = 3
_COLUMN_BLOCK_SIZE = 4096


def shingle_sets(texts: pa.Array, shingle_size: int) -> Hashes:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing."""
    shingles = hash_ngrams(hash_words(pc.ascii_lower(texts)), shingle_size)
    for i in range(len(texts)):
        shingles.of(i).sort()
    is_first = run_start_mask(shingles.values)
    is_first[shingles.offsets[:-1][shingles.sizes() > 0]] = True
    return Hashes(
        shingles.values[is_first], sizes_to_offsets(is_first)[shingles.offsets]
    )


def required_band_count(similarity_percent: int, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most `miss_rate` at this similarity."""
    collision_prob = (similarity_percent / 100) ** (2 * PERMUTATIONS_PER_BAND)
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def iter_min_max_hashes(
    sets: Hashes, n_permutations: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the minimum and maximum hash of every non-empty set for each permutation.

    Each matches between two sets with probability equal to their Jaccard similarity, so one pass gives two signature
    values. They are sampled without replacement, which lowers the variance (Ji et al., "Min-Max Hash", 2013).
    """
    elements = (sets.values >> 32).astype(np.uint32)
    starts = sets.offsets[:-1][sets.sizes() > 0]
    permuted = np.empty_like(elements)
    for multiplier, increment in (
        xxhash64(np.arange(n_permutations, dtype=np.uint64), SPARK_SEED)
        .view(np.uint32)
        .reshape(-1, 2)
    ):
        np.multiply(elements, multiplier | 1, out=permuted)
        permuted += increment
        yield np.minimum.reduceat(permuted, starts), np.maximum.reduceat(
            permuted, starts
        )


def band_keys(sets: Hashes, n_bands: int) -> Hashes:
    """Return one LSH bucket key per band for each set. Empty sets get no keys."""
    is_nonempty = sets.sizes() > 0
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (is_nonempty.sum(), 1))
    for band, band_hashes in zip(
        keys.T,
        batched(
            iter_min_max_hashes(sets, n_bands * PERMUTATIONS_PER_BAND),
            PERMUTATIONS_PER_BAND,
        ),
    ):
        for min_hashes, max_hashes in band_hashes:
            band[:] = xxhash64(min_hashes.astype(np.uint64) << 32 | max_hashes, band)
    return Hashes(keys.ravel(), sizes_to_offsets(is_nonempty * n_bands))


def cluster_by_jaccard(sets: Hashes, similarity_percent: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component, linking at Jaccard >= `similarity_percent`."""
    sizes = sets.sizes()
    intersections = _intersection_sizes(sets)
    adjacency = 100 * intersections >= similarity_percent * (
        sizes[:, None] + sizes - intersections
    )
    labels = np.arange(len(sizes))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(sizes)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]


def _intersection_sizes(sets: Hashes) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) as the incidence matrix times its transpose."""
    n_sets = len(sets.sizes())
    order = np.argsort(sets.values)
    is_first = run_start_mask(sets.values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(n_sets), sets.sizes())[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((n_sets, n_sets), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for block_start in range(0, n_columns, _COLUMN_BLOCK_SIZE):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + _COLUMN_BLOCK_SIZE])
        )
        matrix = np.zeros(
            (n_sets, min(_COLUMN_BLOCK_SIZE, n_columns - block_start)), np.float32
        )
        matrix[rows[block], columns[block] - block_start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections
