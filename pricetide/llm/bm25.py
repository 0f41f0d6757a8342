"""Threshold retrieval from an inverted index by block-max WAND (Ding and Suel, 2011).

Blocks are ranges of entry IDs shared by all posting lists (Dimopoulos, Nepomnyachiy and Suel, 2013). Block upper
bounds can then be summed for many queries at once, and WAND's cursors only visit the few live blocks.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pricetide.llm.batches import expand_runs, sizes_to_offsets, run_start_mask

BLOCK_ENTRIES = 8
_BOUNDS_AT_ONCE = 1 << 20
# Number of most frequent terms whose block maxima are also stored in a dense matrix.
_COMMON_TERMS = 128
# Tolerance added to upper bounds, so that rounding never prunes an entry that reaches the threshold.
_SLACK = 1e-4


class InvertedIndex(NamedTuple):
    """Concatenated posting lists. Term `t` has the blocks `term_blocks[t]:term_blocks[t + 1]`, and block `b`
    has the postings `block_postings[b]:block_postings[b + 1]`."""

    terms: np.ndarray
    term_blocks: np.ndarray
    block_numbers: np.ndarray
    block_maxima: np.ndarray
    block_postings: np.ndarray
    entries: np.ndarray
    impacts: np.ndarray
    common_rows: np.ndarray
    common_maxima: np.ndarray


def build_index(
    term_hashes: np.ndarray, entries: np.ndarray, impacts: np.ndarray
) -> InvertedIndex:
    """Build an inverted index from postings: term hash, entry ID and impact (the term's contribution to the score)."""
    order = np.lexsort((entries, term_hashes))
    term_hashes = term_hashes[order]
    entries = entries[order]
    impacts = impacts[order]
    is_term_start = run_start_mask(term_hashes)
    starts = np.flatnonzero(is_term_start | run_start_mask(entries // BLOCK_ENTRIES))
    block_numbers = entries[starts] // BLOCK_ENTRIES
    block_maxima = np.maximum.reduceat(impacts, starts)
    block_terms = np.cumsum(is_term_start[starts]) - 1
    block_counts = np.bincount(block_terms)
    common_terms = np.argsort(-block_counts)[:_COMMON_TERMS]
    common_rows = np.full(len(block_counts), -1)
    common_rows[common_terms] = np.arange(len(common_terms))
    common_maxima = np.zeros((len(common_terms), block_numbers.max() + 1), np.float32)
    is_common = common_rows[block_terms] >= 0
    common_maxima[common_rows[block_terms[is_common]], block_numbers[is_common]] = (
        block_maxima[is_common]
    )
    posting_offsets = np.append(starts, len(entries))
    return InvertedIndex(
        term_hashes[is_term_start],
        sizes_to_offsets(block_counts),
        block_numbers,
        block_maxima,
        posting_offsets,
        entries,
        impacts,
        common_rows,
        common_maxima,
    )


def retrieve(
    index: InvertedIndex, terms: np.ndarray, offsets: np.ndarray, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield every (query, entry, score) that reaches the threshold. Query `q` has the distinct term IDs
    `terms[offsets[q]:offsets[q + 1]]`."""
    batch_size = max(_BOUNDS_AT_ONCE // index.common_maxima.shape[1], 1)
    for batch_start in range(0, len(offsets) - 1, batch_size):
        batch_offsets = offsets[batch_start : batch_start + batch_size + 1]
        is_live = (
            _block_upper_bounds(
                index,
                terms[batch_offsets[0] : batch_offsets[-1]],
                np.diff(batch_offsets),
            )
            + _SLACK
            >= threshold
        )
        for query in np.flatnonzero(is_live.any(axis=1)).tolist():
            blocks = _get_term_blocks(
                index, terms[batch_offsets[query] : batch_offsets[query + 1]]
            )[1]
            blocks = blocks[is_live[query, index.block_numbers[blocks]]]
            blocks = blocks[np.argsort(index.block_numbers[blocks], kind="stable")]
            for start, stop in pairwise(
                [
                    *np.flatnonzero(run_start_mask(index.block_numbers[blocks])),
                    len(blocks),
                ]
            ):
                for entry, score in _wand(index, blocks[start:stop], threshold):
                    yield batch_start + query, entry, score


def _get_term_blocks(
    index: InvertedIndex, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each block of the given terms, return its term's position in `terms` and its own position in the index."""
    first_blocks = index.term_blocks[terms]
    term_idx, block_offsets = expand_runs(index.term_blocks[terms + 1] - first_blocks)
    return term_idx, first_blocks[term_idx] + block_offsets


def _block_upper_bounds(
    index: InvertedIndex, terms: np.ndarray, query_sizes: np.ndarray
) -> np.ndarray:
    """Return the score upper bound for each query (rows) and block (columns)."""
    query_idx = np.repeat(np.arange(len(query_sizes)), query_sizes)
    common_rows = index.common_rows[terms]
    has_common = np.zeros((len(query_sizes), len(index.common_maxima) + 1), np.float32)
    has_common[query_idx, common_rows] = 1
    bounds = has_common[:, :-1] @ index.common_maxima
    rare_idx = np.flatnonzero(common_rows < 0)
    term_idx, blocks = _get_term_blocks(index, terms[rare_idx])
    flat_idx = (
        query_idx[rare_idx][term_idx] * bounds.shape[1] + index.block_numbers[blocks]
    )
    return bounds + np.bincount(
        flat_idx, index.block_maxima[blocks], bounds.size
    ).reshape(bounds.shape)


def _wand(
    index: InvertedIndex, blocks: np.ndarray, threshold: float
) -> Iterator[tuple[int, float]]:
    """Run WAND over one block of each of a query's posting lists, yielding the entries that reach the threshold."""
    starts = index.block_postings[blocks]
    stops = index.block_postings[blocks + 1]
    entries = index.entries.data
    columns = index.entries[starts], starts, stops, index.block_maxima[blocks]
    cursors = [*zip(*(column.tolist() for column in columns))]
    while cursors:
        cursors.sort()
        # The pivot is the first entry at which the cumulative block maxima reach the threshold.
        bound = _SLACK
        for pivot, _, _, block_max in cursors:
            if (bound := bound + block_max) >= threshold:
                break
        else:
            return
        if cursors[0][0] == pivot:
            score = index.impacts[
                [pos for entry, pos, _, _ in cursors if entry == pivot]
            ].sum()
            if score >= threshold:
                yield pivot, float(score)
            pivot += 1
        advanced = (
            (bisect_left(entries, pivot, pos, stop), stop, block_max)
            for _, pos, stop, block_max in cursors
        )
        cursors = [
            (entries[pos], pos, stop, block_max)
            for pos, stop, block_max in advanced
            if pos < stop
        ]
