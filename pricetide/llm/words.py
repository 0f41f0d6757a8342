"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetide.llm.batches import expand_runs, sizes_to_offsets, get_string_buffers

WHITESPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The seed used by Spark's built-in `xxhash64`.
SPARK_SEED = np.array([42], np.uint64)

# The five primes of the XXH64 hash function.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Hashes(NamedTuple):
    """Flattened hashes for a batch of texts. The hashes of text `i` are `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, text_index: int) -> np.ndarray:
        return self.values[self.offsets[text_index] : self.offsets[text_index + 1]]


def xxhash64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute XXH64 of uint64 values. Spark's `xxhash64(a, b)` equals this hash of `b` seeded with `xxhash64(a)`."""
    state = values * _P2
    state = (state << 31 | state >> 33) * _P1 ^ (seeds + _P5 + 8)
    state = (state << 27 | state >> 37) * _P1 + _P4
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return a sliding-window view of the eight bytes at each position, as little-endian uint64 values."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Hashes:
    """Hash each word (a maximal run of non-separator bytes). `separators` must include the space character."""
    padding = pa.scalar(" " * 8, texts.type)
    empty_string = pa.scalar("", texts.type)
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(texts, padding, empty_string)
    )
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    # Hash each word in eight-byte chunks, seeding each chunk with its distance from the end of the word.
    chunk_counts = (ends - starts + 7) >> 3
    word_indices, chunk_indices = expand_runs(chunk_counts)
    chunk_starts = starts[word_indices] + 8 * chunk_indices
    remaining_bytes = ends[word_indices] - chunk_starts
    chunk_hashes = xxhash64(
        byte_windows(data)[chunk_starts]
        & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)],
        remaining_bytes.view(np.uint64),
    )
    return Hashes(
        np.add.reduceat(chunk_hashes, sizes_to_offsets(chunk_counts)[:-1]),
        np.searchsorted(starts, offsets),
    )


def rolling_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash over each sliding window of `window_size` hashes."""
    n_windows = max(len(values) - window_size + 1, 0)
    state = values[:n_windows].copy()
    for step in range(1, window_size):
        state *= _P1
        state += values[step : step + n_windows]
    return state


def hash_ngrams(word_hashes: Hashes, n: int) -> Hashes:
    """Hash the word n-grams of each text. A non-empty text with fewer than `n` words gets one hash of all its words."""
    word_counts = word_hashes.sizes()
    padding_offsets = (n - 1) * np.arange(len(word_counts))
    padded = np.zeros(len(word_hashes.values) + (n - 1) * len(word_counts), np.uint64)
    padded[
        np.arange(len(word_hashes.values)) + np.repeat(padding_offsets, word_counts)
    ] = word_hashes.values
    ngram_counts = np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
    text_indices, ngram_indices = expand_runs(ngram_counts)
    return Hashes(
        rolling_hash(padded, n)[
            (word_hashes.offsets[:-1] + padding_offsets)[text_indices] + ngram_indices
        ],
        sizes_to_offsets(ngram_counts),
    )
