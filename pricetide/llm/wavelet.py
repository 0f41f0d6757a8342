"""A wavelet matrix ("The Wavelet Matrix", SPIRE 2012) whose bit-planes are stored as compressed blocks.

Plane 0 holds the most significant bit of every value. Each subsequent plane holds the next bit, after a stable sort
of the values by the previous bit. A rank directory stores the number of ones before each block, so rank and select
only decompress one block.

Layout (little-endian): length (8 bytes) and plane count (4); the rank directory, including per-plane totals
(planes x (blocks + 1) x 8); block start offsets and the final end offset ((planes x blocks + 1) x 8); the blocks as
zstandard frames.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from pricetide.llm.batches import sizes_to_offsets, run_start_mask

BLOCK_BITS = 1 << 16
_HEADER = "<QI"


def serialize(values: np.ndarray) -> Iterator[bytes]:
    """Serialize a non-empty sequence of unsigned integers as a wavelet matrix, yielding chunks of bytes."""
    n_planes = max(int(values.max()).bit_length(), 1)
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frames, rank_directory = [], []
    values = values.astype(np.min_scalar_type((1 << n_planes) - 1))
    ones_buffer = np.empty_like(values)
    for shift in reversed(range(n_planes)):
        ranks = [0]
        for start in range(0, len(values), BLOCK_BITS):
            block = values[start : start + BLOCK_BITS]
            bits = (block & (1 << shift)) != 0
            frames.append(compressor.compress(np.packbits(bits, bitorder="little")))
            zero_values, one_values = (
                block.take(np.flatnonzero(mask), mode="clip") for mask in (~bits, bits)
            )
            values[start - ranks[-1] :][: len(zero_values)] = zero_values
            ones_buffer[ranks[-1] :][: len(one_values)] = one_values
            ranks.append(ranks[-1] + len(one_values))
        values[len(values) - ranks[-1] :] = ones_buffer[: ranks[-1]]
        rank_directory.append(ranks)
    yield struct.pack(_HEADER, len(values), n_planes)
    yield np.concatenate(
        [*rank_directory, sizes_to_offsets([*map(len, frames)])]
    ).astype("<i8").tobytes()
    yield from frames


class WaveletMatrix:
    """Reader for a wavelet matrix stored at `offset` in an open file. Reads only the blocks that a query needs."""

    def __init__(self, file: pa.NativeFile, offset: int = 0):
        file.seek(offset)
        self.length, self._planes = struct.unpack(
            _HEADER, file.read(struct.calcsize(_HEADER))
        )
        self._blocks = -(-self.length // BLOCK_BITS)
        ones_before = np.frombuffer(
            file.read(8 * self._planes * (self._blocks + 1)), "<i8"
        ).reshape(self._planes, -1)
        zeros_before = (
            np.minimum(np.arange(self._blocks + 1) * BLOCK_BITS, self.length)
            - ones_before
        )
        self._before = (zeros_before, ones_before)
        self._zeros = zeros_before[:, -1]
        self._frames = (
            np.frombuffer(file.read(8 * (self._planes * self._blocks + 1)), "<i8")
            + file.tell()
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ranks, next_ranks = self._rank(
                plane, np.concatenate((positions, positions + 1))
            ).reshape(2, -1)
            values = 2 * values + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return values

    def count(self, value: int) -> int:
        """Return the number of occurrences of `value`."""
        start, stop = self._last_range(value)
        return int(stop - start)

    def locate(self, value: int) -> np.ndarray:
        """Return all positions of `value` in ascending order."""
        positions = np.arange(*self._last_range(value))
        for shift, plane in enumerate(reversed(range(self._planes))):
            bit = value >> shift & 1
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, from the last plane to the first."""
        values = np.zeros(self.length, np.min_scalar_type((1 << self._planes) - 1))
        for shift, plane in enumerate(reversed(range(self._planes))):
            buckets = np.split(values, [self._zeros[plane]])
            buckets[1] |= 1 << shift
            values = np.empty_like(values)
            for block in range(self._blocks):
                bits = self._bits(plane, block)
                target = values[block * BLOCK_BITS :]
                for mask, bucket, block_ranks in zip(
                    (~bits, bits), buckets, self._before
                ):
                    target[np.flatnonzero(mask)] = bucket[
                        block_ranks[plane, block] : block_ranks[plane, block + 1]
                    ]
        return values

    def _last_range(self, value: int) -> np.ndarray:
        """Return the contiguous range [start, stop) that `value` occupies after the last plane's sort."""
        bounds = np.array([0, self.length if 0 <= value < 1 << self._planes else 0])
        for plane, shift in enumerate(reversed(range(self._planes))):
            ranks = self._rank(plane, bounds)
            bounds = (
                self._zeros[plane] + ranks if value >> shift & 1 else bounds - ranks
            )
        return bounds

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        ranks = self._before[1][plane, blocks]
        for block, indices in _group_by_block(blocks):
            if bit_offsets[indices].any():
                ranks[indices] += sizes_to_offsets(self._bits(plane, block))[
                    bit_offsets[indices]
                ]
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (zero-based) occurrence of `bit` for each k in `ranks`."""
        block_ranks = self._before[bit][plane]
        positions = np.empty_like(ranks)
        for block, indices in _group_by_block(
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ):
            bit_offsets = np.flatnonzero(self._bits(plane, block) == bit)
            positions[indices] = (
                block * BLOCK_BITS + bit_offsets[ranks[indices] - block_ranks[block]]
            )
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, stop = self._frames[plane * self._blocks + block :][:2]
        packed = np.frombuffer(
            self._decompressor.decompress(self._file.read_at(stop - start, start)),
            np.uint8,
        )
        n_bits = min(BLOCK_BITS, self.length - block * BLOCK_BITS)
        return np.unpackbits(packed, count=n_bits, bitorder="little").view(bool)


def _group_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(blocks, kind="stable")
    starts = np.flatnonzero(run_start_mask(blocks[order]))
    return zip(blocks[order[starts]].tolist(), np.split(order, starts[1:]))
