"""Wavelet matrix: a self-indexing representation of an integer sequence.

The matrix stores one bit plane per bit of the values, most significant first. Between planes the values are stably
partitioned, zeros first, so a rank query maps a position from one plane to the next.
"""

from collections.abc import Iterator

import numpy as np

from tillstream.llm.words import lengths_to_offsets

BLOCK_BITS = 512
BLOCK_BYTES = BLOCK_BITS // 8
REORDER_CHUNK_SIZE = 2**14


def _iter_reorder_chunks(
    bits: np.ndarray, num_zeros: int
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield a plane's stable partition in CPU-cache-sized chunks: (source slice, indices within it, target slice)."""
    write_offsets = [0, num_zeros]
    for start in range(0, len(bits), REORDER_CHUNK_SIZE):
        chunk = slice(start, start + REORDER_CHUNK_SIZE)
        for bit, (indices,) in enumerate(
            ((~bits[chunk]).nonzero(), bits[chunk].nonzero())
        ):
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)


class BitPlane:
    """A packed bit vector with cumulative counts per block for fast rank and select queries."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length
        self._blocks = np.frombuffer(packed, np.uint8).reshape(-1, BLOCK_BYTES)
        cumulative_ones = lengths_to_offsets(
            np.bitwise_count(self._blocks.view("<u8")).sum(axis=1)
        )
        self._before_block = (
            np.arange(len(cumulative_ones)) * BLOCK_BITS - cumulative_ones,
            cumulative_ones,
        )
        self.zeros = length - int(cumulative_ones[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        padded_size = (len(bits) // BLOCK_BITS + 1) * BLOCK_BYTES
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(padded_size, b"\0"),
            len(bits),
        )

    def unpack(self) -> np.ndarray:
        return np.unpackbits(self._blocks, count=self.length, bitorder="little").view(
            bool
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._blocks.ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        mask_widths = np.clip(bit_offset[:, None] - 8 * np.arange(BLOCK_BYTES), 0, 8)
        popcounts = np.bitwise_count(self._blocks[block] & ((1 << mask_widths) - 1))
        return self._before_block[1][block] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = self._before_block[bit]
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self._blocks[unique_blocks], bitorder="little") == bit
        )
        match_offsets = lengths_to_offsets(
            block_ranks[unique_blocks + 1] - block_ranks[unique_blocks]
        )
        return (
            block * BLOCK_BITS
            + matches[match_offsets[inverse] + ranks - block_ranks[block]] % BLOCK_BITS
        )

    def follow(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    def __init__(self, planes: list[BitPlane]):
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from non-negative integers, with one plane per bit of the maximum value."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        buffer = np.empty_like(values)
        bits = np.empty(len(values), bool)
        for shift in reversed(range(max_value.bit_length())):
            np.not_equal(np.bitwise_and(values, 1 << shift, out=buffer), 0, out=bits)
            planes.append(BitPlane.of(bits))
            for chunk, indices, target in _iter_reorder_chunks(bits, planes[-1].zeros):
                values[chunk].take(indices, out=buffer[target], mode="clip")
            values, buffer = buffer, values
        return cls(planes)

    def to_array(self) -> np.ndarray:
        """Decode all values by inverting each plane's permutation, from the last plane to the first."""
        values = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        buffer = np.empty_like(values)
        for shift, plane in enumerate(reversed(self.planes)):
            values[plane.zeros :] |= 1 << shift
            for chunk, indices, target in _iter_reorder_chunks(
                plane.unpack(), plane.zeros
            ):
                buffer[chunk][indices] = values[target]
            values, buffer = buffer, values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = values << 1 | bits
            positions = plane.follow(positions, bits)
        return values

    def _final_range(self, value: int) -> np.ndarray:
        """Return the [start, end) range that holds all occurrences of `value` after the last permutation."""
        bounds = np.array([0, self.length if 0 <= value < 2 ** len(self.planes) else 0])
        for level, plane in enumerate(self.planes, start=1):
            bounds = plane.follow(bounds, value >> (len(self.planes) - level) & 1)
        return bounds

    def count(self, value: int) -> int:
        start, end = self._final_range(value)
        return int(end - start)

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of `value` in ascending order."""
        positions = np.arange(*self._final_range(value))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions
