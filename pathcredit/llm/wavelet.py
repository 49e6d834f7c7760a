"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) over one shard of token ids.

Plane 0 holds the most significant bit of every id. Each later plane holds the next bit, after the
ids are stably partitioned by the previous bit, zeros first. A rank query maps an id's position in
one plane to its position in the next, so queries need no decoding.
"""

from functools import cached_property

import numpy as np

# The rank index stores one cumulative popcount per block of this size.
_BLOCK_BYTES = 64
_BLOCK_BITS = 8 * _BLOCK_BYTES
_POSITION_BATCH_SIZE = 1 << 14


class BitPlane:
    """A packed bit vector, padded to whole blocks, that supports rank and select queries."""

    def __init__(self, packed: np.ndarray, length: int):
        self.blocks = packed.reshape(-1, _BLOCK_BYTES)
        self.length = length

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Build a bit plane from a boolean array."""
        packed = np.packbits(bits)
        padded_size = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BYTES
        return cls(np.pad(packed, (0, padded_size - len(packed))), len(bits))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        popcounts = np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64)
        return np.concatenate([[0], np.cumsum(popcounts)])

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before[-1])

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(self.blocks, count=self.length).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self.blocks.ravel()[positions >> 3] >> (7 - (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = (bit_offsets[:, None] - 8 * np.arange(_BLOCK_BYTES)).clip(0, 8)
        popcounts = np.bitwise_count(self.blocks[block] & 0xFF00 >> mask_widths).sum(
            axis=1, dtype=np.int64
        )
        return self._ones_before[block] + popcounts

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each 0-based k in ``ranks``."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        matches = np.flatnonzero(np.unpackbits(self.blocks[unique_blocks]) == bit)
        first_match = np.searchsorted(matches, _BLOCK_BITS * inverse)
        return (
            _BLOCK_BITS * block
            + matches[first_match + ranks - block_ranks[block]] % _BLOCK_BITS
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the next plane, given the ids' ``bits`` in this plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    """A sequence of non-negative integers stored as bit planes, most significant first."""

    def __init__(self, planes: list[BitPlane]):
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & 1 << shift) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Return all ids in their original order, inverting the partitions from the last plane up."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits, partitioned = plane.unpack(), ids
            ids = np.empty_like(partitioned)
            ids[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            ids[np.flatnonzero(bits)] = partitioned[plane.zeros :] | 1 << shift
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for start in range(0, len(positions), _POSITION_BATCH_SIZE):
            batch = slice(start, start + _POSITION_BATCH_SIZE)
            plane_positions = positions[batch]
            for plane in self.planes:
                bits = plane.get(plane_positions)
                ids[batch] = ids[batch] << 1 | bits
                plane_positions = plane.descend(plane_positions, bits)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, end)``."""
        low, high = self._bottom_range(
            token, start, self.length if end is None else end
        )
        return int(high - low)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        positions = np.arange(*self._bottom_range(token, 0, self.length))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _bottom_range(self, token: int, start: int, end: int) -> np.ndarray:
        """Map ``[start, end)`` to the contiguous range of ``token`` after the final partition."""
        if not 0 <= token < 2 ** len(self.planes):
            return np.zeros(2, np.int64)
        bounds = np.array([start, end])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(bounds, token >> shift & 1)
        return bounds
