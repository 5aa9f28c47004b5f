"""Wavelet matrix for a single shard (Claude, Navarro and Ordóñez, 2015).

Plane 0 holds the most significant bit of every value. The values are then stably partitioned, zeros first, and the next
plane holds their next bit in that order. Rank maps a position to the next plane, and select maps it back.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_SELECT_BATCH_SIZE = 1 << 13
_PARTITION_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class BitPlane:
    """Bit vector in 512-bit blocks, with a rank directory of the set bits before each block (1/16 space overhead)."""

    blocks: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, flags: np.ndarray) -> "BitPlane":
        """Build a plane from boolean flags. At least one padding bit is added so the end position can be ranked."""
        packed = np.zeros((len(flags) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: -(-len(flags) // 8)] = np.packbits(flags, bitorder="little")
        blocks = packed.view("<u8").reshape(-1, _WORDS_PER_BLOCK)
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (np.cumsum(popcounts) - popcounts).astype("<u4"))

    @classmethod
    def from_bytes(cls, bits: bytes, directory: bytes) -> "BitPlane":
        """Deserialize a plane from the output of :meth:`to_bytes`."""
        return cls(
            np.frombuffer(bits, "<u8").reshape(-1, _WORDS_PER_BLOCK),
            np.frombuffer(directory, "<u4"),
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize the plane as little-endian ``bits`` and ``directory`` buffers."""
        return {"bits": self.blocks.tobytes(), "directory": self.directory.tobytes()}

    def flags(self, size: int) -> np.ndarray:
        """Return the first ``size`` bits as a boolean array."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_idx, offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        ).astype(np.uint64)
        popcounts = np.bitwise_count(self.blocks[block_idx] << (64 - prefix_lengths))
        return self.directory[block_idx] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = self.directory.astype(np.int64)
        block_ranks = (
            block_ranks
            if bit
            else _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        )
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        matches = (
            np.unpackbits(
                self.blocks[block_idx].view(np.uint8), axis=1, bitorder="little"
            )
            == bit
        )
        is_before_target = (
            np.cumsum(matches, axis=1, dtype=np.int16)
            <= (ranks - block_ranks[block_idx])[:, None]
        )
        return block_idx * _BLOCK_BITS + is_before_target.sum(axis=1)


def _stable_partition_steps(
    flags: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield a stable partition in CPU-cache-sized steps of (input slice, indices within it, output slice)."""
    offsets = [0, len(flags) - np.count_nonzero(flags)]
    for start in range(0, len(flags), _PARTITION_BATCH_SIZE):
        batch = slice(start, start + _PARTITION_BATCH_SIZE)
        for bit, indices in enumerate(
            map(np.flatnonzero, (~flags[batch], flags[batch]))
        ):
            yield batch, indices, slice(offsets[bit], offsets[bit] + len(indices))
            offsets[bit] += len(indices)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``size`` unsigned integers. An access, count or lookup takes one step per plane."""

    size: int
    planes: list[BitPlane]

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from the values, with one plane per bit of the maximum value."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        buffer = np.empty_like(values)
        for shift in reversed(range(max_value.bit_length())):
            flags = np.bitwise_and(values, 1 << shift, out=buffer) != 0
            planes.append(BitPlane.of(flags))
            for batch, indices, target in _stable_partition_steps(flags):
                buffer[target] = values[batch].take(indices)
            values, buffer = buffer, values
        return cls(len(values), planes)

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable partitions, starting from the last plane."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        buffer = np.empty_like(values)
        for shift, plane in enumerate(reversed(self.planes)):
            values[self._zeros(plane) :] |= 1 << shift
            for batch, indices, source in _stable_partition_steps(
                plane.flags(self.size)
            ):
                buffer[batch][indices] = values[source]
            values, buffer = buffer, values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            values = values << 1 | bits
            positions = self._down(plane, bits, positions)
        return values

    def count(self, value: int, bounds: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``value`` between each consecutive pair of the ascending ``bounds``."""
        return np.diff(self._follow(value, bounds))

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        first, end = self._follow(value, np.array([0, self.size]))
        matches = [np.zeros(0, np.int64)]
        for start in range(first, end, _SELECT_BATCH_SIZE):
            positions = np.arange(start, min(start + _SELECT_BATCH_SIZE, end))
            for shift, plane in enumerate(reversed(self.planes)):
                bit = value >> shift & 1
                positions = plane.select(bit, positions - bit * self._zeros(plane))
            matches.append(positions)
        return np.concatenate(matches)

    def find(self, pattern: Sequence[int]) -> np.ndarray:
        """Return the ascending start positions of ``pattern`` by locating its rarest value and verifying the rest."""
        full_range = np.array([0, self.size])
        rarest_offset, *other_offsets = sorted(
            range(len(pattern)),
            key=lambda offset: self.count(pattern[offset], full_range)[0],
        )
        candidates = self.occurrences(pattern[rarest_offset]) - rarest_offset
        candidates = candidates[
            (candidates >= 0) & (candidates + len(pattern) <= self.size)
        ]
        matches = []
        for starts in np.array_split(
            candidates, len(candidates) // _SELECT_BATCH_SIZE + 1
        ):
            for offset in other_offsets:
                starts = starts[self.access(starts + offset) == pattern[offset]]
            matches.append(starts)
        return np.concatenate(matches)

    def _follow(self, value: int, positions: np.ndarray) -> np.ndarray:
        """Map positions through all planes into the contiguous range that holds the occurrences of ``value``."""
        if value >> len(self.planes):
            return np.zeros_like(positions)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = self._down(plane, value >> shift & 1, positions)
        return positions

    def _down(
        self, plane: BitPlane, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ranks, positions - ranks)

    def _zeros(self, plane: BitPlane) -> int:
        return self.size - plane.rank(np.array([self.size]))[0]
