"""A wavelet matrix: a sequence of integers as bit planes that answer questions without being unpacked as a whole.

Plane by plane, from the highest bit to the lowest, the sequence is split in a stable way into the values with a 0 and
those with a 1. Ranks on the planes then lead to the value at a place, to the number of times that a value occurs and
to the place of its nth occurrence. Planes are stored in compressed blocks with a directory of offsets and ranks, so
each of these questions reads one or two blocks a plane.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bits of a plane in one compressed block.
BLOCK = 1 << 16
CODEC = "zstd"


def _dtype(planes: int) -> type:
    return np.uint16 if planes <= 16 else np.uint32


def _split(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the zeros and of the ones. On mixed bits, NumPy moves values by places much faster than by a mask."""
    return np.flatnonzero(~bits), np.flatnonzero(bits)


def pack(values: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The compressed blocks of all planes, their ends and the ones in each, as (planes, blocks) arrays."""
    codec, data, ends, ones, at = pa.Codec(CODEC), [], [], [], 0
    planes = max(int(values.max(initial=0)).bit_length(), 1)
    values = values.astype(_dtype(planes))
    for plane in reversed(range(planes)):
        bits = (values >> plane) & 1 == 1
        for start in range(0, len(values), BLOCK):
            part = bits[start : start + BLOCK]
            block = codec.compress(np.packbits(part), asbytes=True)
            at += len(block)
            data.append(block)
            ends.append(at)
            ones.append(int(np.count_nonzero(part)))
        values = np.concatenate([values.take(places) for places in _split(bits)])
    return b"".join(data), np.array(ends, np.int64).reshape(planes, -1), np.array(ones, np.int64).reshape(planes, -1)


class WaveletMatrix:
    """Reads what :func:`pack` wrote; ``read_at(length, offset)`` gives bytes of the block data."""

    def __init__(self, size: int, ends: np.ndarray, ones: np.ndarray, read_at):
        self.size, self.ends, self.read_at = size, ends, read_at
        self.ranks = np.concatenate((np.zeros((len(ones), 1), np.int64), np.cumsum(ones, axis=1)), axis=1)
        self.zeros = size - self.ranks[:, -1]
        self.block = lru_cache(maxsize=256)(self._block)

    def _unpacked(self, data: bytes, count: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(pa.Codec(CODEC).decompress(data, -(-count // 8)), np.uint8), count=count).view(bool)

    def _block(self, plane: int, number: int) -> np.ndarray:
        place = plane * self.ends.shape[1] + number
        start = int(self.ends.flat[place - 1]) if place else 0
        return self._unpacked(self.read_at(int(self.ends.flat[place]) - start, start), min(BLOCK, self.size - number * BLOCK))

    def _rank(self, plane: int, place: int) -> int:
        """The ones before ``place``."""
        number, rest = divmod(place, BLOCK)
        return int(self.ranks[plane, number]) + (int(np.count_nonzero(self.block(plane, number)[:rest])) if rest else 0)

    def _select(self, plane: int, bit: int, nth: int) -> int:
        """The place of the ``nth`` bit of this kind, from 0."""
        before = self.ranks[plane] if bit else np.minimum(np.arange(self.ranks.shape[1]) * BLOCK, self.size) - self.ranks[plane]
        number = int(np.searchsorted(before, nth, side="right")) - 1
        return number * BLOCK + int(np.flatnonzero(self.block(plane, number) == bool(bit))[nth - before[number]])

    def _step(self, plane: int, bit: int, place: int) -> int:
        """Where the values from ``place`` on that have this bit begin in the next plane."""
        ones = self._rank(plane, place)
        return int(self.zeros[plane]) + ones if bit else place - ones

    def __getitem__(self, place: int) -> int:
        """The value at ``place``."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        value = 0
        for plane in range(len(self.ends)):
            bit = int(self.block(plane, place // BLOCK)[place % BLOCK])
            value, place = 2 * value + bit, self._step(plane, bit, place)
        return value

    def _bits(self, value: int) -> list[int]:
        return [value >> plane & 1 for plane in reversed(range(len(self.ends)))]

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """The range that the occurrences of ``value`` before ``end`` take behind the last plane."""
        low, high = 0, end
        if value < 0 or value >> len(self.ends):
            return 0, 0
        for plane, bit in enumerate(self._bits(value)):
            low, high = self._step(plane, bit, low), self._step(plane, bit, high)
        return low, high

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs, or occurs before the place ``end``."""
        low, high = self._range(value, self.size if end is None else end)
        return high - low

    def place(self, value: int, nth: int) -> int:
        """The place of the ``nth`` occurrence of ``value``, from 0."""
        low, high = self._range(value, self.size)
        if not 0 <= nth < high - low:
            raise IndexError(nth)
        at = low + nth
        for plane, bit in reversed(list(enumerate(self._bits(value)))):
            at = self._select(plane, bit, at - int(self.zeros[plane]) if bit else at)
        return at

    def values(self) -> np.ndarray:
        """The whole sequence, by undoing the splits from the last plane to the first."""
        found = np.zeros(self.size, _dtype(len(self.ends)))
        if not self.size:
            return found.astype(np.uint32)
        data = self.read_at(int(self.ends[-1, -1]), 0)
        for plane in reversed(range(len(self.ends))):
            first = plane * self.ends.shape[1]
            edges = [int(self.ends.flat[first - 1]) if first else 0, *map(int, self.ends[plane])]
            bits = np.concatenate([self._unpacked(data[a:b], min(BLOCK, self.size - i * BLOCK)) for i, (a, b) in enumerate(zip(edges, edges[1:]))])
            before, (zeros, ones) = np.empty_like(found), _split(bits)
            before[zeros] = found[: self.zeros[plane]]
            before[ones] = found[self.zeros[plane] :] | found.dtype.type(1 << (len(self.ends) - 1 - plane))
            found = before
        return found.astype(np.uint32)
