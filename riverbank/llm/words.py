"""Words and word n-grams of Arrow text columns as 64-bit hashes, computed with NumPy over whole batches.

A word is a maximal run of characters other than space and the control characters tab to carriage return.
A-Z are lower-cased; all other characters stay as they are. Hashing whole batches keeps the cost at a few
nanoseconds per byte, so a job can afford to hash a text again instead of storing its hashes.
"""

import numpy as np
import pyarrow as pa

#: Text is worked on in slices of about this many bytes, which bounds memory; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def grow(cls, n: int) -> None:
        if len(cls.up) >= n:
            return
        n = max(n, SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(n, base, dtype=np.uint64)
            factors[0] = 1
            setattr(cls, name, np.multiply.accumulate(factors))


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and its row offsets; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string()).cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray):
    """Row ranges (first, last exclusive) of about SLICE_BYTES of text each."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the given rows in order, and where each row's words start and end.

    With ``longest``, only that many bytes of each word count.
    """
    base = offsets[0]
    data, bounds = data[base : offsets[-1]], (offsets - base).astype(np.int64)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    _Powers.grow(len(data) + 1)
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(bounds))
    starts[bounds[full]] = inside[bounds[full]]
    ends[bounds[full + 1] - 1] = inside[bounds[full + 1] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if longest:
        ends = np.minimum(ends, starts + longest)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _Powers.up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts]), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and the rows' bounds.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate(([0], np.cumsum(made)))
    first = np.repeat(bounds[:-1] - out_bounds[:-1], made) + np.arange(out_bounds[-1])
    length = np.repeat(np.minimum(counts, size), made)
    out = np.full(len(first), np.uint64(size), dtype=np.uint64)
    for j in range(size):
        whole = length > j
        if whole.all():
            out += words[first + j] * factors[j]
        else:
            out[whole] += words[first[whole] + j] * factors[j]
            out[~whole] += factors[j]
    return mix(out), out_bounds


def distinct_sorted(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values sorted and without repeats, and the rows' new bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]
