"""Encoding of text columns by their distinct chunks, for word-level vocabularies that lower-case all text.

No token of such a vocabulary crosses a space or the border between a word and the sign after it. So a text's ids are
those of its chunks. Arrow cuts many texts at once, and each distinct chunk is encoded once.
"""

from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Encoded chunks that a task remembers before it starts afresh, and chunks that are encoded at once.
REMEMBERED, AT_ONCE = 1_000_000, 20_000
#: Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 23
#: Special tokens begin with this; they are found before lower-casing, so texts with it are cut at spaces only.
MARKER = "<|"


def text_slices(column: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of bounded size, nulls as empty texts."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + SLICE_BYTES)), first + 1)
        yield pc.fill_null(column.slice(first, last - first), "")
        first = last


def split_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The chunks of all texts, and the bounds of each text among them."""
    spaced = pc.replace_substring(texts, "\n", " ")
    words = pc.replace_substring_regex(pc.ascii_lower(spaced), "([a-zß-öø-ÿ])([.,;:!?]+ )", r"\1 \2")
    chunks = pc.split_pattern(pc.if_else(pc.match_substring(texts, MARKER), spaced, words), " ")
    return chunks.flatten().dictionary_encode(), np.concatenate(([0], np.cumsum(pc.list_value_length(chunks).to_numpy())))


def plain_word(chunk: str) -> str | None:
    """A chunk that is one word of Latin letters, in lower case; nothing else of it changes when it is normalised and split."""
    word = chunk.lower()
    return word if word.isalpha() and max(word) < "\u0250" else None


def taken(bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the items of the given rows lie, row after row, and the new bounds of the rows."""
    sizes = (bounds[1:] - bounds[:-1])[rows]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return np.repeat(bounds[rows] - ends[:-1], sizes) + np.arange(ends[-1]), ends


class ChunkEncoder:
    """Encodes texts with ``encode``, which gives the ids of each of a list of chunks."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode_chunks = encode
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        parts, sizes = [self.ids], []
        for first in range(0, len(chunks), AT_ONCE):
            found = self.encode_chunks(chunks[first : first + AT_ONCE])
            parts.append(np.fromiter(chain.from_iterable(found), np.uint32))
            sizes += map(len, found)
        self.numbers.update(zip(chunks, range(len(self.numbers), len(self.numbers) + len(chunks))))
        self.ids, self.bounds = np.concatenate(parts), np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(sizes, dtype=np.int64)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice of texts in one array, and the bounds of each text in it."""
        chunks, bounds = split_chunks(texts)
        words = chunks.dictionary.to_pylist()
        if len(self.numbers) > REMEMBERED:
            self._forget()
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(numbers < 0)
        numbers[new] = np.arange(len(new)) + len(self.numbers)
        self._learn([words[i] for i in new.tolist()])
        at, ends = taken(self.bounds, numbers[chunks.indices.to_numpy()])
        return self.ids[at], ends[bounds]
