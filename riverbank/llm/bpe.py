"""Byte-pair encoding by dynamic programming over the prefixes of each word.

For a given merge list, the encoding of every prefix of a word ends in one particular token. An automaton over the
vocabulary reports all tokens that end at each position. The one whose pairing with the last token of the prefix
before it would survive all merges is that token. Following these back gives the ids of the whole word in linear
time, without running any merges.
"""

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riverbank.llm.chunks import MARKER, ChunkEncoder, plain_word, text_slices

#: Pairs of tokens that a task remembers before it starts afresh.
REMEMBERED = 400_000


class PrefixEncoder:
    """Encodes single words of a vocabulary with an end-of-word suffix, given as the ``model`` of its file."""

    def __init__(self, model: dict):
        self.suffix = model.get("end_of_word_suffix") or ""
        ids = model["vocab"]
        merges = [m if isinstance(m, (list, tuple)) else m.split(" ") for m in model["merges"]]
        self.rank = {(ids[a], ids[b]): n for n, (a, b) in reversed(list(enumerate(merges)))}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        for n, (a, b) in enumerate(merges):
            whole = ids[(a[: -len(self.suffix)] if self.suffix and a.endswith(self.suffix) else a) + b]
            if whole not in self.made:
                self.made[whole], self.parts[whole] = n, (ids[a], ids[b])
        self.paired: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if i in self.made and not self._reachable(i):
                continue
            final = bool(self.suffix) and token.endswith(self.suffix)
            text = self._ended(token[: -len(self.suffix)]) if final else token
            if i in self.made or len(text) == 1:
                self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()

    @staticmethod
    def _ended(text: str) -> str:
        """The text with its last character moved to a range of its own, as the end of a word."""
        return text[:-1] + chr(ord(text[-1]) + 0xF0000)

    def _survives(self, left: int, right: int, limit: float) -> bool:
        """Whether no merge ranked before ``limit`` joins text across the border of two tokens.

        The merges that made both tokens are undone from the last to the first. A pair across the border that
        ranks before the merge just undone would have been joined first.
        """
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            made = self.made.get(left, -1), self.made.get(right, -1)
            if made == (-1, -1):
                return True
            if made[0] > made[1]:
                limit, left = made[0], self.parts[left][1]
            else:  # of equal merges the leftmost comes first
                limit, right = made[1] + 1, self.parts[right][0]

    def _reachable(self, token: int) -> bool:
        """Whether the token's own text encodes to the token."""
        todo = [token]
        while todo:
            made = self.parts.get(token := todo.pop())
            if made:
                if not self._survives(*made, self.made[token]):
                    return False
                todo += made
        return True

    def encode(self, word: str) -> list[int]:
        """Ids of a word given in the vocabulary's characters."""
        text = self._ended(word) if self.suffix else word
        paired, n = self.paired, len(text)
        tokens, starts = [-1] * (n + 1), [0] * (n + 1)
        for end, (size, token) in self.automaton.iter(text):
            end += 1
            if tokens[end] >= 0:
                continue
            start = end - size
            if start:
                before = tokens[start]
                if before < 0:
                    continue
                pair = before, token
                fits = paired.get(pair)
                if fits is None:
                    if len(paired) > REMEMBERED:
                        paired.clear()
                    fits = paired[pair] = self._survives(before, token, float("inf"))
                if not fits:
                    continue
            tokens[end], starts[end] = token, start
        found = []
        while n:
            found.append(tokens[n])
            n = starts[n]
        found.reverse()
        return found


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte, where a byte is no printable character itself."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in shown)}


class WordCodec:
    """Encodes chunks of text word by word, and knows how each id reads when decoded."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        library = Tokenizer.from_file(path)
        self.normalize, self.pre_tokenize = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.encoder = PrefixEncoder(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.markers = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.letters = _byte_letters()
        tokens = {i: t for t, i in (spec["model"]["vocab"] | self.special).items()}
        self.tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])
        self.decimals = pa.array(map(str, range(len(self.tokens))))

    def _words(self, chunk: str) -> list[str]:
        """The chunk's words in the vocabulary's characters."""
        if word := plain_word(chunk):
            return [word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)]
        return [word for word, _ in self.pre_tokenize(self.normalize(chunk))]

    def encode(self, chunks: list[str]) -> list[list[int]]:
        found = []
        for chunk in chunks:
            ids: list[int] = []
            for part in self.markers.split(chunk) if MARKER in chunk else [chunk]:
                if part in self.special:
                    ids.append(self.special[part])
                elif part:
                    for word in self._words(part):
                        ids += self.encoder.encode(word)
            found.append(ids)
        return found


@lru_cache(maxsize=1)
def _codec(path: str) -> tuple[WordCodec, ChunkEncoder]:
    """The codec of a vocabulary file, kept for a worker's next tasks."""
    codec = WordCodec(path)
    return codec, ChunkEncoder(codec.encode)


def _digests(names: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """SHA-256 of each text's ids, written by their names with a space between."""
    joined = pc.binary_join(pa.LargeListArray.from_arrays(bounds, names.take(pa.array(ids))), " ")
    return pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in joined], pa.string())


def _round_trips(file_name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import SparkFiles

        codec, encoder = _codec(SparkFiles.get(file_name))
        for batch in batches:
            first = 0
            for texts in text_slices(batch["text"]):
                ids, bounds = encoder.encode(texts)
                columns = [batch["id"].slice(first, len(texts)), pa.array(np.diff(bounds)), _digests(codec.decimals, ids, bounds), _digests(codec.tokens, ids, bounds)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids_sha256", "decoded_sha256"])
                first += len(texts)

    return run


def encode_and_decode(spark: SparkSession, docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text with the vocabulary file and decode the ids again.

    Returns ``id_column``, n_tokens, ids_sha256 (of the decimal ids joined by a space) and decoded_sha256, one row per
    row. A null text counts as empty and has no tokens. ``vocabulary`` is the path of a tokenizers file with an
    end-of-word suffix; executors get it from Spark.
    """
    spark.sparkContext.addFile(vocabulary)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(_round_trips(vocabulary.rsplit("/", 1)[-1]), schema).withColumnRenamed("id", id_column)
