"""Tokenised documents in binary files that can be searched without being unpacked.

Documents are ordered by id and dealt to files of bounded size. A file holds the ids of its documents as a wavelet
matrix, and a table of its documents. Any token can be read, counted and looked up by place from the compressed file.
"""

import json
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riverbank.llm.chunks import ChunkEncoder, plain_word, text_slices
from riverbank.llm.tables import open_uri, saved, shuffle_partitions
from riverbank.llm.wavelet import WaveletMatrix, pack

#: Tokens of a file, about: a document is never split.
FILE_TOKENS = 1 << 21
INDEX = "part int, file string, start long, n_documents long, n_tokens long"
#: The last bytes of a file: the length of its header, and a mark.
_TAIL = struct.Struct("<q8s")
_MARK = b"TOKENS01"


def file_bytes(documents: pa.Table, ids: np.ndarray) -> bytes:
    """A token file: bit planes, their directory, the table of documents, and a header at the end."""
    planes, ends, ones = pack(ids)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(documents)
    parts = [planes, ends.astype("<i8").tobytes(), ones.astype("<i8").tobytes(), sink.getvalue().to_pybytes()]
    header = json.dumps({"tokens": len(ids), "planes": len(ends), "parts": [len(p) for p in parts]}).encode()
    return b"".join([*parts, header, _TAIL.pack(len(header), _MARK)])


class TokenFile:
    """An open token file: ``documents`` (id and n_tokens, in order) and ``tokens``, a :class:`WaveletMatrix`."""

    def __init__(self, file: pa.NativeFile):
        end = file.size() - _TAIL.size
        length, mark = _TAIL.unpack(file.read_at(_TAIL.size, end))
        if mark != _MARK:
            raise ValueError("not a token file")
        header = json.loads(file.read_at(length, end - length))
        starts = np.cumsum([0, *header["parts"]]).tolist()
        ends, ones, documents = (file.read_at(n, start) for start, n in zip(starts[1:], header["parts"][1:]))
        directory = [np.frombuffer(x, "<i8").reshape(header["planes"], -1) for x in (ends, ones)]
        self.documents = pa.ipc.open_stream(documents).read_all()
        self.tokens = WaveletMatrix(header["tokens"], *directory, file.read_at)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> ChunkEncoder:
    """The encoder of a word-level tokenizers file, kept for a worker's next tasks."""
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    plain = Tokenizer(library.model)
    plain.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    tokenize = library.model.tokenize

    def encode(chunks: list[str]) -> list[list[int]]:
        found, words = [[]] * len(chunks), [plain_word(c) for c in chunks]
        accented, others = [], []
        for i, word in enumerate(words):
            if not word:
                others.append(i)
            elif word.isascii():  # reads the same in bytes, so the model takes it as it is
                found[i] = [token.id for token in tokenize(word)]
            else:
                accented.append(i)
        for tokenizer, texts, rows in ((plain, words, accented), (library, chunks, others)):
            for i, x in zip(rows, tokenizer.encode_batch_fast([texts[i] for i in rows], add_special_tokens=False)):
                found[i] = x.ids
        return found

    return ChunkEncoder(encode)


def _encoded(batches: Iterable[pa.RecordBatch], encoder: ChunkEncoder, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Of each slice of texts: the ids of their documents, all tokens with the end ids, and the bounds of each text among them."""
    for batch in batches:
        first = 0
        for texts in text_slices(batch["text"]):
            ids, bounds = encoder.encode(texts)
            yield batch["id"].slice(first, len(texts)), np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            first += len(texts)


def _files(encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]) -> Iterator[tuple[list[pa.RecordBatch], np.ndarray]]:
    """The documents and tokens of each file: as many whole documents as FILE_TOKENS holds, one at least."""
    documents, pieces, held = [], [], 0
    for names, ids, bounds in encoded:
        first = 0
        while first < len(names):
            last = int(np.searchsorted(bounds, bounds[first] + FILE_TOKENS - held, side="right")) - 1
            if not pieces:
                last = max(last, first + 1)
            if last > first:
                sizes = pa.array(np.diff(bounds[first : last + 1]))
                documents.append(pa.RecordBatch.from_arrays([names.slice(first, last - first), sizes], ["id", "n_tokens"]))
                pieces.append(ids[bounds[first] : bounds[last]])
                held += len(pieces[-1])
                first = last
            if first < len(names):
                yield documents, np.concatenate(pieces)
                documents, pieces, held = [], [], 0
    if pieces:
        yield documents, np.concatenate(pieces)


def _written(file_name: str, folder: str, end_id: int):
    def store(documents: list[pa.RecordBatch], ids: np.ndarray) -> tuple[str, int, int]:
        # a task that runs again writes files of its own; the index names only those of the attempt that counted
        uri, table = f"{folder}/{uuid.uuid4().hex}.tokens", pa.Table.from_batches(documents)
        system, path = open_uri(uri)
        system.create_dir(path.rsplit("/", 1)[0])
        with system.open_output_stream(path, compression=None) as out:
            out.write(file_bytes(table, ids))
        return uri, len(table), len(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import SparkFiles, TaskContext

        encoder, part, start = word_encoder(SparkFiles.get(file_name)), TaskContext.get().partitionId(), 0
        for documents, ids in _files(_encoded(batches, encoder, end_id)):
            uri, count, tokens = store(documents, ids)
            row = {"part": part, "file": uri, "start": start, "n_documents": count, "n_tokens": tokens}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("file", pa.string()), *((k, pa.int64()) for k in ("start", "n_documents", "n_tokens"))]))
            start += tokens

    return run


def write_token_files(
    spark: SparkSession, docs: DataFrame, vocabulary: str, folder: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write all ids under ``folder`` in ascending order of the ids of documents.

    Returns the index, written first: one row per file with its place in order (``start``, the tokens before it),
    n_documents and n_tokens. A null text is empty and holds the end id alone. Rows without an id come first; rows
    that repeat an id lie next to each other, ordered by text. ``vocabulary`` is the path of a word-level tokenizers
    file; executors get it from Spark. Other columns are ignored.
    """
    spark.sparkContext.addFile(vocabulary)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange(shuffle_partitions(spark), "id").sortWithinPartitions("id", "text")
    index = saved(spark, ordered.mapInArrow(_written(vocabulary.rsplit("/", 1)[-1], folder, end_id), INDEX), "token-files")
    # one row per range of ids, so this running total is small whatever the number of files
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return index.join(before, "part").select("file", (F.col("start") + F.col("before")).alias("start"), "n_documents", "n_tokens")


def _opened(uri: str) -> TokenFile:
    system, path = open_uri(uri)
    return TokenFile(system.open_input_file(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            file = _opened(row["file"])
            ids, first = file.tokens.values().astype("<u4", copy=False), 0
            for documents in file.documents.to_batches(max_chunksize=1000):
                sizes = documents["n_tokens"].to_numpy()
                starts = first + np.cumsum(sizes) - sizes
                found = pa.array([ids[a : a + n].tobytes() for a, n in zip(starts, sizes)], pa.binary())
                yield pa.RecordBatch.from_arrays([documents["id"], pa.array(row["start"] + starts), documents["n_tokens"], found], ["id", "start", "n_tokens", "ids"])
                first += int(sizes.sum())


def read_token_files(spark: SparkSession, index: DataFrame, id_type: str = "long", id_column: str = "doc_id") -> DataFrame:
    """All documents of the indexed files: ``id_column``, start (the ids of all documents before it), n_tokens and ids.

    ``ids`` is binary, four bytes an id, lowest byte first.
    """
    files = index.select("file", "start").repartition(shuffle_partitions(spark), "file")
    return files.mapInArrow(_documents, f"id {id_type}, start long, n_tokens long, ids binary").withColumnRenamed("id", id_column)


def _places(wanted: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = _opened(row["file"]).tokens
                for value in wanted:
                    count = tokens.count(value)
                    for first in range(0, count, 10_000):
                        found = [row["start"] + tokens.place(value, n) for n in range(first, min(first + 10_000, count))]
                        yield pa.RecordBatch.from_arrays([pa.array([value] * len(found), pa.int64()), pa.array(found, pa.int64())], ["token", "place"])

    return run


def _counts(wanted: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file"].to_pylist():
                tokens = _opened(uri).tokens
                yield pa.RecordBatch.from_arrays([pa.array(wanted, pa.int64()), pa.array([tokens.count(v) for v in wanted], pa.int64())], ["token", "n"])

    return run


def count_tokens(spark: SparkSession, index: DataFrame, tokens: Iterable[int]) -> DataFrame:
    """How often each of ``tokens`` occurs in the indexed files: token and n."""
    files = index.select("file").repartition(shuffle_partitions(spark), "file")
    return files.mapInArrow(_counts([*tokens]), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def find_tokens(spark: SparkSession, index: DataFrame, tokens: Iterable[int]) -> DataFrame:
    """Every place of each of ``tokens`` among all ids of the indexed files: token and place."""
    files = index.select("file", "start").repartition(shuffle_partitions(spark), "file")
    return files.mapInArrow(_places([*tokens]), "token long, place long")
