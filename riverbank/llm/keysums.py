"""Sums by key over many chunks of data, given back to each chunk in the order of its own keys.

Each chunk sends its distinct keys in sorted order, cut into ranges of the key space. One task per range adds up the
counts of equal keys and answers by position, so no key travels back. Keys travel as compressed steps from one to the next,
at under four bytes a key. A key that every chunk has costs each of them one entry, however frequent it is within them.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riverbank.llm.tables import open_uri
from riverbank.streaming.workdir import work_dir

#: Keys that one task adds up, about.
RANGE_KEYS = 2_000_000


def packed(values: np.ndarray) -> bytes:
    """An array's length and its compressed bytes, the first byte of every item first."""
    planes = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(values.size, values.itemsize).T.tobytes()
    return values.size.to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = pa.decompress(data[8:], decompressed_size=size * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, size).T).reshape(-1).view(dtype)


def packed_counts(counts: np.ndarray) -> bytes:
    """Counts with a row for each kind (8 at most). A byte joins the same bits of all kinds, as these go together."""
    bits, planes, rest = 8 // len(counts), [], counts.astype(np.int64)
    while rest.any():
        planes.append(sum((row & ((1 << bits) - 1)) << (bits * i) for i, row in enumerate(rest)).astype(np.uint8))
        rest >>= bits
    return np.array([*counts.shape, len(planes)], np.int64).tobytes() + packed(np.concatenate([np.zeros(0, np.uint8), *planes]))


def unpacked_counts(data: bytes) -> np.ndarray:
    kinds, size, planes = np.frombuffer(data[:24], np.int64).tolist()
    bits, counts = 8 // kinds, np.zeros((kinds, size), np.int64)
    for n, plane in enumerate(unpacked(data[24:], np.uint8).reshape(planes, size)):
        for i, row in enumerate(counts):
            row |= ((plane >> (bits * i)) & ((1 << bits) - 1)).astype(np.int64) << (bits * n)
    return counts


def sent(chunk: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """Rows that carry a chunk's distinct keys with their counts (one row of ``counts`` for each kind)."""
    order = np.argsort(keys)
    keys = keys[order]
    part = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    bounds = np.append(np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))), len(keys)) if len(keys) else []
    for a, b in zip(bounds[:-1], bounds[1:]):
        steps = np.diff(keys[a:b] >> np.uint64(16), prepend=np.uint64(0))
        yield pa.RecordBatch.from_pydict({"range": [int(part[a])], "chunk": [chunk], "keys": [packed(steps)], "counts": [packed_counts(counts[:, order[a:b]])]})


def _totals(rows: pa.Table) -> pa.Table:
    keys = [np.cumsum(unpacked(x.as_py(), np.uint64)) for x in rows["keys"]]
    counts = np.concatenate([unpacked_counts(x.as_py()) for x in rows["counts"]], axis=1)
    _, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.zeros((len(counts) + 1, len(at)), np.int64)
    for total, count in zip(totals, counts):
        total[:] = np.bincount(at, count)[at]
    totals[-1, first] = totals[0:-1, first].any(axis=0)
    ends = np.cumsum([len(k) for k in keys])
    answers = [packed_counts(totals[:, end - len(k) : end]) for k, end in zip(keys, ends)]
    return pa.table({"range": rows["range"], "chunk": rows["chunk"], "totals": pa.array(answers, pa.binary())})


def stored_by_chunk(spark: SparkSession, rows: DataFrame, label: str) -> str:
    """Write rows to a folder for each chunk, from which tasks read them with ``of_chunk``."""
    path = work_dir(spark, label)
    rows.repartition("chunk").write.partitionBy("chunk").parquet(path)
    return path


def of_chunk(folder: str, chunk: int) -> pa.Table | None:
    files, path = open_uri(f"{folder}/chunk={chunk}")
    if files.get_file_info(path).type == pyarrow.fs.FileType.NotFound:
        return None
    return pq.read_table(path, filesystem=files, partitioning=None)


def add_up(spark: SparkSession, chunks: DataFrame, send: Callable, label: str) -> str:
    """Add up the counts that ``send`` makes of ``chunks`` (by ``sent``); the folder that holds each chunk's totals."""
    rows = chunks.mapInArrow(send, "range long, chunk long, keys binary, counts binary")
    return stored_by_chunk(spark, rows.groupBy("range").applyInArrow(_totals, "range long, chunk long, totals binary"), label)


def totals(folder: str, chunk: int, keys: np.ndarray, kinds: int) -> np.ndarray:
    """The sums of a chunk's keys, a row for each of the kinds of counts, and one that marks each key with any in one chunk only."""
    out = np.zeros((kinds + 1, len(keys)), np.int64)
    found = of_chunk(folder, chunk)
    if found is not None:
        parts = [unpacked_counts(x.as_py()) for x in found.sort_by("range")["totals"]]
        out[:, np.argsort(keys)] = np.concatenate(parts, axis=1)
    return out
