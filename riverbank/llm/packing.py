"""Packing of tokenised documents into sequences of a fixed length with little padding.

A document longer than a sequence is cut into full pieces and a rest. Pieces are packed by their length histogram,
not one by one: from the longest length to the shortest, all pieces of a length go to the emptiest packs that have
room, and identical packs are kept as one pattern with a count. The histogram has at most as many entries as a
sequence has places, so this step is small for any number of documents. Each piece then finds its pack by its rank
among the pieces of its length.
"""

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbank.llm.tables import saved, shuffle_partitions

#: Splits text before byte-level encoding, as the vocabulary was made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0


@lru_cache(maxsize=1)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level vocabulary in the tokenizers library's file format, kept for a worker's next tasks."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {token: i for token, i in ranks.items() if i not in special.values()}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Packing patterns (piece lengths, count) that place ``histogram`` (length: count) into packs of ``size``."""
    packs: dict[int, list[tuple[tuple, int]]] = defaultdict(list)  # by fill
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            fill = min((f for f, found in packs.items() if found and f + length <= size), default=None)
            if fill is None:
                each = size // length
                if full := left // each:
                    packs[each * length].append((((length, each),), full))
                if rest := left % each:
                    packs[rest * length].append((((length, rest),), 1))
                break
            pattern, count = packs[fill].pop()
            used = min(count, left)
            if count > used:
                packs[fill].append((pattern, count - used))
            packs[fill + length].append(((*pattern, (length, 1)), used))
            left -= used
    return [([n for n, times in pattern for _ in range(times)], count) for fill in sorted(packs, reverse=True) for pattern, count in packs[fill]]


def _pieces(file_name: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import SparkFiles

        encoder = byte_encoding(SparkFiles.get(file_name))
        names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
        for batch in batches:
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for i, text in enumerate(batch["text"]):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                for start in range(0, len(ids), size):
                    part = ids[start : start + size]
                    rows.append(i)
                    starts.append(start)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part.tobytes()))
                    totals.append(len(ids))
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))], names)

    return run


def _slots(patterns: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """Of each length, in rank order: first rank, first sequence, offset and fill of the places that take it."""
    slots, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for lengths, count in patterns:
        offset, fill = 0, sum(lengths)
        for length in lengths:
            slots[length].append((ranks[length], sequence, offset, fill))
            ranks[length] += count
            offset += length
        sequence += count
    return {length: np.array(found, dtype=np.int64) for length, found in slots.items()}


def _placed(slots, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            place = np.zeros((len(ranks), 3), dtype=np.int64)
            for length in np.unique(lengths):
                rows, table = np.flatnonzero(lengths == length), slots.value[length]
                found = table[np.searchsorted(table[:, 0], ranks[rows], side="right") - 1]
                fill = found[:, 3]
                padded = np.where(fill & (fill - 1) == 0, fill, size)
                place[rows] = np.stack((found[:, 1] + ranks[rows] - found[:, 0], found[:, 2], padded), axis=1)
            kept = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *(pa.array(x) for x in place.T)], [*kept, "sequence_id", "offset", "sequence_tokens"])

    return run


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary: str, size: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise every text, end it with id 0 and pack all of it into sequences of ``size`` tokens.

    Returns one row per piece: ``id_column``, start (the document's ids before it), length, ids_crc32 (of its ids as
    little-endian 32-bit integers), doc_tokens, sequence_id, offset in the sequence, and sequence_tokens, the
    sequence's length with padding. A sequence filled to a power of two needs none. A null or empty text is the end
    id alone. ``vocabulary`` is the path of a byte-level tokenizers file; executors get it from Spark.
    """
    spark.sparkContext.addFile(vocabulary)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = rows.mapInArrow(_pieces(vocabulary.rsplit("/", 1)[-1], size), schema)
    # ranks are counted within hashed parts of each length, so that one very common length is no single task's work
    part = F.pmod(F.xxhash64("id", "start"), F.lit(shuffle_partitions(spark))).cast("int")
    pieces = saved(spark, pieces.withColumn("part", part), "pieces")
    counts = saved(spark, pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(_slots(shortest_pack_first(histogram, size)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "start", "ids_crc32")) - 1
    kept = ["id", "start", "length", "ids_crc32", "doc_tokens"]
    ranked = pieces.withColumn("within", within).join(counts.select("length", "part", before.alias("before")), ["length", "part"])
    ranked = ranked.select(*kept, (F.col("before") + F.col("within")).alias("rank"))
    return ranked.mapInArrow(_placed(slots, size), schema + ", sequence_id long, offset long, sequence_tokens long").withColumnRenamed("id", id_column)
