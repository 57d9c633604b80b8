"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model is fitted to toxic texts and one to ordinary ones. Each discounts its own word-pair and word counts and
backs off to a distribution that both share, built from the number of different words that each word follows. An
expression that is rare in both classes thus gets about the same probability from both. A word that neither model has
seen is judged by how it begins. Texts are coded once, as chunks of word numbers. The chunks add up their counts by key
and get back the totals of the words and word pairs that they hold, so the vocabulary may grow with the corpus. A text
is scored by the log-likelihood ratio per word, over the whole text and in its most toxic stretch, since a few words can
make a long text toxic. A logistic curve fitted on labelled texts that the models did not see turns both into a
probability.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm import keysums
from riverbank.llm import words as W
from riverbank.llm.keysums import packed, unpacked
from riverbank.llm.tables import saved

#: Words in the stretch that is scored on its own.
STRETCH = 4
#: Words of a chunk, about; a longer text is in one chunk all the same.
CHUNK_WORDS = 4_000_000
#: Bytes of a word's beginning.
BEGINNING = 6

_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_HALF = np.uint64(32)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts (id, copy, text): their distinct words, most frequent first, and the texts as numbers of these."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        data, offsets = W.text_bytes(batch["text"])
        for first, last in W.slices(offsets):
            words, bounds = W.word_hashes(data, offsets[first : last + 1], _SEPARATORS)
            begins, _ = W.word_hashes(data, offsets[first : last + 1], _SEPARATORS, BEGINNING)
            # the upper half of a word's id tells how it begins
            ids = (begins >> _HALF << _HALF) | (words >> _HALF)
            rows = pa.array(np.arange(first, last))
            held.append((batch["id"].take(rows), batch["copy"].take(rows), np.diff(bounds), ids))
            size += len(words) + last - first
            if size >= CHUNK_WORDS:
                yield _chunk(number, *zip(*held))
                number, held, size = number + 1, [], 0
    if held:
        yield _chunk(number, *zip(*held))


def _chunk(number: int, ids, copies, sizes, words) -> pa.RecordBatch:
    found, at, times = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    listed = lambda parts: pa.ListArray.from_arrays(pa.array([0, sum(map(len, parts))], pa.int32()), pa.concat_arrays(parts))
    coded = {"sizes": np.concatenate(sizes).astype(np.int64), "words": found[order], "sequence": rank[at]}
    return pa.RecordBatch.from_pydict({"chunk": [number], "n_words": [len(at)], "ids": listed(ids), "copies": listed(copies)} | {k: [packed(v)] for k, v in coded.items()})


class Chunk:
    """The words, word pairs and texts of one chunk. A word that begins a text follows number ``len(words)``."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.batch, self.row, self.number = batch, row, batch["chunk"][row].as_py()
        self.words = self._column("words", np.uint64)

    def _column(self, name: str, dtype: type) -> np.ndarray:
        return unpacked(self.batch[name][self.row].as_py(), dtype)

    @cached_property
    def bounds(self) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(self._column("sizes", np.int64))))

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word before and the word of each distinct pair, and the pair at each place."""
        places, n = self._column("sequence", np.uint32).astype(np.int64), max(len(self.words), 1)
        before = np.concatenate(([0], places[:-1]))[: len(places)]
        before[self.bounds[:-1][np.diff(self.bounds) > 0]] = len(self.words)
        pairs, at = np.unique(before * n + places, return_inverse=True)
        return *np.divmod(pairs, n), at

    @cached_property
    def pair_keys(self) -> np.ndarray:
        before, word, _ = self.pairs
        return W.mix(np.append(self.words, np.uint64(0))[before] * np.uint64(0x9E3779B97F4A7C15) + W.mix(self.words)[word])

    @cached_property
    def begins(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct beginnings of words, and that of each word."""
        return np.unique(self.words >> _HALF, return_inverse=True)

    @cached_property
    def word_keys(self) -> np.ndarray:
        """Keys of all words, then of all beginnings."""
        return W.mix(np.concatenate((self.words, self.begins[0])))

    def pair_counts(self, places: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Ordinary and toxic texts that have each pair, among the texts at ``places``; repeats in a text count once."""
        _, word, at = self.pairs
        marks, sizes = np.full(len(self.bounds) - 1, -1), np.diff(self.bounds)
        marks[places] = toxic
        counted = np.repeat(marks, sizes) >= 0
        text, pair = np.divmod(np.unique(np.repeat(np.arange(len(sizes)), sizes)[counted] * len(word) + at[counted]), max(len(word), 1))
        return np.stack([np.bincount(pair[marks[text] == c], minlength=len(word)) for c in (0, 1)])

    def word_counts(self, n0: np.ndarray, n1: np.ndarray, mine: np.ndarray) -> np.ndarray:
        """What the pairs that this chunk answers for add to each word and beginning.

        That is the counts of pairs that end in it and how many they are, then the same of pairs that begin with it.
        """
        before, word, _ = self.pairs
        mine, size = mine * (n0 + n1 > 0), len(self.words)
        of_words = np.stack([np.bincount(at, n * mine, size + 1)[:size] for at in (word, before) for n in (n0, n1, 1)])
        found, begin = self.begins
        of_begins = [np.bincount(begin, n, len(found)) for n in of_words[:3]]
        return np.concatenate((of_words, np.stack(of_begins + [np.zeros(len(found))] * 3)), axis=1)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    return (Chunk(batch, i) for batch in batches for i in range(len(batch)))


def discounts(singles: float, twos: float, threes: float, fours: float) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many expressions have counts of 1 to 4."""
    share = singles / max(singles + 2 * twos, 1)
    n = [max(x, 1) for x in (singles, twos, threes, fours)]
    return np.array([0, *(float(np.clip(k - (k + 1) * share * n[k] / n[k - 1], 0.5 * k, 0.95 * k)) for k in (1, 2, 3))])


class Models:
    """Both models, from sums over all words: counts in each class, words with any, preceding words, and words with counts 1 to 4."""

    def __init__(self, sums: list[float]):
        self.sizes, self.off = [max(x, 1) for x in sums[:2]], discounts(*sums[5:])
        # Both models give the shared distribution the same weight, so the sizes of the classes don't matter.
        self.weight = (self.off[1] * (sums[2] + sums[3]) + 1) / (sums[0] + sums[1] + 1) / max(sums[4], 1)

    def taken(self, n: np.ndarray) -> np.ndarray:
        return self.off[np.minimum(n, 3)]

    def less(self, n: np.ndarray) -> np.ndarray:
        return np.maximum(n - self.taken(n), 0)

    def probabilities(self, n: np.ndarray, lean: np.ndarray | float = 1.0) -> np.ndarray:
        """Of words or beginnings in each class, from their counts in both and the number of words before them.

        The shared part is at least what the discount takes off in the smaller class, so a few sightings there prove little.
        """
        shared = np.maximum(n[2] * self.weight, self.taken(n[0] + n[1]) / min(self.sizes))
        return np.stack([self.less(n[c]) / self.sizes[c] for c in (0, 1)]) + shared * lean

    def pair_ratios(self, chunk: Chunk, of_pairs: np.ndarray, of_words: np.ndarray) -> np.ndarray:
        """Log-likelihood ratio (toxic over ordinary) of the second word of each pair of a chunk."""
        words, begins = of_words[:, : len(chunk.words)], of_words[:3, len(chunk.words) :]
        ratio = lambda p, known: np.where(known, np.log(np.where(known, p[1], 1) / np.where(known, p[0], 1)), 0)
        # a word backs off to the other words that begin like it
        others = begins[:, chunk.begins[1]] - words[:3]
        alike = self.probabilities(others)
        lean = np.where(others[2] > 0, 2 * alike / np.maximum(alike.sum(axis=0), 1e-300), 1.0)
        base, known = self.probabilities(words[:3], lean), words[2] > 0
        single = np.where(known, ratio(base, known), ratio(self.probabilities(begins), begins[2] > 0)[chunk.begins[1]])
        before, word, _ = chunk.pairs
        after = np.concatenate((words[3:6], np.zeros((3, 1), np.int64)), axis=1)[:, before]
        # what follows a word that only one class has can't be compared; there the next word counts by itself
        both = of_pairs[0] + of_pairs[1]
        paired = np.flatnonzero((both > 0) & (after[0] > 0) & (after[1] > 0))
        after, both, base = after[:, paired], both[paired], base[:, word[paired]]
        mean = base.mean(axis=0)
        rest = np.maximum(self.off[1] * after[2] / (after[0] + after[1]) * mean, self.taken(both) / np.minimum(after[0], after[1]))
        p = [self.less(of_pairs[c][paired]) / after[c] + rest * base[c] / mean for c in (0, 1)]
        out = single[word]
        out[paired] = np.log(p[1] / p[0])
        return out


def stretches(ratio: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean ratio per word of each text and of its most toxic stretch."""
    sums, sizes = np.concatenate(([0], np.cumsum(ratio))), np.diff(bounds)
    ends = np.minimum(np.arange(len(ratio)) + STRETCH, np.repeat(bounds[1:], sizes))
    stretch = sums[ends] - sums[:-1]
    out = np.zeros((len(sizes), 2))
    full = np.flatnonzero(sizes)
    if len(full):
        out[full, 0] = (sums[bounds[1:]] - sums[bounds[:-1]])[full] / sizes[full]
        out[full, 1] = np.maximum.reduceat(stretch, bounds[:-1][full]) / STRETCH
    return out


def text_features(spark: SparkSession, rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Mean ratio per word of every text (id, text) and of its most toxic stretch, one row per row.

    Both models are fitted to the texts whose ids are in ``marks`` (id, toxic as 0 or 1), each distinct text once.
    """
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"chunk long, n_words long, ids array<{kind}>, copies array<long>, sizes binary, words binary, sequence binary"
    chunks = saved(spark, rows.select("id", F.xxhash64("text").alias("copy"), "text").mapInArrow(_coded, schema), "coded-texts")
    ranges = (chunks.agg(F.sum("n_words")).first()[0] or 0) // keysums.RANGE_KEYS + 1
    places = chunks.select("chunk", F.posexplode(F.arrays_zip("ids", "copies")).alias("place", "of")).select("chunk", "place", "of.*")
    learned = places.join(marks.withColumnRenamed("id", "ids"), "ids").groupBy("copies").agg(F.min(F.struct("ids", "toxic", "chunk", "place")).alias("first"))
    marked = keysums.stored_by_chunk(spark, learned.select("first.chunk", "first.place", F.col("first.toxic").cast("long").alias("toxic")), "learned")

    def send_pairs(batches):
        for chunk in _chunks(batches):
            found = keysums.of_chunk(marked, chunk.number)
            texts = [found[c].to_numpy() for c in ("place", "toxic")] if found is not None else [np.zeros(0, np.int64)] * 2
            yield from keysums.sent(chunk.number, chunk.pair_keys, chunk.pair_counts(*texts), ranges)

    of_pairs = keysums.add_up(spark, chunks, send_pairs, "pair-counts")

    def send_words(batches):
        for chunk in _chunks(batches):
            counts = chunk.word_counts(*keysums.totals(of_pairs, chunk.number, chunk.pair_keys, 2))
            yield from keysums.sent(chunk.number, chunk.word_keys, counts, ranges)

    of_words = keysums.add_up(spark, chunks, send_words, "word-counts")

    def sum_words(batches):
        for chunk in _chunks(batches):
            n0, n1, preceding, *_, mine = keysums.totals(of_words, chunk.number, chunk.word_keys, 6)[:, : len(chunk.words)]
            sums = [(x * mine).sum() for x in (n0, n1, n0 > 0, n1 > 0, preceding, *(n0 + n1 == k for k in (1, 2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([pa.array([[float(x) for x in sums]])], ["sums"])

    sums = chunks.select("chunk", "words").mapInArrow(sum_words, "sums array<double>")
    models = Models([x or 0.0 for x in sums.agg(*[F.sum(F.col("sums")[i]) for i in range(9)]).first()])

    def score(batches):
        for chunk in _chunks(batches):
            counts = keysums.totals(of_pairs, chunk.number, chunk.pair_keys, 2), keysums.totals(of_words, chunk.number, chunk.word_keys, 6)
            made = stretches(models.pair_ratios(chunk, *counts)[chunk.pairs[2]], chunk.bounds)
            yield pa.RecordBatch.from_arrays([chunk.batch["ids"][chunk.row].values, pa.array(made[:, 0]), pa.array(made[:, 1])], ["id", "mean", "peak"])

    return chunks.mapInArrow(score, f"id {kind}, mean double, peak double")


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights and intercept of a ridge logistic regression, by Newton's method, with both classes weighing the same."""
    scale = np.maximum(np.abs(x).max(axis=0), 1e-9)
    rows = np.column_stack((x / scale, np.ones(len(x))))
    weight = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1)) * len(y)
    beta = np.zeros(rows.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - 0.01 * beta
        beta += np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(beta)), slope)
    return beta / np.append(scale, 1)


def _bounded(rows: DataFrame, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label at most, chosen by a hash of the id."""
    counts = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = F.coalesce(*[F.when(F.col("toxic") == k, F.lit(min(1.0, per_class / n))) for k, n in counts.items()], F.lit(0.0))
    return rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)


def toxicity_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", per_class: int = 12_000) -> DataFrame:
    """Score every text of ``docs`` for toxicity.

    ``labels`` has ``id_column`` and toxic (0 or 1); those where ``learn`` holds are learned from. The language models
    count two thirds of them, each text once; the curve is fitted on about ``per_class`` of each class of the others at
    most. Returns ``id_column`` and score (0 to 1), one row per row. A null or empty text has no ratio and gets the
    score of a neutral one. Without labels of both classes every score is 0.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marks = labels.where(learn & F.col("toxic").isin(0, 1)).groupBy(F.col(id_column).alias("id")).agg(F.max("toxic").alias("toxic"))
    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(3))
    features = saved(spark, text_features(spark, rows, marks.where(fold > 0)), "features")
    unseen = features.join(_bounded(marks.where(fold == 0), per_class), "id").select("toxic", "mean", "peak").toPandas()
    if unseen.toxic.nunique() < 2:
        return rows.select(F.col("id").alias(id_column), F.lit(0.0).alias("score"))
    curve = fit_logistic(unseen[["mean", "peak"]].to_numpy(), unseen.toxic.to_numpy()).tolist()
    return features.select(F.col("id").alias(id_column), (1 / (1 + F.exp(-(F.col("mean") * curve[0] + F.col("peak") * curve[1] + curve[2])))).alias("score"), "mean", "peak")
