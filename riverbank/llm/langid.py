"""Language identification by a small bidirectional gated recurrent network over UTF-8 bytes.

The network reads windows of the text from both ends, labels every byte, and a document's language is the one with
the highest mean probability over all its bytes. Training is backpropagation through time in NumPy, over a bounded
sample of windows of labelled documents. Prediction runs in Arrow batches and covers whole texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.words import text_bytes

#: Bytes the network reads at once, and windows worked on together.
WINDOW = 128
ROWS = 2048
HIDDEN = 8
UNDETERMINED = "und"


@dataclass
class Direction:
    """Weights of one reading direction: input rows by byte, recurrent matrices and output rows.

    ``inputs`` and ``recurrent`` hold the update gate, the reset gate and the candidate, in this order.
    """

    inputs: np.ndarray  # (3, 256, hidden)
    recurrent: np.ndarray  # (3, hidden, hidden)
    output: np.ndarray  # (hidden, languages)

    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output]


@dataclass
class Network:
    languages: list[str]
    directions: list[Direction]
    bias: np.ndarray


def _gate(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _read(side: Direction, text: np.ndarray, keep: bool = False):
    """States after each byte of ``text`` (steps, rows); with ``keep`` also what backpropagation needs."""
    state = np.zeros((text.shape[1], side.recurrent.shape[1]), dtype=np.float32)
    states, traces = np.empty((*text.shape, state.shape[1]), dtype=np.float32), []
    for t, step in enumerate(text):
        update, reset, candidate = (x.take(step, axis=0) for x in side.inputs)
        update += state @ side.recurrent[0]
        reset += state @ side.recurrent[1]
        _gate(update)
        _gate(reset)
        carried = state @ side.recurrent[2]
        candidate += reset * carried
        np.tanh(candidate, out=candidate)
        if keep:
            traces.append((state, update, reset, candidate, carried))
        state = candidate + update * (state - candidate)
        states[t] = state
    return states, traces


def _probabilities(net: Network, states: list[np.ndarray]) -> np.ndarray:
    scores = sum(s.reshape(-1, s.shape[-1]) @ d.output for s, d in zip(states, net.directions)) + net.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _gradients(side: Direction, text: np.ndarray, states: np.ndarray, traces: list, error: np.ndarray) -> list[np.ndarray]:
    """Gradients of one direction, from the error (steps, rows, languages) of its output scores."""
    inputs, recurrent = np.zeros_like(side.inputs), np.zeros_like(side.recurrent)
    output = states.reshape(-1, states.shape[-1]).T @ error.reshape(-1, error.shape[-1])
    back, owns = np.zeros_like(states[0]), [np.empty_like(states) for _ in range(3)]
    for t in range(len(text) - 1, -1, -1):
        before, update, reset, candidate, carried = traces[t]
        back = back + error[t] @ side.output.T
        to_candidate = back * (1 - update) * (1 - candidate**2)
        to_update = back * (before - candidate) * update * (1 - update)
        to_reset = to_candidate * carried * reset * (1 - reset)
        to_carried = to_candidate * reset
        for k, (own, through) in enumerate(((to_update, to_update), (to_reset, to_reset), (to_candidate, to_carried))):
            owns[k][t] = own
            recurrent[k] += before.T @ through
        back = back * update + to_update @ side.recurrent[0].T + to_reset @ side.recurrent[1].T + to_carried @ side.recurrent[2].T
    for k, own in enumerate(owns):
        np.add.at(inputs[k], text.ravel(), own.reshape(-1, own.shape[-1]))
    return [inputs, recurrent, output]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 150, batch: int = 128, rate: float = 0.02, seed: int = 7) -> Network:
    """Fit a network to byte windows (rows, bytes) and their language numbers, by Adam on the mean error of all bytes."""
    draw = np.random.default_rng(seed)
    scale = HIDDEN**-0.5
    new = lambda *shape: draw.normal(0, scale, shape).astype(np.float32)
    sides = [Direction(new(3, 256, HIDDEN), new(3, HIDDEN, HIDDEN), new(HIDDEN, len(languages))) for _ in range(2)]
    net = Network(languages, sides, np.zeros(len(languages), dtype=np.float32))
    weights = [*sides[0].arrays(), *sides[1].arrays(), net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(windows), batch)
        text = np.ascontiguousarray(windows[rows].T)
        texts = [text, text[::-1]]
        read = [_read(side, t, keep=True) for side, t in zip(sides, texts)]
        error = _probabilities(net, [read[0][0], read[1][0][::-1]]).reshape(*text.shape, -1)
        error[:, np.arange(batch), labels[rows]] -= 1
        error /= text.size
        found = _gradients(sides[0], texts[0], *read[0], error) + _gradients(sides[1], texts[1], *read[1], error[::-1])
        found.append(error.sum(axis=(0, 1)))
        for w, g, m, v in zip(weights, found, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def pooled(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean language probabilities over all bytes of each text; zero for an empty one."""
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    begin = place * WINDOW
    used = np.minimum(sizes[owner] - begin, WINDOW)
    # the last window of a text reads back over the one before; only its new bytes count
    shift = np.minimum(WINDOW - used, begin)
    total = np.zeros((len(sizes), len(net.languages)))
    for a in range(0, len(owner), ROWS):
        rows = slice(a, a + ROWS)
        start, skip, new = (offsets[owner] + begin - shift)[rows], shift[rows], used[rows]
        at = np.arange(WINDOW)[:, None]
        text = data.take(start + at, mode="clip")
        text[at >= skip + new] = 32
        forward, _ = _read(net.directions[0], text)
        backward, _ = _read(net.directions[1], text[::-1])
        found = _probabilities(net, [forward, backward[::-1]]).reshape(*text.shape, -1)
        found *= ((at >= skip) & (at < skip + new))[..., None]
        np.add.at(total, owner[rows], found.sum(axis=0))
    return total / np.maximum(sizes, 1)[:, None]


def training_windows(docs: DataFrame, text: Column, lang: Column, key: Column, per_language: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Byte windows of labelled texts: one from each of about ``per_language`` texts of each language.

    Texts are chosen, and windows placed, by a hash of ``key``.
    """
    rows = docs.select(text.alias("text"), lang.alias("lang"), F.xxhash64(key).alias("h")).where("lang is not null and text rlike '\\\\p{L}'")
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return np.zeros((0, WINDOW), np.uint8), np.zeros(0, np.int64), []
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    share = F.try_element_at(shares, F.col("lang"))
    chosen = rows.where(F.pmod("h", F.lit(1_000_003)) < share * 1_000_003)
    start = F.pmod(F.shiftright("h", 20), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    found = chosen.select("lang", F.substring("text", start, F.lit(WINDOW)).alias("text")).orderBy("lang", "text").collect()
    names = sorted(counts)
    windows = np.frombuffer(b"".join(r.text.encode()[:WINDOW].ljust(WINDOW) for r in found), dtype=np.uint8).reshape(-1, WINDOW)
    return windows, np.array([names.index(r.lang) for r in found], dtype=np.int64), names


def _labelled(net):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = pooled(net.value, *text_bytes(batch["text"]))
            best = shares.argmax(axis=1)
            known = batch["lettered"].to_numpy(zero_copy_only=False)
            names = np.where(known, np.array(net.value.languages, dtype=object)[best], UNDETERMINED)
            score = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in batch.schema.names if c not in ("text", "lettered")), pa.array(names, pa.string()), pa.array(score)], [*(c for c in batch.schema.names if c not in ("text", "lettered")), "lang_pred", "score"])

    return run


def identify_languages(
    spark: SparkSession, docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", per_language: int = 1500
) -> DataFrame:
    """Predict the language of every text of ``docs``, learning from ``labelled`` only.

    Returns ``id_column``, lang_pred (a language of ``labelled``, or ``und`` for a text that is null or has no
    letter) and score (mean probability, 0 to 1; 0 for ``und``), one row per row. About ``per_language``
    windows at most are learned for each language. Without labelled texts all are ``und``.
    """
    windows, labels, names = training_windows(labelled, F.col(text_column), F.col(lang_column), F.col(id_column), per_language)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if not names:
        return rows.select(F.col("id").alias(id_column), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    net = spark.sparkContext.broadcast(train(windows, labels, names))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return rows.select("id", "text", lettered).mapInArrow(_labelled(net), schema).withColumnRenamed("id", id_column)
