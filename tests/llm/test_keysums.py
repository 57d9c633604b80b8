"""Sums by key over chunks, against a plain count."""

from collections import Counter

import numpy as np
import pytest

from riverbank.llm import keysums


@pytest.mark.parametrize("kinds", [1, 2, 3, 7])
def test_counts_survive_packing(kinds):
    draw = np.random.default_rng(kinds)
    for size in (0, 1, 500):
        counts = draw.integers(0, 3, (kinds, size)) * draw.integers(1, 2**40, (kinds, size))
        assert (keysums.unpacked_counts(keysums.packed_counts(counts)) == counts).all()
        assert (keysums.unpacked_counts(keysums.packed_counts(counts * 0)) == 0).all()


def test_each_chunk_gets_the_sums_of_its_keys(spark):
    def keys_of(chunk):
        found = np.unique(np.random.default_rng(chunk).integers(0, 400, 300 if chunk else 0)).astype(np.uint64)
        return found[::-1] * np.uint64(0x9E3779B97F4A7C15)

    def send(batches):
        for batch in batches:
            for chunk in batch["chunk"].to_pylist():
                keys = keys_of(chunk)
                yield from keysums.sent(chunk, keys, np.stack([np.full(len(keys), chunk), np.arange(len(keys)) % 2]), 5)

    folder = keysums.add_up(spark, spark.range(0, 6).withColumnRenamed("id", "chunk"), send, "sums")
    first, second, marks = Counter(), Counter(), Counter()
    for chunk in range(6):
        for i, key in enumerate(keys_of(chunk).tolist()):
            first[key] += chunk
            second[key] += i % 2
    for chunk in range(6):
        keys = keys_of(chunk)
        found = keysums.totals(folder, chunk, keys, 2)
        assert found.shape == (3, len(keys))
        assert found[0].tolist() == [first[k] for k in keys.tolist()] and found[1].tolist() == [second[k] for k in keys.tolist()]
        marks.update(keys[found[2] == 1].tolist())
    assert set(marks) == set(first) and set(marks.values()) == {1}
