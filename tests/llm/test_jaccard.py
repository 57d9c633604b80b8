import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from riverbank.llm import jaccard
from riverbank.llm import words as W
from riverbank.llm.components import component_roots
from riverbank.llm.jaccard import near_pairs, ngram_jaccard_components, overlaps, signature


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(docs, size, percent):
    """Component of each document, comparing all pairs."""
    sets = {i: shingle_set(t, size) for i, t in docs}
    of = {i: i for i in sets}

    def top(i):
        while of[i] != i:
            i = of[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                of[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def edited_copies(seed, originals=25):
    """Texts made up for the test: originals of many lengths, copies with a few words changed, and chains of them."""
    draw = random.Random(seed)
    texts = []
    for _ in range(originals):
        text = [f"w{draw.randrange(400)}" for _ in range(draw.choice([1, 3, 6, 9, 14, 30, 60, 150, 400]))]
        texts.append(text)
        for _ in range(draw.randrange(7)):
            text = list(text if draw.random() < 0.5 else texts[-1])
            for _ in range(draw.randrange(1 + len(text) // 25)):
                text[draw.randrange(len(text))] = f"w{draw.randrange(400)}"
            if draw.random() < 0.4:
                text = text[: max(1, len(text) - draw.randrange(1 + len(text) // 8))]
            texts.append(text)
    passage = [f"p{i}" for i in range(55)]
    texts += [passage + [f"w{draw.randrange(400)}" for _ in range(n)] for n in (2, 4, 8, 16, 40, 200)]
    odd = [None, "", " \t\n", "One", "one", "a b c", "A  b\tc\n", "é è ê ë", " x y z", "x " * 3000]
    return list(enumerate([" ".join(t) for t in texts] + odd))


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_components_equal_brute_force(spark, size, percent):
    for seed in (1, 2):
        docs = edited_copies(seed)
        frame = spark.createDataFrame([(i, t, i, "x") for i, t in docs], "doc_id long, text string, node long, n string")
        found = ngram_jaccard_components(spark, frame, shingle_words=size, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(docs, size, percent)
        assert len(found) == len(docs)


def chained_texts(count=240):
    """Texts made up for the test: each shares two of its three passages with the next, and some have a near copy."""
    passages = [" ".join(f"p{k}w{i}" for i in range(40)) for k in range(count + 2)]
    texts = [" ".join(passages[k : k + 3]) for k in range(count)]
    return list(enumerate(texts + [text + " end" for text in texts[::20]]))


@pytest.mark.parametrize("small_group", [jaccard.SMALL_GROUP, 2])
def test_chains_of_shared_passages_are_not_compared_as_one_cluster(spark, monkeypatch, small_group):
    clusters, tiles = [0], jaccard._tiles

    def counted(sized, *rest):
        clusters.extend(r["count"] for r in sized.groupBy("cluster").count().collect())
        return tiles(sized, *rest)

    monkeypatch.setattr(jaccard, "_tiles", counted)
    monkeypatch.setattr(jaccard, "SMALL_GROUP", small_group, raising=False)
    docs = chained_texts()
    found = ngram_jaccard_components(spark, spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(docs, 5, 80)
    assert max(clusters) < 20


def test_column_ranges_are_exchanged_in_twelve_bytes_an_entry():
    texts = pa.array([" ".join(f"w{k}x{i}" for i in range(80)) for k in (1, 2, 3, 2)])
    common, batch = SimpleNamespace(value=np.zeros(0, np.uint64)), pa.RecordBatch.from_arrays([texts], ["text"])
    _, _, grams, bounds = next(jaccard._sets(texts, 5))
    entries = sum(len(keys) for keys, _ in jaccard._keys(grams, bounds, jaccard._row_ids(grams, bounds), 80, common.value))
    (blocks,) = jaccard._key_blocks("text", 5, 80, 4, common)(iter([batch]))
    blobs = [blocks[c] for c in blocks.schema.names if c != "bucket"]
    assert sum(len(x.as_py()) for column in blobs for x in column) == 12 * entries


def test_signatures_keep_every_pair_that_reaches_the_threshold():
    draw = np.random.default_rng(3)
    sets = []
    for n in (3, 9, 20, 60, 130, 250, 260, 500):
        grams = W.mix(draw.integers(0, 1 << 40, n).astype(np.uint64))
        sets += [np.unique(np.append(grams[k:], W.mix(np.arange(k, dtype=np.uint64)))) for k in (0, 1, n // 20, n // 9, n // 4)]
    found = {frozenset(pair) for pair in near_pairs([signature(x) for x in sets], np.array([len(x) for x in sets]), 80).tolist()}
    near = {frozenset((i, j)) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))}
    assert near <= found and len(found) < len(near) + 20


@pytest.mark.parametrize("held", [jaccard.HELD_MARKS, 300])
def test_pairs_of_many_groups_are_those_of_each_group(monkeypatch, held):
    monkeypatch.setattr(jaccard, "HELD_MARKS", held)
    draw = np.random.default_rng(4)
    whole = np.sort(W.mix(np.arange(300, dtype=np.uint64)))
    sets = [np.delete(whole[: draw.choice([8, 60, 130, 250, 300])], draw.integers(0, 8, 3)) for _ in range(90)]
    marks, sizes = [signature(x) for x in sets], np.array([len(x) for x in sets])
    groups, roots = np.sort(draw.integers(0, 12, 90)), draw.integers(0, 5, 90)
    found = [tuple(sorted(pair)) for pair in near_pairs(marks, sizes, 80, groups, roots).tolist()]
    alone = [(i, j) for j in range(90) for i in range(j) if groups[i] == groups[j] and roots[i] != roots[j] and len(near_pairs([marks[i], marks[j]], sizes[[i, j]], 80))]
    assert sorted(found) == sorted(alone) and len(found) > 20


def test_look_up_of_common_hashes_is_exact():
    values = np.sort(W.mix(np.arange(5000, dtype=np.uint64)))
    for table in (values[:0], values[7:8], values[::9], np.array([0, 2**64 - 1], np.uint64)):
        close = np.concatenate((values, table, table + np.uint64(1)))
        assert (jaccard._among(close, table) == np.isin(close, table)).all()


def test_empty_table_and_missing_ids(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_jaccard_components(spark, frame).collect() == []
    frame = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert [r.component_id for r in ngram_jaccard_components(spark, frame).collect()] == [3, 3]


def test_overlap_counts_stop_only_below_the_bound():
    draw = np.random.default_rng(5)
    left = [np.unique(W.mix(draw.integers(0, 60, 50).astype(np.uint64))) for _ in range(200)]
    right = [np.unique(np.append(x[: len(x) - i % 12], W.mix(np.arange(100, 100 + i % 5, dtype=np.uint64)))) for i, x in enumerate(left)]
    for a, b, n in zip(left, right, overlaps(left, right, 85)):
        both = len(set(a.tolist()) & set(b.tolist()))
        assert n == (both if 100 * both >= 85 * (len(a) + len(b) - both) else -1)


def test_component_roots_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 200), (200, 150), (7, 7)]
    found = {r.node: r.root for r in component_roots(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found.get(i, i) == 0 for i in range(61))
    assert found[200] == found[150] == 100
