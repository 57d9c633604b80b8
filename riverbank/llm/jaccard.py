"""Similarity join of documents on the Jaccard similarity of their word n-gram sets.

The document by n-gram incidence matrix A is sparse, and the join needs only those entries of A * A' that reach
the threshold. The columns are hashed n-grams, cut into ranges:

1. Two sets that reach the threshold differ in a bounded number of n-grams, so with more column ranges than that
   bound, at least one range holds the same n-grams in both rows. Documents that agree on no range are never
   compared. The number of ranges follows from the size class of the documents.
   N-grams of passages that very many documents share are left out of the ranges, else they would bring
   unrelated documents together. A document with too little else is looked up by its first n-grams, rare ones
   first, which two sets within the threshold must share as well.
2. For the row pairs left, the product is taken range by range. Overlap counts add up, and a pair is dropped as
   soon as the n-grams still to come can't lift it to the bound that the two sizes set.

Most rows that agree on a range only share a passage. So before any n-grams are moved, pairs are told apart by
signatures: how many n-grams of a set fall into each of a number of buckets. The differences of two signatures add up to
no more than the n-grams in which the sets differ, so a pair that they rule out can't reach the threshold.

The search is exact but for collisions of 64-bit hashes. Documents with equal sets share one matrix row, so exact
copies are never compared. Rows that agree on a range form a group, and each is first compared with one pivot of its
group, which connects most near copies at one comparison a row. Groups that stay apart then need all their pairs.
Overlapping groups of one family of near copies are joined to a cluster, so that no pair is met twice. But passages that
a few texts share chain most of a large corpus together, and a cluster of such groups has far more pairs than they have.
So a cluster is taken apart again where its groups have fewer pairs. The rows outside the largest component of a cluster
or large group are multiplied with all its rows, in tiles of bounded size; small groups are compared many at a time.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm import words as W
from riverbank.llm.components import component_roots
from riverbank.llm.tables import saved, shuffle_partitions

#: Column ranges over which the overlap of a row pair is counted.
PRODUCT_RANGES = 8
#: N-grams of the rows of one block of a tile, about.
TILE_GRAMS = 400_000
#: The same for tiles of signatures, which take a sixteenth of the bytes.
TILE_MARKS = 6_400_000
#: Groups of so many rows at most are compared many at a time.
SMALL_GROUP = 200
#: Differences between signature buckets that are held at once, about.
HELD_MARKS = 1_000_000
#: One in this many distinct sets is read to find common n-grams: those in COMMON_SETS of them or more, the most
#: frequent MOST_COMMON at most. They only steer the search to rarer n-grams first; results don't depend on them.
COMMON_SAMPLE, COMMON_SETS, MOST_COMMON = 32, 3, 500_000


def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest set size, number of column ranges and spare ranges of each size class.

    A class is wide enough that sets within the threshold lie in the same or in neighbouring classes. Spare
    ranges make up for ranges that are empty in both rows and so say nothing.
    """
    uppers, upper = [], 8
    while upper < 1 << 40:
        uppers.append(upper)
        upper = max(upper * 3 // 2, upper * 100 // percent + 1)
    uppers = np.array(uppers, dtype=np.int64)
    differing = 2 * uppers * (100 - percent) // (100 + percent)
    spare = 1 + differing // 25
    return uppers, differing + 1 + spare, spare


def _sets(column, size: int):
    """Of each slice of a text column: its rows, their sorted distinct n-gram hashes and bounds."""
    data, offsets = W.text_bytes(column)
    for first, last in W.slices(offsets):
        hashes, bounds = W.word_hashes(data, offsets[first : last + 1])
        yield (first, last, *W.distinct_sorted(*W.shingles(hashes, bounds, size)))


def _range_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([np.uint64(0)], np.cumsum(values, dtype=np.uint64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _row_ids(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """An id for each distinct set."""
    totals = _range_sums(W.mix(grams + np.uint64(0x632BE59BD9B4E019)), bounds)
    return W.mix(totals + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted table."""
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    # most values differ from all of the table in their first bits, which one look-up tells
    shift = np.uint64(64 - min(len(table).bit_length() + 3, 24))
    begun = np.zeros(1 << (64 - int(shift)), dtype=bool)
    begun[table >> shift] = True
    found = begun[values >> shift]
    likely = np.flatnonzero(found)
    found[likely] = table[np.minimum(np.searchsorted(table, values[likely]), len(table) - 1)] == values[likely]
    return found


def _keys(grams, bounds, ids, percent, common):
    """(key, row id) for each column range of each row; equal keys mean equal n-grams in that range."""
    uppers, ranges, spare = size_classes(percent)
    sizes = np.diff(bounds)
    frequent = _among(grams, common)
    rare = grams[~frequent]
    rare_bounds = np.concatenate(([0], np.cumsum(~frequent)))[bounds]
    own = np.searchsorted(uppers, sizes)
    beyond = (sizes * 100 // percent > uppers[own]).astype(np.int64)
    content = W.mix(rare + np.uint64(0x2545F4914F6CDD1D))
    for up in (0, 1):
        rows = np.flatnonzero((sizes > 0) & (beyond >= up))
        if not len(rows):
            continue
        scheme = own[rows] + up
        count = np.diff(rare_bounds)[rows]
        at = np.repeat(rare_bounds[:-1][rows] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        cut = np.repeat(ranges[scheme], count).astype(np.uint64)
        place = ((rare[at] >> np.uint64(32)) * cut) >> np.uint64(32)
        row = np.repeat(np.arange(len(rows)), count)
        new = np.flatnonzero((np.diff(place, prepend=~place[:1]) != 0) | (np.diff(row, prepend=-1) != 0))
        sums = _range_sums(content[at], np.concatenate((new, [len(at)])))
        yield W.mix(sums + place[new] * np.uint64(0xD6E8FEB86659FD93) + cut[new] * np.uint64(0xCA5A826395121157)), ids[rows][row[new]]
        filled = np.bincount(row[new], minlength=len(rows))
        for i in rows[ranges[scheme] - filled > spare[scheme]]:
            # so many empty ranges could be all that two such rows agree on: they meet by their first n-grams too
            a, b = bounds[i], bounds[i + 1]
            first = np.concatenate((rare[rare_bounds[i] : rare_bounds[i + 1]], grams[a:b][frequent[a:b]]))
            first = first[: b - a + 1 + (-percent * (b - a) // 100)]
            yield W.mix(first ^ np.uint64(0x9FB21C651E98DF25)), np.full(len(first), ids[i])


def _matrix_rows(id_column: str, text_column: str, size: int):
    def run(batches):
        for batch in batches:
            n, ids = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            sample, marks = [None] * len(batch), []
            for first, last, grams, bounds in _sets(batch[text_column], size):
                n[first:last] = np.diff(bounds)
                ids[first:last] = _row_ids(grams, bounds)
                marks += [signature(grams[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                for i in np.flatnonzero((ids[first:last] % COMMON_SAMPLE == 0) & (n[first:last] > 0)):
                    sample[first + i] = grams[bounds[i] : bounds[i + 1]].tobytes()
            columns = [batch[id_column], pa.array(n), pa.array(ids, mask=n == 0), pa.array(sample, pa.binary()), pa.array(marks, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "node", "sample", "mark"])

    return run


def _sampled_grams(batches):
    for batch in batches:
        for x in batch["sample"]:
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x.as_buffer(), dtype=np.int64))], ["gram"])


def _common_grams(rows: DataFrame) -> np.ndarray:
    """Sorted hashes of the most common n-grams; exact copies count once."""
    sample = rows.where("sample is not null").select("node", "sample").dropDuplicates(["node"]).select("sample")
    counts = sample.mapInArrow(_sampled_grams, "gram long").groupBy("gram").count().where(F.col("count") >= COMMON_SETS)
    found = counts.orderBy(F.desc("count"), "gram").limit(MOST_COMMON).select("gram").toArrow()["gram"]
    return np.sort(found.to_numpy().astype(np.int64).view(np.uint64))


def _key_blocks(text_column: str, size: int, percent: int, buckets: int, common):
    """The entries of :func:`_keys` by bucket, a range of keys.

    A bucket tells the first bits of its keys, so the last 32 bits tell them apart well enough. Two keys that are taken
    for one only bring together rows that are then compared in vain.
    """

    def run(batches):
        for batch in batches:
            found = []
            for _, _, grams, bounds in _sets(batch[text_column], size):
                found += _keys(grams, bounds, _row_ids(grams, bounds), percent, common.value)
            if not found:
                continue
            keys = np.concatenate([k for k, _ in found])
            nodes = np.concatenate([v for _, v in found])
            order = np.argsort(keys)
            short, nodes = keys[order].astype(np.uint32), nodes[order]
            bucket = ((keys[order] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
            blobs = [pa.array([column[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(nodes)])], pa.binary()) for column in (short, nodes)]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[starts].astype(np.int32)), *blobs], ["bucket", "keys", "nodes"])

    return run


def _groups(table: pa.Table) -> pa.Table:
    """Groups of two or more rows that agree on a column range; a group met under several keys is given once."""
    columns = [np.concatenate([np.frombuffer(x.as_buffer(), dtype=kind) for x in table[c]]) for c, kind in (("keys", np.uint32), ("nodes", np.int64))]
    entries = np.stack(columns, axis=1, dtype=np.int64)
    keys = entries[:, 0]
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    shared = np.concatenate(([False], same)) | np.concatenate((same, [False]))
    entries = entries[order[shared]]
    entries = entries[np.lexsort((entries[:, 1], entries[:, 0]))]
    if len(entries):
        entries = entries[np.concatenate(([True], (entries[1:] != entries[:-1]).any(axis=1)))]
    starts = np.flatnonzero(np.concatenate(([True], entries[1:, 0] != entries[:-1, 0]))) if len(entries) else np.zeros(0, np.int64)
    bounds = np.concatenate((starts, [len(entries)]))
    nodes = entries[:, 1].copy()
    ids = _row_ids(nodes.view(np.uint64), bounds)
    _, once = np.unique(ids, return_index=True)
    once = once[np.diff(bounds)[once] > 1]
    sizes = np.diff(bounds)[once]
    at = np.repeat(bounds[once] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
    rank = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
    return pa.table({"group": np.repeat(ids[once], sizes), "node": nodes[at], "rank": rank})


def _gram_sets(text_column: str, size: int):
    def run(batches):
        for batch in batches:
            for first, last, grams, bounds in _sets(batch[text_column], size):
                blobs = [grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(_row_ids(grams, bounds)), pa.array(blobs, pa.binary())], ["node", "grams"])

    return run


def signature(grams: np.ndarray) -> np.ndarray:
    """Counts of a sorted set's n-grams in 2 ** k buckets, about half as many as n-grams; large counts are cut to a byte."""
    bits = max(len(grams).bit_length() - 2, 3)
    counts = np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8)


def _folded(marks: np.ndarray, size: int) -> np.ndarray:
    """Signatures (rows, buckets) with neighbouring buckets summed up until ``size`` are left."""
    return marks.reshape(len(marks), size, -1).sum(axis=2, dtype=np.int32)


class Signatures:
    """Signatures of many sets, by number of buckets, for comparing one set with all of them."""

    def __init__(self, blobs: list[np.ndarray], sizes: np.ndarray, percent: int):
        self.sizes, self.percent = sizes, percent
        lengths = np.array([len(x) for x in blobs])
        self.classes = {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}
        self.marks = {n: np.stack([blobs[i] for i in rows]) for n, rows in self.classes.items()}

    def near(self, mark: np.ndarray, size: int) -> np.ndarray:
        """The sets that a set with this signature may reach the threshold with."""
        found = []
        for n, rows in self.classes.items():
            sizes = self.sizes[rows]
            rows = np.flatnonzero(100 * np.minimum(sizes, size) >= self.percent * np.maximum(sizes, size))
            if len(rows):
                width = min(n, len(mark))
                apart = np.abs(_folded(self.marks[n][rows], width) - _folded(mark[None], width)).sum(axis=1)
                found.append(self.classes[n][rows[may_reach(apart, sizes[rows] + size, self.percent)]])
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def may_reach(apart, total, percent: int):
    """Whether sets with ``total`` n-grams together that differ in ``apart`` at least can reach the threshold."""
    return (100 + percent) * apart <= (100 - percent) * total


def near_pairs(marks: list[np.ndarray], sizes: np.ndarray, percent: int, groups: np.ndarray = None, roots: np.ndarray = None) -> np.ndarray:
    """The pairs (i, j) of sets that their signatures don't rule out, each once.

    With ``groups``, which must be sorted, both sets are of one group; with ``roots``, they have different ones.
    Many groups are worked on at once, so a small group costs no more than its pairs.
    """
    count = len(sizes)
    groups = np.zeros(count, np.int64) if groups is None else groups
    roots = np.arange(count) if roots is None else roots
    widths, place, stacked = np.array([len(x) for x in marks], dtype=np.int64), np.zeros(count, np.int64), {}
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        place[rows], stacked[width] = np.arange(len(rows)), np.stack([marks[i] for i in rows])
    later = np.searchsorted(groups, groups, "right") - np.arange(count) - 1
    ends, first, found = np.concatenate(([0], np.cumsum(later))), 0, [np.zeros((0, 2), np.int64)]
    while first < count:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + HELD_MARKS, "right")) - 1)
        i = np.repeat(np.arange(first, last), later[first:last])
        j = i + 1 + np.arange(len(i)) - np.repeat(ends[first:last] - ends[first], later[first:last])
        possible = (roots[i] != roots[j]) & (100 * np.minimum(sizes[i], sizes[j]) >= percent * np.maximum(sizes[i], sizes[j]))
        pairs = np.stack((i[possible], j[possible]), axis=1)
        pairs = np.where((widths[pairs[:, 0]] > widths[pairs[:, 1]])[:, None], pairs[:, ::-1], pairs)
        found += _reaching(pairs, widths, place, stacked, sizes, percent)
        first = last
    return np.concatenate(found)


def _reaching(pairs, widths, place, stacked, sizes, percent):
    """Those of the pairs, the narrower signature first, that can reach the threshold; signatures are ``stacked`` by width."""
    narrower, wider = widths[pairs].T
    for narrow, wide in itertools.product(stacked, stacked):
        alike = pairs[(narrower == narrow) & (wider == wide)]
        step = max(1, HELD_MARKS // wide)
        for at in range(0, len(alike), step):
            i, j = alike[at : at + step].T
            left, right = stacked[narrow][place[i]], stacked[wide][place[j]]
            if narrow == wide:
                apart = (np.maximum(left, right) - np.minimum(left, right)).sum(axis=1, dtype=np.int64)
            else:
                apart = np.abs(left - _folded(right, narrow)).sum(axis=1)
            yield alike[at : at + step][may_reach(apart, sizes[i] + sizes[j], percent)]


def _group_pairs(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Pairs between different components in each of the table's groups, as far as signatures allow a link."""
        table = table.combine_chunks()
        groups, nodes, roots, sizes = (table[c].to_numpy() for c in ("group", "node", "root", "n"))
        marks = [np.frombuffer(x.as_buffer(), np.uint8) for x in table["mark"]]
        order = np.argsort(groups, kind="stable")
        pairs = order[near_pairs([marks[i] for i in order], sizes[order], percent, groups[order], roots[order])]
        pairs = np.unique(np.sort(nodes[pairs], axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _possible(percent: int):
    """Pairs whose signatures don't rule them out."""

    def run(batches):
        for batch in batches:
            sizes = np.stack([batch[c].to_numpy() for c in ("n_a", "n_b")], axis=1)
            keep = []
            for a, b, (n, m) in zip(batch["mark_a"], batch["mark_b"], sizes.tolist()):
                a, b = (np.frombuffer(x.as_buffer(), np.uint8)[None] for x in (a, b))
                width = min(a.shape[1], b.shape[1])
                apart = int(np.abs(_folded(a, width) - _folded(b, width)).sum())
                keep.append(100 * min(n, m) >= percent * max(n, m) and may_reach(apart, n + m, percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Overlap of each pair of sorted sets, or -1 where it can't reach the bound that the sizes set."""
    sizes = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    need = -(-percent * (sizes[0] + sizes[1]) // (100 + percent))
    total, alive = np.zeros(len(left), np.int64), np.minimum(*sizes) >= need
    cuts = (np.arange(PRODUCT_RANGES + 1, dtype=np.float64) * 2.0**64 / PRODUCT_RANGES)[1:-1].astype(np.uint64)
    edges = [np.array([[0, *np.searchsorted(x, cuts), len(x)] for x in side]) for side in (left, right)]
    salt = W.mix(np.arange(len(left), dtype=np.uint64) + np.uint64(0x8CB92BA72F3D8DD7))
    for k in range(PRODUCT_RANGES):
        rows = np.flatnonzero(alive)
        if not len(rows):
            break
        parts = [np.concatenate([side[i][edge[i, k] : edge[i, k + 1]] ^ salt[i] for i in rows]) for side, edge in zip((left, right), edges)]
        owner = np.repeat(rows, edges[0][rows, k + 1] - edges[0][rows, k])
        both = np.concatenate(parts)
        order = np.argsort(both, kind="stable")
        hit = order[:-1][both[order][1:] == both[order][:-1]]
        total += np.bincount(owner[hit], minlength=len(left))
        rest = np.minimum(*(side - edge[:, k + 1] for side, edge in zip(sizes, edges)))
        alive &= total + rest >= need
    return np.where(alive, total, -1)


def _linked(percent: int):
    def run(batches):
        for batch in batches:
            left, right = ([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in batch[c]] for c in ("grams_a", "grams_b"))
            step = 512
            keep = np.concatenate([overlaps(left[i : i + step], right[i : i + step], percent) >= 0 for i in range(0, len(left), step)] or [np.zeros(0, bool)])
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def ngram_jaccard_components(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word n-gram sets reach a Jaccard similarity of ``percent`` / 100.

    Returns one row per input row: ``id_column``, n_shingles (distinct n-grams), component_id (the smallest id
    reachable by links, its own included) and n_copies (rows with the same n-gram set). A text with fewer than
    ``shingle_words`` words is one n-gram. A null or blank text has none and is linked with nothing. Ids are
    integers; rows that repeat an id are linked by their texts like any others, and rows without one are left out.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    rows = saved(spark, texts.mapInArrow(_matrix_rows("id", "text", shingle_words), "id long, n long, node long, sample binary, mark binary"), "rows")
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("n_copies"))

    common = spark.sparkContext.broadcast(_common_grams(rows))
    buckets = 4 * shuffle_partitions(spark)
    blocks = texts.select("text").mapInArrow(_key_blocks("text", shingle_words, percent, buckets, common), "bucket int, keys binary, nodes binary")
    groups = blocks.groupBy("bucket").applyInArrow(_groups, "group long, node long, rank long")
    groups = saved(spark, groups.dropDuplicates(["group", "node"]), "groups")

    def texts_of(wanted: DataFrame) -> DataFrame:
        """One text of each wanted row; with ids that repeat, maybe others too."""
        return texts.join(wanted.select("node").distinct().join(nodes, "node").select("id").distinct(), "id", "left_semi").select("text")

    marks = rows.where("node is not null").select("node", "n", "mark").dropDuplicates(["node"])
    marks = saved(spark, marks.join(groups.select("node").distinct(), "node", "left_semi"), "signatures")
    sets = lambda wanted, label: saved(spark, texts_of(wanted).mapInArrow(_gram_sets("text", shingle_words), "node long, grams binary"), label)
    roots, joined = _resolve(spark, groups, marks, sets, percent)

    known = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    known = known.join(joined, "root", "left").withColumn("root", F.coalesce("top", "root"))
    smallest = known.groupBy("root").agg(F.min("id").alias("component_id"))
    known = known.join(smallest, "root").select("node", "n_copies", "component_id")
    return rows.select("id", "n", "node").join(known, "node", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")
    )


def _resolve(spark: SparkSession, groups: DataFrame, marks: DataFrame, sets, percent: int) -> tuple[DataFrame, DataFrame]:
    """Components (node, root) of the links to pivots, and those of them that other links join (root, top).

    ``sets`` gives the n-gram sets of the rows that it is asked for.
    """
    side = lambda table, value, name: table.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in value])

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = saved(spark, pairs, "pairs")
        found = sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), "sets")
        compared = pairs.join(side(found, ["grams"], "a"), "a").join(side(found, ["grams"], "b"), "b")
        return saved(spark, compared.mapInArrow(_linked(percent), "a long, b long"), "linked")

    first = groups.where("rank = 1").select("group", F.col("node").alias("a"))
    stars = groups.where("rank > 1").join(first, "group").select("group", "a", F.col("node").alias("b"), "rank")
    marked = stars.select("a", "b").distinct().join(side(marks, ["n", "mark"], "a"), "a").join(side(marks, ["n", "mark"], "b"), "b")
    roots = component_roots(spark, linked(marked.mapInArrow(_possible(percent), "a long, b long")))

    labelled = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    state = labelled.groupBy("group").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.max("rank").alias("size"))
    unsettled = saved(spark, labelled.join(state.where("lo != hi and size > 2").select("group"), "group", "left_semi"), "unsettled")
    clusters = component_roots(spark, stars.join(unsettled.select("group").distinct(), "group", "left_semi").select("a", "b"))
    clusters = clusters.union(clusters.select("root", "root").distinct()).toDF("node", "cluster")
    members = clusters.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = saved(spark, _sparse_groups(unsettled, members), "sparse-groups")

    small = unsettled.join(apart.where(F.col("rows") <= SMALL_GROUP).select("group"), "group", "left_semi")
    dealt = small.join(marks, "node").withColumn("part", F.pmod(F.xxhash64("group"), F.lit(4 * shuffle_partitions(spark))))
    near = linked(dealt.groupBy("part").applyInArrow(_group_pairs(percent), "a long, b long").distinct())
    for name in ("a", "b"):
        near = near.join(roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}")), name, "left")
    near = near.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))

    large = unsettled.join(apart.where(F.col("rows") > SMALL_GROUP).select("group"), "group", "left_semi")
    members = members.join(apart.select("cluster").distinct(), "cluster", "left_anti").select("cluster", "node", "root")
    members = members.union(large.select("group", "node", "root"))
    # only rows with a possible partner in another component take part in the product
    blocks = ["cluster", "row_block", "column_block"]
    marked = members.join(marks.withColumnRenamed("mark", "value"), "node")
    open_rows = _tiles(marked, "n", TILE_MARKS).groupBy(*blocks).applyInArrow(_tile_partners(percent), "cluster long, node long, root long").distinct()
    open_rows = saved(spark, open_rows, "open-rows")
    valued = open_rows.join(sets(open_rows, "open-sets").select("node", F.col("grams").alias("value"), (F.octet_length("grams") / 8).alias("n")), "node")
    more = _tiles(valued, "n", TILE_GRAMS).groupBy(*blocks).applyInArrow(_tile_links(percent), "a long, b long")
    return roots, component_roots(spark, more.union(near)).toDF("root", "top")


def _sparse_groups(groups: DataFrame, members: DataFrame) -> DataFrame:
    """The groups (group, cluster, rows) of those clusters that have more pairs to compare than their groups together.

    ``groups`` has group, node, root and rank, ``members`` has cluster, node and root.
    """

    def products(table: DataFrame, unit: str) -> DataFrame:
        parts = table.groupBy(unit, "root").agg(F.count("*").alias("rows")).groupBy(unit)
        return parts.agg(F.sum("rows").alias("rows"), (F.sum("rows") * (F.sum("rows") - F.max("rows"))).alias("pairs"))

    pivots = groups.where("rank = 1").select("group", "node").join(members, "node").select("group", "cluster")
    own = products(groups, "group").join(pivots, "group")
    whole = products(members, "cluster").select("cluster", F.col("pairs").alias("whole"))
    sparse = own.groupBy("cluster").agg(F.sum("pairs").alias("pairs")).join(whole, "cluster").where("pairs < whole").select("cluster")
    return own.join(sparse, "cluster", "left_semi").select("group", "cluster", "rows")


def _tiles(sized: DataFrame, size: str, most: int) -> DataFrame:
    """The tiles of each cluster's product: its loose rows, those outside its largest component, by all its rows.

    ``sized`` has cluster, node, root, n and value. Rows are dealt to blocks of about ``most`` n-grams, so a tile fits
    in memory whatever the cluster's size.
    """
    parts = sized.groupBy("cluster", "root").agg(F.count("*").alias("rows"), F.max(size).alias("longest"))
    shape = parts.groupBy("cluster").agg(
        F.max(F.struct("rows", "root"))["root"].alias("largest"),
        F.ceil(F.sum("rows") * F.max("longest") / most).cast("int").alias("columns"),
        F.ceil((F.sum("rows") - F.max("rows")) * F.max("longest") / most).cast("int").alias("blocks"),
    )
    rows = sized.join(shape, "cluster").withColumn("loose", F.col("root") != F.col("largest"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    kept = ["cluster", "node", "root", "n", "value"]
    rows = rows.where("blocks > 0")
    left = rows.where("loose").select(*kept, F.lit(True).alias("is_row"), own("blocks").alias("row_block"), every("columns").alias("column_block"))
    right = rows.select(*kept, F.lit(False).alias("is_row"), every("blocks").alias("row_block"), own("columns").alias("column_block"))
    return left.union(right)


def _tile_partners(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """The rows of a tile, on either side, whose signature allows a link to another component."""
        table = table.combine_chunks()
        is_row, roots, sizes = table["is_row"].to_numpy(), table["root"].to_numpy(), table["n"].to_numpy()
        marks = [np.frombuffer(x.as_buffer(), np.uint8) for x in table["value"]]
        columns, partners = np.flatnonzero(~is_row), np.zeros(len(marks), dtype=bool)
        known = Signatures([marks[i] for i in columns], sizes[columns], percent)
        for i in np.flatnonzero(is_row):
            near = columns[known.near(marks[i], sizes[i])]
            near = near[roots[near] != roots[i]]
            partners[near] = True
            partners[i] = len(near) > 0
        return table.select(["cluster", "node", "root"]).filter(pa.array(partners))

    return run


def _tile_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Links between the components of a tile's rows."""
        table = table.combine_chunks()
        is_row = table["is_row"].to_numpy()
        roots = table["root"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["value"]]
        columns = np.flatnonzero(~is_row)
        sizes = np.array([len(sets[i]) for i in columns], dtype=np.int64)
        values = np.concatenate([sets[i] for i in columns]) if len(columns) else np.zeros(0, np.uint64)
        order = np.argsort(values)
        values, owner = values[order], np.repeat(np.arange(len(columns)), sizes)[order]
        found = []
        for i in np.flatnonzero(is_row):
            n = len(sets[i])
            lo, hi = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
            count = hi - lo
            at = np.repeat(lo - (np.cumsum(count) - count), count) + np.arange(count.sum())
            overlap = np.bincount(owner[at], minlength=len(columns))
            hits = columns[(100 * overlap >= percent * (n + sizes - overlap)) & (roots[columns] != roots[i])]
            found += [(roots[i], other) for other in np.unique(roots[hits])]
        found = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return run
