"""Audit of text filters that are applied one after another: what each removes, and how that depends on their order.

A document fails some of the filters, and a set of filters removes every document that fails one of them. So the counts
of documents by failed filters, a handful of rows a part, tell what each of the 32 sets removes. Differences between
sets give the counts of every step in every order. A filter's fair share of the removals is its Shapley value. It is
the solution of a least-squares fit of the 32 totals by one number per filter, weighted by the size of the set, under
the constraint that the shares add up to all removals. The normal equations are solved in rational numbers, once, so
shares are exact.

The documents' own measures are built-in column expressions.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.llm.columns import let, plain_words

#: Filters by letter. The last one, a text that a document of smaller id has too, needs the whole table.
OWN_FILTERS = {
    "A": lambda words, text: F.size(words) < 200,
    "B": lambda words, text: 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
    "C": lambda words, text: 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
    "D": lambda words, text: text.rlike("[#$%&*|]"),
}
COPY_FILTER = "E"
FILTERS = "".join(OWN_FILTERS) + COPY_FILTER
SETS = 1 << len(FILTERS)
COUNTS = ["n", "good", "toxic"]
STEP_COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def share_weights(players: int) -> list[list[Fraction]]:
    """The Shapley value of each player as weights of the totals of all sets, a set being a number with a bit a player.

    The fit minimises the weighted squared differences between a set's total and the sum of its players' shares, while
    the shares of all players add up to the total of all. Its normal equations, with one multiplier for the
    constraint, are solved for all totals at once.
    """
    whole = (1 << players) - 1
    has = [[s >> i & 1 for i in range(players)] for s in range(whole + 1)]
    weight = [Fraction(0)] * (whole + 1)
    for s in range(1, whole):
        size = s.bit_count()
        weight[s] = Fraction(players - 1, comb(players, size) * size * (players - size))
    rows = []
    for i in range(players):
        left = [sum(w * h[i] * h[j] for w, h in zip(weight, has)) for j in range(players)]
        rows.append([*left, Fraction(1), *(w * h[i] for w, h in zip(weight, has))])
    rows.append([*[Fraction(1)] * players, Fraction(0), *(Fraction(s == whole) for s in range(whole + 1))])
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[players + 1 :] for row in rows[:players]]


def _failed(text: Column) -> Column:
    """The number of the set of own filters that a text fails."""
    bits = lambda words: sum((f(words, text).cast("int") * (1 << i) for i, f in enumerate(OWN_FILTERS.values())), F.lit(0))
    return let(plain_words(text), bits)


def failed_filters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """One row per document: id, part, failed (a bit for each filter, the first one lowest), good and toxic.

    A null text counts as empty and a null part as an empty string. A document without an id is no copy of another;
    rows that repeat both id and text are no copies of each other. ``good`` and ``toxic`` are 1 if ``labels``, which
    has ``id_column``, quality and toxic, says so in any row.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    part = F.coalesce(F.col(part_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), part.alias("part"), _failed(text).alias("own"), F.sha2(text, 256).alias("digest"))
    # joined by text and id, so that the copies of one text are spread over all tasks
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("is_first", F.lit(True))
    rows = rows.join(first, ["digest", "id"], "left")
    copy = F.col("is_first").isNull() & F.col("id").isNotNull()
    known = labels.groupBy(F.col(id_column).alias("id")).agg(*[F.max((F.col(c) == 1).cast("long")).alias(name) for name, c in (("good", "quality"), ("toxic", "toxic"))])
    rows = rows.join(known, "id", "left")
    found = F.col("own") + copy.cast("int") * (1 << len(OWN_FILTERS))
    return rows.select("id", "part", found.alias("failed"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")])


def order_steps(counts: np.ndarray, shares: np.ndarray) -> list[tuple]:
    """(order, step, STEP_COLUMNS...) of every order of the filters.

    ``counts`` has documents, good and toxic ones by the set of filters that they fail, as a (SETS, 3) array.
    """
    sets = np.arange(SETS)
    removed = np.array([counts[(sets & s) > 0].sum(axis=0) for s in sets])  # by each set of filters
    shapley = shares @ removed[:, 0]
    total, fails = counts[:, 0].sum(), removed[1 << np.arange(len(FILTERS)), 0]
    rows = []
    for order in permutations(range(len(FILTERS))):
        before, name = 0, "".join(FILTERS[i] for i in order)
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append((name, step, total - removed[after, 0], here[0], fails[i] - here[0], counts[1 << i, 0], here[1], here[2], shapley[i]))
            before = after
    return rows


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # multiplied by the number of orders, all weights are whole numbers
    shares = np.array([[int(w * factorial(len(FILTERS))) for w in row] for row in share_weights(len(FILTERS))])
    names = ["part", "filter_order", "step", *STEP_COLUMNS]
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.zeros((SETS, len(COUNTS)), np.int64)
            for cell in row["cells"]:
                counts[cell["failed"]] = [cell[c] for c in COUNTS]
            columns = list(zip(*order_steps(counts, shares)))
            types = [pa.string(), pa.int32(), *[pa.int64()] * len(STEP_COLUMNS)]
            yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(columns[0])), *map(pa.array, columns, types)], names)


def audit_filters(documents: DataFrame) -> DataFrame:
    """Audit rows of :func:`failed_filters`: one row per part, order of the filters and step.

    Returns part, filter_order (letters, applied from left to right), step (from 1), kept (documents left after this
    step), removed (by this step), redundant (failing its filter, but removed before), unique_fails (failing its
    filter only), good_lost and toxic_lost (removed here and so labelled) and shapley (removed by its filter, summed
    over all orders). All are counts within the part. Without documents there are no rows.
    """
    cells = documents.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells"))
    return parts.mapInArrow(_audited, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in STEP_COLUMNS))
