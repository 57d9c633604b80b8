import math
import random
from collections import Counter

import pytest

from riverbank.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters
from riverbank.plans.text import word_counts


def test_distinct_estimate_within_five_percent(spark):
    rnd = random.Random(3)
    rows = [("hot", f"c{rnd.randrange(20000)}") for _ in range(30000)] + [("small", "x"), ("small", "y"), ("empty", None)]
    got = {r.k: r.n for r in approx_distinct_by(spark.createDataFrame(rows, "k string, v string"), ["k"], "v", "n").collect()}
    exact = len({v for k, v in rows if k == "hot"})
    assert abs(got["hot"] - exact) <= 0.05 * exact
    assert got["small"] == 2 and got["empty"] == 0


def test_quantiles_lie_within_rank_bound(spark):
    rnd = random.Random(5)
    values = [rnd.gauss(100, 30) for _ in range(20000)] + [5.0] * 3000
    df = spark.createDataFrame([("s", v) for v in values] + [("none", None)], "k string, v double")
    got = {r.k: r for r in approx_quantiles_by(df, ["k"], "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    ordered = sorted(values)
    n = len(ordered)
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        value = got["s"][name]
        assert value in set(values)
        lo = next(i for i, x in enumerate(ordered) if x == value) + 1
        hi = n - next(i for i, x in enumerate(reversed(ordered)) if x == value)
        target = math.ceil(q * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert got["none"].p50 is None


def test_heavy_hitters_equal_brute_force(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(3000)]
    lines = [" ".join(rnd.choices(vocab, weights=[1 / (i + 1) ** 1.2 for i in range(3000)], k=20)) for _ in range(2000)]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r.word: r["count"] for r in heavy_hitters(word_counts(df), "word", "count", 0.001).collect()}
    counts = Counter(t for x in lines for t in x.split(" "))
    total = sum(counts.values())
    assert got == {w: c for w, c in counts.items() if c >= 0.001 * total}


@pytest.mark.parametrize("tables", ["sf001", "odd_tables"])
def test_token_heavy_hitters_on_the_tables(spark, request, tables):
    from riverbank.plans import text
    from tests.reference import duck

    folder = request.getfixturevalue(tables)
    counts = Counter(dict(duck(folder).execute(text.WORD_COUNT_SQL).fetchall()))
    got = {r.word: r["count"] for r in text.token_heavy_hitters(spark, folder).collect()}
    assert got == {w: c for w, c in counts.items() if c >= 0.001 * sum(counts.values())}
