"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt to blocks. In each block every dimension has a list of its vectors, sorted by that component. The
search reads all lists from both ends, some places at a time, and scores every vector that turns up. No vector that
is still unread can score more than the sum, over dimensions, of the query's component times the list's value where
reading stands. A query is done with the block once its k-th best score is above that bound.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors and queries of a block.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
#: Places read from each end of the lists at first; each later step reads up to twice as many.
FIRST_PLACES = 4


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; floating-point products are used while they are exact."""
    size = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(queries.shape[1], 1)
    kind = np.float32 if size < 2**24 else np.float64 if size < 2**53 else np.int64
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def threshold_top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the places in ``vectors`` and the scores of its ``k`` best; ties go to the smaller id.

    A vector whose id is the query's own takes no part.
    """
    by_id = np.argsort(ids, kind="stable")
    vectors, ids = vectors[by_id], ids[by_id]
    n, dimensions = vectors.shape
    lists = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, lists, axis=0)
    read = np.zeros(n, dtype=bool)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    active, places, at = np.arange(len(queries)), FIRST_PLACES, 0
    while len(active) and n:
        upto = min(at + places, n)
        seen = np.zeros(n, dtype=bool)
        seen[lists[at:upto].ravel()] = True
        seen[lists[n - upto : n - at].ravel()] = True
        new = np.flatnonzero(seen & ~read)
        read |= seen
        scores = _scores(queries[active], vectors[new])
        low, high = values[min(upto, n - 1)], values[max(n - 1 - upto, 0)]
        wanted = queries[active]
        bound = np.maximum(wanted * low, wanted * high).sum(axis=1) if not read.all() else np.full(len(active), np.iinfo(np.int64).min)
        going = []
        for row, i in enumerate(active):
            own = scores[row]
            cut = np.flatnonzero(own >= np.partition(own, len(own) - k - 1)[len(own) - k - 1]) if len(own) > k + 1 else np.arange(len(own))
            cut = cut[ids[new[cut]] != query_ids[i]]
            found, score = np.concatenate((best[i][0], new[cut])), np.concatenate((best[i][1], own[cut]))
            order = np.lexsort((found, -score))[:k]
            best[i] = found[order], score[order]
            if not read.all() and (len(order) < k or score[order[-1]] <= bound[row]):
                going.append(i)
        active, at, places = np.array(going, dtype=np.int64), upto, places * 2
    return [(by_id[found], score) for found, score in best]


def _tile(k: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        is_query, ids = table["is_query"].to_numpy(), table["id"].to_numpy()
        rows = table["vector"].to_pylist()
        width = max(map(len, rows), default=0)
        matrix = np.array([r + [0] * (width - len(r)) for r in rows], dtype=np.int64).reshape(len(rows), width)
        queries, vectors = np.flatnonzero(is_query), np.flatnonzero(~is_query)
        if not len(queries) or not len(vectors):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        found = threshold_top(matrix[queries], ids[queries], matrix[vectors], ids[vectors], k)
        return pa.table({
            "query_id": np.repeat(ids[queries], [len(f) for f, _ in found]),
            "vec_id": np.concatenate([ids[vectors[f]] for f, _ in found]),
            "score": np.concatenate([s for _, s in found]),
        })

    return run


def top_inner_products(spark: SparkSession, vectors: DataFrame, is_query, k: int, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row where ``is_query`` holds.

    Components are turned into floor(scale * component), so scores are exact integers. Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller id, and a query's own id is left out. Vectors that are null or hold
    a null or non-finite component take no part. A shorter vector counts as filled up with zeros.
    Of rows that repeat an id, the one with the largest vector counts, compared component by component.
    """
    whole = F.transform(vector_column, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(id_column).isNotNull() & F.coalesce(sound, F.lit(False)))
    rows = rows.select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asked"))
    rows = rows.groupBy("id").agg(F.max("vector").alias("vector"), F.max("asked").alias("asked"))
    counts = rows.agg(F.count("*").alias("n"), F.count_if("asked").alias("queries")).first()
    blocks, query_blocks = -(-counts.n // BLOCK_VECTORS) or 1, -(-counts.queries // BLOCK_QUERIES) or 1
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tiles = rows.where("asked").select("id", "vector", F.lit(True).alias("is_query"), own(query_blocks).alias("query_block"), every(blocks).alias("block"))
    tiles = tiles.union(rows.select("id", "vector", F.lit(False), every(query_blocks), own(blocks)))
    found = tiles.groupBy("query_block", "block").applyInArrow(_tile(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
