"""Connected components of a graph held as a DataFrame of links."""

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from riverbank.llm.tables import saved, shuffle_partitions

#: A task takes about so many links, so that a few links are not spread over very many tasks.
TASK_LINKS = 50_000


def component_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node id reachable from each linked node, as rows (node, root).

    ``links`` has long columns ``a`` and ``b``. Every round points the neighbours of each node at the smallest
    of them, first the larger neighbours and then the smaller ones, until each component is a star around its
    smallest node. That takes about log(n) rounds, and no task ever holds a whole component's links in memory.
    Empty links give no rows.
    """
    pairs = lambda *rows: F.inline(F.array(*[F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in rows]))
    by_node = Window.partitionBy("u")

    def kept(edges: DataFrame, tasks: int) -> tuple[DataFrame, Row]:
        edges = saved(spark, edges.distinct().coalesce(tasks), "links")
        return edges, edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()

    most = shuffle_partitions(spark)
    edges, state = kept(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root"), most)
    seen = None
    while state.n and state != seen:
        tasks = min(most, 8 + state.n // TASK_LINKS)
        both = edges.select(pairs(("node", "root"), ("root", "node")))
        large = both.withColumn("m", F.least("u", F.min("v").over(by_node))).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks)
        small = large.withColumn("m", F.min("v").over(by_node)).select(pairs(("u", "m"), ("v", "m"))).coalesce(tasks)
        seen, (edges, state) = state, kept(small.toDF("node", "root").where("node != root"), tasks)
    return edges
