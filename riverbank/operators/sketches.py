"""Approximate aggregates with stated error bounds, and exact heavy hitters; all mergeable map-side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys, value_col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per key.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well
    within 5% of the exact count. A group with no value estimates 0.
    """
    return df.groupBy(*keys).agg(F.approx_count_distinct(F.col(value_col), rsd).alias(name))


def approx_quantiles_by(df: DataFrame, keys, value_col: str, quantiles: dict, accuracy: int = 10_000) -> DataFrame:
    """Per key, values at the given quantiles (``{output: q}``), each a value present in the group.

    The rank error is at most ``n / accuracy``; NULLs are skipped and an empty
    group gives NULL.
    """
    qs = list(quantiles.values())
    grouped = df.groupBy(*keys).agg(F.percentile_approx(F.col(value_col), qs, accuracy).alias("__q"))
    return grouped.select(*keys, *[F.col("__q")[i].alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(counts: DataFrame, item_col: str, count_col: str, share: float) -> DataFrame:
    """Items whose count is at least ``share`` of the total of all counts.

    ``counts`` holds one row per item. The total is one number, computed by a
    distributed aggregate, and the threshold is then a plain filter.
    """
    total = counts.agg(F.sum(count_col).alias("total")).first()["total"] or 0
    return counts.where(F.col(count_col) >= F.lit(share * total)).select(item_col, count_col)
