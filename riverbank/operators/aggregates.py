"""Keyed aggregates. Each plans as a partial (map-side) and a final hash aggregate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys, name: str = "count") -> DataFrame:
    """Rows per key; NULL keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def min_max_by_keys(df: DataFrame, keys, low: str, high: str, low_name: str = None, high_name: str = None) -> DataFrame:
    """Minimum of ``low`` and maximum of ``high`` per key, NULL values skipped."""
    return df.groupBy(*keys).agg(
        F.min(low).alias(low_name or f"min_{low}"),
        F.max(high).alias(high_name or f"max_{high}"),
    )


def conditional_value(type_col, amount_col, label: str):
    """``amount`` when ``type`` equals ``label`` exactly, else 0; NULL type gives 0."""
    return F.when(F.col(type_col) == F.lit(label), F.col(amount_col)).otherwise(F.lit(0))


def with_buy_sell(df: DataFrame, type_col: str = "Type", amount_col: str = "Amount") -> DataFrame:
    """Add Buy and Sell: the amount routed by a case-sensitive, untrimmed match on type."""
    return df.withColumns(
        {
            "Buy": conditional_value(type_col, amount_col, "BUY"),
            "Sell": conditional_value(type_col, amount_col, "SELL"),
        }
    )


def sum_as_long(c: str, name: str):
    """Sum of an integer column as bigint, NULLs skipped, NULL only if all are NULL."""
    return F.sum(F.col(c).cast("long")).alias(name)


def conditional_sums(df: DataFrame, keys, labels: dict, type_col: str = "Type", amount_col: str = "Amount") -> DataFrame:
    """Per key, one sum per output name of the amounts whose type equals its label.

    An absent side sums zeros, so it is 0, not NULL.
    """
    return df.groupBy(*keys).agg(
        *[F.sum(conditional_value(type_col, amount_col, label).cast("long")).alias(name) for name, label in labels.items()]
    )
