"""Stored tables: one Parquet dataset per table name inside a folder."""

from pyspark.sql import DataFrame, SparkSession

from riverbank.streaming.workdir import parallelism


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None, spread: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder``; ``columns`` prunes the scan.

    With ``spread``, a scan that yields fewer partitions than the cluster's
    default parallelism (a few large files of one row group each) is dealt
    round-robin over that many partitions, so that CPU-heavy work after it,
    such as JSON parsing, uses every core. A large table already has enough
    scan partitions and is left alone.
    """
    df = spark.read.parquet(table_path(folder, name))
    if columns:
        df = df.select(*columns)
    if spread:
        df = spread_partitions(df, spark)
    return df


def spread_partitions(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Repartition round-robin up to the default parallelism when the input has fewer partitions.

    Where the partition count cannot be read (a remote session), the input is left as it is.
    """
    want = parallelism(spark)
    try:
        have = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(want) if have < want else df
