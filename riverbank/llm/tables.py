"""Work tables: intermediate results written to the shared folder and read back."""

import re

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from riverbank.streaming.workdir import work_dir


def saved(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage at a table that every executor can read, so a lost executor costs a re-read only.
    """
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def open_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The filesystem of a path that Spark uses, and the path in it."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
