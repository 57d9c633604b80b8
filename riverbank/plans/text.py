"""Text lines: word counts, token rows, hourly counts and heavy hitters.

Tokens are the pieces between single spaces; nothing else splits, and empty
pieces count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.functions.text import split_tokens
from riverbank.operators.aggregates import count_by_key
from riverbank.operators.sketches import heavy_hitters
from riverbank.operators.windows import tumbling_window
from riverbank.plans import sqlparts
from riverbank.sources.tables import read_table

LINES = "text_lines"


# Transforms: DataFrame in, DataFrame out; they work on streams as well.


def tokens(lines: DataFrame, keep=(), value_col: str = "value") -> DataFrame:
    """One row per token (column ``word``); NULL lines yield nothing."""
    return lines.select(*keep, F.explode(split_tokens(value_col)).alias("word"))


def word_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences of every token across all lines."""
    return count_by_key(tokens(lines, value_col=value_col), ["word"])


# Queries over a folder of tables.


def _lines(spark: SparkSession, tables_dir: str, columns) -> DataFrame:
    return read_table(spark, tables_dir, LINES, list(columns))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(_lines(spark, tables_dir, ["value"]))


def token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens(_lines(spark, tables_dir, ["line_id", "value"]), keep=["line_id"]).withColumnRenamed("word", "token")


def split_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir, ["line_id", "value"]).select("line_id", split_tokens("value").alias("tokens"))


def word_count_windowed(spark: SparkSession, tables_dir: str, duration: str = "1 hour") -> DataFrame:
    """Token counts per window of arrival time."""
    toks = tokens(_lines(spark, tables_dir, ["received_at", "value"]), keep=["received_at"])
    return tumbling_window(toks, "received_at", duration, [F.count(F.lit(1)).alias("count")], keys=["word"]).select(
        "start", "end", "word", "count"
    )


def token_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``share`` of all tokens, with their counts."""
    lines = read_table(spark, tables_dir, LINES, ["value"], spread=True)
    return heavy_hitters(word_counts(lines), "word", "count", share)


# Reference SQL (DuckDB, over the stored tables) stating what the queries return.

_TOKENS = "SELECT line_id, received_at, UNNEST(string_split(value, ' ')) AS word FROM text_lines WHERE value IS NOT NULL"

WORD_COUNT_SQL = f"""SELECT word, count(*) AS count FROM ({_TOKENS}) GROUP BY word"""

TOKEN_ROWS_SQL = f"""SELECT line_id, word AS token FROM ({_TOKENS})"""

SPLIT_TOKENS_SQL = """SELECT line_id, string_split(value, ' ') AS tokens FROM text_lines"""

WORD_COUNT_WINDOWED_SQL = f"""
SELECT {sqlparts.window_start('received_at', 3600)} AS start, {sqlparts.window_start('received_at', 3600)} + INTERVAL 1 HOUR AS "end",
  word, count(*) AS count FROM ({_TOKENS}) GROUP BY 1, 2, 3"""

LINES_FROM_FILES_SQL = """
SELECT UNNEST(list_slice(regexp_split_to_array(value || chr(10), '\\r\\n|\\r|\\n'), 1, -2)) AS value
FROM text_lines WHERE value IS NOT NULL"""
