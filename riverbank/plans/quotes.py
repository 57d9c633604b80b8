"""Daily price quotes: yearly price ranges, volumes and duplicate checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.functions.numbers import round_half_up, spread_percent
from riverbank.operators.aggregates import min_max_by_keys
from riverbank.operators.windows import running_sum
from riverbank.plans import sqlparts
from riverbank.sources.tables import read_table

QUOTES = "daily_quotes"


# Transforms: DataFrame in, DataFrame out; they work on streams as well.


def yearly_price_range(quotes: DataFrame, sort: bool = True) -> DataFrame:
    """Per Name and calendar year: lowest Low, highest High (both rounded to 2 places)
    and percent_change, the rounded spread between them in percent.

    percent_change is computed from the rounded values and ignores which came
    first, so it is a spread, not a return. NULL when the low is NULL or 0.
    The result is sorted by Name, then Year, both descending with NULLs last;
    on a stream that needs complete mode.
    """
    ranged = min_max_by_keys(quotes.withColumn("Year", F.year("Date")), ["Name", "Year"], "Low", "High", "__low", "__high")
    result = ranged.select(
        "Name",
        "Year",
        round_half_up("__low", 2).cast("double").alias("lowest"),
        round_half_up("__high", 2).cast("double").alias("highest"),
    ).withColumn("percent_change", round_half_up(spread_percent("highest", "lowest"), 0))
    if sort:
        result = result.orderBy(F.col("Name").desc_nulls_last(), F.col("Year").desc_nulls_last())
    return result


# Queries over a folder of tables.


def _quotes(spark: SparkSession, tables_dir: str, columns) -> DataFrame:
    return read_table(spark, tables_dir, QUOTES, list(columns))


def yearly_price_range_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_price_range(_quotes(spark, tables_dir, ["Name", "Date", "Low", "High"]))


def yearly_low_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = _quotes(spark, tables_dir, ["Name", "Date", "Low", "High"]).withColumn("Year", F.year("Date"))
    return min_max_by_keys(quotes, ["Name", "Year"], "Low", "High", "lowest_low", "highest_high")


def quote_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quotes(spark, tables_dir, ["Name", "Date"]).withColumn("Year", F.year("Date"))


def rounded_lows(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = _quotes(spark, tables_dir, ["Name", "Date", "Low"])
    return quotes.withColumns({"low_2dp": round_half_up("Low", 2), "low_0dp": round_half_up("Low", 0)})


def quote_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = _quotes(spark, tables_dir, ["Name", "Date", "High", "Low"])
    return quotes.withColumn("spread_pct", spread_percent("High", "Low"))


def running_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative Volume per Name up to each Date, ties on a day summed together.

    Blocks are calendar months, so one very long series is still summed by
    many tasks.
    """
    quotes = _quotes(spark, tables_dir, ["Name", "Date", "Volume"]).where(F.col("Date").isNotNull())
    return running_sum(quotes, "Date", {"running_volume": "Volume"}, ["Name"], block=F.trunc("Date", "month"))


def quotes_sorted_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quotes(spark, tables_dir, ["Name", "Date", "Close"]).orderBy(
        F.col("Name").desc_nulls_last(), F.col("Date").desc_nulls_last()
    )


def ticker_yearly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = _quotes(spark, tables_dir, ["Name", "Date", "Volume"]).withColumn("Year", F.year("Date"))
    return quotes.groupBy("Name", "Year").agg(F.sum("Volume").alias("volume"), F.count_distinct("Date").alias("days"))


def quote_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker days quoted more than once, with the number of files and whether the copies differ."""
    quotes = _quotes(spark, tables_dir, ["Name", "Date", "Open", "High", "Low", "Close", "AdjClose", "Volume", "source_file"])
    prices = F.struct("Open", "High", "Low", "Close", "AdjClose", "Volume")
    grouped = (
        quotes.where(F.col("Name").isNotNull() & F.col("Date").isNotNull())
        .groupBy("Name", "Date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min(prices).alias("__lo"),
            F.max(prices).alias("__hi"),
        )
    )
    return grouped.where(F.col("copies") > 1).select(
        "Name", "Date", "copies", "files", (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("conflicting")
    )


# Reference SQL (DuckDB, over the stored tables) stating what the queries return.

_YEAR = "CAST(year(Date) AS INTEGER)"

YEARLY_PRICE_RANGE_SQL = f"""
SELECT Name, Year, lowest, highest,
  {sqlparts.round_half_up('(highest / NULLIF(lowest, 0) - 1) * 100', 0)} AS percent_change
FROM (SELECT Name, {_YEAR} AS Year, {sqlparts.round_half_up('min(Low)', 2)} AS lowest, {sqlparts.round_half_up('max(High)', 2)} AS highest
      FROM daily_quotes GROUP BY 1, 2)
ORDER BY Name DESC NULLS LAST, Year DESC NULLS LAST"""

YEARLY_LOW_HIGH_SQL = f"""
SELECT Name, {_YEAR} AS Year, min(Low) AS lowest_low, max(High) AS highest_high FROM daily_quotes GROUP BY 1, 2"""

QUOTE_YEARS_SQL = f"""SELECT Name, Date, {_YEAR} AS Year FROM daily_quotes"""

ROUNDED_LOWS_SQL = f"""
SELECT Name, Date, Low, {sqlparts.round_half_up('Low', 2)} AS low_2dp, {sqlparts.round_half_up('Low', 0)} AS low_0dp FROM daily_quotes"""

QUOTE_SPREADS_SQL = """SELECT Name, Date, High, Low, (High / NULLIF(Low, 0) - 1) * 100 AS spread_pct FROM daily_quotes"""

RUNNING_VOLUME_SQL = """
SELECT Name, Date, Volume,
  CAST(sum(Volume) OVER (PARTITION BY Name ORDER BY Date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_volume
FROM daily_quotes WHERE Date IS NOT NULL"""

QUOTES_SORTED_DESCENDING_SQL = """SELECT Name, Date, Close FROM daily_quotes ORDER BY Name DESC NULLS LAST, Date DESC NULLS LAST"""

TICKER_YEARLY_VOLUME_SQL = f"""
SELECT Name, {_YEAR} AS Year, CAST(sum(Volume) AS BIGINT) AS volume, count(DISTINCT Date) AS days FROM daily_quotes GROUP BY 1, 2"""

QUOTE_DUPLICATE_ROWS_SQL = """
SELECT Name, Date, count(*) AS copies, count(DISTINCT source_file) AS files,
  count(DISTINCT struct_pack(o := Open, h := High, l := Low, c := Close, a := AdjClose, v := Volume)) > 1 AS conflicting
FROM daily_quotes WHERE Name IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

QUOTE_ROWS_SQL = """SELECT Date, Open, High, Low, Close, AdjClose AS "Adj Close", Volume, Name FROM daily_quotes"""
