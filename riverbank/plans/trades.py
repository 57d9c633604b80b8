"""Trades: buy and sell totals per event-time window, running positions, parse checks.

Trades arrive as JSON broker messages (``trade_messages``) with the time as
text. A record is kept for the window totals only when its time matches
``yyyy-MM-dd HH:mm:ss`` exactly (read as UTC); its amount counts as a buy or
a sell by an exact, case-sensitive match on its type, and as 0 otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.functions.avro import avro_record
from riverbank.functions.messages import encode_json, payload_text, with_parsed_json
from riverbank.functions.times import parse_timestamp_utc, utc_date
from riverbank.operators.aggregates import conditional_sums, sum_as_long, with_buy_sell
from riverbank.operators.nested import expand_struct
from riverbank.operators.quality import quarantine, with_trade_reason
from riverbank.operators.windows import buy_sell_totals, running_net_position
from riverbank.plans import sqlparts
from riverbank.schemas import TRADE
from riverbank.sources.tables import read_table

MESSAGES = "trade_messages"
RECORD_KEY = ("partition", "offset")
WINDOW = "15 minutes"
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


# Transforms: DataFrame in, DataFrame out; they work on streams as well.


def parse_trades(messages: DataFrame, keep=()) -> DataFrame:
    """Parse each message's value into column ``trade``."""
    return with_parsed_json(messages, payload_text("value"), TRADE, "trade", keep)


def trade_rows(messages: DataFrame, keep=()) -> DataFrame:
    """The parsed trade fields as columns, CreatedTime parsed to a UTC timestamp, plus Buy and Sell."""
    flat = expand_struct(parse_trades(messages, keep), "trade", keep)
    return with_buy_sell(flat.withColumn("CreatedTime", parse_timestamp_utc("CreatedTime", TIME_PATTERN)))


def kept_trades(messages: DataFrame, keep=()) -> DataFrame:
    """Trade rows whose time parsed; the others cannot be placed in a window."""
    return trade_rows(messages, keep).where(F.col("CreatedTime").isNotNull())


def window_totals(messages: DataFrame, keys=(), duration: str = WINDOW) -> DataFrame:
    """TotalBuy and TotalSell per event-time window (and key) over the kept trades."""
    return buy_sell_totals(kept_trades(messages), "CreatedTime", duration, keys)


# Queries over a folder of tables.


def _messages(spark: SparkSession, tables_dir: str, columns=("partition", "offset", "value"), spread: bool = False) -> DataFrame:
    """Trade records; ``spread`` only for the heavier multi-view parse of the quarantine."""
    return read_table(spark, tables_dir, MESSAGES, list(columns), spread=spread)


def trade_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_totals(_messages(spark, tables_dir, ["value"]))


def trade_windows_by_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_totals(_messages(spark, tables_dir, ["value"]), keys=["BrokerCode"])


def running_net_position_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_net_position(trade_window_totals(spark, tables_dir))


def running_net_position_by_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_net_position(trade_windows_by_broker(spark, tables_dir), partition_by=["BrokerCode"])


def parsed_trade_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_trades(_messages(spark, tables_dir), RECORD_KEY)


def expanded_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expand_struct(parse_trades(_messages(spark, tables_dir), RECORD_KEY), "trade", RECORD_KEY)


def derived_trade_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_rows(_messages(spark, tables_dir), RECORD_KEY)


def routed_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_buy_sell(expanded_trades(spark, tables_dir)).select(*RECORD_KEY, "Type", "Amount", "Buy", "Sell")


def broker_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TotalBuy and TotalSell per broker over every record, whatever its time."""
    return conditional_sums(expanded_trades(spark, tables_dir), ["BrokerCode"], {"TotalBuy": "BUY", "TotalSell": "SELL"})


def parsed_trade_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = expanded_trades(spark, tables_dir)
    return flat.select(*RECORD_KEY, "CreatedTime", parse_timestamp_utc("CreatedTime", TIME_PATTERN).alias("created_at"))


def trade_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_trade_struct(spark, tables_dir).select(*RECORD_KEY, encode_json("trade").alias("json"))


def trade_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_trade_struct(spark, tables_dir).select(*RECORD_KEY, avro_record("trade", TRADE).alias("avro"))


def broker_daily_net_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = kept_trades(_messages(spark, tables_dir, ["value"]))
    daily = kept.groupBy("BrokerCode", utc_date("CreatedTime").alias("trade_date")).agg(
        sum_as_long("Buy", "TotalBuy"), sum_as_long("Sell", "TotalSell")
    )
    return daily.withColumn("NetValue", F.col("TotalBuy") - F.col("TotalSell"))


def trade_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from trade time to broker arrival, in seconds, for records whose time parses."""
    msgs = _messages(spark, tables_dir, ["partition", "offset", "value", "timestamp"])
    rows = trade_rows(msgs, RECORD_KEY + ("timestamp",)).where(F.col("CreatedTime").isNotNull())
    delay = (F.unix_micros("timestamp") - F.unix_micros("CreatedTime")).cast("double") / F.lit(1_000_000.0)
    return rows.select(
        *RECORD_KEY,
        F.col("CreatedTime").alias("created_at"),
        F.col("timestamp").alias("broker_time"),
        delay.alias("delay_seconds"),
    )


def trade_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine(with_trade_reason(_messages(spark, tables_dir, spread=True), "value", RECORD_KEY, TIME_PATTERN))



def broker_window_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broker's buy and sell totals per 15-minute window and its share of the window's volume.

    Volume is TotalBuy plus TotalSell (NULL totals as 0); the share is NULL when the window's
    volume is 0. Window volumes are one row per window, joined back on the window start.
    """
    by_broker = trade_windows_by_broker(spark, tables_dir).withColumn(
        "volume", F.coalesce(F.col("TotalBuy"), F.lit(0)) + F.coalesce(F.col("TotalSell"), F.lit(0))
    )
    per_window = by_broker.groupBy("start").agg(F.sum("volume").alias("window_volume"))
    joined = by_broker.join(per_window, "start")
    share = F.try_divide(F.col("volume").cast("double"), F.col("window_volume").cast("double"))
    return joined.select("BrokerCode", "start", "end", "TotalBuy", "TotalSell", "volume", share.alias("share"))

# Reference SQL (DuckDB, over the stored tables) stating what the queries return.

_T = sqlparts.parsed_trades()
_KEPT = f"""SELECT *, {sqlparts.strict_utc_time('CreatedTime')} AS created_at,
  CASE WHEN Type = 'BUY' THEN Amount ELSE 0 END AS Buy,
  CASE WHEN Type = 'SELL' THEN Amount ELSE 0 END AS Sell
FROM ({_T})"""

PARSED_TRADE_STRUCT_SQL = f"""
SELECT "partition", "offset",
  CASE WHEN value IS NULL OR regexp_full_match(txt, '\\s*') THEN NULL
       ELSE struct_pack(CreatedTime := CreatedTime, Type := Type, Amount := Amount, BrokerCode := BrokerCode) END AS trade
FROM ({_T})"""

EXPANDED_TRADES_SQL = f"""SELECT "partition", "offset", CreatedTime, Type, Amount, BrokerCode FROM ({_T})"""

DERIVED_TRADE_COLUMNS_SQL = f"""
SELECT "partition", "offset", created_at AS CreatedTime, Type, Amount, BrokerCode, Buy, Sell FROM ({_KEPT})"""

ROUTED_AMOUNTS_SQL = f"""SELECT "partition", "offset", Type, Amount, Buy, Sell FROM ({_KEPT})"""

BROKER_TOTALS_SQL = f"""
SELECT BrokerCode, CAST(sum(Buy) AS BIGINT) AS TotalBuy, CAST(sum(Sell) AS BIGINT) AS TotalSell
FROM ({_KEPT}) GROUP BY BrokerCode"""

PARSED_TRADE_TIMES_SQL = f"""SELECT "partition", "offset", CreatedTime, created_at FROM ({_KEPT})"""

_WINDOW_START = sqlparts.window_start("created_at", 900)

TRADE_WINDOW_TOTALS_SQL = f"""
SELECT {_WINDOW_START} AS start, {_WINDOW_START} + INTERVAL 15 MINUTE AS "end",
  CAST(sum(Buy) AS BIGINT) AS TotalBuy, CAST(sum(Sell) AS BIGINT) AS TotalSell
FROM ({_KEPT}) WHERE created_at IS NOT NULL GROUP BY 1"""

TRADE_WINDOWS_BY_BROKER_SQL = f"""
SELECT BrokerCode, {_WINDOW_START} AS start, {_WINDOW_START} + INTERVAL 15 MINUTE AS "end",
  CAST(sum(Buy) AS BIGINT) AS TotalBuy, CAST(sum(Sell) AS BIGINT) AS TotalSell
FROM ({_KEPT}) WHERE created_at IS NOT NULL GROUP BY 1, 2"""


def _running_sql(totals: str, partition: str = "") -> str:
    over = f"(PARTITION BY {partition} ORDER BY \"end\" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)" if partition else (
        "(ORDER BY \"end\" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    keys = f"{partition}, " if partition else ""
    return f"""
SELECT {keys}start, "end", TotalBuy, TotalSell, RunningBuy, RunningSell, RunningBuy - RunningSell AS NetValue
FROM (SELECT *, CAST(sum(TotalBuy) OVER {over} AS BIGINT) AS RunningBuy,
                CAST(sum(TotalSell) OVER {over} AS BIGINT) AS RunningSell FROM ({totals}))"""


RUNNING_NET_POSITION_SQL = _running_sql(TRADE_WINDOW_TOTALS_SQL)
RUNNING_NET_POSITION_BY_BROKER_SQL = _running_sql(TRADE_WINDOWS_BY_BROKER_SQL, "BrokerCode")

BROKER_DAILY_NET_POSITION_SQL = f"""
SELECT BrokerCode, trade_date, TotalBuy, TotalSell, TotalBuy - TotalSell AS NetValue FROM (
  SELECT BrokerCode, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS trade_date,
    CAST(sum(Buy) AS BIGINT) AS TotalBuy, CAST(sum(Sell) AS BIGINT) AS TotalSell
  FROM ({_KEPT}) WHERE created_at IS NOT NULL GROUP BY 1, 2)"""

TRADE_LATENESS_SQL = f"""
SELECT "partition", "offset", created_at, timestamp AS broker_time,
  (epoch_us(timestamp) - epoch_us(created_at)) / 1000000.0 AS delay_seconds
FROM ({_KEPT}) WHERE created_at IS NOT NULL"""

LATE_WINDOW_REVISIONS_SQL = f"""
SELECT {_WINDOW_START} AS start, {_WINDOW_START} + INTERVAL 15 MINUTE AS "end",
  CAST(sum(Buy) AS BIGINT) AS TotalBuy, CAST(sum(Sell) AS BIGINT) AS TotalSell,
  count(DISTINCT CAST(timestamp AT TIME ZONE 'UTC' AS DATE)) AS emits
FROM ({_KEPT}) WHERE created_at IS NOT NULL GROUP BY 1"""

_STRING_FIELD_HOLDS_STRUCTURE = " OR ".join(
    f"coalesce(json_type(doc, {sqlparts.path(f)}) IN ('OBJECT', 'ARRAY'), false)" for f in ("CreatedTime", "Type", "BrokerCode")
)

TRADE_PARSE_QUARANTINE_SQL = f"""
SELECT "partition", "offset", reason, txt AS value_text FROM (
  SELECT *, CASE
    WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_value'
    WHEN doc IS NULL THEN 'malformed_json'
    WHEN (json_type(doc, '$."Amount"') IS NOT NULL AND json_type(doc, '$."Amount"') <> 'NULL' AND Amount IS NULL)
      OR {_STRING_FIELD_HOLDS_STRUCTURE} THEN 'wrong_type'
    WHEN created_at IS NULL THEN 'bad_time'
    WHEN Type IS NULL OR Type NOT IN ('BUY', 'SELL') THEN 'bad_type'
    WHEN Amount IS NULL THEN 'no_amount'
  END AS reason FROM ({_KEPT}))
WHERE reason IS NOT NULL"""

BROKER_WINDOW_SHARE_SQL = f"""
SELECT BrokerCode, start, "end", TotalBuy, TotalSell, volume,
  CAST(volume AS DOUBLE) / NULLIF(sum(volume) OVER (PARTITION BY start), 0) AS share
FROM (SELECT *, coalesce(TotalBuy, 0) + coalesce(TotalSell, 0) AS volume FROM ({TRADE_WINDOWS_BY_BROKER_SQL}))"""
