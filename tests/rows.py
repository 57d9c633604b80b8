"""Small inputs built by the tests themselves."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from riverbank.schemas import ENVELOPE

UTC = datetime.timezone.utc


def ts(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=UTC)


def envelope(spark: SparkSession, payloads, topic: str = "t", partition: int = 0, start: int = 0, broker_time: str = "2026-01-05 12:00:00", keys=None) -> DataFrame:
    """Broker records holding ``payloads`` (text, bytes or None) at consecutive offsets."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        key = None if keys is None else (keys[i].encode("utf-8") if isinstance(keys[i], str) else keys[i])
        rows.append((key, value, topic, partition, start + i, ts(broker_time), 0))
    return spark.createDataFrame(rows, ENVELOPE)


def trade(created: str, kind: str, amount, broker: str = "B1") -> str:
    amount_text = "null" if amount is None else str(amount)
    return f'{{"CreatedTime": "{created}", "Type": "{kind}", "Amount": {amount_text}, "BrokerCode": "{broker}"}}'


# Trades made up for the tests: one broker, one day, one of them late (the 13:09 sell).
SAMPLE_TRADES = [
    trade("2031-03-11 13:02:00", "BUY", 120),
    trade("2031-03-11 13:17:30", "SELL", 75),
    trade("2031-03-11 13:31:00", "BUY", 210),
    trade("2031-03-11 13:44:59", "SELL", 35),
    trade("2031-03-11 13:09:00", "SELL", 50),
    trade("2031-03-11 13:52:00", "BUY", 64),
]
