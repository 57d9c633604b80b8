"""JSON notices and messages parse back to the values they were built from."""

import json
import os
from collections import Counter

from riverbank.plans import retail, streams, trades


def test_loyalty_notice_fields_order_and_omitted_nulls(spark, sf001):
    notices = retail.loyalty_notifications(spark, sf001).collect()
    structs = retail.loyalty_notice_struct(spark, sf001).collect()
    expected = Counter()
    for r in structs:
        fields = {k: v for k, v in r.notice.asDict().items() if v is not None}
        expected[json.dumps(fields, sort_keys=False)] += 1
    got = Counter()
    for r in notices:
        parsed = json.loads(r.value)
        assert list(parsed) == [k for k in ("CustomerCardNo", "TotalAmount", "LoyalityPointEarned") if k in parsed]
        got[json.dumps(parsed, sort_keys=False)] += 1
    assert got == expected
    assert sum(1 for r in notices if r.value == "{}") >= 1


def test_loyalty_notice_keys_are_invoice_numbers(spark, sf001):
    keys = Counter(r.key for r in retail.loyalty_notifications(spark, sf001).collect())
    numbers = Counter(r.InvoiceNumber for r in retail.drop_nested_fields(spark, sf001).collect())
    assert keys == numbers


def test_keyed_message_values_parse_to_the_flattened_rows(spark, sf001):
    rows = retail.flatten_invoice_messages(spark, sf001).collect()
    expected = Counter((r.InvoiceNumber, tuple(sorted((k, v) for k, v in r.asDict().items() if v is not None))) for r in rows)
    got = Counter()
    for r in retail.keyed_message(spark, sf001).collect():
        parsed = json.loads(r.value)
        got[(r.key, tuple(sorted(parsed.items())))] += 1
    assert got == expected


def test_trade_json_parses_to_the_struct(spark, sf001):
    structs = {(r.partition, r.offset): r.trade for r in trades.parsed_trade_struct(spark, sf001).collect()}
    for r in trades.trade_json(spark, sf001).collect():
        t = structs[(r.partition, r.offset)]
        if t is None:
            assert r.json is None
        else:
            assert json.loads(r.json) == {k: v for k, v in t.asDict().items() if v is not None}


def test_published_notices_land_once_each_as_utf8_bytes(spark, sf001):
    landed = Counter(
        (None if r.key is None else bytes(r.key).decode("utf-8"), bytes(r.value).decode("utf-8"))
        for r in streams.publish_loyalty_notices(spark, sf001, topic="notices").collect()
    )
    sent = Counter((r.key, r.value) for r in retail.loyalty_notifications(spark, sf001).collect())
    assert landed == sent


def test_distinct_notices_once_per_invoice_and_payload(spark, sf001):
    messages = spark.read.parquet(os.path.join(sf001, "invoice_messages.parquet"))
    payloads = {bytes(r.value or b"") for r in messages.select("value").collect()}
    all_notices = {(r.key, r.value) for r in retail.loyalty_notifications(spark, sf001).collect()}
    once = [(r.key, r.value) for r in retail.loyalty_notifications_once(spark, sf001).collect()]
    assert set(once) == all_notices and len(once) == len(payloads)


def test_only_redelivered_payloads_are_suppressed(spark):
    from tests.rows import envelope

    # invoices made up for the test: a copy, a correction of another field, two without a number, unusable text
    payloads = [
        '{"InvoiceNumber":"1","StoreID":"a","TotalAmount":10}', '{"InvoiceNumber":"1","StoreID":"a","TotalAmount":10}',
        '{"InvoiceNumber":"1","StoreID":"b","TotalAmount":10}', '{"StoreID":"a","TotalAmount":5}', '{"StoreID":"b","TotalAmount":5}', "x", "y",
    ]
    assert retail.distinct_notices(envelope(spark, payloads)).count() == 6


def test_strict_json(spark):
    rows = spark.createDataFrame([("{'a': 1}",), ('{"a": NaN}',), ('{"a": 1}',)], "t string")
    from pyspark.sql.types import StructType

    from riverbank.functions.messages import parse_json

    found = rows.select(parse_json("t", StructType().add("a", "double")).alias("x")).collect()
    assert [r.x.a for r in found] == [None, None, 1.0]
