import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbank.functions import (
    decode_utf8,
    encode_json,
    parse_json,
    parse_timestamp_utc,
    split_tokens,
)
from riverbank.plans.text import word_counts
from riverbank.schemas import INVOICE, TRADE
from tests.rows import ts


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_split_keeps_empty_pieces_and_other_white_space(spark):
    values = ["a b a", "A  b", "", "  ", None, "tab\there", "end\r", " lead"]
    got = [r[0] for r in one_col(spark, values, "string").select(split_tokens("x")).collect()]
    assert got == [["a", "b", "a"], ["A", "", "b"], [""], ["", "", ""], None, ["tab\there"], ["end\r"], ["", "lead"]]


def test_word_counts_of_two_lines(spark):
    counts = {r.word: r["count"] for r in word_counts(one_col(spark, ["a b a", "A  b", None], "string").withColumnRenamed("x", "value")).collect()}
    assert counts == {"a": 2, "b": 2, "A": 1, "": 1}


def test_parse_timestamp_accepts_only_the_exact_pattern(spark):
    values = ["2026-01-05 09:15:00", "2026-01-05T09:15:00", "05-01-2026 09:15:00", "2026-01-05 09:15", "2026-01-05",
              "2026-01-05 09:15:00x", "2026-02-30 09:15:00", " 2026-01-05 09:15:00", None]
    got = [r[0] for r in one_col(spark, values, "string").select(parse_timestamp_utc("x")).collect()]
    assert got[0] is not None and got[0].replace(tzinfo=None) == ts("2026-01-05 09:15:00").replace(tzinfo=None)
    assert got[1:] == [None] * 8


def test_parse_timestamp_does_not_depend_on_session_time_zone(spark):
    df = one_col(spark, ["2026-01-05 09:15:00"], "string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = df.select(F.unix_micros(parse_timestamp_utc("x"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(ts("2026-01-05 09:15:00").timestamp()) * 1_000_000


def test_parse_json_is_permissive_field_by_field(spark):
    values = [
        '{"CreatedTime":"2026-01-05 09:15:00","Type":"BUY","Amount":5,"BrokerCode":"KQZ","Exchange":"X"}',
        '{"CreatedTime":"t","Type":"BUY","Amount":"5","BrokerCode":7}',
        '{"Type":"SELL","Amount":5.5}',
        '{"Type":"SELL","Amount":9999999999}',
        '{"type":"BUY","Amount":null}',
        '{"CreatedTime":"2026-01-05 09:',
        "",
        None,
    ]
    rows = one_col(spark, values, "string").select(parse_json("x", TRADE).alias("t")).collect()
    got = [None if r.t is None else tuple(r.t) for r in rows]
    assert got == [
        ("2026-01-05 09:15:00", "BUY", 5, "KQZ"),
        ("t", "BUY", None, "7"),
        (None, "SELL", None, None),
        (None, "SELL", None, None),
        (None, None, None, None),
        (None, None, None, None),
        None,
        None,
    ]


def test_truncated_nested_document_gives_no_fields(spark):
    doc = '{"InvoiceNumber":"1","StoreID":"S","InvoiceLineItems":[{"ItemCode":"a","ItemQty":1},{"ItemCode":'
    row = one_col(spark, [doc], "string").select(parse_json("x", INVOICE).alias("i")).first()
    assert row.i is not None and all(v is None for v in row.i)


def test_wrong_type_inside_items_keeps_siblings(spark):
    doc = '{"InvoiceNumber":"1","InvoiceLineItems":[{"ItemCode":"a","ItemQty":"x"},{"ItemCode":"b","ItemQty":2}]}'
    row = one_col(spark, [doc], "string").select(parse_json("x", INVOICE).alias("i")).first()
    items = [(it.ItemCode, it.ItemQty) for it in row.i.InvoiceLineItems]
    assert row.i.InvoiceNumber == "1" and items == [("a", None), ("b", 2)]


NOT_ONE_OBJECT = [
    '{"Type":"BUY"} junk', '{"Type":"BUY"}{"Type":"SELL"}', '{"Type":"BUY"},{"Type":"SELL"}', '{"Type":"BUY"}]', '{"Type":"BUY"}}', '{"Type":"BUY"},',
    '[{"Type":"BUY"}]', "null", "5", '"BUY"', "  ", '{"Type":"BUY"', '{"Type":BUY}', ',{"Type":"BUY"}',
]


@pytest.mark.parametrize("text", NOT_ONE_OBJECT)
def test_text_that_is_not_one_object_gives_no_fields(spark, text):
    found = one_col(spark, [text, f' \n{{"Type":"BUY"}}\r\n '], "string").select(parse_json("x", TRADE).alias("t")).collect()
    assert tuple(found[0].t) == (None,) * 4 and found[1].t.Type == "BUY"


#: For each kind of declared field, JSON values and what becomes of them.
TYPE_CASES = {
    "string": [('"a"', "a"), ('"{a"', "{a"), ('"[1]"', "[1]"), ("7", "7"), ("true", "true"), ('{"k":1}', None), ("[1]", None), ("[]", None), ("null", None)],
    "int": [("7", 7), ("7.5", None), ('"7"', None), ("3000000000", None), ("{}", None), ("[7]", None)],
    "bigint": [("3000000000", 3_000_000_000), ('"7"', None), ("1.5", None), ("[]", None)],
    "double": [("1.5", 1.5), ("7", 7.0), ('"1.5"', None), ('{"a":1}', None)],
    "struct<k:string>": [('{"k":"v"}', ("v",)), ('{"k":{"x":1}}', (None,)), ("5", None), ('"{}"', None), ('[{"k":"v"}]', None)],
    "array<struct<k:string>>": [('[{"k":"v"},{"k":["v"]},{"k":"["}]', [("v",), (None,), ("[",)]), ('{"k":"v"}', None), ('"a"', None)],
}


@pytest.mark.parametrize("kind", TYPE_CASES)
def test_a_field_of_the_wrong_type_is_null_and_its_siblings_stay(spark, kind):
    schema = StructType.fromDDL(f"f {kind}, other string")
    texts = [f'{{"other":"kept","f":{value}}}' for value, _ in TYPE_CASES[kind]]
    rows = [r.t for r in one_col(spark, texts, "string").select(parse_json("x", schema).alias("t")).collect()]
    plain = lambda x: [tuple(i) for i in x] if isinstance(x, list) else tuple(x) if isinstance(x, tuple) else x
    assert [(plain(r.f), r.other) for r in rows] == [(expected, "kept") for _, expected in TYPE_CASES[kind]]


def test_decode_utf8_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytes([0x61, 0xFF, 0x62]),), (b"",), (None,), ("é".encode(),)], "b binary")
    assert [r[0] for r in df.select(decode_utf8("b")).collect()] == ["a�b", "", None, "é"]


def test_encode_json_leaves_out_null_fields(spark):
    schema = StructType.fromJson({"type": "struct", "fields": [{"name": "a", "type": "string", "nullable": True, "metadata": {}},
                                                               {"name": "b", "type": "integer", "nullable": True, "metadata": {}}]})
    df = spark.createDataFrame([(("x", None),), ((None, None),), (None,)], StructType().add("s", schema))
    assert [r[0] for r in df.select(encode_json("s")).collect()] == ['{"a":"x"}', "{}", None]
