from riverbank.operators.quality import passing, quarantine, with_invoice_reason, with_trade_reason
from tests.rows import envelope, trade

GOOD_INVOICE = '{"InvoiceNumber":"7","StoreID":123,"TotalAmount":10,"CGST":null,"DeliveryAddress":{"City":"Pune"},"InvoiceLineItems":[{"ItemCode":"a","ItemQty":1,"ItemPrice":2.5}]}'

INVOICE_CASES = [
    (None, "null_value"),
    (b"", "empty_value"),
    ('{"InvoiceNumber":"1","InvoiceLineItems":[{"ItemCode":"a"', "malformed_json"),
    ("[1, 2]", "malformed_json"),
    ("   ", "malformed_json"),
    ('{"InvoiceNumber":"1","TotalAmount":"12.5"}', "wrong_type"),
    ('{"InvoiceNumber":"1","NumberOfItems":2.5}', "wrong_type"),
    ('{"InvoiceNumber":"1","NumberOfItems":3000000000}', "wrong_type"),
    ('{"InvoiceNumber":"1","CreatedTime":"yesterday"}', "wrong_type"),
    ('{"InvoiceNumber":"1","DeliveryAddress":"Pune"}', "wrong_type"),
    ('{"InvoiceNumber":"1","InvoiceLineItems":{"ItemCode":"a"}}', "wrong_type"),
    ('{"InvoiceNumber":"1","InvoiceLineItems":["a"]}', "wrong_type"),
    ('{"InvoiceNumber":"1","InvoiceLineItems":[{"ItemQty":"two"}]}', "wrong_type"),
    ('{"TotalAmount":"x"}', "wrong_type"),
    ('{"invoiceNumber":"1"}', "no_invoice_number"),
    ('{"InvoiceNumber":null,"StoreID":"S"}', "no_invoice_number"),
    (GOOD_INVOICE, None),
    (GOOD_INVOICE + " x", "malformed_json"),
    (GOOD_INVOICE + GOOD_INVOICE, "malformed_json"),
    ('{"InvoiceNumber":"1","StoreID":{"id":5}}', "wrong_type"),
    ('{"InvoiceNumber":"1","StoreID":"{5}"}', None),
    ('{"InvoiceNumber":"1","DeliveryAddress":{"City":["Pune"]}}', "wrong_type"),
    ('{"InvoiceNumber":"1","InvoiceLineItems":[{"ItemCode":"a"},{"ItemCode":{"a":1}}]}', "wrong_type"),
    ('{"InvoiceNumber":1234}', None),
]


def test_invoice_reasons(spark):
    df = envelope(spark, [v for v, _ in INVOICE_CASES])
    got = [r.reason for r in with_invoice_reason(df, "value", ["offset"]).orderBy("offset").collect()]
    assert got == [reason for _, reason in INVOICE_CASES]


def test_quarantine_and_pass_split_the_records(spark):
    df = envelope(spark, [v for v, _ in INVOICE_CASES])
    checked = with_invoice_reason(df, "value", ["partition", "offset"])
    bad = quarantine(checked)
    good = passing(checked)
    assert bad.count() + good.count() == len(INVOICE_CASES)
    assert sorted(r.offset for r in good.collect()) == [i for i, (_, reason) in enumerate(INVOICE_CASES) if reason is None]
    first = bad.where("offset = 0").first()
    assert first.value_text is None and bad.where("offset = 1").first().value_text == ""


TRADE_CASES = [
    (None, "null_value"),
    (b"", "null_value"),
    ('{"CreatedTime": "2026-01-05 10:1', "malformed_json"),
    ('{"CreatedTime":"2026-01-05 10:00:00","Type":"BUY","Amount":"5"}', "wrong_type"),
    ('{"CreatedTime":"2026-01-05 10:00:00","Type":"BUY","Amount":5.5}', "wrong_type"),
    ('{"CreatedTime":"2026-01-05 10:00:00","Type":{"k":"BUY"},"Amount":5}', "wrong_type"),
    ('{"CreatedTime":"2026-01-05 10:00:00","Type":"BUY","Amount":5,"BrokerCode":["x"]}', "wrong_type"),
    (trade("2026-01-05T10:00:00", "BUY", 5), "bad_time"),
    ('{"Type":"BUY","Amount":5}', "bad_time"),
    (trade("2026-01-05 10:00:00", "buy", 5), "bad_type"),
    (trade("2026-01-05 10:00:00", "HOLD", 5), "bad_type"),
    (trade("2026-01-05 10:00:00", "SELL", None), "no_amount"),
    (trade("2026-01-05 10:00:00", "SELL", 5), None),
    (trade("2026-01-05 10:00:00", "SELL", 5) + "]", "malformed_json"),
    ('{"CreatedTime":"2026-01-05 10:00:00","Type":"BUY","Amount":5,"BrokerCode":7,"Exchange":"X"}', None),
]


def test_trade_reasons(spark):
    df = envelope(spark, [v for v, _ in TRADE_CASES])
    got = [r.reason for r in with_trade_reason(df, "value", ["offset"]).orderBy("offset").collect()]
    assert got == [reason for _, reason in TRADE_CASES]
