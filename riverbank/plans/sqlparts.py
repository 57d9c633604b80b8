"""DuckDB SQL fragments for the reference queries that test the jobs.

They state, in plain SQL over the stored tables, the typing rules of the
permissive JSON parser: a value is used only when the text is one JSON object;
a field of the wrong JSON type is NULL; a number, boolean, object or array in
a string field becomes its JSON text; an int field takes only whole numbers
within 32 bits.
"""

INT32 = (-2147483648, 2147483647)
INT64 = (-9223372036854775808, 9223372036854775807)


def path(field: str) -> str:
    return f"'$.\"{field}\"'"


def object_doc(text: str) -> str:
    """The text when it is exactly one JSON object, else NULL."""
    return f"CASE WHEN json_valid({text}) AND json_type({text}) = 'OBJECT' THEN {text} END"


def json_string(doc: str, field: str) -> str:
    p = path(field)
    return (
        f"CASE json_type({doc}, {p}) WHEN 'VARCHAR' THEN json_extract_string({doc}, {p}) "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({doc}, {p}) AS VARCHAR) END"
    )


def json_whole(doc: str, field: str, bounds=INT32, sql_type: str = "INTEGER") -> str:
    p = path(field)
    lo, hi = bounds
    return (
        f"CASE WHEN json_type({doc}, {p}) IN ('UBIGINT', 'BIGINT') "
        f"AND TRY_CAST(json_extract_string({doc}, {p}) AS HUGEINT) BETWEEN {lo} AND {hi} "
        f"THEN CAST(json_extract_string({doc}, {p}) AS {sql_type}) END"
    )


def json_long(doc: str, field: str) -> str:
    return json_whole(doc, field, INT64, "BIGINT")


def json_double(doc: str, field: str) -> str:
    p = path(field)
    return f"CASE WHEN json_type({doc}, {p}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string({doc}, {p}) AS DOUBLE) END"


def json_object(doc: str, field: str) -> str:
    p = path(field)
    return f"CASE WHEN json_type({doc}, {p}) = 'OBJECT' THEN CAST(json_extract({doc}, {p}) AS VARCHAR) END"


def json_object_list(doc: str, field: str) -> str:
    """An array whose elements are all objects or null, as a list of JSON texts; else NULL."""
    p = path(field)
    elems = f"CAST(json_extract({doc}, {p[:-1]}[*]') AS VARCHAR[])"
    ok = f"list_bool_and(list_transform({elems}, lambda e: json_type(e) IN ('OBJECT', 'NULL')))"
    return f"CASE WHEN json_type({doc}, {p}) = 'ARRAY' AND ({ok} IS NOT FALSE) THEN {elems} END"


def typed(kind: str, doc: str, field: str) -> str:
    return {"string": json_string, "int": json_whole, "long": json_long, "double": json_double}[kind](doc, field)


INVOICE_TYPES = [
    ("InvoiceNumber", "string"),
    ("CreatedTime", "long"),
    ("StoreID", "string"),
    ("PosID", "string"),
    ("CashierID", "string"),
    ("CustomerType", "string"),
    ("CustomerCardNo", "string"),
    ("TotalAmount", "double"),
    ("NumberOfItems", "int"),
    ("PaymentMethod", "string"),
    ("CGST", "double"),
    ("SGST", "double"),
    ("CESS", "double"),
    ("DeliveryType", "string"),
]
ADDRESS_TYPES = [("AddressLine", "string"), ("City", "string"), ("State", "string"), ("PinCode", "string"), ("ContactNumber", "string")]
ITEM_TYPES = [("ItemCode", "string"), ("ItemDescription", "string"), ("ItemPrice", "double"), ("ItemQty", "int"), ("TotalValue", "double")]
TRADE_TYPES = [("CreatedTime", "string"), ("Type", "string"), ("Amount", "int"), ("BrokerCode", "string")]


def parsed_invoices(source: str = "invoice_messages", extra=()) -> str:
    """One row per record: partition, offset, value, the raw text, ``extra`` columns and every typed invoice field."""
    doc = "doc"
    fields = ",\n  ".join(f"{typed(kind, doc, name)} AS {name}" for name, kind in INVOICE_TYPES)
    passed = "".join(f"{c}, " for c in extra)
    return f"""
SELECT "partition", "offset", value, txt, timestamp, {passed}
  {fields},
  {json_object(doc, 'DeliveryAddress')} AS addr,
  {json_object_list(doc, 'InvoiceLineItems')} AS items
FROM (SELECT *, {object_doc('txt')} AS doc FROM (SELECT *, decode(value) AS txt FROM {source}))"""


def invoice_lines(parsed: str = "inv", extra=()) -> str:
    """One row per item of each parsed invoice, with the 15 flattened columns (after any ``extra`` ones)."""
    head = ", ".join(["InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CustomerType", "PaymentMethod", "DeliveryType"])
    addr = ", ".join(f"{typed(kind, 'addr', name)} AS {name}" for name, kind in ADDRESS_TYPES if name in ("City", "State", "PinCode"))
    item = ", ".join(f"{typed(kind, 'item', name)} AS {name}" for name, kind in ITEM_TYPES)
    passed = "".join(f"{c}, " for c in extra)
    return f"""
SELECT {passed}{head}, {addr}, {item}
FROM (SELECT *, CASE WHEN json_type(item0) = 'OBJECT' THEN item0 END AS item
      FROM (SELECT *, UNNEST(items) AS item0 FROM {parsed} WHERE items IS NOT NULL))"""


def parsed_trades(source: str = "trade_messages") -> str:
    """One row per record: partition, offset, timestamp, value, text, doc and the typed trade fields."""
    fields = ", ".join(f"{typed(kind, 'doc', name)} AS {name}" for name, kind in TRADE_TYPES)
    return f"""
SELECT "partition", "offset", timestamp, value, txt, doc, {fields}
FROM (SELECT *, {object_doc('txt')} AS doc FROM (SELECT *, decode(value) AS txt FROM {source}))"""


def strict_utc_time(text: str) -> str:
    """yyyy-MM-dd HH:mm:ss exactly, read as a UTC instant; NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN timezone('UTC', try_strptime({text}, '%Y-%m-%d %H:%M:%S')) END"
    )


def window_start(ts: str, seconds: int) -> str:
    """The start of the epoch-aligned window of ``seconds`` holding instant ``ts``."""
    return f"to_timestamp(floor(epoch_us({ts}) / {seconds * 1_000_000}) * {seconds})"


def utc_date_of_millis(ms: str) -> str:
    return f"CAST(to_timestamp(floor({ms} / 1000.0)) AT TIME ZONE 'UTC' AS DATE)"


def round_half_up(x: str, places: int) -> str:
    """Half away from zero on the shortest decimal text of a double, kept as a double."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), {places}) AS DOUBLE)"
