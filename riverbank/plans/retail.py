"""Retail invoices: flattening, loyalty notices, Avro export, store and item reports.

Invoices arrive as JSON broker messages (``invoice_messages``). Every query
parses them with the declared invoice schema, restricted to the fields it
reads, and never drops a record it does not have to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.functions.avro import avro_record
from riverbank.functions.messages import build_struct, decode_utf8, encode_json, evaluate_once, parse_json, payload_text, with_parsed_json
from riverbank.functions.numbers import loyalty_points
from riverbank.functions.times import epoch_millis_to_date, epoch_millis_to_timestamp
from riverbank.operators.aggregates import count_by_key
from riverbank.operators.nested import expand_struct, flatten_invoice_lines, project_nested
from riverbank.operators.quality import quarantine, with_invoice_reason
from riverbank.operators.sketches import approx_distinct_by, approx_quantiles_by
from riverbank.operators.windows import tumbling_window
from riverbank.plans import sqlparts
from riverbank.schemas import INVOICE, INVOICE_LINE, subset
from riverbank.sources.tables import read_table

MESSAGES = "invoice_messages"
RECORD_KEY = ("partition", "offset")
LINE_FIELDS = ["InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CustomerType", "PaymentMethod", "DeliveryType", "DeliveryAddress", "InvoiceLineItems"]
NOTICE_FIELDS = ["InvoiceNumber", "CustomerCardNo", "TotalAmount"]


# Transforms: DataFrame in, DataFrame out; they work on streams as well.


def parse_invoices(messages: DataFrame, fields=None, keep=()) -> DataFrame:
    """Parse each message's value into column ``invoice``; ``fields`` limits the schema."""
    schema = INVOICE if fields is None else subset(INVOICE, fields)
    return with_parsed_json(messages, payload_text("value"), schema, "invoice", keep)


def invoice_lines(messages: DataFrame) -> DataFrame:
    """One row per line item of each invoice message, with the 15 flattened columns."""
    return flatten_invoice_lines(parse_invoices(messages, LINE_FIELDS))


def notice_struct(invoice="invoice"):
    """Card, amount and loyalty points of an invoice, as one struct."""
    inv = F.col(invoice)
    amount = inv.getField("TotalAmount")
    return build_struct(
        ("CustomerCardNo", inv.getField("CustomerCardNo")),
        ("TotalAmount", amount),
        ("LoyalityPointEarned", loyalty_points(amount)),
    )


def loyalty_notices(messages: DataFrame) -> DataFrame:
    """One notice per message: key is the invoice number, value the JSON notice.

    Every record gets one, unparseable ones included (NULL key and ``{}``).
    """
    parsed = parse_invoices(messages, NOTICE_FIELDS)
    return parsed.select(
        F.col("invoice.InvoiceNumber").alias("key"),
        encode_json(notice_struct()).alias("value"),
    )


def distinct_notices(messages: DataFrame, within: str = None) -> DataFrame:
    """Loyalty notices with redelivered copies suppressed: one per invoice number and message payload.

    On a table every copy after the first goes. On a stream pass ``within``
    (a duration such as "1 hour"): copies that reach the job within that time
    of each other are suppressed, and older state is dropped. The time is that
    of the job, not of the broker, so a late message is never taken for a copy.
    Any change to an invoice makes a new payload and gets a new notice.
    """
    streamed = within is not None
    if streamed:
        messages = messages.withColumn("seen_at", F.current_timestamp()).withWatermark("seen_at", within)
    digest = F.sha2(F.coalesce("value", F.lit(b"")), 256)
    parsed = parse_invoices(messages.withColumn("digest", digest), NOTICE_FIELDS, ["digest", *(["seen_at"] if streamed else [])])
    notices = parsed.select("digest", *(["seen_at"] if streamed else []), F.col("invoice.InvoiceNumber").alias("key"), encode_json(notice_struct()).alias("value"))
    distinct = notices.dropDuplicatesWithinWatermark if streamed else notices.dropDuplicates
    return distinct(["key", "digest"]).select("key", "value")


def keyed_lines_json(lines: DataFrame) -> DataFrame:
    """Each flattened line as a message: invoice number key, whole row as JSON value."""
    return lines.select(F.col("InvoiceNumber").alias("key"), encode_json(F.struct(*INVOICE_LINE.fieldNames())).alias("value"))


def keyed_lines_avro(lines: DataFrame) -> DataFrame:
    """Each flattened line as a message: invoice number key, whole row as a bare Avro record."""
    row = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in INVOICE_LINE.fields])
    return lines.select(F.col("InvoiceNumber").alias("key"), avro_record(row, INVOICE_LINE).alias("value"))


def with_invoice_date(lines: DataFrame) -> DataFrame:
    """Add ``invoice_date``, the UTC calendar date of CreatedTime."""
    return lines.withColumn("invoice_date", epoch_millis_to_date("CreatedTime"))


# Queries over a folder of tables.


def _messages(spark: SparkSession, tables_dir: str, columns=("partition", "offset", "value")) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGES, list(columns), spread=True)


def flatten_invoice_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_lines(_messages(spark, tables_dir, ["value"]))


def loyalty_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty_notices(_messages(spark, tables_dir, ["value"]))


def invoice_lines_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_lines_avro(invoice_lines(_messages(spark, tables_dir, ["value"])))


def keyed_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_lines_json(invoice_lines(_messages(spark, tables_dir, ["value"])))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope columns selected and renamed: the broker timestamp as broker_time."""
    return _messages(spark, tables_dir, ["partition", "offset", "timestamp"]).select(
        "partition", "offset", F.col("timestamp").alias("broker_time")
    )


def project_nested_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, State and PinCode read from the nested delivery address by dotted path."""
    parsed = parse_invoices(_messages(spark, tables_dir), ["DeliveryAddress"], RECORD_KEY)
    return project_nested(parsed, [f"invoice.DeliveryAddress.{f}" for f in ("City", "State", "PinCode")], RECORD_KEY)


def drop_nested_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat invoice fields, with the nested address and item list dropped."""
    parsed = parse_invoices(_messages(spark, tables_dir), keep=RECORD_KEY)
    return expand_struct(parsed, "invoice", RECORD_KEY).drop("DeliveryAddress", "InvoiceLineItems")


def decode_message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and values read as UTF-8 text."""
    return _messages(spark, tables_dir, ["partition", "offset", "key", "value"]).select(
        "partition", "offset", decode_utf8("key").alias("key_text"), decode_utf8("value").alias("value_text")
    )


def invoices_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per StoreID, every redelivery counted; unparsed records under NULL."""
    parsed = parse_invoices(_messages(spark, tables_dir, ["value"]), ["StoreID"])
    return count_by_key(parsed.select(F.col("invoice.StoreID").alias("StoreID")), ["StoreID"])


def loyalty_notice_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_invoices(_messages(spark, tables_dir), NOTICE_FIELDS, RECORD_KEY)
    return parsed.select(*RECORD_KEY, notice_struct().alias("notice"))


def loyalty_points_as_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_invoices(_messages(spark, tables_dir), ["TotalAmount"], RECORD_KEY)
    amount = F.col("invoice.TotalAmount")
    return parsed.select(*RECORD_KEY, amount.alias("TotalAmount"), loyalty_points(amount).alias("points"))


def invoice_windows(spark: SparkSession, tables_dir: str, duration: str = "15 minutes") -> DataFrame:
    """Invoices and their total amount per event-time window of creation."""
    parsed = parse_invoices(_messages(spark, tables_dir, ["value"]), ["CreatedTime", "TotalAmount"])
    events = parsed.select(
        epoch_millis_to_timestamp("invoice.CreatedTime").alias("created_at"),
        F.col("invoice.TotalAmount").alias("TotalAmount"),
    )
    return tumbling_window(
        events, "created_at", duration, [F.count(F.lit(1)).alias("invoices"), F.sum("TotalAmount").alias("total_amount")]
    )


def invoice_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine(with_invoice_reason(_messages(spark, tables_dir), "value", RECORD_KEY))


def loyalty_points_by_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_invoices(_messages(spark, tables_dir, ["value"]), ["CustomerCardNo", "TotalAmount"])
    return parsed.groupBy(F.col("invoice.CustomerCardNo").alias("CustomerCardNo")).agg(
        F.count(F.lit(1)).alias("notices"),
        F.sum(loyalty_points(F.col("invoice.TotalAmount")).cast("long")).alias("points"),
    )


def store_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_invoices(_messages(spark, tables_dir, ["value"]), ["CreatedTime", "StoreID", "TotalAmount"])
    return parsed.groupBy(
        F.col("invoice.StoreID").alias("StoreID"), epoch_millis_to_date("invoice.CreatedTime").alias("sales_date")
    ).agg(F.count(F.lit(1)).alias("invoices"), F.sum("invoice.TotalAmount").alias("total_amount"))


def item_sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = flatten_invoice_messages(spark, tables_dir)
    return lines.groupBy("ItemCode", epoch_millis_to_date("CreatedTime").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("ItemQty").cast("long")).alias("quantity"),
        F.sum("TotalValue").alias("value"),
    )


def delivery_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_invoices(_messages(spark, tables_dir, ["value"]), ["DeliveryType", "DeliveryAddress"])
    home = parsed.where(F.col("invoice.DeliveryType") == F.lit("HOME-DELIVERY"))
    return home.groupBy(
        F.col("invoice.DeliveryAddress.State").alias("State"), F.col("invoice.DeliveryAddress.City").alias("City")
    ).agg(F.count(F.lit(1)).alias("deliveries"))


def invoice_tax_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_invoices(_messages(spark, tables_dir, ["value"]), ["CreatedTime", "StoreID", "CGST", "SGST", "CESS"])
    month = F.trunc(epoch_millis_to_date("invoice.CreatedTime"), "month")
    return parsed.groupBy(F.col("invoice.StoreID").alias("StoreID"), month.alias("month")).agg(
        F.sum("invoice.CGST").alias("cgst"), F.sum("invoice.SGST").alias("sgst"), F.sum("invoice.CESS").alias("cess")
    )


def approx_distinct_cards_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_invoices(_messages(spark, tables_dir, ["value"]), ["StoreID", "CustomerCardNo"])
    cards = parsed.select(F.col("invoice.StoreID").alias("StoreID"), F.col("invoice.CustomerCardNo").alias("card"))
    return approx_distinct_by(cards, ["StoreID"], "card", "cards")


def invoice_amount_quantiles_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_invoices(_messages(spark, tables_dir, ["value"]), ["StoreID", "TotalAmount"])
    amounts = parsed.select(F.col("invoice.StoreID").alias("StoreID"), F.col("invoice.TotalAmount").alias("amount"))
    return approx_quantiles_by(amounts, ["StoreID"], "amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def redelivered_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers carried by more than one record, with the number of distinct payloads.

    Payloads are compared by their SHA-256 digest, which keeps the shuffle
    narrow however long the invoices are.
    """
    msgs = _messages(spark, tables_dir, ["value"])
    invoice = parse_json(payload_text("value"), subset(INVOICE, ["InvoiceNumber"]))
    numbers = evaluate_once(msgs, {"invoice": invoice, "digest": F.sha2(F.col("value"), 256)})
    parsed = numbers.select(F.col("invoice.InvoiceNumber").alias("InvoiceNumber"), "digest").where(
        F.col("InvoiceNumber").isNotNull()
    )
    counted = parsed.groupBy("InvoiceNumber").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("digest").alias("versions")
    )
    return counted.where(F.col("records") > 1)


def store_window_sales(spark: SparkSession, tables_dir: str, duration: str = "15 minutes") -> DataFrame:
    lines = flatten_invoice_messages(spark, tables_dir).where(F.col("CreatedTime").isNotNull())
    events = lines.withColumn("created_at", epoch_millis_to_timestamp("CreatedTime"))
    return tumbling_window(
        events,
        "created_at",
        duration,
        [
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("ItemQty").cast("long")).alias("quantity"),
            F.sum("TotalValue").alias("value"),
        ],
        keys=["StoreID"],
    )


def file_line_text(value="value"):
    """A landed line without one trailing carriage return."""
    return F.regexp_replace(F.col(value), "\r$", "")


def invoice_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of landed invoice files that yield no usable invoice, with a reason.

    Blank lines are neither passed nor set aside; copies of a file are checked again.
    """
    lines = read_table(spark, tables_dir, "invoice_files", ["file_name", "line_no", "value"], spread=True)
    text = lines.select("file_name", "line_no", F.col("value").alias("line"), file_line_text().alias("text"))
    checked = with_invoice_reason(text.where(~F.col("text").rlike(r"^\s*$")), "text", ["file_name", "line_no", "line"])
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")



def latest_invoice_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invoice number: its latest record (highest broker time, then partition and
    offset) and how many records carried it, so that reports can count each invoice once.

    A partial ``max_by`` aggregate keeps one candidate per number and task before the shuffle.
    """
    msgs = _messages(spark, tables_dir, ["partition", "offset", "timestamp", "value"])
    parsed = parse_invoices(msgs, ["InvoiceNumber", "CreatedTime", "StoreID", "TotalAmount"], ["partition", "offset", "timestamp"])
    inv = F.col("invoice")
    record = F.struct(
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("broker_time"),
        inv.getField("CreatedTime").alias("CreatedTime"),
        inv.getField("StoreID").alias("StoreID"),
        inv.getField("TotalAmount").alias("TotalAmount"),
    )
    order = F.struct("timestamp", "partition", "offset")
    latest = (
        parsed.where(inv.getField("InvoiceNumber").isNotNull())
        .groupBy(inv.getField("InvoiceNumber").alias("InvoiceNumber"))
        .agg(F.max_by(record, order).alias("latest"), F.count(F.lit(1)).alias("records"))
    )
    return latest.select("InvoiceNumber", "latest.*", "records")


def store_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice records and their total amount per store and payment method, redeliveries included."""
    parsed = parse_invoices(_messages(spark, tables_dir, ["value"]), ["StoreID", "PaymentMethod", "TotalAmount"])
    return parsed.groupBy(
        F.col("invoice.StoreID").alias("StoreID"), F.col("invoice.PaymentMethod").alias("PaymentMethod")
    ).agg(F.count(F.lit(1)).alias("invoices"), F.sum("invoice.TotalAmount").alias("total_amount"))


def invoice_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each invoice's item list, repeating the record's partition, offset
    and invoice number; a record whose list is NULL, empty or unparsed yields no row."""
    parsed = parse_invoices(_messages(spark, tables_dir), ["InvoiceNumber", "InvoiceLineItems"], RECORD_KEY)
    return parsed.select(
        *RECORD_KEY, F.col("invoice.InvoiceNumber").alias("InvoiceNumber"), F.explode("invoice.InvoiceLineItems").alias("item")
    )


def loyalty_notifications_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One loyalty notice per invoice number and payload, redelivered copies suppressed."""
    return distinct_notices(_messages(spark, tables_dir, ["value"]))

# Reference SQL (DuckDB, over the stored tables) stating what the queries return.

_I = sqlparts.parsed_invoices()
_LINES = sqlparts.invoice_lines(f"({_I})")
_POINTS = (
    f"CASE WHEN {sqlparts.round_half_up('TotalAmount * 0.2', 0)} BETWEEN -2147483648 AND 2147483647 "
    f"THEN CAST({sqlparts.round_half_up('TotalAmount * 0.2', 0)} AS INTEGER) END"
)
_ADDRESS = ", ".join(f"{sqlparts.json_string('addr', f)} AS {f}" for f in ("City", "State", "PinCode"))
_DATE = sqlparts.utc_date_of_millis("CreatedTime")

FLATTENED_LINES_SQL = _LINES

PROJECTED_COLUMNS_SQL = """SELECT "partition", "offset", timestamp AS broker_time FROM invoice_messages"""

NESTED_ADDRESS_SQL = f"""SELECT "partition", "offset", {_ADDRESS} FROM ({_I})"""

FLAT_INVOICE_FIELDS_SQL = f"""
SELECT "partition", "offset", {", ".join(name for name, _ in sqlparts.INVOICE_TYPES)} FROM ({_I})"""

DECODED_TEXT_SQL = """SELECT "partition", "offset", decode(key) AS key_text, decode(value) AS value_text FROM invoice_messages"""

INVOICES_PER_STORE_SQL = f"""SELECT StoreID, count(*) AS count FROM ({_I}) GROUP BY StoreID"""

NOTICE_STRUCT_SQL = f"""
SELECT "partition", "offset",
  struct_pack(CustomerCardNo := CustomerCardNo, TotalAmount := TotalAmount, LoyalityPointEarned := {_POINTS}) AS notice
FROM ({_I})"""

POINTS_AS_INT_SQL = f"""SELECT "partition", "offset", TotalAmount, {_POINTS} AS points FROM ({_I})"""

_CREATED_WINDOW = "timezone('UTC', make_timestamp(CAST(floor(CreatedTime / 900000) * 900000000 AS BIGINT)))"

INVOICE_WINDOWS_SQL = f"""
SELECT {_CREATED_WINDOW} AS start, {_CREATED_WINDOW} + INTERVAL 15 MINUTE AS "end",
  count(*) AS invoices, sum(TotalAmount) AS total_amount
FROM ({_I}) WHERE CreatedTime IS NOT NULL GROUP BY 1"""

LOYALTY_POINTS_BY_CARD_SQL = f"""
SELECT CustomerCardNo, count(*) AS notices, CAST(sum({_POINTS}) AS BIGINT) AS points FROM ({_I}) GROUP BY CustomerCardNo"""

STORE_DAILY_SALES_SQL = f"""
SELECT StoreID, {_DATE} AS sales_date, count(*) AS invoices, sum(TotalAmount) AS total_amount FROM ({_I}) GROUP BY 1, 2"""

ITEM_SALES_BY_DAY_SQL = f"""
SELECT ItemCode, {_DATE} AS sales_date, count(*) AS lines, CAST(sum(ItemQty) AS BIGINT) AS quantity, sum(TotalValue) AS value
FROM ({_LINES}) GROUP BY 1, 2"""

DELIVERY_DESTINATIONS_SQL = f"""
SELECT State, City, count(*) AS deliveries FROM (SELECT {_ADDRESS} FROM ({_I}) WHERE DeliveryType = 'HOME-DELIVERY') GROUP BY 1, 2"""

INVOICE_TAX_TOTALS_SQL = f"""
SELECT StoreID, CAST(date_trunc('month', {_DATE}) AS DATE) AS month, sum(CGST) AS cgst, sum(SGST) AS sgst, sum(CESS) AS cess
FROM ({_I}) GROUP BY 1, 2"""

REDELIVERED_INVOICES_SQL = f"""
SELECT InvoiceNumber, count(*) AS records, count(DISTINCT value) AS versions
FROM ({_I}) WHERE InvoiceNumber IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

STORE_WINDOW_SALES_SQL = f"""
SELECT StoreID, {_CREATED_WINDOW} AS start, {_CREATED_WINDOW} + INTERVAL 15 MINUTE AS "end",
  count(*) AS lines, CAST(sum(ItemQty) AS BIGINT) AS quantity, sum(TotalValue) AS value
FROM ({_LINES}) WHERE CreatedTime IS NOT NULL GROUP BY 1, 2, 3"""

LINES_BY_DATE_SQL = f"""SELECT *, {_DATE} AS invoice_date FROM ({_LINES})"""


def _present(doc: str, field: str) -> str:
    p = sqlparts.path(field)
    return f"coalesce(json_type({doc}, {p}) <> 'NULL', false)"


def _wrong_type(doc: str) -> str:
    """A declared field holding a JSON type its declared type cannot take."""
    terms = [
        f"({_present(doc, name)} AND {sqlparts.typed(kind, doc, name)} IS NULL)"
        for name, kind in sqlparts.INVOICE_TYPES
        if kind != "string"
    ]
    terms.append(f"({_present(doc, 'DeliveryAddress')} AND json_type({doc}, '$.\"DeliveryAddress\"') <> 'OBJECT')")
    terms.append(f"({_present(doc, 'InvoiceLineItems')} AND {sqlparts.json_object_list(doc, 'InvoiceLineItems')} IS NULL)")
    item_terms = " OR ".join(
        f"({_present('e', name)} AND {sqlparts.typed(kind, 'e', name)} IS NULL)" for name, kind in sqlparts.ITEM_TYPES if kind != "string"
    )
    items = sqlparts.json_object_list(doc, "InvoiceLineItems")
    terms.append(f"coalesce(list_bool_or(list_transform({items}, lambda e: json_type(e) = 'OBJECT' AND ({item_terms}))), false)")
    return " OR ".join(terms)


def _quarantine_reason(text: str, value_checks: bool) -> str:
    doc = sqlparts.object_doc(text)
    head = "WHEN value IS NULL THEN 'null_value' WHEN octet_length(value) = 0 THEN 'empty_value'" if value_checks else ""
    return f"""CASE {head}
    WHEN {doc} IS NULL THEN 'malformed_json'
    WHEN {_wrong_type(doc)} THEN 'wrong_type'
    WHEN {sqlparts.json_string(doc, 'InvoiceNumber')} IS NULL THEN 'no_invoice_number' END"""


INVOICE_PARSE_QUARANTINE_SQL = f"""
SELECT "partition", "offset", reason, value_text FROM (
  SELECT "partition", "offset", decode(value) AS value_text, {_quarantine_reason('decode(value)', True)} AS reason
  FROM invoice_messages) WHERE reason IS NOT NULL"""

INVOICE_FILE_QUARANTINE_SQL = f"""
SELECT file_name, line_no, reason, value AS line FROM (
  SELECT *, {_quarantine_reason('line_text', False)} AS reason
  FROM (SELECT *, regexp_replace(value, '\\r$', '') AS line_text FROM invoice_files)
  WHERE NOT regexp_full_match(line_text, '\\s*')) WHERE reason IS NOT NULL"""

_FILE_RECORDS = sqlparts.parsed_invoices(
    "(SELECT NULL AS \"partition\", NULL AS \"offset\", NULL AS timestamp, file_name, encode(regexp_replace(value, '\\r$', '')) AS value "
    "FROM invoice_files WHERE NOT regexp_full_match(regexp_replace(value, '\\r$', ''), '\\s*'))",
    extra=("file_name",),
)
FLATTENED_FILE_LINES_SQL = sqlparts.invoice_lines(f"({_FILE_RECORDS})")

TOPIC_RECORDS_SQL = """SELECT key, value, topic, "partition", "offset", timestamp, timestampType FROM invoice_messages"""

_ITEM_STRUCT = ", ".join(f"{name} := {sqlparts.typed(kind, 'e', name)}" for name, kind in sqlparts.ITEM_TYPES)
_ADDRESS_STRUCT = ", ".join(f"{name} := {sqlparts.typed(kind, 'addr', name)}" for name, kind in sqlparts.ADDRESS_TYPES)
FILE_RECORDS_SQL = f"""
SELECT {", ".join(name for name, _ in sqlparts.INVOICE_TYPES)},
  CASE WHEN addr IS NOT NULL THEN struct_pack({_ADDRESS_STRUCT}) END AS DeliveryAddress,
  list_transform(items, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN struct_pack({_ITEM_STRUCT}) END) AS InvoiceLineItems
FROM ({_FILE_RECORDS})"""

FILE_INTAKE_SQL = f"""
SELECT f.file_name, f.batch_id, coalesce(l.item_rows, 0) AS item_rows
FROM (SELECT file_name, row_number() OVER (ORDER BY landed, file_name) - 1 AS batch_id
      FROM (SELECT file_name, min(modified_at) AS landed FROM invoice_files GROUP BY 1)) f
LEFT JOIN (SELECT file_name, count(*) AS item_rows FROM ({sqlparts.invoice_lines(f"({_FILE_RECORDS})", extra=("file_name",))}) GROUP BY 1) l
ON f.file_name = l.file_name"""

LATEST_INVOICE_VERSIONS_SQL = f"""
SELECT InvoiceNumber, "partition", "offset", timestamp AS broker_time, CreatedTime, StoreID, TotalAmount, records FROM (
  SELECT *, row_number() OVER (PARTITION BY InvoiceNumber ORDER BY timestamp DESC, "partition" DESC, "offset" DESC) AS rank,
    count(*) OVER (PARTITION BY InvoiceNumber) AS records
  FROM ({_I}) WHERE InvoiceNumber IS NOT NULL) WHERE rank = 1"""

STORE_PAYMENT_MIX_SQL = f"""
SELECT StoreID, PaymentMethod, count(*) AS invoices, sum(TotalAmount) AS total_amount FROM ({_I}) GROUP BY 1, 2"""

INVOICE_ITEMS_SQL = f"""
SELECT "partition", "offset", InvoiceNumber,
  CASE WHEN json_type(e) = 'OBJECT' THEN struct_pack({_ITEM_STRUCT}) END AS item
FROM (SELECT *, UNNEST(items) AS e FROM ({_I}) WHERE items IS NOT NULL)"""
