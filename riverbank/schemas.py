"""Declared schemas of the records the jobs read and write, each defined once."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


DELIVERY_ADDRESS = _fields(
    ("AddressLine", StringType()),
    ("City", StringType()),
    ("State", StringType()),
    ("PinCode", StringType()),
    ("ContactNumber", StringType()),
)

LINE_ITEM = _fields(
    ("ItemCode", StringType()),
    ("ItemDescription", StringType()),
    ("ItemPrice", DoubleType()),
    ("ItemQty", IntegerType()),
    ("TotalValue", DoubleType()),
)

# A retail invoice as producers send it. CreatedTime is epoch milliseconds.
INVOICE = _fields(
    ("InvoiceNumber", StringType()),
    ("CreatedTime", LongType()),
    ("StoreID", StringType()),
    ("PosID", StringType()),
    ("CashierID", StringType()),
    ("CustomerType", StringType()),
    ("CustomerCardNo", StringType()),
    ("TotalAmount", DoubleType()),
    ("NumberOfItems", IntegerType()),
    ("PaymentMethod", StringType()),
    ("CGST", DoubleType()),
    ("SGST", DoubleType()),
    ("CESS", DoubleType()),
    ("DeliveryType", StringType()),
    ("DeliveryAddress", DELIVERY_ADDRESS),
    ("InvoiceLineItems", ArrayType(LINE_ITEM, True)),
)

# One flattened invoice line: 7 invoice fields, 3 address fields, 5 item fields.
INVOICE_LINE = _fields(
    ("InvoiceNumber", StringType()),
    ("CreatedTime", LongType()),
    ("StoreID", StringType()),
    ("PosID", StringType()),
    ("CustomerType", StringType()),
    ("PaymentMethod", StringType()),
    ("DeliveryType", StringType()),
    ("City", StringType()),
    ("State", StringType()),
    ("PinCode", StringType()),
    ("ItemCode", StringType()),
    ("ItemDescription", StringType()),
    ("ItemPrice", DoubleType()),
    ("ItemQty", IntegerType()),
    ("TotalValue", DoubleType()),
)

INVOICE_HEADER_FIELDS = ["InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CustomerType", "PaymentMethod", "DeliveryType"]
ADDRESS_FIELDS = ["City", "State", "PinCode"]
ITEM_FIELDS = ["ItemCode", "ItemDescription", "ItemPrice", "ItemQty", "TotalValue"]

# A trade as the exchange feed sends it; CreatedTime is text, yyyy-MM-dd HH:mm:ss.
TRADE = _fields(
    ("CreatedTime", StringType()),
    ("Type", StringType()),
    ("Amount", IntegerType()),
    ("BrokerCode", StringType()),
)

# Daily quote rows as exported CSV files carry them.
QUOTE_CSV = _fields(
    ("Date", DateType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Close", DoubleType()),
    ("Adj Close", DoubleType()),
    ("Volume", LongType()),
    ("Name", StringType()),
)

# The record layout of a message broker topic, as Spark's Kafka source gives it.
ENVELOPE = _fields(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# Totals of one event-time window of trades.
WINDOW_TOTALS = _fields(
    ("start", TimestampType()),
    ("end", TimestampType()),
    ("TotalBuy", LongType()),
    ("TotalSell", LongType()),
)


def subset(schema: StructType, names) -> StructType:
    """The fields of ``schema`` named in ``names``, in declared order.

    Parsing JSON against only the fields a query reads is cheaper and gives the
    same values, because a field's value never depends on its siblings.
    """
    wanted = set(names)
    missing = wanted - set(schema.fieldNames())
    if missing:
        raise ValueError(f"unknown fields: {sorted(missing)}")
    return StructType([f for f in schema.fields if f.name in wanted])
