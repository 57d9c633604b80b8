"""Flattening of nested records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.schemas import ADDRESS_FIELDS, INVOICE, INVOICE_HEADER_FIELDS


def expand_struct(df: DataFrame, struct_col: str, keep=()) -> DataFrame:
    """Promote every field of ``struct_col`` to a column, after the ``keep`` columns."""
    return df.select(*keep, f"{struct_col}.*")


def project_nested(df: DataFrame, paths, keep=()) -> DataFrame:
    """Read struct fields by dotted path; each output takes its leaf name.

    A NULL parent anywhere on the path gives NULL.
    """
    return df.select(*keep, *[F.col(p).alias(p.rsplit(".", 1)[-1]) for p in paths])


def flatten_invoice_lines(df: DataFrame, invoice_col: str = "invoice", keep=()) -> DataFrame:
    """One row per line item: 7 invoice fields, 3 address fields and 5 item fields.

    An invoice whose item list is NULL or empty yields no row; a NULL item
    yields a row of NULL item fields; a missing address gives NULL address
    fields. The items are expanded with an outer generator and the empty
    lists dropped after it: an inner generator would make the optimizer add
    a non-empty-list filter that it pushes below the parse, parsing the JSON
    twice.
    """
    inv = F.col(invoice_col)
    exploded = df.select(
        *keep,
        *[inv.getField(name).alias(name) for name in INVOICE_HEADER_FIELDS],
        *[inv.getField("DeliveryAddress").getField(name).alias(name) for name in ADDRESS_FIELDS],
        F.posexplode_outer(inv.getField("InvoiceLineItems")).alias("__pos", "__item"),
    )
    item_fields = [f.name for f in INVOICE["InvoiceLineItems"].dataType.elementType.fields]
    return exploded.where(F.col("__pos").isNotNull()).select(
        *keep,
        *INVOICE_HEADER_FIELDS,
        *ADDRESS_FIELDS,
        *[F.col("__item").getField(name).alias(name) for name in item_fields],
    )
