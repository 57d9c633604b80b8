"""Quarantine rules: say why a record cannot be used, in a fixed order of reasons.

A record is parsed twice, once each: with the declared types, by the parser
that the pipelines use, and as a Variant, which keeps every value as it was
written. A field is of the wrong type when the second holds a value that the
first could not take.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from riverbank.functions.messages import decode_utf8, evaluate_once, json_elements, json_member, payload_text, read_document
from riverbank.functions.times import parse_timestamp_utc
from riverbank.schemas import INVOICE, TRADE


def _first_reason(rules) -> Column:
    expr = None
    for reason, cond in rules:
        expr = (F.when(cond, F.lit(reason))) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def wrong_type(value: str, document: str, dtype, depth: int = 0) -> str:
    """SQL for whether ``document`` holds something, at any depth, that the typed ``value`` parsed from it could not take."""
    lost = f"{value} is null and {document} is not null and not is_variant_null({document})"
    if isinstance(dtype, StructType):
        inner = " or ".join(wrong_type(f"{value}.`{f.name}`", json_member(document, f.name), f.dataType, depth) for f in dtype.fields)
    elif isinstance(dtype, ArrayType):
        item = f"x{depth}"
        pairs = f"zip_with({value}, {json_elements(document)}, (v, d) -> named_struct('v', v, 'd', d))"
        inner = f"exists({pairs}, {item} -> {wrong_type(f'{item}.v', f'{item}.d', dtype.elementType, depth + 1)})"
    else:
        return f"coalesce({lost}, false)"
    return f"coalesce(if({value} is null, {lost}, {inner}), false)"


def _checked(df: DataFrame, value_col: str, keep, schema: StructType, rules) -> DataFrame:
    """``keep``, the value and the reason that ``rules(value, read, mistyped)`` gives, each record being parsed once."""
    text = payload_text(value_col)
    parsed = evaluate_once(df, {"__value": F.col(value_col), "__read": read_document(text, schema), "__written": F.try_parse_json(text)}, keep)
    mistyped = F.expr(wrong_type("__read.fields", "__written", schema))
    reason = _first_reason(rules(F.col("__value"), F.col("__read"), mistyped))
    return parsed.select(*keep, F.col("__value").alias(value_col), reason.alias("reason"))


def with_invoice_reason(df: DataFrame, value_col: str = "value", keep=()) -> DataFrame:
    """``keep``, ``value`` and ``reason``: why an invoice payload fails, NULL when it passes.

    Reasons, in order: null_value, empty_value, malformed_json (not exactly one
    JSON object), wrong_type, no_invoice_number. A number in a string field and
    JSON null are fine.
    """

    def rules(value: Column, read: Column, mistyped: Column) -> list:
        return [
            ("null_value", value.isNull()),
            ("empty_value", F.octet_length(value) == 0),
            ("malformed_json", ~read["is_object"]),
            ("wrong_type", mistyped),
            ("no_invoice_number", read["fields"]["InvoiceNumber"].isNull()),
        ]

    return _checked(df, value_col, keep, INVOICE, rules)


def with_trade_reason(df: DataFrame, value_col: str = "value", keep=(), time_pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """``keep``, ``value`` and ``reason``: why a trade would be dropped or zeroed, NULL when it passes.

    Reasons, in order: null_value (NULL or empty), malformed_json (not exactly
    one JSON object), wrong_type, bad_time, bad_type (not exactly BUY or SELL),
    no_amount.
    """

    def rules(value: Column, read: Column, mistyped: Column) -> list:
        trade = read["fields"]
        return [
            ("null_value", value.isNull() | (F.octet_length(value) == 0)),
            ("malformed_json", ~read["is_object"]),
            ("wrong_type", mistyped),
            ("bad_time", parse_timestamp_utc(trade["CreatedTime"], time_pattern).isNull()),
            ("bad_type", ~F.coalesce(trade["Type"].isin("BUY", "SELL"), F.lit(False))),
            ("no_amount", trade["Amount"].isNull()),
        ]

    return _checked(df, value_col, keep, TRADE, rules)


def quarantine(checked: DataFrame, keep=("partition", "offset"), value_col: str = "value") -> DataFrame:
    """Records that fail, with their reason and their payload as UTF-8 text."""
    return checked.where(F.col("reason").isNotNull()).select(*keep, "reason", decode_utf8(value_col).alias("value_text"))


def passing(checked: DataFrame) -> DataFrame:
    """The records that pass, without the reason column."""
    return checked.where(F.col("reason").isNull()).drop("reason")
