"""Compare a Spark result with a DuckDB reference query over the same tables."""

import datetime
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["invoice_messages", "invoice_files", "trade_messages", "daily_quotes", "text_lines"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (datetime.date,)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(x) for x in row) for row in con.execute(sql).fetchall()]


def diff(spark_result, duck_result, limit=5):
    """Rows only in Spark and rows only in DuckDB (as multisets)."""
    a, b = Counter(spark_result), Counter(duck_result)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
