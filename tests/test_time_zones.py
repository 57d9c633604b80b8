"""Dates and windows are UTC whatever the session time zone."""

import pytest

from riverbank.plans import retail, text, trades

QUERIES = [
    trades.trade_window_totals,
    trades.broker_daily_net_position,
    trades.parsed_trade_times,
    retail.store_daily_sales,
    retail.invoice_tax_totals,
    retail.invoice_windows,
    text.word_count_windowed,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_in_any_session_time_zone(spark, sf001, query):
    utc = sorted(map(repr, query(spark, sf001).collect()))
    for zone in ("America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            other = sorted(map(repr, query(spark, sf001).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert other == utc, zone
