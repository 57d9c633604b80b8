"""Each batch query equals its DuckDB reference query over the same stored tables."""

import pytest

from riverbank.plans import quotes, retail, text, trades
from tests.reference import diff, duck, duck_rows, spark_rows

CASES = [
    (text.word_count, text.WORD_COUNT_SQL),
    (text.token_rows, text.TOKEN_ROWS_SQL),
    (text.split_line_tokens, text.SPLIT_TOKENS_SQL),
    (text.word_count_windowed, text.WORD_COUNT_WINDOWED_SQL),
    (quotes.yearly_price_range_table, quotes.YEARLY_PRICE_RANGE_SQL),
    (quotes.yearly_low_high, quotes.YEARLY_LOW_HIGH_SQL),
    (quotes.quote_years, quotes.QUOTE_YEARS_SQL),
    (quotes.rounded_lows, quotes.ROUNDED_LOWS_SQL),
    (quotes.quote_spreads, quotes.QUOTE_SPREADS_SQL),
    (quotes.running_volume, quotes.RUNNING_VOLUME_SQL),
    (quotes.quotes_sorted_descending, quotes.QUOTES_SORTED_DESCENDING_SQL),
    (quotes.ticker_yearly_volume, quotes.TICKER_YEARLY_VOLUME_SQL),
    (quotes.quote_duplicate_rows, quotes.QUOTE_DUPLICATE_ROWS_SQL),
    (trades.parsed_trade_struct, trades.PARSED_TRADE_STRUCT_SQL),
    (trades.expanded_trades, trades.EXPANDED_TRADES_SQL),
    (trades.derived_trade_columns, trades.DERIVED_TRADE_COLUMNS_SQL),
    (trades.routed_amounts, trades.ROUTED_AMOUNTS_SQL),
    (trades.broker_totals, trades.BROKER_TOTALS_SQL),
    (trades.parsed_trade_times, trades.PARSED_TRADE_TIMES_SQL),
    (trades.trade_window_totals, trades.TRADE_WINDOW_TOTALS_SQL),
    (trades.trade_windows_by_broker, trades.TRADE_WINDOWS_BY_BROKER_SQL),
    (trades.running_net_position_all, trades.RUNNING_NET_POSITION_SQL),
    (trades.running_net_position_by_broker, trades.RUNNING_NET_POSITION_BY_BROKER_SQL),
    (trades.broker_daily_net_position, trades.BROKER_DAILY_NET_POSITION_SQL),
    (trades.trade_lateness, trades.TRADE_LATENESS_SQL),
    (trades.trade_parse_quarantine, trades.TRADE_PARSE_QUARANTINE_SQL),
    (retail.flatten_invoice_messages, retail.FLATTENED_LINES_SQL),
    (retail.project_columns, retail.PROJECTED_COLUMNS_SQL),
    (retail.project_nested_address, retail.NESTED_ADDRESS_SQL),
    (retail.drop_nested_fields, retail.FLAT_INVOICE_FIELDS_SQL),
    (retail.decode_message_text, retail.DECODED_TEXT_SQL),
    (retail.invoices_per_store, retail.INVOICES_PER_STORE_SQL),
    (retail.loyalty_notice_struct, retail.NOTICE_STRUCT_SQL),
    (retail.loyalty_points_as_int, retail.POINTS_AS_INT_SQL),
    (retail.invoice_windows, retail.INVOICE_WINDOWS_SQL),
    (retail.loyalty_points_by_card, retail.LOYALTY_POINTS_BY_CARD_SQL),
    (retail.store_daily_sales, retail.STORE_DAILY_SALES_SQL),
    (retail.item_sales_by_day, retail.ITEM_SALES_BY_DAY_SQL),
    (retail.delivery_destinations, retail.DELIVERY_DESTINATIONS_SQL),
    (retail.invoice_tax_totals, retail.INVOICE_TAX_TOTALS_SQL),
    (retail.redelivered_invoices, retail.REDELIVERED_INVOICES_SQL),
    (retail.store_window_sales, retail.STORE_WINDOW_SALES_SQL),
    (retail.invoice_parse_quarantine, retail.INVOICE_PARSE_QUARANTINE_SQL),
    (retail.invoice_file_quarantine, retail.INVOICE_FILE_QUARANTINE_SQL),
    (retail.latest_invoice_versions, retail.LATEST_INVOICE_VERSIONS_SQL),
    (retail.store_payment_mix, retail.STORE_PAYMENT_MIX_SQL),
    (trades.broker_window_share, trades.BROKER_WINDOW_SHARE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd_tables"])
def test_query_equals_reference_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    ours = spark_rows(query(spark, folder))
    theirs = duck_rows(duck(folder), sql)
    only_ours, only_theirs = diff(ours, theirs)
    assert not only_ours and not only_theirs, (only_ours, only_theirs)


def test_yearly_price_range_order_equals_reference(spark, sf001):
    ours = spark_rows(quotes.yearly_price_range_table(spark, sf001))
    assert ours == duck_rows(duck(sf001), quotes.YEARLY_PRICE_RANGE_SQL)


def test_quotes_sorted_descending_order_equals_reference(spark, odd_tables):
    ours = [(r[0], r[1]) for r in spark_rows(quotes.quotes_sorted_descending(spark, odd_tables))]
    theirs = [(r[0], r[1]) for r in duck_rows(duck(odd_tables), quotes.QUOTES_SORTED_DESCENDING_SQL)]
    assert ours == theirs
