"""Plan shape: column pruning at the scan, built-in expressions only, one shuffle per aggregate."""

import os

from riverbank.plans import quotes, retail, text, trades


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_the_columns_used(spark, sf001):
    plan = physical(retail.invoices_per_store(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in plan
    plan = physical(quotes.yearly_price_range_table(spark, sf001))
    assert "ReadSchema: struct<Date:date,High:double,Low:double,Name:string>" in plan


def test_no_python_in_json_and_window_plans(spark, sf001):
    for df in (retail.flatten_invoice_messages(spark, sf001), trades.trade_window_totals(spark, sf001), text.word_count(spark, sf001)):
        plan = physical(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_json_is_parsed_once_per_record(spark, sf001):
    queries = [
        retail.flatten_invoice_messages,
        retail.delivery_destinations,
        retail.invoices_per_store,
        trades.trade_window_totals,
        trades.broker_daily_net_position,
    ]
    for query in queries:
        plan = physical(query(spark, sf001))
        assert plan.count("from_json(") == 1, query.__name__


def test_quarantine_parses_each_view_once_and_after_the_spread(spark, sf001):
    plan = physical(retail.invoice_parse_quarantine(spark, sf001))
    assert plan.count("from_json(") == 1
    scan_side = plan[plan.index("Exchange"):]
    assert "from_json(" not in scan_side


def test_aggregates_are_partial_then_final(spark, sf001):
    plan = physical(trades.trade_window_totals(spark, sf001))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_tables_folder_is_an_argument(spark, sf001):
    assert os.path.isdir(sf001)
    assert retail.project_columns(spark, sf001).columns == ["partition", "offset", "broker_time"]
