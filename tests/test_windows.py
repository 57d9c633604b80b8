import datetime
import random
from riverbank.plans.trades import window_totals
from tests.rows import SAMPLE_TRADES, envelope, trade


def window_rows(df):
    return sorted((r.start.replace(tzinfo=None), r.TotalBuy, r.TotalSell) for r in df.collect())


def at(text):
    return datetime.datetime.fromisoformat(text)


def test_sample_windows(spark):
    got = window_rows(window_totals(envelope(spark, SAMPLE_TRADES)))
    assert got == [
        (at("2031-03-11 13:00:00"), 120, 50),
        (at("2031-03-11 13:15:00"), 0, 75),
        (at("2031-03-11 13:30:00"), 210, 35),
        (at("2031-03-11 13:45:00"), 64, 0),
    ]


def test_boundary_case_and_bad_rows(spark):
    payloads = [
        trade("2026-01-05 10:15:00", "BUY", 10),  # exactly on a boundary: belongs to [10:15, 10:30)
        trade("2026-01-05 10:29:59", "buy", 20),  # lower case: counts as 0
        trade("2026-01-05 10:29:59", " BUY", 30),  # padded: counts as 0
        trade("2026-01-05 10:16:00", "BUY", None),  # NULL amount is skipped
        trade("2026-01-05T10:16:00", "BUY", 40),  # other time format: dropped
        trade("2026-01-05 11:01:00", "SELL", 5),  # after an empty window
        '{"CreatedTime": "2026-01-05 10:1',  # malformed: dropped
        None,
    ]
    got = window_rows(window_totals(envelope(spark, payloads)))
    assert got == [(at("2026-01-05 10:15:00"), 10, 0), (at("2026-01-05 11:00:00"), 0, 5)]


def test_all_null_amounts_give_null_total(spark):
    got = window_rows(window_totals(envelope(spark, [trade("2026-01-05 10:15:00", "BUY", None)])))
    assert got == [(at("2026-01-05 10:15:00"), None, 0)]
