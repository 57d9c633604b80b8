"""Streams: per-batch output, stream equals batch, restarts with no loss and no repeats."""

import datetime
import os

from riverbank.__main__ import parse_args
from riverbank.plans import streams, text
from riverbank.streaming.control import FILE_MANAGER, light_commits
from tests.rows import SAMPLE_TRADES, envelope, trade


def land(df, folder, name, mtime):
    """Write ``df`` as Parquet segment ``name`` under ``folder`` with modification time ``mtime``."""
    target = os.path.join(folder, name)
    df.coalesce(1).write.parquet(target)
    for f in os.listdir(target):
        if f.endswith(".parquet"):
            os.utime(os.path.join(target, f), (mtime, mtime))


def write_text(folder, name, lines, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))


def at(text):
    return datetime.datetime.fromisoformat(text)


def test_update_mode_emits_only_touched_windows_and_revises_late_ones(spark, scratch):
    topic = os.path.join(scratch, "topic")
    land(envelope(spark, SAMPLE_TRADES[:4]), topic, "seg-0", 1_000)
    land(envelope(spark, SAMPLE_TRADES[4:5], start=4), topic, "seg-1", 2_000)
    land(envelope(spark, SAMPLE_TRADES[5:], start=5), topic, "seg-2", 3_000)
    work = os.path.join(scratch, "work")
    streams.run_trade_windows(spark, topic, work, max_files=1)
    emitted = {}
    for r in streams.emitted_windows(spark, work).collect():
        emitted.setdefault(r.batch_id, set()).add((r.start.replace(tzinfo=None), r.TotalBuy, r.TotalSell))
    assert emitted[0] == {(at("2031-03-11 13:00:00"), 120, 0), (at("2031-03-11 13:15:00"), 0, 75), (at("2031-03-11 13:30:00"), 210, 35)}
    assert emitted[1] == {(at("2031-03-11 13:00:00"), 120, 50)}
    assert emitted[2] == {(at("2031-03-11 13:45:00"), 64, 0)}
    revisions = {r.start.replace(tzinfo=None): r.emits for r in streams.window_revisions(spark, work).collect()}
    assert revisions[at("2031-03-11 13:00:00")] == 2 and revisions[at("2031-03-11 13:15:00")] == 1


def test_restart_resumes_without_loss_or_double_counting(spark, scratch):
    topic = os.path.join(scratch, "topic")
    work = os.path.join(scratch, "work")
    land(envelope(spark, SAMPLE_TRADES[:3]), topic, "seg-0", 1_000)
    streams.run_trade_windows(spark, topic, work, max_files=None)
    land(envelope(spark, SAMPLE_TRADES[3:], start=3), topic, "seg-1", 2_000)
    streams.run_trade_windows(spark, topic, work, max_files=None)
    current = sorted((r.start.replace(tzinfo=None), r.TotalBuy, r.TotalSell) for r in streams.current_windows(spark, work).collect())
    assert current == [
        (at("2031-03-11 13:00:00"), 120, 50),
        (at("2031-03-11 13:15:00"), 0, 75),
        (at("2031-03-11 13:30:00"), 210, 35),
        (at("2031-03-11 13:45:00"), 64, 0),
    ]


def test_append_mode_rows_appear_once_across_a_restart(spark, scratch):
    topic = os.path.join(scratch, "topic")
    work = os.path.join(scratch, "work")
    land(envelope(spark, SAMPLE_TRADES[:2]), topic, "seg-0", 1_000)
    streams.run_trade_rows(spark, topic, work)
    land(envelope(spark, SAMPLE_TRADES[2:], start=2), topic, "seg-1", 2_000)
    rows = streams.run_trade_rows(spark, topic, work)
    assert sorted(r.offset for r in rows.collect()) == list(range(len(SAMPLE_TRADES)))


def test_one_file_per_batch_in_landing_order(spark, scratch):
    folder = os.path.join(scratch, "landing")
    invoice = '{"InvoiceNumber":"1","InvoiceLineItems":[{"ItemCode":"a"},{"ItemCode":"b"}]}'
    write_text(folder, "late.json", [invoice], 3_000)
    write_text(folder, "early.json", [invoice, "", "not json"], 1_000)
    write_text(folder, "middle.json", ["   "], 2_000)
    got = {r.file_name: (r.batch_id, r.item_rows) for r in streams.run_file_intake(spark, folder, os.path.join(scratch, "w")).collect()}
    assert got == {"early.json": (0, 2), "middle.json": (1, 0), "late.json": (2, 2)}


def test_json_sink_restart_gives_each_row_once(spark, scratch):
    topic = os.path.join(scratch, "topic")
    work = os.path.join(scratch, "work")
    inv = '{{"InvoiceNumber":"{n}","CreatedTime":1,"InvoiceLineItems":[{{"ItemCode":"x","ItemQty":1}}]}}'
    land(envelope(spark, [inv.format(n=i) for i in range(3)]), topic, "seg-0", 1_000)
    streams.run_flatten_messages(spark, topic, work)
    land(envelope(spark, [inv.format(n=i) for i in range(3, 5)], start=3), topic, "seg-1", 2_000)
    rows = streams.run_flatten_messages(spark, topic, work)
    assert sorted(r.InvoiceNumber for r in rows.collect()) == ["0", "1", "2", "3", "4"]


def test_watermark_drops_state_and_ignores_very_late_trades(spark, scratch):
    """A window is written once, when the watermark passes it; a trade for it arriving later is ignored.

    Late input is dropped against the watermark of the batch before, so the
    very late trade lands two batches after the one that moved the watermark.
    """
    topic = os.path.join(scratch, "topic")
    land(envelope(spark, [trade("2026-01-05 10:00:00", "BUY", 1), trade("2026-01-07 10:00:00", "BUY", 2)]), topic, "seg-0", 1_000)
    land(envelope(spark, [trade("2026-01-09 10:00:00", "SELL", 3)], start=2), topic, "seg-1", 2_000)
    land(envelope(spark, [trade("2026-01-05 10:01:00", "BUY", 100)], start=3), topic, "seg-2", 3_000)
    work = os.path.join(scratch, "work")
    streams.run_trade_windows(spark, topic, work, max_files=1, watermark="1 day")
    got = [(r.start.replace(tzinfo=None), r.TotalBuy, r.TotalSell) for r in streams.emitted_windows(spark, work).collect()]
    early = [row for row in got if row[0] == at("2026-01-05 10:00:00")]
    assert early == [(at("2026-01-05 10:00:00"), 1, 0)]
    assert (at("2026-01-07 10:00:00"), 2, 0) in got


def test_word_count_resumes_without_counting_a_line_twice(spark, scratch):
    folder = os.path.join(scratch, "lines")
    work = os.path.join(scratch, "work")
    write_text(folder, "a.txt", ["a b", "a"], 1_000)
    first = {r.word: r["count"] for r in streams.run_word_count(spark, folder, work).collect()}
    write_text(folder, "b.txt", ["b"], 2_000)
    second = {r.word: r["count"] for r in streams.run_word_count(spark, folder, work).collect()}
    assert first == {"a": 2, "b": 1} and second == {"a": 2, "b": 2}


def test_landed_files_are_not_read_again_after_a_restart(spark, scratch):
    folder = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    inv = '{{"InvoiceNumber":"{n}","InvoiceLineItems":[{{"ItemCode":"x"}}]}}'
    write_text(folder, "one.json", [inv.format(n=1), inv.format(n=2)], 1_000)
    assert streams.run_flatten_files(spark, folder, work).count() == 2
    write_text(folder, "two.json", [inv.format(n=3)], 2_000)
    write_text(folder, "one-copy.json", [inv.format(n=1), inv.format(n=2)], 3_000)
    rows = streams.run_flatten_files(spark, folder, work).collect()
    assert sorted(r.InvoiceNumber for r in rows) == ["1", "1", "2", "2", "3"]


def test_invoice_time_in_nanoseconds_has_no_date(spark):
    from riverbank.functions.times import epoch_millis_to_date, epoch_millis_to_timestamp

    row = spark.range(1).selectExpr("1767600000000000000 as t").select(epoch_millis_to_date("t").alias("d"), epoch_millis_to_timestamp("t").alias("s")).first()
    assert row.d is None and row.s is None


def stored_table(spark, folder, name, payloads):
    """A stored table that is a folder of several part files."""
    envelope(spark, payloads).repartition(3).write.parquet(os.path.join(folder, name + ".parquet"))
    return folder


def test_invoice_runs_read_tables_of_many_files(spark, scratch):
    invoice = '{{"InvoiceNumber":"{n}","TotalAmount":10,"CustomerType":"PRIME","InvoiceLineItems":[{{"ItemCode":"x"}}]}}'
    tables = stored_table(spark, scratch, "invoice_messages", [invoice.format(n=i) for i in range(6)])
    assert sorted(bytes(r.key) for r in streams.publish_loyalty_notices(spark, tables).collect()) == [b"%d" % i for i in range(6)]
    for run in (streams.flatten_lines_by_date, streams.named_flatten_run):
        assert sorted(r.InvoiceNumber for r in run(spark, tables).collect()) == [str(i) for i in range(6)]


def test_interval_run_reads_tables_of_many_files(spark, scratch):
    tables = stored_table(spark, scratch, "trade_messages", SAMPLE_TRADES)
    found = streams.interval_window_totals(spark, tables, "1 second").collect()
    assert sorted((r.TotalBuy, r.TotalSell) for r in found) == [(0, 75), (64, 0), (120, 50), (210, 35)]


def test_local_checkpoints_are_written_the_plain_way_and_resume(spark, scratch):
    with light_commits(spark, "hdfs://host/checkpoint"):
        assert spark.conf.get(FILE_MANAGER, None) is None
    with light_commits(spark, "file:/checkpoint"):
        plain = spark.conf.get(FILE_MANAGER)
        with light_commits(spark, "file:/other"):
            assert spark.conf.get(FILE_MANAGER) == plain
        assert spark.conf.get(FILE_MANAGER) == plain
    landing, found = os.path.join(scratch, "landing"), []
    # the first and last run write the checkpoint as Spark does by default
    for k, prefix in enumerate(("", "file:", "file:", "")):
        for n in range(2):
            write_text(landing, f"{k}-{n}.txt", ["a line", "{}"][: n + 1], 1_000 + 10 * k + n)
        rows = streams.run_file_intake(spark, landing, f"{prefix}{scratch}/work").orderBy("batch_id").collect()
        found.append([(r.file_name, r.batch_id) for r in rows])
        assert spark.conf.get(FILE_MANAGER, None) is None
    assert found[-1] == [(f"{k}-{n}.txt", 2 * k + n) for k in range(4) for n in range(2)] and found[1] == found[-1][:4]
