"""Streaming runs whose outcome is read back as a table.

Each function runs one of the jobs over everything available now (a
backfill, or one leg of a stop-and-resume), then reads the committed output.
Paths come from the caller; functions that take only a tables folder put
their output and checkpoints in a new folder under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from riverbank.functions.messages import parse_json
from riverbank.plans import jobs, quotes, retail, trades
from riverbank.schemas import ENVELOPE, INVOICE, INVOICE_LINE, QUOTE_CSV, subset
from riverbank.sinks.files import write_parquet_files
from riverbank.sinks.results import current_rows, last_batch, read_batches, write_batches
from riverbank.sources.files import read_csv_files, read_csv_table, read_json_files, read_text_lines
from riverbank.sources.tables import table_path
from riverbank.sources.topic import topic_stream
from riverbank.streaming.control import drain, follow, start_named, state_partitions, stop_gracefully, trigger
from riverbank.streaming.workdir import work_dir

WINDOW_COLUMNS = ["start", "end", "TotalBuy", "TotalSell"]


def _paths(work: str):
    return f"{work}/output", f"{work}/checkpoint"


# Trade windows over a topic whose segments arrive over time.


def run_trade_windows(spark: SparkSession, source: str, work: str, max_files: int = 1, watermark: str = None, compact_every: int = None) -> None:
    """Run (or resume) the window totals job on every segment available, one batch per ``max_files`` or one for all."""
    out, chk = _paths(work)
    drain(spark, jobs.trade_window_totals_job(spark, source, out, chk, max_files=max_files, watermark=watermark, compact_every=compact_every))


def follow_trade_windows(spark: SparkSession, source: str, work: str, arrivals, watermark: str = None, compact_every: int = None) -> None:
    """Run the window totals job while segments arrive; what one step of ``arrivals`` lands is one batch."""
    out, chk = _paths(work)
    follow(spark, jobs.trade_window_totals_job(spark, source, out, chk, watermark=watermark, compact_every=compact_every), arrivals)


def emitted_windows(spark: SparkSession, work: str) -> DataFrame:
    """Every row each batch emitted, with its ``batch_id``."""
    return read_batches(spark, _paths(work)[0]).select("batch_id", *WINDOW_COLUMNS)


def current_windows(spark: SparkSession, work: str) -> DataFrame:
    """The latest emitted row of every window: the current totals, from the newest snapshot and the batches after it."""
    return current_rows(spark, _paths(work)[0], ["start"]).select(*WINDOW_COLUMNS)


def window_revisions(spark: SparkSession, work: str) -> DataFrame:
    """The current totals of every window and ``emits``, how many batches emitted it."""
    rows = emitted_windows(spark, work)
    per_window = rows.groupBy("start").agg(
        F.max_by(F.struct(*WINDOW_COLUMNS), F.col("batch_id")).alias("__latest"), F.count(F.lit(1)).alias("emits")
    )
    return per_window.select(*[F.col("__latest").getField(c).alias(c) for c in WINDOW_COLUMNS], "emits")


def run_trade_rows(spark: SparkSession, source: str, work: str, max_files: int = None) -> DataFrame:
    """Parsed trade rows, appended with no state; run again to resume. Returns all rows written."""
    out, chk = _paths(work)
    rows = trades.trade_rows(topic_stream(spark, source, max_files_per_trigger=max_files), trades.RECORD_KEY)
    drain(spark, write_parquet_files(rows, out, chk))
    return spark.read.parquet(out)


def run_topic_records(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Broker records copied unchanged from the topic; run again to resume at the next unread segment.

    The records come back ordered by topic, partition and offset.
    """
    out, chk = _paths(work)
    drain(spark, write_parquet_files(topic_stream(spark, source), out, chk))
    return spark.read.schema(ENVELOPE).parquet(out).orderBy("topic", "partition", "offset")


def run_flatten_messages(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Flattened invoice lines appended to JSON files; run again to resume. Returns the committed rows."""
    out, chk = _paths(work)
    drain(spark, jobs.flatten_invoice_messages_job(spark, source, out, chk))
    return spark.read.schema(INVOICE_LINE).json(out)


# File landing folders.


def run_text_lines(spark: SparkSession, input_dir: str, work: str) -> DataFrame:
    """Lines of the text files in ``input_dir``, as a stream copied to a table."""
    out, chk = _paths(work)
    drain(spark, write_parquet_files(read_text_lines(spark, input_dir), out, chk))
    return spark.read.parquet(out)


def run_word_count(spark: SparkSession, input_dir: str, work: str, max_files: int = 1, input_format: str = "text") -> DataFrame:
    """Run the word count in complete mode; every batch writes the whole table. Returns the last one, and keeps two."""
    out, chk = _paths(work)
    drain(spark, jobs.word_count_job(spark, input_dir, out, chk, max_files=max_files, input_format=input_format, keep=2))
    return last_batch(spark, out).select("word", "count")


def follow_word_count(spark: SparkSession, input_dir: str, work: str, arrivals, input_format: str = "text") -> DataFrame:
    """Run the word count while input arrives, one batch for each step of ``arrivals``; returns the last batch's table."""
    out, chk = _paths(work)
    follow(spark, jobs.word_count_job(spark, input_dir, out, chk, input_format=input_format, keep=2), arrivals)
    return last_batch(spark, out).select("word", "count")


def run_invoice_records(spark: SparkSession, input_dir: str, work: str, max_files: int = 1) -> DataFrame:
    """Invoices read from landed JSON-lines files with the declared schema."""
    out, chk = _paths(work)
    drain(spark, write_parquet_files(read_json_files(spark, input_dir, INVOICE, max_files), out, chk), checkpoint=chk)
    return spark.read.schema(INVOICE).parquet(out)


def run_flatten_files(spark: SparkSession, input_dir: str, work: str, max_files: int = 1) -> DataFrame:
    """Flattened lines of landed invoice files, appended to JSON files."""
    out, chk = _paths(work)
    drain(spark, jobs.flatten_invoice_files_job(spark, input_dir, out, chk, max_files=max_files), checkpoint=chk)
    return spark.read.schema(INVOICE_LINE).json(out)


def _items_per_file(batch: DataFrame) -> DataFrame:
    items = parse_json(batch["value"], subset(INVOICE, ["InvoiceLineItems"])).getField("InvoiceLineItems")
    rows = F.when(items.isNull(), F.lit(0)).otherwise(F.size(items)).cast("long")
    return batch.groupBy("file_name").agg(F.sum(rows).alias("item_rows"))


def run_file_intake(spark: SparkSession, input_dir: str, work: str, max_files: int = 1) -> DataFrame:
    """Which batch took each landed file, and how many line-item rows the file yields."""
    out, chk = _paths(work)
    lines = read_text_lines(spark, input_dir, max_files).select("value", F.col("_metadata.file_name").alias("file_name"))
    drain(spark, write_batches(lines, out, chk, mode="append", transform=_items_per_file), checkpoint=chk)
    return read_batches(spark, out).select("file_name", "batch_id", "item_rows")


def run_csv_rows(spark: SparkSession, input_dir: str, work: str, max_files: int = 3) -> DataFrame:
    """Rows of quote CSV files streamed with the declared schema, at most ``max_files`` per batch."""
    out, chk = _paths(work)
    drain(spark, write_parquet_files(read_csv_files(spark, input_dir, QUOTE_CSV, max_files), out, chk), checkpoint=chk)
    return spark.read.schema(QUOTE_CSV).parquet(out)


def run_yearly_price_range(spark: SparkSession, input_dir: str, work: str, max_files: int = 3) -> DataFrame:
    """The streaming yearly price range (complete mode, whole sorted result each batch); returns the last batch."""
    out, chk = _paths(work)
    drain(spark, jobs.yearly_price_range_job(spark, input_dir, out, chk, max_files=max_files))
    return last_batch(spark, out).select("Name", "Year", "lowest", "highest", "percent_change")


def csv_table(spark: SparkSession, csv_path: str) -> DataFrame:
    """Quote CSV files read once as a bounded table, with a header and inferred types."""
    return read_csv_table(spark, csv_path, infer_schema=True)


def yearly_price_range_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """The yearly price range of quote CSV files read once as a table with inferred types."""
    return quotes.yearly_price_range(read_csv_table(spark, csv_path, infer_schema=True))


# Runs straight over a tables folder, treating a table as the topic.


def _table_topic(tables_dir: str, table: str) -> tuple:
    """The table's own path, a file or a folder of files of any name, as a topic folder and its file pattern."""
    return table_path(tables_dir, table), "*"


def publish_loyalty_notices(spark: SparkSession, tables_dir: str, topic: str = "notifications") -> DataFrame:
    """Publish every invoice's notice to a topic; returns the records that landed there."""
    work = work_dir(spark, "loyalty-notices")
    source, glob = _table_topic(tables_dir, retail.MESSAGES)
    drain(spark, jobs.loyalty_notifications_job(spark, source, f"{work}/topics", topic, f"{work}/checkpoint", glob=glob))
    return spark.read.parquet(f"{work}/topics/{topic}").select("key", "value")


def flatten_lines_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened invoice lines written one folder per invoice date, read back whole."""
    work = work_dir(spark, "lines-by-date")
    out, chk = _paths(work)
    source, glob = _table_topic(tables_dir, retail.MESSAGES)
    drain(spark, jobs.flatten_invoice_messages_job(spark, source, out, chk, partition_by_date=True, glob=glob))
    schema = StructType(INVOICE_LINE.fields + [StructField("invoice_date", DateType(), True)])
    return spark.read.schema(schema).json(out)


def named_flatten_run(spark: SparkSession, tables_dir: str, name: str = "flatten_invoice_messages") -> DataFrame:
    """Start the flatten job under a name, wait for it to drain, stop it cleanly; return its output."""
    work = work_dir(spark, "named-query")
    out, chk = _paths(work)
    source, glob = _table_topic(tables_dir, retail.MESSAGES)
    writer = jobs.flatten_invoice_messages_job(spark, source, out, chk, trigger=trigger(available_now=True), glob=glob)
    with state_partitions(spark):
        query = start_named(writer, name)
        if not any(q.name == name for q in spark.streams.active) and query.isActive:
            raise RuntimeError(f"query {name} is not listed as active")
        query.awaitTermination()
        stop_gracefully(query)
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(INVOICE_LINE).json(out)


def interval_window_totals(spark: SparkSession, tables_dir: str, interval: str = "5 seconds") -> DataFrame:
    """Run the trade window job on a fixed processing-time interval.

    The first batch starts at once and later ones on interval boundaries.
    Waits until a trigger finds no new input (so at least one interval),
    stops the query, and returns the current totals. The jobs themselves
    start a batch as soon as they can; a short interval keeps this run brief.
    """
    work = work_dir(spark, "interval-windows")
    out, chk = _paths(work)
    source, glob = _table_topic(tables_dir, trades.MESSAGES)
    with state_partitions(spark):
        query = jobs.trade_window_totals_job(spark, source, out, chk, trigger=trigger(interval=interval), glob=glob).start()
        query.processAllAvailable()
        stop_gracefully(query)
    return current_rows(spark, out, ["start"]).select(*WINDOW_COLUMNS)
