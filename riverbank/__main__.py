"""Run one of the streaming jobs: ``python -m riverbank JOB --input ... --output ... --checkpoint ...``.

Topic inputs and outputs are ``kafka://host:port/topic`` (Kafka connector on
the classpath) or a folder of Parquet segment files. ``--trigger`` takes an
interval such as ``"1 minute"``, ``available-now`` to drain what is there and
stop, or nothing to run batches as soon as possible.
"""

import argparse

from pyspark.sql import SparkSession

from riverbank.plans import jobs
from riverbank.sources.files import MAX_FILE_AGE
from riverbank.streaming.control import trigger as trigger_settings

JOBS = {
    "word-count": "running token counts of text files, whole table after each batch",
    "flatten-invoice-files": "landed invoice JSON-lines files to one JSON line per item",
    "flatten-invoice-messages": "invoice messages to one JSON line per item",
    "loyalty-notifications": "invoice messages to keyed JSON loyalty notices on a topic",
    "invoice-lines-avro": "invoice messages to keyed Avro item records on a topic",
    "trade-window-totals": "trade messages to buy and sell totals per 15-minute window",
    "running-net-position": "trade window totals with running buys, sells and net position",
    "yearly-price-range": "quote CSV files to the sorted yearly price range per ticker",
    "invoice-quarantine": "invoice messages split into quarantined (with a reason) and passed records",
    "invoice-file-quarantine": "lines of landed invoice files split into quarantined (with a reason) and passed lines",
    "trade-quarantine": "trade messages split into quarantined (with a reason) and passed records",
}


def parse_args(argv=None):
    parser = argparse.ArgumentParser(prog="riverbank", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS), help="; ".join(f"{k}: {v}" for k, v in JOBS.items()))
    parser.add_argument("--input", required=True, help="folder, glob or kafka://servers/topic")
    parser.add_argument("--output", required=True, help="output folder, or kafka://servers for topic sinks")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage, one per query")
    parser.add_argument("--trigger", default=None, help='interval such as "1 minute", or available-now')
    parser.add_argument("--topic", default=None, help="topic to publish to (topic sinks only; required there)")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--max-records", type=int, default=None, help="records of a kafka:// topic per micro-batch")
    parser.add_argument("--max-file-age", default=MAX_FILE_AGE, help='skip landed files that are older than the newest one read by more than this, e.g. "7d"')
    parser.add_argument("--client-config", default=None, help="properties file with the broker client's settings, such as encryption and login")
    parser.add_argument("--keep-batches", type=int, default=None, help="jobs that write their whole result each time: how many of the latest results stay")
    parser.add_argument("--compact-every", type=int, default=None, help="trade window totals: write a snapshot of the latest rows after so many batches")
    parser.add_argument("--glob", default="*.parquet", help="file name pattern of topic segment files in an input folder")
    parser.add_argument("--watermark", default=None, help='drop window state older than this, e.g. "1 hour"')
    parser.add_argument("--key", action="append", default=[], help="trade jobs: totals for each value of this trade field, e.g. BrokerCode; repeatable")
    parser.add_argument("--dedupe-within", default=None, help='loyalty notices: suppress redelivered copies within this time, e.g. "1 hour"')
    parser.add_argument("--partition-by-date", action="store_true", help="one output folder per invoice date")
    parser.add_argument("--infer-schema", action="store_true", help="infer the input schema once instead of the declared one")
    parser.add_argument("--name", default=None, help="query name")
    parser.add_argument("--passed", default=None, help="folder for records that pass (quarantine jobs only; required there)")
    parser.add_argument("--rocksdb", action="store_true", help="keep streaming state in RocksDB (spills to disk) instead of the heap")
    parser.add_argument(
        "--state-partitions",
        type=int,
        default=None,
        help="shuffle (and state) partitions; a stateful query keeps the count of its first start",
    )
    return parser.parse_args(argv)


def read_client_config(path: str) -> dict:
    """The settings of a ``name=value`` properties file; blank lines and those with # or ! in front are comments."""
    with open(path, encoding="utf-8") as file:
        lines = [line.strip() for line in file]
    pairs = [line.partition("=") for line in lines if line and line[0] not in "#!"]
    return {name.strip(): value.strip() for name, _, value in pairs}


def build(spark: SparkSession, args):
    trig = trigger_settings(available_now=True) if args.trigger == "available-now" else trigger_settings(interval=args.trigger)
    io = (args.input, args.output, args.checkpoint)
    topic = {
        "glob": args.glob,
        "max_files": args.max_files,
        "max_records_per_trigger": args.max_records,
        "client": read_client_config(args.client_config) if args.client_config else None,
    }
    if args.job == "word-count":
        return jobs.word_count_job(spark, *io, trigger=trig, max_files=args.max_files, keep=args.keep_batches)
    if args.job == "flatten-invoice-files":
        return jobs.flatten_invoice_files_job(
            spark, *io, trigger=trig, max_files=args.max_files or 1, infer_schema=args.infer_schema, max_file_age=args.max_file_age
        )
    if args.job == "flatten-invoice-messages":
        return jobs.flatten_invoice_messages_job(spark, *io, trigger=trig, partition_by_date=args.partition_by_date, **topic)
    if args.job in ("loyalty-notifications", "invoice-lines-avro"):
        if not args.topic:
            raise SystemExit("--topic is required for a topic sink")
        sink = (args.input, args.output, args.topic, args.checkpoint)
        if args.job == "loyalty-notifications":
            return jobs.loyalty_notifications_job(spark, *sink, trigger=trig, dedupe_within=args.dedupe_within, **topic)
        return jobs.invoice_lines_avro_job(spark, *sink, trigger=trig, **topic)
    if args.job == "trade-window-totals":
        return jobs.trade_window_totals_job(spark, *io, trigger=trig, watermark=args.watermark, keys=args.key, compact_every=args.compact_every, **topic)
    if args.job in ("invoice-quarantine", "trade-quarantine", "invoice-file-quarantine"):
        if not args.passed:
            raise SystemExit("--passed is required for a quarantine job")
        split = (args.input, args.output, args.passed, args.checkpoint)
        if args.job == "invoice-file-quarantine":
            return jobs.invoice_file_quarantine_job(spark, *split, trigger=trig, max_files=args.max_files, max_file_age=args.max_file_age)
        builder = jobs.invoice_quarantine_job if args.job == "invoice-quarantine" else jobs.trade_quarantine_job
        return builder(spark, *split, trigger=trig, **topic)
    if args.job == "running-net-position":
        return jobs.running_net_position_job(spark, *io, trigger=trig, keys=args.key, keep=args.keep_batches, **topic)
    return jobs.yearly_price_range_job(spark, *io, trigger=trig, max_files=args.max_files or 3, infer_schema=args.infer_schema, keep=args.keep_batches)


def main(argv=None):
    args = parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"riverbank-{args.job}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if args.state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(args.state_partitions))
    if args.rocksdb:
        spark.conf.set(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    writer = build(spark, args)
    if args.name:
        writer = writer.queryName(args.name)
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise SystemExit(str(query.exception()))


if __name__ == "__main__":
    main()
