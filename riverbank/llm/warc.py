"""Web archives: gzip-compressed WARC files, an index of their records, and reads of selected records by byte range.

Writing comes with the index: every record's file, offset, length, URL and digest. Reading starts from the index.
The selected records are sorted by file and offset, and ranges that lie close together are fetched in one read.
Files are reached through pyarrow's filesystems, so archives can lie on any storage that these know.
"""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.llm.tables import open_uri, saved, shuffle_partitions
from riverbank.streaming.workdir import work_dir

#: Payloads from this size on are stored once.
LEAST_REVISIT_BYTES = 1000
#: What a revisit means: its payload equals that of the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Ranges with a smaller gap are read at once, up to this many bytes a read.
READ_GAP, READ_BYTES = 1 << 16, 1 << 23
INDEX = "id long, url string, digest string, record_type string, refers_to long, archive string, offset long, length long"


def _clean(value) -> str:
    """A header value on one line."""
    return re.sub(r"[\r\n]+", " ", "" if value is None else str(value))


def record_bytes(page: dict) -> bytes:
    """One archive record, compressed as a gzip member of its own."""
    revisit = page["record_type"] == "revisit"
    payload = b"" if revisit else page["payload"]
    headers = [
        "WARC/1.1", f"WARC-Type: {page['record_type']}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Target-URI: {_clean(page['url'])}",
        f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", f"WARC-Payload-Digest: sha1:{page['digest']}", f"Page-ID: {_clean(page['id'])}", f"Payload-Length: {page['payload_bytes']}",
        "Content-Type: text/html", f"Content-Length: {len(payload)}",
    ] + [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To-Page: {page['refers_to']}"] * revisit
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n", compresslevel=3, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def _written(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a task that runs again writes a file of its own; the index names only the file of the attempt that counted
        uri, out, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            index = []
            for page in batch.to_pylist():
                if out is None:
                    system, path = open_uri(uri)
                    system.create_dir(path.rsplit("/", 1)[0])
                    out = system.open_output_stream(path, compression=None)
                data = record_bytes(page)
                out.write(data)
                index.append({k: page[k] for k in ("id", "url", "digest", "record_type", "refers_to")} | {"archive": uri, "offset": offset, "length": len(data)})
                offset += len(data)
            yield pa.RecordBatch.from_pylist(index, pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in INDEX.split(", "))]))
        if out is not None:
            out.close()

    return run


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write a record per page under ``folder`` and return the index of all records, itself written first.

    Of pages with equal payloads of LEAST_REVISIT_BYTES or more, the one with the largest id is stored as a response
    and the others as revisits that refer to it. A null payload is empty.
    """
    payload = F.encode(F.coalesce(F.col(payload_column).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    large = rows.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    stored = large.groupBy("digest").agg(F.max("id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(stored, "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("stored"), F.lit(False))
    rows = rows.withColumns({"record_type": F.when(revisit, "revisit").otherwise("response"), "refers_to": F.when(revisit, F.col("stored"))})
    rows = rows.withColumn("payload", F.when(~revisit, F.col("payload"))).drop("stored")
    return saved(spark, rows.mapInArrow(_written(folder), INDEX), "warc-index")


def _ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Runs of index rows of one archive that one read fetches."""
    run: list[dict] = []
    for row in rows:
        if run and (
            row["archive"] != run[0]["archive"] or row["offset"] > run[-1]["offset"] + run[-1]["length"] + READ_GAP
            or row["offset"] + row["length"] > run[0]["offset"] + READ_BYTES
        ):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    archive, file = None, None
    for batch in batches:
        for run in _ranges(batch.to_pylist()):
            if run[0]["archive"] != archive:
                archive = run[0]["archive"]
                system, path = open_uri(archive)
                file = system.open_input_file(path)
            begin = run[0]["offset"]
            data = file.read_at(run[-1]["offset"] + run[-1]["length"] - begin, begin)
            found = []
            for row in run:
                headers, payload = parse_record(data[row["offset"] - begin : row["offset"] - begin + row["length"]])
                kind, refers = headers["WARC-Type"], headers.get("WARC-Refers-To-Page")
                digest = hashlib.sha1(payload).hexdigest() if kind == "response" else headers["WARC-Payload-Digest"].removeprefix("sha1:")
                size = len(payload) if kind == "response" else int(headers["Payload-Length"])
                found.append((row["id"], headers["WARC-Target-URI"], size, digest, kind, int(refers) if refers else None, payload))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()))], ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])


def read_records(spark: SparkSession, index: DataFrame) -> DataFrame:
    """Read the records of the given index rows.

    Returns id, url, payload_bytes and payload_digest (SHA-1) of the full payload, record_type, refers_to (for
    revisits, else null) and payload (empty for revisits).
    """
    ordered = index.repartitionByRange(shuffle_partitions(spark), "archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.select("id", "archive", "offset", "length").mapInArrow(_records, "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive all pages in a new shared work folder and read every record back; one row per page."""
    return read_records(spark, write_archives(spark, pages, work_dir(spark, "archives")))
