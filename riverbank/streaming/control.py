"""Output mode, trigger, checkpoint and name of a streaming query.

Append emits each new row once with no state; update emits the groups a batch
touched; complete re-emits the whole result each batch. Triggers run a batch
every interval, as soon as possible (no trigger), or once over everything
available (``available_now``), which suits backfills and tests.
"""

from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riverbank.streaming.workdir import parallelism

MODES = ("append", "update", "complete")

#: The setting that names how checkpoint files are written, and Spark's plain way for file systems (in 4.0 and since).
FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILES_4_0 = "org.apache.spark.sql.execution.streaming.FileSystemBasedCheckpointFileManager"
PLAIN_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def trigger(interval: str = None, available_now: bool = False, once: bool = False) -> dict:
    """Trigger settings for :func:`configure`; none at all means as soon as possible."""
    if available_now:
        return {"availableNow": True}
    if once:
        return {"once": True}
    if interval:
        return {"processingTime": interval}
    return {}


def configure(writer: DataStreamWriter, mode: str, checkpoint: str, trigger: dict = None, name: str = None) -> DataStreamWriter:
    """Set the output mode, a required checkpoint folder, the trigger and the query name."""
    if mode not in MODES:
        raise ValueError(f"output mode must be one of {MODES}")
    if not checkpoint:
        raise ValueError("every query needs its own checkpoint location")
    writer = writer.outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer


def start_named(writer: DataStreamWriter, name: str = None) -> StreamingQuery:
    """Start the query, under ``name`` when given."""
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_available(writer: DataStreamWriter, name: str = None) -> StreamingQuery:
    """Run the query over all input available now, in as many batches as its limits allow, and wait.

    Errors of the stream are raised here.
    """
    query = start_named(writer.trigger(availableNow=True), name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_starts(query: StreamingQuery) -> list[datetime]:
    """When each recent batch that read input was started, from the query's progress reports."""
    return [datetime.fromisoformat(p["timestamp"]) for p in query.recentProgress if p["numInputRows"]]


def stop_gracefully(query: StreamingQuery, timeout_seconds: float = 60.0) -> None:
    """Stop the query and wait for it to end.

    Work of an unfinished batch is not committed, so the next start from the
    same checkpoint runs that batch again: nothing is lost or counted twice.
    """
    if query.isActive:
        query.stop()
    query.awaitTermination(timeout_seconds)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int = None):
    """Run the enclosed query starts with ``partitions`` shuffle (and state) partitions.

    A stateful query fixes its state partitions when it first starts and
    keeps them in its checkpoint; adaptive execution does not resize them.
    The default is the cluster's parallelism, not the session's general
    shuffle setting, which may be sized for large batch joins. The session
    setting is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or parallelism(spark)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def light_commits(spark: SparkSession, checkpoint: str = None):
    """Run the enclosed query starts with cheap checkpoint files, where ``checkpoint`` is a ``file:`` folder.

    By default Hadoop starts several processes for each file that a batch adds to a local checkpoint, which takes longer
    than a small batch's own work. Files are still written aside and renamed, but two queries that share a checkpoint,
    which is never allowed, may not notice each other. Other storage and a session's own setting are left alone.
    """
    if not (checkpoint or "").startswith("file:") or spark.conf.get(FILE_MANAGER, None):
        yield
        return
    spark.conf.set(FILE_MANAGER, PLAIN_FILES_4_0 if spark.version.startswith("4.0.") else PLAIN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(FILE_MANAGER)


def drain(spark: SparkSession, writer: DataStreamWriter, partitions: int = None, name: str = None, checkpoint: str = None) -> StreamingQuery:
    """:func:`run_available` with the state partitions chosen by :func:`state_partitions`.

    Queries of many small batches should name their ``checkpoint`` folder, see :func:`light_commits`.
    """
    with state_partitions(spark, partitions), light_commits(spark, checkpoint):
        return run_available(writer, name)


def follow(spark: SparkSession, writer: DataStreamWriter, arrivals: Iterable, partitions: int = None) -> StreamingQuery:
    """Run the query while input arrives: each step of ``arrivals`` lands some, which is processed before the next step.

    With a writer that limits nothing, everything that a step lands at once is one batch.
    """
    with state_partitions(spark, partitions):
        query = writer.start()
        try:
            query.processAllAvailable()
            for _ in arrivals:
                query.processAllAvailable()
        finally:
            stop_gracefully(query)
    return query
