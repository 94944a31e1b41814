"""Stream sinks: committed files, hourly text buckets, Kafka, JDBC and user writers.

Every writer returned here still needs ``start``; :func:`drain` runs one to the
end of the available input. File sinks are exactly-once: each micro-batch's
files are listed in the sink's ``_spark_metadata`` commit log, and readers of
the folder through Spark see committed batches only. Kafka and JDBC sinks are
at-least-once: a batch replayed after a failure may write its rows again.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tideline.functions.sensor import sensor_key

# Interval at which long-running sink queries commit progress.
COMMIT_INTERVAL = "2 seconds"

LISTING_TASKS_PER_CORE = 4


@contextmanager
def few_listing_tasks() -> Iterator[None]:
    """While this lasts, the files of a micro-batch are listed by a few tasks for each core.

    Spark's default is a task for each file, up to 10,000. A file stream reads the
    setting from its session at every micro-batch, so it has to last as long as the query.
    """
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start(
    writer: DataStreamWriter, path: str | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets how many partitions its state is kept in.

    A stateful query keeps the partition count it first started with (it is
    recorded in the checkpoint), so the count is chosen here, from the
    cluster's parallelism by default, rather than inherited from whatever
    ``spark.sql.shuffle.partitions`` the session carries. Spark snapshots the
    session settings when the query starts, so the session is restored
    right after.
    """
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    n = state_partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return writer.start(path) if path else writer.start()
    finally:
        spark.conf.set(key, before)


def drain(writer: DataStreamWriter, path: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Run a query over all input available now, then stop; re-raises a query failure."""
    with few_listing_tasks():
        query = start(writer.trigger(availableNow=True), path, state_partitions)
        query.awaitTermination()
    return query


def feed(
    writer: DataStreamWriter, path: str | None = None, interval: str = COMMIT_INTERVAL, keep_running: bool = False
) -> StreamingQuery:
    """Run a query that commits every ``interval``; re-raises a query failure.

    It ends when the input available now is taken. With ``keep_running`` it
    takes what arrives later as well, until someone stops the query.
    """
    with few_listing_tasks():
        query = start(writer.trigger(processingTime=interval), path)
        try:
            if keep_running:
                query.awaitTermination()
            else:
                query.processAllAvailable()
        finally:
            query.stop()
    return query


def file_sink(
    df: DataFrame,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
) -> DataStreamWriter:
    """Exactly-once file output; ``partition_by`` gives one folder per value."""
    w = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    return w


def hour_bucket(t: Column) -> Column:
    """Hour label ``yyyy-MM-dd HH`` of a timestamp in UTC, whatever the session time zone.

    Computed from hours since the epoch: the day part goes through a DATE,
    which formats the same in every zone.
    """
    hours = F.floor(F.unix_micros(t) / F.lit(3_600_000_000))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hours / 24).cast("int"))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), F.lpad(F.pmod(hours, 24).cast("string"), 2, "0"))


def hourly_text_sink(
    lines: DataFrame,
    time_col: str | None,
    checkpoint: str,
    max_records_per_file: int = 16_384,
    commit_interval: str = COMMIT_INTERVAL,
) -> DataStreamWriter:
    """UTF-8 text files in one folder per UTC hour of ``time_col`` (``bucket=<hour>``).

    With ``time_col=None`` the hour is the processing time at which the row is
    written (wall-clock buckets); with a record-time column it is the record's.

    Late rows go to the folder of their own hour. Every commit (each
    ``commit_interval``, well under a minute) closes the files it wrote, and a
    file also closes after ``max_records_per_file`` lines, which at the line
    sizes of sensor feeds is about 1 MiB. Files become visible to readers only
    through the sink's commit log.
    """
    when = F.current_timestamp() if time_col is None else F.col(time_col)
    bucketed = lines.select("value", hour_bucket(when).alias("bucket"))
    return file_sink(bucketed, checkpoint, "text", ["bucket"], max_records_per_file).trigger(
        processingTime=commit_interval
    )


def kafka_records(
    lines: DataFrame,
    topic: str = "ws",
    keyed: bool = False,
    line: str = "line",
    record_id: Column | None = None,
) -> DataFrame:
    """Kafka record columns for text lines: ``topic``, ``key`` (sensor id or null), ``value``.

    With ``keyed`` the key is the text before the first comma, so one sensor's
    records share a topic partition. With ``record_id``, each record also
    carries a ``record-id`` header: Spark's Kafka sink is at-least-once, and a
    stable id per input record lets consumers drop the repeats a replayed
    micro-batch can produce.
    """
    value = F.encode(F.col(line), "UTF-8")
    key = F.encode(sensor_key(F.col(line)), "UTF-8") if keyed else F.lit(None).cast("binary")
    cols = [F.lit(topic).alias("topic"), key.alias("key"), value.alias("value")]
    if record_id is not None:
        header = F.struct(F.lit("record-id").alias("key"), F.encode(record_id.cast("string"), "UTF-8").alias("value"))
        cols.append(F.array(header).alias("headers"))
    return lines.select(*cols)


def kafka_sink(records: DataFrame, servers: str, checkpoint: str) -> DataStreamWriter:
    """Publish ``topic, key, value`` (and ``headers``) rows to Kafka, committing every :data:`COMMIT_INTERVAL`."""
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=COMMIT_INTERVAL)
    )


def append_jdbc(
    batch: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_rows: int = 100,
    retries: int = 3,
    max_connections: int = 8,
) -> None:
    """Insert ``batch`` into ``table`` in JDBC batches of ``batch_rows``, retrying a failed write.

    At most ``max_connections`` tasks write at once (Spark coalesces the batch
    to that many partitions), so a large cluster does not flood the database.
    A retried write may insert rows of the failed attempt again; none is lost.
    """
    for attempt in range(retries + 1):
        try:
            (
                batch.write.option("batchsize", batch_rows)
                .option("numPartitions", max_connections)
                .jdbc(url, table, "append", properties)
            )
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(min(2**attempt, 10))


def jdbc_sink(
    df: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = 100,
    retries: int = 3,
    flush_interval: str = "3 seconds",
    max_connections: int = 8,
) -> DataStreamWriter:
    """Append every micro-batch to a JDBC table by plain inserts (no upsert).

    Micro-batches close every ``flush_interval``; see :func:`append_jdbc` for
    batching and retries. Connection settings (``user``, ``password``,
    ``driver``) come in ``properties``.
    """
    props = dict(properties or {})

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(batch, url, table, props, batch_rows, retries, max_connections)

    return (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=flush_interval)
    )


class LineWriter:
    """A user writer: ``open`` before a task's first record, ``write`` per record, ``close`` after.

    ``close`` also runs when the task fails. A task runs once per partition per
    micro-batch and per retry, so the hooks must be repeatable.
    """

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def write(self, line: str | None) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        pass


class _ForeachAdapter:
    def __init__(self, writer: LineWriter, column: str):
        self.writer, self.column = writer, column

    def open(self, partition_id, epoch_id):
        return self.writer.open(partition_id, epoch_id)

    def process(self, row):
        self.writer.write(row[self.column])

    def close(self, error):
        self.writer.close(error)


def custom_sink(df: DataFrame, writer: LineWriter, checkpoint: str, column: str = "line") -> DataStreamWriter:
    """Hand each value of ``column`` to a :class:`LineWriter`, opened once per task."""
    return df.writeStream.foreach(_ForeachAdapter(writer, column)).option("checkpointLocation", checkpoint)


class JsonLinesFolderWriter(LineWriter):
    """Records what it receives: one JSON-lines file per task and micro-batch under ``folder``.

    ``folder`` may be a local path or a URI of any file system pyarrow reaches
    (``file:``, ``s3://``, ``hdfs://`` ...). A retried task writes the same
    file name again, so a retry replaces its earlier attempt instead of adding
    to it. The file appears under its final name only when the task closes
    without error; a failed attempt removes the partial file it made.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, partition_id, epoch_id):
        from pyarrow import fs

        if "://" in self.folder or self.folder.startswith("file:"):
            self.fs, root = fs.FileSystem.from_uri(self.folder)
        else:
            self.fs, root = fs.LocalFileSystem(), self.folder
        self.fs.create_dir(root, recursive=True)
        self.final = f"{root}/epoch-{epoch_id}-part-{partition_id}.jsonl"
        self.tmp = f"{root}/.{uuid.uuid4().hex}.tmp"
        self.out = self.fs.open_output_stream(self.tmp)
        return True

    def write(self, line):
        self.out.write((json.dumps({"line": line}) + "\n").encode("utf-8"))

    def close(self, error):
        self.out.close()
        if error is None:
            self.fs.move(self.tmp, self.final)
        else:
            self.fs.delete_file(self.tmp)
