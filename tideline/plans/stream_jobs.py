"""Streaming jobs: each reads its input as a stream, runs to the end of the
available input, and returns a batch read of what its sink committed.

Checkpoint and output stand in a ``run`` folder, by default a new one under the
shared checkpoint folder (:func:`tideline.session.new_run_dir`). A second run
with the same folder resumes where the first stopped. Jobs with ``keep_running``
can also stay up and take what arrives later, until their query is stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.sensor import READING_DDL, decode_utf8
from tideline.operators.combine import JOIN_ROWS_PER_CELL, join_hot_keys, keyed_inner_join, union_all
from tideline.operators.routing import sensor_route
from tideline.plans import topic_jobs
from tideline.plans.feed_jobs import JOIN_COLUMNS
from tideline.session import new_run_dir
from tideline.sources.files import stream_text
from tideline.sources.kafka import decode_records, read_kafka, record_lines, with_tolerated_disorder
from tideline.sources.tables import read_table, stream_table
from tideline.streaming import sinks
from tideline.streaming.batch_scan import running_stats_by_batch, running_word_count_by_batch
from tideline.streaming.committed_sink import JsonLinesStore, committed_sink
from tideline.streaming.history_join import SPLITS, history_join, spread_keys

READINGS = "seq BIGINT, id STRING, ts BIGINT, vc INT"


# Files per micro-batch when a table is a folder of files: bounds what one key
# brings into a stateful step per batch (a key's rows of a batch meet in one task).
FILES_PER_TRIGGER = 64


def readings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(spark, base_dir, "sensor_readings", FILES_PER_TRIGGER)


# Upper bound on Kafka records per micro-batch: keeps the rows one key brings
# into a stateful step per batch (held by one task) bounded.
MAX_OFFSETS_PER_TRIGGER = 5_000_000


def topic_stream(
    spark: SparkSession,
    base_dir: str,
    servers: str | None = None,
    group_id: str | None = None,
    topic: str = "ws",
    starting_offsets: str = "earliest",
):
    """The sensor topic as a stream: from Kafka when ``servers`` is given, else from captured records."""
    if servers:
        return read_kafka(
            spark, servers, topic, group_id, starting_offsets=starting_offsets, max_offsets_per_trigger=MAX_OFFSETS_PER_TRIGGER
        )
    return stream_table(spark, base_dir, "sensor_topic", FILES_PER_TRIGGER)


def _to_files(spark: SparkSession, df: DataFrame, run: str, partition_by=(), state_partitions: int | None = None) -> str:
    """Write the stream to committed files under ``run``; a stateful one keeps the number of partitions it starts with."""
    out = f"{run}/out"
    sinks.drain(sinks.file_sink(df, f"{run}/checkpoint", partition_by=partition_by), out, state_partitions)
    return out


# --- running aggregates on a stream of readings -----------------------------


def _running(
    spark: SparkSession, base_dir: str, job: str, stats: list[str], run: str | None, keep_running: bool
) -> DataFrame:
    """Running aggregates of the readings stream, resuming from ``run``."""
    run = run or new_run_dir(spark, job)
    return running_stats_by_batch(spark, readings_stream(spark, base_dir), run, stats, keep_running=keep_running)


def stream_running_state(spark: SparkSession, base_dir: str, run: str | None = None, keep_running: bool = False) -> DataFrame:
    r = _running(spark, base_dir, "stream_running_state", ["sum"], run, keep_running)
    return r.select("seq", "id", "ts", F.col("run_sum").alias("vc"))


def running_sum_stream(spark: SparkSession, base_dir: str, run: str | None = None, keep_running: bool = False) -> DataFrame:
    r = _running(spark, base_dir, "running_sum_stream", ["first", "sum"], run, keep_running)
    return r.select("seq", "id", F.col("first_time").alias("ts"), F.col("run_sum").alias("vc"))


def running_max_stream(spark: SparkSession, base_dir: str, run: str | None = None, keep_running: bool = False) -> DataFrame:
    r = _running(spark, base_dir, "running_max_stream", ["first", "max"], run, keep_running)
    return r.select("seq", "id", F.col("first_time").alias("ts"), F.col("run_max").alias("vc"))


def running_min_stream(spark: SparkSession, base_dir: str, run: str | None = None, keep_running: bool = False) -> DataFrame:
    r = _running(spark, base_dir, "running_min_stream", ["first", "min"], run, keep_running)
    return r.select("seq", "id", F.col("first_time").alias("ts"), F.col("run_min").alias("vc"))


def running_max_by_stream(spark: SparkSession, base_dir: str, run: str | None = None, keep_running: bool = False) -> DataFrame:
    r = _running(spark, base_dir, "running_max_by_stream", ["max_by"], run, keep_running)
    return r.select("seq", "id", F.col("max_by_time").alias("ts"), F.col("max_by_value").alias("vc"))


def running_min_by_stream(spark: SparkSession, base_dir: str, run: str | None = None, keep_running: bool = False) -> DataFrame:
    r = _running(spark, base_dir, "running_min_by_stream", ["min_by"], run, keep_running)
    return r.select("seq", "id", F.col("min_by_time").alias("ts"), F.col("min_by_value").alias("vc"))


def running_stats_stream(spark: SparkSession, base_dir: str, run: str | None = None, keep_running: bool = False) -> DataFrame:
    r = _running(spark, base_dir, "running_stats_stream", ["sum", "max_by", "min_by"], run, keep_running)
    return r.select(
        "seq",
        "id",
        F.col("run_sum").alias("vc_sum"),
        F.col("max_by_value").alias("vc_max"),
        F.col("min_by_value").alias("vc_min"),
        F.col("max_by_time").alias("ts_at_max"),
        F.col("min_by_time").alias("ts_at_min"),
    )


def sensor_new_highs(spark: SparkSession, base_dir: str, run: str | None = None, keep_running: bool = False) -> DataFrame:
    """Each reading above all earlier levels of its sensor, with the highest of those; a sensor's first level is none."""
    highs = running_stats_by_batch(
        spark, readings_stream(spark, base_dir), run or new_run_dir(spark, "sensor_new_highs"),
        ["max_before"], where="vc > max_before", keep_running=keep_running,
    )
    return highs.select("seq", "id", "ts", "vc", F.col("max_before").alias("high_before"))


# --- routing and merging readings -------------------------------------------


def route_readings(readings: DataFrame) -> DataFrame:
    """``s1`` and ``s2`` by exact id, everything else (null included) ``main``."""
    return readings.withColumn("route", sensor_route(F.col("id")))


def routed_folders(spark: SparkSession, readings: DataFrame, run: str) -> DataFrame:
    """One read of the stream, one folder per route (``route=s1`` ...), read back with the route."""
    out = _to_files(spark, route_readings(readings), run, partition_by=["route"])
    return spark.read.schema(f"{READINGS}, route STRING").parquet(out)


def side_outputs_to_folders(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Readings by route, resuming from ``run``."""
    return routed_folders(spark, readings_stream(spark, base_dir), run or new_run_dir(spark, "side_outputs_to_folders"))


def union_all_stream(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Typed readings and readings parsed from the topic, merged as one stream, duplicates kept."""
    typed = readings_stream(spark, base_dir).select("id", "ts", "vc")
    parsed = topic_jobs.topic_readings(topic_stream(spark, base_dir))
    out = _to_files(spark, union_all(typed, parsed), run or new_run_dir(spark, "union_all_stream"))
    return spark.read.schema(READING_DDL).parquet(out)


def keyed_join_stream(
    spark: SparkSession, pairs: DataFrame, triples: DataFrame, run: str, hot: DataFrame | None = None
) -> DataFrame:
    """Inner join of two streams on ``k`` over their whole history, read back from committed files.

    No watermark is set, so both sides' rows stay in the join state and match
    partners that arrive any time later; each pair is emitted once, when its
    second row arrives. Null keys match nothing. ``hot`` is an optional static
    table ``(k, left_splits, right_splits)`` of keys known to be hot: their
    rows and join state are spread over a grid of cells (see
    :func:`tideline.operators.combine.keyed_inner_join`).
    """
    left = pairs.select("k", F.col("seq").alias("left_seq"), "a")
    right = triples.select("k", F.col("seq").alias("right_seq"), "b", "n")
    if hot is None:
        joined = left.join(right, "k", "inner")
    else:
        joined = keyed_inner_join(left, right, "k", left_salt="left_seq", right_salt="right_seq", hot=hot)
    joined = joined.select("k", "left_seq", "a", "right_seq", "b", "n")
    out = _to_files(spark, joined, run)
    return spark.read.schema("k BIGINT, left_seq BIGINT, a STRING, right_seq BIGINT, b STRING, n INT").parquet(out)


def keyed_inner_join_stream(
    spark: SparkSession, base_dir: str, run: str | None = None, rows_per_cell: int = JOIN_ROWS_PER_CELL
) -> DataFrame:
    """Stream join of the two feed tables replayed as streams.

    The hot keys are counted from the tables being replayed (one map-side
    combined count), so a key that dominates
    both feeds is joined in a grid of cells rather than in one state partition.
    The grid is counted at the first start and kept in ``run`` beside the
    checkpoint: rows in the join state stay where it put them, so a restart
    with the same ``run`` must place new rows by the same grid.
    """
    run = run or new_run_dir(spark, "keyed_inner_join_stream")
    counted = join_hot_keys(
        read_table(spark, base_dir, "pair_feed").select("k"),
        read_table(spark, base_dir, "triple_feed").select("k"),
        "k",
        rows_per_cell,
    )
    counted.write.mode("ignore").parquet(f"{run}/grid")
    hot = spark.read.schema("k BIGINT, left_splits BIGINT, right_splits BIGINT").parquet(f"{run}/grid")
    pairs = stream_table(spark, base_dir, "pair_feed", FILES_PER_TRIGGER)
    triples = stream_table(spark, base_dir, "triple_feed", FILES_PER_TRIGGER)
    return keyed_join_stream(spark, pairs, triples, run, hot=hot)


def keyed_inner_join_stream_hot_keys(
    spark: SparkSession,
    base_dir: str,
    run: str | None = None,
    splits: int = SPLITS,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream join of the two feeds, given the table ``hot_keys`` of keys expected to be frequent.

    For feeds that cannot be counted first, such as Kafka topics. The list only
    decides how the work is shared; it may be incomplete, wrong, or another one at
    each restart with the same ``run`` (see :mod:`tideline.streaming.history_join`).
    """
    run = run or new_run_dir(spark, "keyed_inner_join_stream_hot_keys")
    spread = spread_keys(spark, read_table(spark, base_dir, "hot_keys"), "k", run, splits)
    pairs = stream_table(spark, base_dir, "pair_feed", FILES_PER_TRIGGER).select("k", F.col("seq").alias("left_seq"), "a")
    triples = stream_table(spark, base_dir, "triple_feed", FILES_PER_TRIGGER).select("k", F.col("seq").alias("right_seq"), "b", "n")
    joined = history_join(pairs, triples, spread, "k", "left_seq", "right_seq").select(*JOIN_COLUMNS)
    return spark.read.schema(joined.schema).parquet(_to_files(spark, joined, run, state_partitions=state_partitions))


# --- the sensor topic as a live feed ---------------------------------------


def side_outputs(spark: SparkSession, base_dir: str, servers: str | None = None, run: str | None = None) -> DataFrame:
    """Parse topic lines and route them to s1, s2, main and reject outputs in one pass."""
    routed = topic_jobs.routed_readings(topic_stream(spark, base_dir, servers))
    out = _to_files(spark, routed, run or new_run_dir(spark, "side_outputs"), partition_by=["route"])
    return spark.read.schema("line STRING, id STRING, ts BIGINT, vc INT, route STRING").parquet(out)


def kafka_read_decode(
    spark: SparkSession,
    base_dir: str,
    servers: str | None = None,
    group_id: str = "tideline",
    topic: str = "ws",
    starting_offsets: str = "latest",
    run: str | None = None,
) -> DataFrame:
    """Decode every delivered record, event time = record time with 3 s tolerated disorder.

    ``starting_offsets`` counts at the first start; a later one with the same
    ``run`` folder resumes from its checkpoint.
    """
    records = topic_stream(spark, base_dir, servers, group_id, topic, starting_offsets)
    out = _to_files(spark, with_tolerated_disorder(decode_records(records)), run or new_run_dir(spark, "kafka_read_decode"))
    return spark.read.schema(
        "value STRING, topic STRING, `partition` INT, `offset` BIGINT, `timestamp` TIMESTAMP"
    ).parquet(out)


def kafka_sensor_ingest(
    spark: SparkSession,
    base_dir: str,
    servers: str | None = None,
    run: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Exactly-once ingest: drop redeliveries, parse, readings and quarantine from one pass.

    Both outputs are written by one file sink (``kind=readings`` and
    ``kind=quarantine``), so a record lands in exactly one of them, once, also
    across restarts. Returns the readings table.
    """
    records = topic_jobs.drop_redeliveries(topic_stream(spark, base_dir, servers))
    parsed = topic_jobs.parse_records(
        records.withColumn("line", F.when(F.col("value").isNotNull(), decode_utf8(F.col("value"))))
    )
    rows = parsed.select(
        "topic", "partition", "offset", "timestamp", "id", "ts", "vc", "value",
        F.when(F.col("valid"), "readings").otherwise("quarantine").alias("kind"),
    )
    out = _to_files(spark, rows, run or new_run_dir(spark, "kafka_sensor_ingest"), ["kind"], state_partitions)
    return (
        spark.read.parquet(out)
        .where(F.col("kind") == "readings")
        .select("topic", "partition", "offset", "timestamp", "id", "ts", "vc")
    )


def sensor_topic_hourly_files(
    spark: SparkSession, base_dir: str, servers: str | None = None, run: str | None = None, keep_running: bool = False
) -> DataFrame:
    """Topic lines as text files in one folder per hour of record time, read back with the hour."""
    lines = record_lines(topic_stream(spark, base_dir, servers), ["timestamp"]).withColumnRenamed("line", "value")
    run = run or new_run_dir(spark, "sensor_topic_hourly_files")
    out = f"{run}/out"
    sinks.feed(sinks.hourly_text_sink(lines, "timestamp", f"{run}/checkpoint"), out, keep_running=keep_running)
    return spark.read.schema("value STRING, bucket STRING").option("lineSep", "\n").text(out).select(
        F.regexp_replace("value", "\r\\z", "").alias("value"), "bucket"
    )


def sensor_lines_to_kafka_keyed(
    spark: SparkSession,
    base_dir: str,
    servers: str | None = None,
    topic: str = "ws",
    run: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Publish each topic line keyed by its sensor id.

    With ``servers`` the records go to Kafka. Without, the job is a dry run:
    the exact records are committed to files instead, and returned. Each
    record carries its source identity (topic, partition, offset) as a
    ``record-id`` header, so consumers can drop repeats after a replay.
    """
    lines = record_lines(topic_stream(spark, base_dir), ["topic", "partition", "offset"])
    source_id = F.concat_ws("-", "topic", "partition", "offset")
    run = run or new_run_dir(spark, "sensor_lines_to_kafka_keyed")
    return publish_lines(spark, lines, run, servers, topic, keyed=True, record_id=source_id, keep_running=keep_running)


def publish_lines(
    spark: SparkSession,
    lines: DataFrame,
    run: str,
    servers: str | None,
    topic: str = "ws",
    keyed: bool = False,
    record_id: Column | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Publish a stream of ``line`` rows as Kafka records, restartable from ``run``.

    With ``servers`` the records go to the Kafka topic and the topic is read
    back. Without, the job is a dry run: the exact records (``topic``, ``key``,
    ``value``) are committed to files under ``run`` and returned.
    """
    records = sinks.kafka_records(lines, topic, keyed, record_id=record_id)
    if servers:
        sinks.feed(sinks.kafka_sink(records, servers, f"{run}/checkpoint"), keep_running=keep_running)
        return (
            spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .load().select("topic", "key", "value")
        )
    sinks.feed(sinks.file_sink(records, f"{run}/checkpoint"), f"{run}/out", keep_running=keep_running)
    return spark.read.parquet(f"{run}/out").select("topic", "key", "value")


def sensor_lines_to_database(
    spark: SparkSession,
    base_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    servers: str | None = None,
    run: str | None = None,
    keep_running: bool = False,
    max_connections: int = 8,
) -> DataFrame:
    """Append each valid topic reading to table ``ws``; unparsable lines to a quarantine folder.

    ``url`` and ``properties`` are the JDBC connection settings. Without a
    URL the job uses an embedded Derby database inside its run folder, which
    only this Spark process can see.
    """
    run = run or new_run_dir(spark, "sensor_lines_to_database")
    if url is None:
        url = f"jdbc:derby:{_local_path(run)}/db;create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    props = dict(properties or {})
    parsed = topic_jobs.parse_records(record_lines(topic_stream(spark, base_dir, servers)))
    quarantine = f"{run}/quarantine"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(~F.col("valid")).select("line").write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
            valid = batch.where("valid").select("id", "ts", "vc")
            sinks.append_jdbc(valid, url, "ws", props, max_connections=max_connections)
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{run}/checkpoint")
    sinks.feed(writer, interval="3 seconds", keep_running=keep_running)
    return spark.read.jdbc(url, "ws", properties=props).select("id", "ts", "vc")


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def sink_custom(spark: SparkSession, base_dir: str, servers: str | None = None) -> DataFrame:
    """Hand every topic line to a user writer; the demo writer records the lines it receives."""
    run = new_run_dir(spark, "sink_custom")
    received = f"{run}/received"
    writer = sinks.JsonLinesFolderWriter(received)
    sinks.drain(sinks.custom_sink(record_lines(topic_stream(spark, base_dir, servers)), writer, f"{run}/checkpoint"))
    return spark.read.schema("line STRING").json(received)


def sink_custom_commits(
    spark: SparkSession,
    base_dir: str,
    servers: str | None = None,
    run: str | None = None,
    store: JsonLinesStore | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Hand every topic line to a user writer with commit and abort; by default one that stores lines under ``run``.

    Readers of the store see each line once, also after failed tasks and restarts.
    """
    run = run or new_run_dir(spark, "sink_custom_commits")
    store = store or JsonLinesStore(f"{run}/store")
    sinks.feed(committed_sink(record_lines(topic_stream(spark, base_dir, servers)), store, f"{run}/checkpoint"), keep_running=keep_running)
    return store.read(spark)


# --- text files landing in a folder ----------------------------------------


def text_stream_lines(spark: SparkSession, landing: str, run: str) -> DataFrame:
    """All lines of the text files under ``landing``, read as a stream that ends at end of input."""
    out = _to_files(spark, stream_text(spark, landing), run)
    return spark.read.schema("value STRING").parquet(out)


def running_word_count_files(
    spark: SparkSession,
    landing: str,
    run: str,
    max_files_per_trigger: int | None = None,
    keep_running: bool = False,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Running word count over text files landing under ``landing``; restartable from ``run``.

    Calling it again with the same ``run`` folder after more files landed
    resumes from the checkpoint: counts continue, nothing is emitted twice.
    """
    lines = stream_text(spark, landing, max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)
    return running_word_count_by_batch(spark, lines, run, keep_running)


def lines_to_kafka_files(
    spark: SparkSession, landing: str, run: str, servers: str | None = None, topic: str = "ws", keep_running: bool = False
) -> DataFrame:
    """Publish every landed line as an unkeyed record (dry run to files without ``servers``)."""
    lines = stream_text(spark, landing).withColumnRenamed("value", "line")
    return publish_lines(spark, lines, run, servers, topic, keyed=False, keep_running=keep_running)


def _readings_copy(spark: SparkSession, landing: str, run: str, max_files_per_trigger: int | None):
    src = stream_table(spark, landing, "sensor_readings", max_files_per_trigger, file_glob="*.parquet")
    return sinks.file_sink(src, f"{run}/checkpoint"), f"{run}/out"


def start_readings_to_files(
    spark: SparkSession, landing: str, run: str, interval: str = sinks.COMMIT_INTERVAL, max_files_per_trigger: int = 1
):
    """Start copying a landing folder of reading files into committed files, every ``interval``.

    The query keeps running until stopped; stopping it at any point and
    calling :func:`readings_to_files` (or this again) with the same ``run``
    resumes from the checkpoint without losing or repeating rows.
    """
    writer, out = _readings_copy(spark, landing, run, max_files_per_trigger)
    return sinks.start(writer.trigger(processingTime=interval), out)


def readings_to_files(spark: SparkSession, landing: str, run: str, max_files_per_trigger: int | None = 1):
    """Copy every reading file now in ``landing`` into committed files, then stop."""
    writer, out = _readings_copy(spark, landing, run, max_files_per_trigger)
    return sinks.drain(writer, out)


def committed_readings(spark: SparkSession, run: str) -> DataFrame:
    """The copied readings, read through the sink's commit log (uncommitted files never show)."""
    return spark.read.schema(READINGS).parquet(f"{run}/out")


SIDE_OUTPUTS_TO_FOLDERS_SQL = """
SELECT seq, id, ts, vc, CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS route
FROM sensor_readings
"""

SENSOR_NEW_HIGHS_SQL = """
WITH before AS (
  SELECT *, max(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_before
  FROM sensor_readings
)
SELECT seq, id, ts, vc, high_before FROM before WHERE vc > high_before
"""

COMMITTED_READINGS_SQL = "SELECT seq, id, ts, vc FROM sensor_readings"

LINES_TO_KAFKA_SQL = """
SELECT 'ws' AS topic, CAST(NULL AS BLOB) AS "key",
       encode(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END) AS "value"
FROM text_lines
"""
