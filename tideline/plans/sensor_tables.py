"""Tables about the sensors: kept up to date from live feeds, and reports on captured ones.

The live tables are read while their job runs. A reader always gets the state
after some complete micro-batch, so it never sees two rows for one key or half a
batch. Each job resumes from its ``run`` folder; with ``keep_running`` it takes
what arrives until its query is stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.sensor import decode_utf8
from tideline.operators.blocks import ROWS_PER_BLOCK
from tideline.operators.scan import running_stats
from tideline.plans.stream_jobs import readings_stream, topic_stream
from tideline.plans.topic_jobs import drop_redeliveries, parse_records, topic_records
from tideline.session import new_run_dir
from tideline.sources.kafka import RECORD_ID
from tideline.streaming.batch_scan import by_batch
from tideline.streaming.keyed_table import KeyedTable

HOUR = 3_600_000_000
TOLERATED_DISORDER = dt.timedelta(seconds=3)
SILENCE = dt.timedelta(hours=24)


def latest_readings(spark: SparkSession, run: str) -> KeyedTable:
    """Every sensor's latest reading, as the job with this ``run`` folder has it now."""
    schema = "id STRING, latest STRUCT<seq: BIGINT, ts: BIGINT, vc: INT>"
    return KeyedTable(spark, f"{run}/latest", schema, ["id"], {"latest": F.max})


def sensor_latest_reading(spark: SparkSession, base_dir: str, run: str | None = None, keep_running: bool = False) -> DataFrame:
    """The reading of each sensor that arrived last, whole: its nulls stay."""
    run = run or new_run_dir(spark, "sensor_latest_reading")
    table = latest_readings(spark, run)

    def step(batch: DataFrame, number: int) -> None:
        newest = batch.groupBy("id").agg(F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in ("ts", "vc")])
        table.add(newest.select("id", F.struct("seq", "ts", "vc").alias("latest")), number)

    by_batch(readings_stream(spark, base_dir), run, step, keep_running)
    return table.read().select("id", "latest.seq", "latest.ts", "latest.vc")


def hourly_levels(spark: SparkSession, run: str) -> KeyedTable:
    """Water levels per sensor and hour, as the job with this ``run`` folder has them now."""
    schema = "id STRING, hour_start TIMESTAMP, readings BIGINT, vc_sum BIGINT, vc_min INT, vc_max INT"
    combine = {"readings": F.sum, "vc_sum": F.sum, "vc_min": F.min, "vc_max": F.max}
    return KeyedTable(spark, f"{run}/levels", schema, ["id", "hour_start"], combine)


def sensor_hourly_levels(
    spark: SparkSession, base_dir: str, servers: str | None = None, run: str | None = None, keep_running: bool = False
) -> DataFrame:
    """Number, sum, least and highest of the valid levels per sensor and hour of record time.

    Partial results combine in any order, so a record counts in its own hour
    however late it comes, and no hour is ever closed. Redelivered copies count once.
    """
    run = run or new_run_dir(spark, "sensor_hourly_levels")
    table = hourly_levels(spark, run)
    hour = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / HOUR) * HOUR)

    def step(batch: DataFrame, number: int) -> None:
        valid = parse_records(batch.withColumn("line", decode_utf8(F.col("value")))).where("valid")
        levels = valid.groupBy("id", hour.alias("hour_start")).agg(
            F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
            F.min("vc").alias("vc_min"), F.max("vc").alias("vc_max"),
        )
        table.add(levels, number)

    records = drop_redeliveries(topic_stream(spark, base_dir, servers).select(*RECORD_ID, "timestamp", "value"))
    by_batch(records.where("value IS NOT NULL"), run, step, keep_running)
    return table.read()


def delivery_check(
    records: DataFrame, tolerated: dt.timedelta = TOLERATED_DISORDER, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Per topic partition: distinct records, further copies, missing offsets, and how late records were.

    A record's delay is how far it lies before the newest one with a lower offset.
    The newest so far is a running maximum over blocks of offsets, so a partition
    made hot by one sensor is checked by many tasks.
    """
    once = records.groupBy(*RECORD_ID).agg(F.first(F.unix_micros("timestamp")).alias("at"), F.count(F.lit(1)).alias("rows"))
    name = F.concat_ws(" ", "partition", "topic").alias("name")
    placed = once.select("topic", "partition", "offset", "at", "rows", name, F.lit(None).cast("bigint").alias("unused"))
    so_far = running_stats(placed, "name", "offset", "at", "unused", ["max_before"], rows_per_block)
    delay = F.greatest(F.coalesce(F.col("max_before") - F.col("at"), F.lit(0)), F.lit(0))
    limit = tolerated // dt.timedelta(microseconds=1)
    return so_far.withColumn("delay", delay).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("rows") - 1).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.count_if(F.col("delay") > limit).alias("late"),
        F.max("delay").cast("bigint").alias("max_delay_us"),
    )


def sensor_topic_delivery_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_check(topic_records(spark, base_dir))


def silences(records: DataFrame, longer_than: dt.timedelta = SILENCE) -> DataFrame:
    """Periods in which a sensor sent no valid reading; ``silent_to`` is null if it was not heard again.

    No period that counts fits into a stretch of time of that length, so of each
    sensor and stretch only the first and the last record matter. They are found
    before the shuffle, which leaves few rows of even the busiest sensor.
    """
    limit = longer_than // dt.timedelta(microseconds=1)
    at = F.unix_micros("timestamp")
    heard = parse_records(records.where("value IS NOT NULL").select("timestamp", decode_utf8(F.col("value")).alias("line"))).where("valid")
    stretches = heard.groupBy("id", F.floor(at / limit).alias("stretch")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    again = F.lead("first").over(Window.partitionBy("id").orderBy("stretch"))
    newest = records.agg(F.max(at)).scalar()
    length = F.coalesce(F.col("again"), newest) - F.col("last")
    return stretches.withColumn("again", again).withColumn("silent_us", length).where(F.col("silent_us") > limit).select(
        "id", F.timestamp_micros("last").alias("silent_from"), F.timestamp_micros("again").alias("silent_to"), "silent_us"
    )


def sensor_silences(spark: SparkSession, base_dir: str) -> DataFrame:
    return silences(topic_records(spark, base_dir))


SENSOR_LATEST_READING_SQL = """
SELECT id, seq, ts, vc FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

SENSOR_TOPIC_DELIVERY_CHECK_SQL = """
WITH counted AS (
  SELECT topic, "partition" AS p, "offset" AS o, epoch_us(any_value("timestamp")) AS t, count(*) AS n FROM sensor_topic GROUP BY ALL
), delays AS (
  SELECT *, greatest(coalesce(max(t) OVER (PARTITION BY topic, p ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0) AS d
  FROM counted
)
SELECT topic, p, count(*), CAST(sum(n - 1) AS BIGINT), min(o), max(o), max(o) - min(o) + 1 - count(*), count(*) FILTER (d > 3000000), max(d)
FROM delays GROUP BY topic, p
"""
