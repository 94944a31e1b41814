"""Tables kept by streams, reports on the topic, merged files, user functions and writers with commits."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from support import assert_same_bag, duckdb_rows
from test_streams import py_parse
from tideline.operators.flat_map import BATCH_ROWS, flat_map
from tideline.plans import sensor_tables, stream_jobs, text_tables
from tideline.session import new_run_dir
from tideline.sources.tables import read_table, stream_table
from tideline.streaming.committed_sink import JsonLinesStore, committed_sink
from tideline.streaming.sinks import drain

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def records(odd_dir):
    """Distinct records of the topic as (partition, offset, time, reading or None)."""
    seen = {}
    for r in pq.read_table(os.path.join(odd_dir, "sensor_topic.parquet")).to_pylist():
        at = r["timestamp"] if r["timestamp"].tzinfo else r["timestamp"].replace(tzinfo=UTC)
        line = r["value"]
        seen[r["topic"], r["partition"], r["offset"]] = (at, None if line is None else py_parse(line.decode("utf-8", "replace")))
    return seen


def naive(t):
    return None if t is None else t.astimezone(UTC).replace(tzinfo=None)


def in_two_parts(spark, base, run, name, order, job, **kw):
    """Run ``job`` on part of a table, add the rest, and run it again from where it stopped."""
    rows = read_table(spark, base, name)
    late = F.xxhash64(order) % 3 == 0
    rows.where(~late).coalesce(1).write.parquet(f"{run}/{name}.parquet")
    first = job(spark, run, run=f"{run}/job", **kw).count()
    rows.where(late).coalesce(1).write.mode("append").parquet(f"{run}/{name}.parquet")
    assert first > 0
    return job(spark, run, run=f"{run}/job", **kw)


def test_hourly_levels_with_late_records(spark, odd_dir, records):
    levels = defaultdict(list)
    for at, reading in records.values():
        if reading:
            levels[reading[0], naive(at).replace(minute=0, second=0, microsecond=0)].append(reading[2])
    want = [(i, h, len(v), sum(v), min(v), max(v)) for (i, h), v in levels.items()]
    run = new_run_dir(spark, "hourly-test")
    assert_same_bag(in_two_parts(spark, odd_dir, run, "sensor_topic", "offset", sensor_tables.sensor_hourly_levels), want)
    assert_same_bag(sensor_tables.hourly_levels(spark, f"{run}/job").read(), want)


def test_silences(spark, odd_dir, records):
    heard, newest = defaultdict(set), max(at for at, _ in records.values())
    for at, reading in records.values():
        if reading:
            heard[reading[0]].add(at)
    for limit in (dt.timedelta(hours=24), dt.timedelta(hours=5)):
        want = []
        for i, times in heard.items():
            times = sorted(times)
            for start, end in zip(times, [*times[1:], None]):
                length = (end or newest) - start
                if length > limit:
                    want.append((i, naive(start), naive(end), length // dt.timedelta(microseconds=1)))
        assert_same_bag(sensor_tables.silences(read_table(spark, odd_dir, "sensor_topic"), limit), want)


def test_silence_of_exactly_the_limit_is_none(spark):
    # Made-up records of one sensor.
    start = dt.datetime(2026, 3, 2, 5)
    rows = [("ws", 0, n, start + dt.timedelta(hours=h, microseconds=us), 0, None, b"pier,1,2") for n, (h, us) in enumerate([(0, 0), (24, 0), (48, 1)])]
    got = sensor_tables.silences(spark.createDataFrame(rows, read_table_schema())).collect()
    assert [(r.silent_us, r.silent_to - r.silent_from) for r in got] == [(86_400_000_001, dt.timedelta(days=1, microseconds=1))]


def read_table_schema():
    from tideline.sources.tables import SCHEMAS

    return SCHEMAS["sensor_topic"]


@pytest.mark.parametrize("rows_per_block", [1 << 18, 7])
def test_delivery_check(spark, odd_dir, rows_per_block):
    got = sensor_tables.delivery_check(read_table(spark, odd_dir, "sensor_topic"), rows_per_block=rows_per_block)
    assert_same_bag(got, duckdb_rows(odd_dir, sensor_tables.SENSOR_TOPIC_DELIVERY_CHECK_SQL))


def test_latest_reading_and_new_highs_resume(spark, odd_dir):
    rows = read_table(spark, odd_dir, "sensor_readings")
    for job, sql in (
        (sensor_tables.sensor_latest_reading, sensor_tables.SENSOR_LATEST_READING_SQL),
        (stream_jobs.sensor_new_highs, stream_jobs.SENSOR_NEW_HIGHS_SQL),
        (stream_jobs.running_max_by_stream, None),
    ):
        run = new_run_dir(spark, "readings-resume-test")
        for part in (rows.where("seq <= 7000"), rows.where("seq > 7000")):
            part.coalesce(1).write.mode("append").parquet(f"{run}/sensor_readings.parquet")
            got = job(spark, run, run=f"{run}/job")
        if sql:
            assert_same_bag(got, duckdb_rows(odd_dir, sql))
        else:
            assert got.count() == got.select("seq").distinct().count() == rows.count()


def test_daily_top_words_resume(spark, odd_dir):
    run = new_run_dir(spark, "top-words-test")
    got = in_two_parts(spark, odd_dir, run, "text_lines", "line_no", text_tables.daily_top_words)
    assert_same_bag(got, duckdb_rows(odd_dir, text_tables.DAILY_TOP_WORDS_SQL))


def test_top_words_keep_ties(spark):
    counts = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (1, "c", 4), (1, "d", 4), (1, "e", 1), (2, "e", 1)], "day INT, word STRING, cnt BIGINT")
    got = {(r.day, r.word): r["rank"] for r in text_tables.top_words(counts, 3).collect()}
    assert got == {(1, "a"): 1, (1, "b"): 1, (1, "c"): 3, (1, "d"): 3, (2, "e"): 1}


def test_files_roll_by_size(spark, odd_dir):
    limit = 5_000
    got = text_tables.landed_files_compact(spark, odd_dir, file_bytes=limit)
    sql = text_tables.LANDED_FILES_COMPACT_SQL.replace("1048576", str(limit))
    assert_same_bag(got, duckdb_rows(odd_dir, sql))
    sizes = got.groupBy("file_no").agg(F.sum(F.octet_length("value") + 1).alias("size"), F.max_by(F.octet_length("value") + 1, "pos").alias("last"))
    assert sizes.count() > 20 and sizes.where(F.col("size") - F.col("last") > limit).count() == 0


def test_user_function_on_table_and_stream(spark, odd_dir):
    want = duckdb_rows(odd_dir, text_tables.NEIGHBOURING_WORDS_SQL)
    assert_same_bag(text_tables.flat_map_custom(spark, odd_dir), want)
    run = new_run_dir(spark, "flat-map-test")
    stream = text_tables.flat_map_lines(stream_table(spark, odd_dir, "text_lines"), text_tables.neighbouring_words, "pos INT, first STRING, second STRING")
    drain(stream.writeStream.format("parquet").option("checkpointLocation", f"{run}/ck"), f"{run}/out")
    assert_same_bag(spark.read.schema(stream.schema).parquet(f"{run}/out"), want)


def test_user_function_sees_odd_values_and_may_give_any_number_of_rows(spark):
    many = 2 * BATCH_ROWS + 3
    asked = [(1, many), (2, None), (3, 0), (4, 2), (4, 2), (None, 1)]
    table = spark.createDataFrame(asked, "id INT, n INT").coalesce(1)

    def count(n):
        if n is None:
            yield None, True
        else:
            yield from ((i, i) for i in range(n))

    want = [(key, *row) for key, n in asked for row in ([(None, "true")] if n is None else [(i, str(i)) for i in range(n)])]
    got = flat_map(table, count, "i INT, text STRING", "n", keep=("id",))
    assert got.dtypes == [("id", "int"), ("i", "int"), ("text", "string")]
    assert [tuple(r) for r in got.collect()] == want
    times = spark.createDataFrame([(dt.datetime(2024, 5, 1, 12),), (None,)], "at TIMESTAMP")
    assert [r.same for r in flat_map(times, lambda at: [at], "same TIMESTAMP", "at").collect()] == [dt.datetime(2024, 5, 1, 12), None]


def test_lines_show_once_after_a_failed_batch(spark):
    class FailsOnce(JsonLinesStore):
        """Fails at one line until a file says that it has done so; lines written before must not show twice."""

        def write(self, line):
            super().write(line)
            if line == "fail here" and not os.path.exists(f"{self.folder}.failed"):
                open(f"{self.folder}.failed", "w").close()
                raise RuntimeError("a failure made for this test")

    run = new_run_dir(spark, "commits-test")
    folder = f"{run}/store"
    lines = [f"line {i}" for i in range(50)] + ["fail here", None, "line 0"]
    spark.createDataFrame([(x,) for x in lines], "line STRING").repartition(4).write.parquet(f"{run}/lines/one")
    stream = spark.readStream.schema("line STRING").option("recursiveFileLookup", "true").parquet(f"{run}/lines")
    store = FailsOnce(folder)
    with pytest.raises(Exception, match="made for this test"):
        drain(committed_sink(stream, store, f"{run}/ck"))
    assert store.read(spark).count() == 0
    drain(committed_sink(stream, store, f"{run}/ck"))
    assert Counter(r.line for r in store.read(spark).collect()) == Counter(lines)
    # Committing a batch again changes nothing.
    store.open()
    store.write("again")
    store.commit(0, [store.close(None)])
    assert store.read(spark).count() == len(lines)
