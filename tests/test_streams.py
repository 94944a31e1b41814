"""Stream jobs: parity with the table forms under many micro-batches and restarts,
and topic jobs against a plain-Python reading of the same records."""

from __future__ import annotations

import datetime as dt
import os
import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tideline.plans import sensor_jobs as sj
from tideline.plans import stream_jobs
from tideline.session import new_run_dir
from tideline.sources.tables import stream_table

from support import assert_same_bag, bag, duckdb_rows


# --- a plain-Python statement of the sensor line rule -------------------------


def py_parse(line: str):
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) < 3:
        return None

    def num(text, bits):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        v = int(text)
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

    ts, vc = num(parts[1], 64), num(parts[2], 32)
    return None if ts is None or vc is None else (parts[0], ts, vc)


@pytest.fixture(scope="module")
def topic(odd_dir):
    t = pq.read_table(os.path.join(odd_dir, "sensor_topic.parquet")).to_pylist()
    for r in t:
        r["line"] = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        r["parsed"] = None if r["line"] is None else py_parse(r["line"])
        ts = r["timestamp"]
        r["ts_utc"] = ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
    return t


def test_side_outputs(spark, odd_dir, topic):
    want = []
    for r in topic:
        if r["line"] is None:
            continue
        p = r["parsed"]
        if p is None:
            want.append((r["line"], None, None, None, "reject"))
        else:
            route = "s1" if p[0] == "s1" else "s2" if p[0] == "s2" else "main"
            want.append((r["line"], *p, route))
    assert_same_bag(stream_jobs.side_outputs(spark, odd_dir), want)


def test_kafka_sensor_ingest_exactly_once(spark, odd_dir, topic):
    seen, want = set(), []
    for r in topic:
        ident = (r["topic"], r["partition"], r["offset"])
        if ident in seen:
            continue
        seen.add(ident)
        if r["parsed"] is not None:
            want.append((*ident, r["ts_utc"], *r["parsed"]))
    assert_same_bag(stream_jobs.kafka_sensor_ingest(spark, odd_dir), want)


def test_kafka_read_decode_keeps_every_record(spark, odd_dir, topic):
    want = [(r["line"], r["topic"], r["partition"], r["offset"], r["ts_utc"]) for r in topic]
    assert_same_bag(stream_jobs.kafka_read_decode(spark, odd_dir), want)


def test_hourly_files(spark, odd_dir, topic):
    want = [
        (r["line"][:-1] if r["line"].endswith("\r") else r["line"], r["ts_utc"].strftime("%Y-%m-%d %H"))
        for r in topic
        if r["line"] is not None
    ]
    assert_same_bag(stream_jobs.sensor_topic_hourly_files(spark, odd_dir), want)


def test_keyed_records_and_custom_writer(spark, odd_dir, topic):
    lines = [r["line"] for r in topic if r["line"] is not None]
    want = [("ws", ln.split(",", 1)[0].encode(), ln.encode()) for ln in lines]
    assert_same_bag(stream_jobs.sensor_lines_to_kafka_keyed(spark, odd_dir), want)
    assert_same_bag(stream_jobs.sink_custom(spark, odd_dir), [(ln,) for ln in lines])


def test_database_sink_appends_valid_readings(spark, odd_dir, topic):
    want = [r["parsed"] for r in topic if r["parsed"] is not None]
    assert_same_bag(stream_jobs.sensor_lines_to_database(spark, odd_dir), want)


# --- keyed running state across micro-batches and restarts -------------------


def _land_pieces(spark, odd_dir, landing, pieces, only):
    """Cut the odd readings into consecutive seq ranges, one file each (test input)."""
    df = sj.readings(spark, odd_dir)
    width = 13000 // pieces + 1
    for i in only:
        df.where((F.col("seq") >= 1 + i * width) & (F.col("seq") < 1 + (i + 1) * width)).coalesce(1).write.parquet(
            f"{landing}/piece-{i:04d}"
        )


ALL_SQL = f"""
SELECT seq, id, ts, vc, CAST(sum(vc) OVER {sj._W} AS BIGINT) AS run_sum, max(vc) OVER {sj._W},
       min(vc) OVER {sj._W}, first_value(ts) OVER {sj._W}, mx.vc, mx.ts, mn.vc, mn.ts
FROM (SELECT *, max(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 'o': -seq, 'ts': ts}} END) OVER {sj._W} AS mx,
                min(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 'o': seq, 'ts': ts}} END) OVER {sj._W} AS mn
      FROM sensor_readings)
"""


def test_checkpoint_resume_after_stop(spark, odd_dir):
    run = new_run_dir(spark, "resume-test")
    landing = f"{run}/landing"
    _land_pieces(spark, odd_dir, landing, 6, range(0, 4))
    q = stream_jobs.start_readings_to_files(spark, landing, f"{run}/job", interval="500 milliseconds")
    t0 = time.time()
    while time.time() - t0 < 60 and (q.lastProgress is None or q.lastProgress["batchId"] < 1):
        time.sleep(0.1)
    q.stop()
    _land_pieces(spark, odd_dir, landing, 6, range(4, 6))
    stream_jobs.readings_to_files(spark, landing, f"{run}/job")
    got = stream_jobs.committed_readings(spark, f"{run}/job")
    assert_same_bag(got, duckdb_rows(odd_dir, "SELECT seq, id, ts, vc FROM sensor_readings"))


def test_running_word_count_resumes(spark):
    run = new_run_dir(spark, "word-count-test")
    landing = f"{run}/landing"
    # made-up lines, including empty, blank and double-spaced ones
    first = ["tern  gull tern", "", " heron", "gull \r", "   "]
    second = ["heron  tern", "wader", "gull gull  "]
    spark.createDataFrame([(x,) for x in first], "value STRING").coalesce(1).write.text(f"{landing}/one")
    stream_jobs.running_word_count_files(spark, landing, f"{run}/job", max_files_per_trigger=1)
    spark.createDataFrame([(x,) for x in second], "value STRING").coalesce(1).write.text(f"{landing}/two")
    got = stream_jobs.running_word_count_files(spark, landing, f"{run}/job", max_files_per_trigger=1)
    counts = Counter()
    for line in first + second:
        line = line[:-1] if line.endswith("\r") else line
        toks = [""] if line == "" else ([] if line.strip(" ") == "" else line.rstrip(" ").split(" "))
        counts.update(toks)
    want = [(w, i) for w, n in counts.items() for i in range(1, n + 1)]
    assert bag(got.collect()) == bag(want)


@pytest.mark.parametrize("salted", [False, True])
def test_stream_join_over_full_history(spark, odd_dir, salted):
    """Both feeds arrive in several micro-batches, interleaved; every pair appears once."""
    from tideline.plans import feed_jobs

    run = new_run_dir(spark, "join-test")
    for name, pieces in (("pair_feed", 3), ("triple_feed", 2)):
        df = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        for i in range(pieces):
            df.where(F.col("seq") % pieces == i).coalesce(1).write.parquet(f"{run}/{name}/piece-{i}")
    pairs = stream_table(spark, f"{run}/pair_feed", "pair_feed", 1, file_glob="*.parquet")
    triples = stream_table(spark, f"{run}/triple_feed", "triple_feed", 1, file_glob="*.parquet")
    hot = None
    if salted:
        # a static table of hot keys with their grid sizes, stated by the test
        hot = spark.createDataFrame([(1000000000, 3, 2), (1000000001, 2, 1), (1, 1, 4)], "k BIGINT, left_splits BIGINT, right_splits BIGINT")
    got = stream_jobs.keyed_join_stream(spark, pairs, triples, f"{run}/job", hot=hot)
    assert_same_bag(got, duckdb_rows(odd_dir, feed_jobs.KEYED_INNER_JOIN_SQL))


def test_stream_join_with_hot_keys_counted_from_the_tables(spark, odd_dir):
    from tideline.operators.combine import join_hot_keys
    from tideline.plans import feed_jobs

    pairs_t = spark.read.parquet(os.path.join(odd_dir, "pair_feed.parquet"))
    triples_t = spark.read.parquet(os.path.join(odd_dir, "triple_feed.parquet"))
    hot = join_hot_keys(pairs_t.select("k"), triples_t.select("k"), "k", rows_per_cell=3)
    assert hot.count() > 1
    run = new_run_dir(spark, "join-hot-test")
    got = stream_jobs.keyed_join_stream(
        spark, stream_table(spark, odd_dir, "pair_feed"), stream_table(spark, odd_dir, "triple_feed"), f"{run}/job", hot=hot
    )
    assert_same_bag(got, duckdb_rows(odd_dir, feed_jobs.KEYED_INNER_JOIN_SQL))


@pytest.mark.parametrize("rows_per_block", [1 << 18, 30])
def test_batch_scan_stream_many_batches_and_restart(spark, odd_dir, rows_per_block):
    """The split-scan stream form equals the table form across micro-batches and a restart."""
    from tideline.streaming.batch_scan import running_stats_by_batch

    run = new_run_dir(spark, "batch-scan-test")
    landing = f"{run}/landing"
    _land_pieces(spark, odd_dir, landing, 5, range(0, 3))
    src = stream_table(spark, landing, "sensor_readings", max_files_per_trigger=1, file_glob="*.parquet")
    running_stats_by_batch(spark, src, f"{run}/job", rows_per_block=rows_per_block, compact_every=2)
    _land_pieces(spark, odd_dir, landing, 5, range(3, 5))
    src = stream_table(spark, landing, "sensor_readings", max_files_per_trigger=1, file_glob="*.parquet")
    got = running_stats_by_batch(spark, src, f"{run}/job", rows_per_block=rows_per_block, compact_every=2)
    assert_same_bag(got.drop("max_before"), duckdb_rows(odd_dir, ALL_SQL))


def test_stream_join_resumes_on_the_grid_it_started_with(spark):
    """One key grows after the first start; the join then equals that of all rows."""
    run = new_run_dir(spark, "join-resume-test")

    def land(name, columns, rows):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{run}/{name}.parquet")

    def feeds(seqs):
        land("pair_feed", "seq BIGINT, k BIGINT, a STRING, arrived_at TIMESTAMP", [(i, 5, f"p{i}", None) for i in seqs])
        land("triple_feed", "seq BIGINT, k BIGINT, b STRING, n INT, arrived_at TIMESTAMP", [(i, 5, f"t{i}", i, None) for i in seqs])

    feeds(range(20))
    assert stream_jobs.keyed_inner_join_stream(spark, run, f"{run}/job", rows_per_cell=5).count() == 400
    feeds(range(20, 60))
    got = stream_jobs.keyed_inner_join_stream(spark, run, f"{run}/job", rows_per_cell=5)
    assert got.count() == got.distinct().count() == 3600


@pytest.mark.parametrize(
    "job",
    [
        stream_jobs.stream_running_state,
        stream_jobs.running_sum_stream,
        stream_jobs.running_max_stream,
        stream_jobs.running_min_stream,
        stream_jobs.running_max_by_stream,
        stream_jobs.running_min_by_stream,
        stream_jobs.running_stats_stream,
        stream_jobs.side_outputs_to_folders,
    ],
)
def test_reading_jobs_resume_with_what_arrived_since(spark, odd_dir, job):
    """Readings land in two parts; the result after the second start is that of one run over all."""
    run = new_run_dir(spark, "readings-resume-test")
    rows = sj.readings(spark, odd_dir).where("seq <= 4000")
    for part in (rows.where("seq <= 1500"), rows.where("seq > 1500")):
        part.coalesce(1).write.mode("append").parquet(f"{run}/sensor_readings.parquet")
        got = job(spark, run, run=f"{run}/job")
    assert_same_bag(got, job(spark, run).collect())


def test_running_sum_stays_up_until_stopped(spark):
    """A job that keeps running takes what lands while it runs; made-up readings."""
    import threading

    run = new_run_dir(spark, "stay-up-test")

    def land(seqs):
        rows = [(i, "pier", i, 1) for i in seqs]
        spark.createDataFrame(rows, stream_jobs.READINGS).coalesce(1).write.mode("append").parquet(f"{run}/sensor_readings.parquet")

    def rows_out():
        try:
            return spark.read.parquet(f"{run}/job/out").count()
        except Exception:
            return 0

    def wait_for(n):
        deadline = time.time() + 90
        while rows_out() < n and time.time() < deadline:
            time.sleep(0.3)
        assert rows_out() == n

    land(range(3))
    job = threading.Thread(
        target=lambda: stream_jobs.running_sum_stream(spark, run, run=f"{run}/job", keep_running=True), daemon=True
    )
    job.start()
    wait_for(3)
    land(range(3, 8))
    wait_for(8)
    for query in spark.streams.active:
        query.stop()
    job.join(60)
    assert not job.is_alive()
    got = stream_jobs.running_sum_stream(spark, run, run=f"{run}/job")
    assert sorted(r.vc for r in got.collect()) == list(range(1, 9))
