"""Library pieces used by the jobs: generated inputs, per-task functions, sinks and readers."""

from __future__ import annotations

import time
import glob

import pandas as pd
from pyspark.sql import functions as F

from tideline.operators.rich import TaskFunction, TaskInfo, rich_map
from tideline.session import new_run_dir
from tideline.sources import files, generators
from tideline.streaming import sinks


def test_sequence_splits_evenly_over_tasks(spark):
    df = generators.sequence(spark, 21, partitions=3)
    rows = df.select("index", "value", F.spark_partition_id().alias("p")).collect()
    assert sorted(r.value for r in rows) == sorted(f"Number:{i}" for i in range(21))
    assert {p: sum(1 for r in rows if r.p == p) for p in (0, 1, 2)} == {0: 7, 1: 7, 2: 7}
    assert all(r.p == r["index"] // 7 for r in rows)


def test_elements_keep_list_order(spark):
    df = generators.from_elements(spark, [(1,), (2,), (33,)], "v INT")
    assert [tuple(r) for r in df.orderBy("seq").collect()] == [(0, 1), (1, 2), (2, 33)]


def test_rate_stream_is_bounded_by_trigger(spark):
    run = new_run_dir(spark, "rate-test")
    stream = generators.rate_stream(spark, 50)
    q = sinks.file_sink(stream, f"{run}/ck").trigger(processingTime="200 milliseconds").start(f"{run}/out")
    deadline = time.time() + 60
    while time.time() < deadline and not any(p["numInputRows"] for p in q.recentProgress):
        time.sleep(0.1)
    q.stop()
    got = spark.read.parquet(f"{run}/out").collect()
    assert got and all(r.value == f"Number:{r['index']}" for r in got)


def test_rich_map_hooks_run_once_per_task(spark):
    class Counting(TaskFunction):
        """Counts hook calls through accumulators, and tags rows with the task index."""

        def __init__(self, opened, closed):
            self.opened, self.closed = opened, closed

        def open(self, task: TaskInfo) -> None:
            self.task = task
            self.opened.add(1)

        def map(self, batch: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"v": batch["v"], "task": self.task.index, "name": self.task.name})

        def close(self) -> None:
            self.closed.add(1)

    opened, closed = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    df = spark.range(0, 1000, 1, 4).select(F.col("id").alias("v"))
    out = rich_map(df, Counting(opened, closed), "v BIGINT, task INT, name STRING")
    rows = out.select("v", "task", "name", F.spark_partition_id().alias("p")).collect()
    assert len(rows) == 1000 and all(r.task == r.p for r in rows)
    assert all(r.name.startswith("stage-") for r in rows)
    assert opened.value == closed.value == 4


def test_text_files_round_trip_keeps_inner_cr_and_drops_line_ending(spark):
    run = new_run_dir(spark, "text-test")
    # made-up lines: an inner carriage return, a CRLF ending, an empty line, tabs
    lines = ["a\rb", "crlf\r", "", "tab\there", "  spaced  "]
    spark.createDataFrame([(x,) for x in lines], "value STRING").coalesce(1).write.text(f"{run}/in")
    got = [r.value for r in files.read_text(spark, f"{run}/in").collect()]
    assert sorted(got) == sorted(["a\rb", "crlf", "", "tab\there", "  spaced  "])


def test_hour_bucket_uses_utc_hours_in_any_session_zone(spark):
    micros = [1772438399_000000, 1772438400_000000, -1]  # 2026-03-02 07:59:59, 08:00:00 UTC; 1969-12-31 23:59:59
    df = spark.createDataFrame([(m,) for m in micros], "m BIGINT").select(F.timestamp_micros("m").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.b for r in df.select(sinks.hour_bucket(F.col("t")).alias("b")).collect()]
            assert got == ["2026-03-02 07", "2026-03-02 08", "1969-12-31 23"], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_kafka_records_key_is_text_before_first_comma(spark):
    # made-up sensor lines, one without a comma and one with an empty id
    df = spark.createDataFrame([("s1,10,5",), (",10,5",), ("nocomma",), ("",)], "line STRING")
    got = [(r.topic, r.key, r.value) for r in sinks.kafka_records(df, "ws", keyed=True).collect()]
    assert got == [
        ("ws", b"s1", b"s1,10,5"), ("ws", b"", b",10,5"), ("ws", b"nocomma", b"nocomma"), ("ws", b"", b""),
    ]
    unkeyed = sinks.kafka_records(df, "other", keyed=False).collect()
    assert all(r.key is None and r.topic == "other" for r in unkeyed)


def test_routes_first_match_and_independent_branches(spark):
    from tideline.operators.routing import first_match_route, independent_branches, split_routes

    df = spark.createDataFrame([("s1", 4), ("s2", -3), (None, 0), ("S1", 1)], "id STRING, v INT")
    routed = df.withColumn("route", first_match_route([("s1", F.col("id") == "s1"), ("s2", F.col("id") == "s2")]))
    outs = split_routes(routed, ["s1", "s2", "main"])
    assert [tuple(r) for r in outs["s1"].collect()] == [("s1", 4)]
    assert [tuple(r) for r in outs["s2"].collect()] == [("s2", -3)]
    assert sorted(r.v for r in outs["main"].collect()) == [0, 1]
    branched = independent_branches(df, [("even", F.col("v") % 2 == 0), ("odd", F.col("v") % 2 == 1), ("pos", F.col("v") > 0)])
    got = sorted((r.v, r.branch) for r in branched.collect())
    assert got == [(0, "even"), (1, "odd"), (1, "pos"), (4, "even"), (4, "pos")]


def test_checkpoint_root_comes_from_the_session(spark):
    from tideline.session import checkpoint_root

    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    assert new_run_dir(spark, "job").startswith(root.rstrip("/") + "/tideline/job/")
    assert new_run_dir(spark, "job") != new_run_dir(spark, "job")


def test_command_line_runner_writes_a_job_result(spark, sf_dir):
    import inspect

    from tideline.__main__ import main
    from tideline.plans import JOBS

    assert all(list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"] for fn in JOBS.values())
    out = new_run_dir(spark, "cli-test")
    main(["group_sum", sf_dir, "--out", out])
    assert spark.read.parquet(out).count() == JOBS["group_sum"](spark, sf_dir).count()


def test_file_sink_bounds_rows_per_file(spark):
    run = new_run_dir(spark, "rows-per-file-test")
    spark.range(0, 1001, 1, 1).write.parquet(f"{run}/in")
    src = spark.readStream.schema("id BIGINT").parquet(f"{run}/in")
    sinks.drain(sinks.file_sink(src, f"{run}/ck", max_records_per_file=100), f"{run}/out")
    files = glob.glob(f"{run.replace('file:', '')}/out/*.parquet")
    assert len(files) == 11
    assert spark.read.parquet(f"{run}/out").count() == 1001


def test_kafka_records_carry_a_record_id_header(spark):
    df = spark.createDataFrame([("s1,10,5", "ws-0-7")], "line STRING, src STRING")
    rec = sinks.kafka_records(df, "out", keyed=True, record_id=F.col("src")).first()
    assert rec.headers[0].key == "record-id" and bytes(rec.headers[0].value) == b"ws-0-7"
