"""Many small files landing in a folder, and counts that grow when they are expanded."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tideline.operators.aggregate import occurrence_numbers
from tideline.plans import stream_jobs
from tideline.session import new_run_dir
from tideline.sources.files import read_text, write_text_files
from tideline.streaming import sinks


def test_text_files_share_folders_and_keep_their_lines_in_order(spark):
    landing = new_run_dir(spark, "test_text_files")
    names = [f"day/{i} %é.txt" for i in range(60)]
    rows = [(name, n, ["last", "", " a\r"][n]) for name in names for n in (2, 0, 1)]
    write_text_files(spark.createDataFrame(rows, "name STRING, n LONG, value STRING"), landing, "name", "n")
    folders = [files for _, _, files in os.walk(landing) if files]
    assert sum(map(len, folders)) == 60
    assert len(folders) <= 8
    for files in (os.path.join(at, f) for at, _, found in os.walk(landing) for f in found):
        with open(files, "rb") as f:
            assert f.read() == b"last\n\n a\r\n"
    assert read_text(spark, landing).count() == 180


def test_word_count_takes_many_small_files_by_size(spark):
    run = new_run_dir(spark, "test_by_size")
    rows = [(f"f{i}", 0, "a b") for i in range(70)]
    write_text_files(spark.createDataFrame(rows, "name STRING, n LONG, value STRING"), f"{run}/landing", "name", "n")
    got = stream_jobs.running_word_count_files(spark, f"{run}/landing", f"{run}/job", max_bytes_per_trigger=160)
    assert sorted(map(tuple, got.collect())) == [(w, i) for w in "ab" for i in range(1, 71)]
    assert len([b for b in os.listdir(f"{run}/job/out") if b.startswith("batch=")]) == 2


def test_files_of_a_batch_are_listed_by_few_tasks(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, during = spark.conf.get(key), []
    run = new_run_dir(spark, "test_listing")
    spark.range(3).select(F.col("id").cast("string").alias("value")).write.text(f"{run}/in")
    lines = spark.readStream.text(f"{run}/in")
    writer = lines.writeStream.foreachBatch(lambda batch, _: during.append(int(spark.conf.get(key))))
    sinks.drain(writer.option("checkpointLocation", f"{run}/checkpoint"))
    assert during == [sinks.LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism]
    assert spark.conf.get(key) == before


def test_a_frequent_word_is_expanded_by_several_tasks(spark):
    counts = spark.createDataFrame([("a", 1 << 20)], "word STRING, cnt LONG")
    numbered = occurrence_numbers(counts).withColumn("part", F.spark_partition_id())
    rows, parts = numbered.agg(F.count_distinct("cnt"), F.count_distinct("part")).first()
    assert rows == 1 << 20
    assert parts > 1
