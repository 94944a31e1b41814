"""Number, text, feed and layout jobs against SQL statements of their results and placement laws."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tideline.plans import feed_jobs, layout_jobs, number_jobs, text_jobs
from tideline.session import new_run_dir

from support import assert_same_bag, duckdb_rows

CASES = [
    (number_jobs.parse_int_lines, number_jobs.PARSE_INT_LINES_SQL),
    (number_jobs.rich_map_job, number_jobs.RICH_MAP_SQL),
    (number_jobs.split_by_filter, number_jobs.SPLIT_BY_FILTER_SQL),
    (number_jobs.partition_custom, number_jobs.PARTITION_CUSTOM_SQL),
    (number_jobs.connect_co_map, number_jobs.CONNECT_CO_MAP_SQL),
    (number_jobs.connect_co_flat_map, number_jobs.CONNECT_CO_FLAT_MAP_SQL),
    (text_jobs.tokenize, text_jobs.TOKENIZE_SQL),
    (feed_jobs.keyed_inner_join_job, feed_jobs.KEYED_INNER_JOIN_SQL),
    (feed_jobs.keyed_join_render, feed_jobs.KEYED_JOIN_RENDER_SQL),
    (layout_jobs.partition_broadcast, layout_jobs.PARTITION_BROADCAST_SQL),
    (layout_jobs.partition_global, layout_jobs.PARTITION_GLOBAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_bag(job(spark, base), duckdb_rows(base, sql))


def test_split_rule(spark):
    from tideline.functions.text import split_on_spaces

    cases = {"a  b": ["a", "", "b"], " a": ["", "a"], "a  ": ["a"], "": [""], "   ": [], "a\tb": ["a\tb"], "a　b c": ["a　b", "c"]}
    df = spark.createDataFrame([(k,) for k in cases], "value STRING")
    got = {r.value: r.t for r in df.select("value", split_on_spaces(F.col("value")).alias("t")).collect()}
    assert got == cases


def test_join_hot_key_grid_keeps_every_pair_once(spark, odd_dir):
    pairs = number_jobs.read_table(spark, odd_dir, "pair_feed")
    triples = number_jobs.read_table(spark, odd_dir, "triple_feed")
    expected = duckdb_rows(odd_dir, feed_jobs.KEYED_INNER_JOIN_SQL)
    for split in (2, 4, 9):
        salted = feed_jobs.join_of(pairs, triples, rows_per_cell=split)
        assert_same_bag(salted, expected)


def test_running_word_count_bag(spark, odd_dir):
    lines = text_jobs.text_lines(spark, odd_dir).withColumn("value", text_jobs.strip_one_cr(F.col("value")))
    from tideline.operators import aggregate

    got = aggregate.occurrence_numbers(aggregate.word_count(lines), chunk=7)
    assert_same_bag(got, duckdb_rows(odd_dir, text_jobs.WORD_COUNT_RUNNING_SQL))


def _parts(df):
    return df.select("part").collect()


def test_partition_by_key_keeps_each_id_together(spark, odd_dir):
    df = layout_jobs.partition_by_key(spark, odd_dir, 5)
    per_id = df.groupBy("id").agg(F.countDistinct("part").alias("p"), F.count("*").alias("c"))
    assert per_id.where("p != 1").count() == 0
    assert df.count() == 13000
    lo, hi = df.agg(F.min("part"), F.max("part")).first()
    assert 0 <= lo and hi < 5


def test_partition_random_is_balanced_and_stable(spark, odd_dir):
    a = layout_jobs.partition_random(spark, odd_dir, 4)
    b = layout_jobs.partition_random(spark, odd_dir, 4)
    assert sorted(map(tuple, a.select("seq", "part").collect())) == sorted(map(tuple, b.select("seq", "part").collect()))
    sizes = Counter(r.part for r in _parts(a))
    avg = 13000 / 4
    assert all(0.9 * avg <= s <= 1.1 * avg for s in sizes.values()), sizes


def test_partition_rebalance_is_near_even(spark, odd_dir):
    src = number_jobs.read_table(spark, odd_dir, "sensor_readings").repartition(3, "id")
    from tideline.operators import distribution

    sizes = Counter(r.part for r in _parts(distribution.rebalance(src, 5)))
    assert sum(sizes.values()) == 13000 and max(sizes.values()) - min(sizes.values()) <= 3, sizes


@pytest.mark.parametrize("m,n", [(6, 4), (3, 8)])
def test_partition_rescale_moves_rows_between_neighbours(spark, odd_dir, m, n):
    from tideline.operators import distribution

    src = number_jobs.read_table(spark, odd_dir, "sensor_readings").repartition(m)
    out = distribution.rescale(src, n).select("src_part", "part").collect()
    assert len(out) == 13000
    by_src, by_part = {}, {}
    for r in out:
        by_src.setdefault(r.src_part, set()).add(r.part)
        by_part.setdefault(r.part, set()).add(r.src_part)
    if n <= m:
        assert all(len(v) == 1 for v in by_src.values())
    else:
        assert all(len(v) == 1 for v in by_part.values())
        assert all(len(v) <= -(-n // m) for v in by_src.values())


def test_partition_custom_places_by_rule(spark, odd_dir):
    df = number_jobs.partition_custom(spark, odd_dir)
    check = df.select("part", F.spark_partition_id().alias("pid")).where("part != pid")
    assert check.count() == 0


@pytest.mark.parametrize(
    "job", [number_jobs.parse_int_lines, number_jobs.rich_map_job, number_jobs.split_by_filter, number_jobs.partition_custom]
)
def test_number_jobs_deliver_rejected_lines(spark, odd_dir, job):
    run = new_run_dir(spark, "rejects-test")
    job(spark, odd_dir, run)
    valid = f"SELECT seq FROM ({number_jobs.PARSE_INT_LINES_SQL})"
    want = duckdb_rows(odd_dir, f"SELECT seq, value FROM number_lines WHERE seq NOT IN ({valid})")
    assert want
    assert_same_bag(number_jobs.rejected_lines(spark, run), want)
