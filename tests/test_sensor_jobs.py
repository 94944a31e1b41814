"""Sensor-reading jobs against SQL statements of their results, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tideline.plans import sensor_jobs as sj

from support import assert_same_bag, duckdb_rows

CASES = [
    (sj.running_sum, sj.RUNNING_SUM_SQL),
    (sj.running_max, sj.RUNNING_MAX_SQL),
    (sj.running_min, sj.RUNNING_MIN_SQL),
    (sj.running_max_by, sj.RUNNING_MAX_BY_SQL),
    (sj.running_min_by, sj.RUNNING_MIN_BY_SQL),
    (sj.running_reduce, sj.RUNNING_REDUCE_SQL),
    (sj.running_stats, sj.RUNNING_STATS_SQL),
    (sj.group_sum, sj.GROUP_SUM_SQL),
    (sj.map_project, sj.MAP_PROJECT_SQL),
    (sj.filter_equals, sj.FILTER_EQUALS_SQL),
    (sj.flat_map_conditional, sj.FLAT_MAP_CONDITIONAL_SQL),
    (sj.sink_render, sj.SINK_RENDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_bag(job(spark, base), duckdb_rows(base, sql))


@pytest.mark.parametrize("rows_per_block", [3, 50])
def test_blocks_do_not_change_any_running_value(spark, odd_dir, rows_per_block):
    """Small blocks, so that most sensors spread over many."""
    from pyspark.sql import functions as F

    from tideline.operators import scan

    df = sj.readings(spark, odd_dir)
    r = scan.running_stats(df, rows_per_block=rows_per_block)
    got = r.select(
        "seq", "id", F.col("first_time").alias("ts"), "run_sum", "run_max", "run_min",
        "max_by_value", "max_by_time", "min_by_value", "min_by_time",
    )
    sql = f"""
    SELECT seq, id, first_value(ts) OVER {sj._W} AS ts, CAST(sum(vc) OVER {sj._W} AS BIGINT),
           max(vc) OVER {sj._W}, min(vc) OVER {sj._W}, mx.vc, mx.ts, mn.vc, mn.ts
    FROM (SELECT *, max(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 'o': -seq, 'ts': ts}} END) OVER {sj._W} AS mx,
                    min(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 'o': seq, 'ts': ts}} END) OVER {sj._W} AS mn
          FROM sensor_readings)
    """
    assert_same_bag(got, duckdb_rows(odd_dir, sql))


def test_interleaved_and_tie_fixtures(spark):
    """Interleaved sensors and a fixture with ties and falling values; expected rows worked out by hand."""
    from tideline.sources.generators import from_elements

    mixed = from_elements(spark, [("s5", 8, 6), ("s4", 5, 4), ("s5", 2, -1)], "id STRING, ts BIGINT, vc INT")
    assert [tuple(r)[1:] for r in sj.running_sum_of(mixed).orderBy("seq").collect()] == [("s5", 8, 6), ("s4", 5, 4), ("s5", 8, 5)]
    ties = from_elements(
        spark, [("s1", 30, 5), ("s1", 10, 9), ("s1", 50, 9), ("s1", 20, 2), ("s1", 40, 2)], "id STRING, ts BIGINT, vc INT"
    )

    def rows(df):
        return [tuple(r)[1:] for r in df.orderBy("seq").collect()]

    assert rows(sj.running_sum_of(ties)) == [("s1", 30, 5), ("s1", 30, 14), ("s1", 30, 23), ("s1", 30, 25), ("s1", 30, 27)]
    assert rows(sj.running_max_of(ties)) == [("s1", 30, 5), ("s1", 30, 9), ("s1", 30, 9), ("s1", 30, 9), ("s1", 30, 9)]
    assert rows(sj.running_min_of(ties)) == [("s1", 30, 5), ("s1", 30, 5), ("s1", 30, 5), ("s1", 30, 2), ("s1", 30, 2)]
    assert rows(sj.running_max_by_of(ties)) == [("s1", 30, 5), ("s1", 10, 9), ("s1", 10, 9), ("s1", 10, 9), ("s1", 10, 9)]
    assert rows(sj.running_min_by_of(ties)) == [("s1", 30, 5), ("s1", 30, 5), ("s1", 30, 5), ("s1", 20, 2), ("s1", 20, 2)]
    assert rows(sj.running_reduce_of(ties)) == [("s1", 30, 5), ("s1", 10, 14), ("s1", 50, 23), ("s1", 20, 25), ("s1", 40, 27)]
    rendered = sj.sink_render_of(mixed, label="main").orderBy("seq").first()["value"]
    assert rendered == "main> WaterSensor{id='s5', ts=8, vc=6}"


@pytest.mark.parametrize("associative,rows_per_block", [(False, 1 << 20), (True, 1 << 20), (True, 5)])
def test_fold_with_user_function(spark, odd_dir, associative, rows_per_block):
    """The default fold equals the reduce job's SQL, sequential or split into ranges."""
    df = sj.readings(spark, odd_dir)
    got = sj.running_fold_custom_of(df, associative=associative, rows_per_block=rows_per_block)
    assert_same_bag(got, duckdb_rows(odd_dir, sj.RUNNING_REDUCE_SQL))


def test_fold_with_non_commutative_function(spark):
    """A fold that concatenates shows the order of application: seq order within a sensor."""
    from tideline.operators.fold import running_fold
    from tideline.sources.generators import from_elements

    rows = [("a", "x"), ("b", "p"), ("a", "y"), ("a", "z"), ("b", "q")]
    df = from_elements(spark, rows, "id STRING, s STRING")

    def concat(acc, cur):
        return {"id": acc["id"], "s": acc["s"] + cur["s"]}

    got = sorted(tuple(r) for r in running_fold(df, concat, "id STRING, s STRING", associative=True,
                                                  rows_per_block=1).collect())
    assert got == [(0, "a", "x"), (1, "b", "p"), (2, "a", "xy"), (3, "a", "xyz"), (4, "b", "pq")]


def test_fold_function_sees_python_ints_and_none(spark):
    """Nullable integer fields reach the user function as int or None, never as floats."""
    from tideline.operators.fold import running_fold
    from tideline.sources.generators import from_elements

    df = from_elements(spark, [("a", 1772409681201, None), ("a", None, 3), ("a", 7, 4)], "id STRING, ts BIGINT, vc BIGINT")

    def typed(acc, cur):
        for v in (*acc.values(), *cur.values()):
            assert v is None or isinstance(v, (int, str)), repr(v)
        return {"id": acc["id"], "ts": cur["ts"], "vc": (acc["vc"] or 0) + (cur["vc"] or 0)}

    got = sorted(tuple(r) for r in running_fold(df, typed, "id STRING, ts BIGINT, vc BIGINT").collect())
    assert got == [(0, "a", 1772409681201, None), (1, "a", None, 3), (2, "a", 7, 7)]


@pytest.mark.parametrize("rows_per_block", [1 << 18, 40])
def test_scan_in_chunks_with_carried_totals_equals_one_scan(spark, odd_dir, rows_per_block):
    """Scanning seq chunks one after another, carrying per-key totals, gives the whole-table result."""
    from functools import reduce

    from pyspark.sql import functions as F

    from tideline.operators import scan

    df = sj.readings(spark, odd_dir)
    cuts = [0, 3000, 3001, 9000, 13001]
    carry, parts = None, []
    for lo, hi in zip(cuts, cuts[1:]):
        chunk = df.where((F.col("seq") > lo) & (F.col("seq") <= hi))
        parts.append(scan.running_stats(chunk, rows_per_block=rows_per_block, carry=carry))
        totals = scan.key_totals(chunk, rows_per_block=rows_per_block)
        carry = totals if carry is None else carry.unionByName(totals)
        carry = carry.groupBy("__group").agg(*[f(c).alias(c) for c, f in scan.TOTALS.items()])
    got = reduce(lambda a, b: a.unionByName(b), parts).select(
        "seq", "id", F.col("first_time").alias("ts"), "run_sum", "run_max", "run_min",
        "max_by_value", "max_by_time", "min_by_value", "min_by_time",
    )
    sql = f"""
    SELECT seq, id, first_value(ts) OVER {sj._W} AS ts, CAST(sum(vc) OVER {sj._W} AS BIGINT),
           max(vc) OVER {sj._W}, min(vc) OVER {sj._W}, mx.vc, mx.ts, mn.vc, mn.ts
    FROM (SELECT *, max(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 'o': -seq, 'ts': ts}} END) OVER {sj._W} AS mx,
                    min(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 'o': seq, 'ts': ts}} END) OVER {sj._W} AS mn
          FROM sensor_readings)
    """
    assert_same_bag(got, duckdb_rows(odd_dir, sql))


def test_a_burst_of_one_sensor_spreads_over_blocks(spark):
    """One sensor sends 9 of 10 readings within a short stretch; no window partition may hold more than a block of them."""
    from pyspark.sql import functions as F

    from tideline.operators import scan

    df = spark.range(1000).select(
        (F.col("id") + F.when(F.col("id") < 900, 0).otherwise(F.col("id") * 1000)).alias("seq"),
        F.when(F.col("id") < 900, "burst").otherwise("quiet").alias("id"), F.lit(1).cast("bigint").alias("ts"), F.lit(1).alias("vc"),
    )
    local = scan._within_blocks(df, "id", "seq", "vc", "ts", ["sum"], 50)
    assert local.groupBy("__group", "__block").count().agg(F.max("count")).first()[0] == 50
    got = scan.running_stats(df, stats=["sum"], rows_per_block=50).where("id = 'burst'").orderBy("seq")
    assert [r.run_sum for r in got.collect()] == list(range(1, 901))


def test_fold_keeps_large_integers_beside_nulls(spark):
    from tideline.sources.generators import from_elements

    big = (1 << 60) + 1
    df = from_elements(spark, [("a", big, 1), ("a", None, None), ("a", big + 2, 3)], "id STRING, ts BIGINT, vc BIGINT")
    for split in (1 << 20, 1):
        got = sj.running_fold_custom_of(df, associative=True, rows_per_block=split).orderBy("seq").collect()
        assert [(r.ts, r.vc) for r in got] == [(big, 1), (None, 1), (big + 2, 4)]
