"""Plan properties that keep the jobs efficient on large inputs, read from the physical plans."""

from __future__ import annotations

import re

from tideline.plans import feed_jobs, sensor_jobs, text_jobs, text_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", text)


def test_filter_and_projection_reach_the_scan(spark, sf_dir):
    text = plan(sensor_jobs.filter_equals(spark, sf_dir))
    assert "DataFilters: [isnotnull(id" in text and "(id#" in text and "= s1)" in text
    text = plan(sensor_jobs.group_sum(spark, sf_dir))
    assert read_schemas(text) == ["struct<id:string,vc:int>"]


def test_grouped_sums_and_word_counts_combine_map_side(spark, sf_dir):
    assert "partial_sum" in plan(sensor_jobs.group_sum(spark, sf_dir))
    lines = text_jobs.text_lines(spark, sf_dir)
    from tideline.operators.aggregate import word_count

    assert "partial_count" in plan(word_count(lines))


def test_running_scan_stays_in_the_jvm_and_spreads_each_sensor(spark, sf_dir):
    text = plan(sensor_jobs.running_stats(spark, sf_dir))
    for python_step in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_step not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert re.search(r"hashpartitioning\(__group#\d+, __block#\d+", text)


def test_join_has_no_cartesian_step(spark, sf_dir):
    text = plan(feed_jobs.keyed_inner_join_job(spark, sf_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_user_function_gives_its_rows_in_batches(spark, sf_dir):
    text = plan(text_tables.flat_map_custom(spark, sf_dir))
    assert "MapInArrow" in text and "UDTF" not in text  # a table function's rows travel apart for each line
