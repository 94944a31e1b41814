"""Small hand-worked inputs with their expected outputs."""

from __future__ import annotations

from pyspark.sql import functions as F
from tideline.operators import combine, distribution
from tideline.plans import feed_jobs, number_jobs, sensor_jobs
from tideline.sources.generators import from_elements


def test_project_filter_flat_map(spark):
    # s10 starts like s1, and time and level differ in every row, so that a mix-up shows.
    rows = [("s10", 20, 7), ("s2", 15, -3), ("s1", 40, 0), ("S1", 5, 9), ("s1", 35, 8)]
    mixed = from_elements(spark, rows, "id STRING, ts BIGINT, vc INT")
    assert [r.id for r in mixed.orderBy("seq").select("id").collect()] == ["s10", "s2", "s1", "S1", "s1"]
    assert [tuple(r)[1:] for r in sensor_jobs.filter_equals_of(mixed).orderBy("seq").collect()] == [("s1", 40, 0), ("s1", 35, 8)]
    flat = sensor_jobs.flat_map_conditional_of(mixed)
    assert [r.value for r in flat.orderBy("seq", "pos").collect()] == ["15", "-3", "0", "8"]


def test_split_by_filter_sends_negative_odds_nowhere(spark):
    lines = from_elements(spark, [("-3",), ("-2",), ("0",), ("1",), ("2",), ("x",)], "value STRING")
    got = sorted((r.value, r.branch) for r in number_jobs.split_by_filter_of(number_jobs.parse_routes(lines)["valid"]).collect())
    assert got == [("-2", "even"), ("0", "even"), ("1", "odd"), ("2", "even")]
    rejects = number_jobs.parse_routes(lines.select("seq", "value"))["reject"]
    assert [r.value for r in rejects.collect()] == ["x"]


def test_join_fixture(spark):
    left = from_elements(spark, [(7, "kelp"), (None, "lost"), (9, "reef"), (7, "dune")], "k BIGINT, a STRING")
    right = from_elements(spark, [(8, "high", 2), (7, "low", 4), (None, "lost", 1), (7, "low", 4), (7, None, 6)], "k BIGINT, b STRING, n INT")
    got = sorted((r.k, r.a, r.n, r.b) for r in feed_jobs.join_of(left, right, rows_per_cell=1).collect())
    assert got == [(7, a, n, b) for a in ("dune", "kelp") for n, b in ((4, "low"), (4, "low"), (6, None))]


def test_union_keeps_duplicates_and_checks_types(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "v INT")
    assert sorted(r.v for r in combine.union_all(a, a).collect()) == [1, 1, 2, 2, 3, 3]
    b = spark.createDataFrame([("1",)], "v STRING")
    try:
        combine.union_all(a, b)
        raise AssertionError("a mistyped input must be rejected")
    except TypeError:
        pass


def test_connect_labels_each_side(spark):
    nums = spark.createDataFrame([("40",), ("-7",), ("40",)], "value STRING")
    letters = spark.createDataFrame([("40",), ("tide",), ("",)], "value STRING")
    merged = combine.connect_map(
        nums,
        letters,
        lambda d: d.select(F.concat(F.lit(number_jobs.FROM_NUMBERS), "value").alias("value")),
        lambda d: d.select(F.concat(F.lit(number_jobs.FROM_LETTERS), "value").alias("value")),
    )
    got = sorted(r.value for r in merged.collect())
    assert got == sorted([f"{number_jobs.FROM_NUMBERS}{x}" for x in ("40", "-7", "40")] + [f"{number_jobs.FROM_LETTERS}{x}" for x in ("40", "tide", "")])


def test_add_one_per_task(spark):
    lines = from_elements(spark, [("1",), ("2",), ("3",), ("2147483647",)], "value STRING")
    assert sorted(r.value for r in number_jobs.rich_map_of(number_jobs.parse_routes(lines)["valid"]).collect()) == [2, 3, 4, 2147483648]


def test_custom_placement_by_value_modulo(spark):
    df = spark.range(0, 5).select(F.col("id").cast("int").alias("v"))
    placed = distribution.custom(df, 2, F.col("v"))
    got = sorted((r.part, r.v) for r in placed.collect())
    assert got == [(0, 0), (0, 2), (0, 4), (1, 1), (1, 3)]


def test_join_default_grid_engages_for_a_large_key(spark):
    """A key with 300,000 left rows is cut into a grid by default; every pair still appears once."""
    from tideline.operators.combine import join_hot_keys, keyed_inner_join

    left = spark.range(0, 300_000).select(F.lit(1).cast("bigint").alias("k"), F.col("id").alias("left_seq"))
    right = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 13)], "k BIGINT, right_seq BIGINT")
    assert [tuple(r) for r in join_hot_keys(left, right, "k").collect()] == [(1, 147, 1)]
    joined = keyed_inner_join(left, right, "k", left_salt="left_seq", right_salt="right_seq")
    got = joined.groupBy("left_seq", "right_seq").count()
    assert got.count() == 900_000 and got.where("count != 1").count() == 0
