"""Hard negatives against comparing each anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm import hard_negatives as mining

DDL = "vec_id long, embedding array<float>, label int"


def table(spark, vectors, labels):
    return spark.createDataFrame([(i, [float(x) for x in v], int(y)) for i, (v, y) in enumerate(zip(vectors, labels))], DDL)


def plain(vectors, labels, anchors, positives=5, negatives=5, percent=80):
    whole = np.floor(256 * np.asarray(vectors, np.float32).astype(float)).astype(int)
    ids, out = np.arange(len(whole)), set()
    for a in anchors:
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:positives]:
            low, high = percent * score[p], 100 * score[p]
            found = [i for i in order if labels[i] != labels[a] and low <= 100 * score[i] <= high][:negatives]
            out |= {(a, int(p), r + 1, int(n), int(score[p]), int(score[n])) for r, n in enumerate(found)}
    return out


@pytest.mark.parametrize("gathered", [False, True])
def test_equals_comparing_all(spark, monkeypatch, gathered):
    # Small blocks and slices, so that results are merged from many.
    monkeypatch.setattr(mining, "ASKS", 20)
    monkeypatch.setattr(mining, "SLICE", 150)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 8)) * 0.3
    if gathered:
        vectors = vectors * 0.1 + rng.normal(size=(6, 8))[rng.integers(0, 6, 900)]
    vectors[300:600] = vectors[5]
    labels = rng.integers(0, 3, 900)
    got = [tuple(r) for r in mining.hard_negatives(table(spark, vectors, labels), F.col("vec_id") % 30 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(vectors, labels, range(0, 900, 30))


def test_walk_ends_early_on_gathered_vectors():
    rng = np.random.default_rng(2)
    groups = rng.normal(size=(20, 16))
    vectors = np.floor(256 * (groups[rng.integers(0, 20, 8_000)] + rng.normal(size=(8_000, 16)) * 0.05))
    centre = groups[3] / np.linalg.norm(groups[3])
    members = np.floor(256 * (groups[3] + rng.normal(size=(10, 16)) * 0.05))
    n, ids = len(members), np.arange(8_000)
    asks = mining.Asks(members, np.arange(n) - n, np.zeros(n, int), np.full(n, True), np.full(n, -(2**62)), np.full(n, 2**62), 5)
    found, products = mining.walk(asks, vectors, ids, np.zeros(8_000, int), centre)
    assert products < 0.5 * n * len(vectors)
    for (at, score), own in zip(found, members):
        assert score.tolist() == sorted((vectors @ own).astype(int).tolist(), reverse=True)[:5]


def test_odd_rows(spark):
    good = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.85, 0.2], 2), (3, [0.0, 0.0], 2), (4, [-1.0, 0.0], 1)]
    odd = [
        (5, None, 1), (6, [1.0, None], 1), (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 2),
        (9, [1.0, 0.0], None), (None, [1.0, 0.0], 2), (10, [1.0, 0.0, 5.0], 2), (11, [], 2),
    ]
    rows = spark.createDataFrame(good + odd, DDL).withColumn("score", F.lit("clash")).withColumn("id", F.lit("clash"))
    got = [tuple(r) for r in mining.hard_negatives(rows, F.col("vec_id") == 0).collect()]
    assert got == [(0, 1, 1, 2, 230 * 256, 217 * 256)]


def test_empty_table_and_no_anchors(spark):
    assert mining.hard_negatives(spark.createDataFrame([], DDL), F.col("vec_id") == 0).count() == 0
    rows = spark.createDataFrame([(1, [1.0], 1)], DDL)
    assert mining.hard_negatives(rows, F.lit(None).cast("boolean")).count() == 0
    assert mining.hard_negatives(rows, F.col("vec_id") == 1).count() == 0
