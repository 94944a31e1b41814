"""The language model learns from every training text. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm import text_likelihood
from tideline.llm.recurrent_model import STATE, RecurrentModel


def test_texts_beyond_any_fixed_number_are_learnt(spark):
    order = [r.id for r in spark.range(1560).orderBy(F.xxhash64("id"), "id").collect()]
    rows = [(i, "a b" if place < 1500 else "q r " * 1000) for place, i in enumerate(order)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(2)
    counts = text_likelihood.word_counts(docs)
    model = text_likelihood.fit(docs, counts)
    asked = spark.createDataFrame([(1, "a b " * 20), (2, "q r " * 20)], "doc_id BIGINT, text STRING")
    score = {r.doc_id: r.score for r in text_likelihood.score(asked, counts, model).collect()}
    assert score[2] > score[1]


def test_a_large_block_is_read_in_wide_steps():
    def widths(n):
        model, seen = RecurrentModel(64, 4), []
        model._slopes = lambda given, target, state: (seen.append(target.shape), ({}, state))[1]
        assert model.train([np.ones(n, np.int64)]) == n
        assert sum(steps * streams for steps, streams in seen) >= n
        return {streams for _, streams in seen}, len(seen)

    assert widths(50_000) == ({64}, 33)
    (width,), steps = widths(4_000_000)
    assert width == 512 and 300 <= steps < 400


def test_slopes_are_those_of_the_score():
    model, rng = RecurrentModel(64, 4), np.random.default_rng(2)
    texts = rng.integers(1, 68, 24)
    texts[[9, 23]] = 0
    for name in model.weights:
        model.weights[name] = rng.normal(0, 0.5, model.weights[name].shape).astype(np.float32)
    given = np.concatenate([[0], texts[:-1]])
    slopes, _ = model._slopes(given[:, None].astype(np.int16), texts[:, None].astype(np.int16), np.zeros((1, STATE), np.float32))
    for name, weight in model.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        start, found = weight[at], []
        for step in (0.01, -0.01):
            weight[at] = start + step
            found.append(-model.score(texts, np.array([0, 10, 24])).sum() / 24)
        weight[at] = start
        assert (found[0] - found[1]) / 0.02 == pytest.approx(slopes[name][at], rel=0.02)
