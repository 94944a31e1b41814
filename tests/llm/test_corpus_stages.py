"""Stages of the corpus pipeline on small rows. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_near_copies_share_four_fifths_of_their_word_5_grams(spark):
    # The second text has another ending: 25 of 31 distinct 5-grams are common (81 %), and 26 of 32 4-grams (81 %).
    words = [f"w{i}" for i in range(32)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:29], "x", "y", "z"])), (3, " ".join(reversed(words)))]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_class(spark, docs, "").collect()) == [1, 3]


def test_a_text_stays_when_another_with_its_id_is_a_copy(spark):
    rows = [(1, "one two three four five six"), (2, "one two three four five six"), (2, "an other text with the same id")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    assert sorted(map(tuple, corpus_pipeline.one_of_each_class(spark, docs, "").collect())) == [rows[0], rows[2]]


def test_columns_of_any_name_stay_as_they_are(spark):
    rows = [(1, "one two three four five six", "own"), (2, "one two three four five six", "own")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, _text STRING")
    assert [tuple(r) for r in corpus_pipeline.one_of_each_class(spark, docs, "").collect()] == rows[:1]


def test_cutting_passages_keeps_genuine_characters(spark):
    # The passage starts and ends within characters that share bytes with those around it.
    shared = "é" + "passage that stands in both of these texts, word for word" + "ü"
    rows = [
        (1, f"x{shared}y"), (2, f"before � ũ{shared[1:-1]}ö after"), (3, "a � b"), (4, None), (5, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: rows[0][1], 2: "before �  after", 3: "a � b", 4: "", 5: ""}
