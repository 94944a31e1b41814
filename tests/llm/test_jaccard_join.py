"""Which pairs of sets the near-duplicate join looks at. All rows are made up for the tests."""

from __future__ import annotations

from tideline.llm import jaccard_join
from tideline.llm.storage import Scratch

SCHEMA = "gram long, at int, before long, key long, n long, component long, " + ", ".join(f"{w} long" for w in jaccard_join._PARITY)


def _pairs(spark, *places):
    """Candidates among sets of 2,000 shingles; each place is ``(key, gram, at, before)``."""
    rows = [(gram, at, before, key, 2000, key, *[0] * 8) for key, gram, at, before in places]
    return sorted(tuple(r) for r in jaccard_join._near(spark.createDataFrame(rows, SCHEMA), 85, None).collect())


def test_sets_that_first_meet_late_are_no_candidates(spark):
    assert _pairs(spark, (1, 7, 290, 50), (2, 7, 280, 60), (3, 7, 100, 70)) == []
    assert _pairs(spark, (1, 7, 100, 50), (2, 7, 150, 60)) == [(1, 2)]


def test_sets_meet_once_in_a_run_of_shared_shingles(spark):
    assert _pairs(spark, (1, 7, 0, 1), (2, 7, 3, 60)) == [(1, 2)]
    assert _pairs(spark, (1, 8, 1, 7), (2, 8, 4, 7)) == []


def test_texts_of_few_pairs_are_not_shuffled(spark):
    scratch = Scratch(spark, "jaccard-join-test")
    texts = ["a b c d e", "a b c d f", None, "", "g h i j"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, texts[1])], "doc_id long, text string")
    nodes = scratch.stored(spark.createDataFrame([(10, 0), (11, 1), (14, 4)], "key long, first long"))
    sets = jaccard_join._whole_sets(spark.createDataFrame([(10, 11)], "a long, b long"), docs, nodes, 4, scratch)
    assert sorted(len(r.grams) for r in sets.collect()) == [2, 2, 2]  # document 0 has two rows
    plan = sets._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_classes_are_the_same_with_and_without_broadcasts(spark):
    texts = [" ".join(f"w{i}" for i in range(start, start + 100)) for start in (0, 1, 2, 300, 301, 700)]
    rows = [*enumerate(texts), (9, texts[0]), (9, None), (None, texts[5]), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before, got = spark.conf.get(name), []
    for limit in (before, "-1"):
        spark.conf.set(name, limit)
        try:
            got.append(sorted((r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.jaccard_classes(docs).where("doc_id is not null").collect()))
        finally:
            spark.conf.set(name, before)
    assert got[0] == got[1]
    assert got[0] == [(0, 97, 0), (1, 97, 0), (2, 97, 0), (3, 97, 3), (3, 97, 3), (4, 97, 3), (5, 97, 5), (9, 0, 9), (9, 97, 0)]
