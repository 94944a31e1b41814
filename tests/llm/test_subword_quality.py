"""Text quality: features against a plain count, odd input, and accuracy on texts kept from training.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import data_root
from tideline.llm import subword_quality as quality

GOOD = ["the boat leaves at nine from the north pier", "water rose slowly after the rain", "we met the harbour master today"]
POOR = ["BUY!! NOW!! CHEAP!! BOATS!!", "go go go go go go", "win### cash### fast###"]


def rows(spark, texts, ddl="doc_id long, text string"):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], ddl)


def test_features_equal_a_plain_count():
    texts = ["Déjà vu vu", "", "ab  abcde\tab", "abcde"]
    data = "".join(texts).encode()
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    f = quality.features(np.frombuffer(data, np.uint8), offsets)

    def plain(text):
        words = text.encode().split()
        grams = sum(max(len(w) - n + 1, 0) for w in words for n in quality.NGRAMS)
        return len(words) + grams + max(len(words) - 1, 0)

    assert f.count.tolist() == [plain(t) for t in texts]
    sizes = Counter(f.part_of.tolist())
    for i, text in enumerate(texts):
        assert sum(sizes[w] for w in f.word[f.row == i].tolist()) + (f.pair_row == i).sum() == plain(text)
    # Equal words have equal features, whatever text they stand in.
    assert f.word[f.row == 3][0] in f.word[f.row == 2]


def test_doubled_words_are_one_feature():
    data = np.frombuffer(b"to toon on", np.uint8)
    f = quality.features(data, np.array([0, 5, 10]))
    assert len(f.pair) == 2 and f.pair[0] == f.pair[1]


@pytest.fixture(scope="module")
def model(spark):
    texts = [(t, 1) for t in GOOD * 20] + [(t, 0) for t in POOR * 20]
    return quality.fit(spark.createDataFrame(texts, "text string, good int"))


def test_odd_rows(spark, model):
    texts = [GOOD[0], GOOD[0], POOR[0], None, "", "x" * 300_000, ("fine words here " * 40_000)]
    docs = rows(spark, texts).withColumn("score", F.lit("clash")).withColumn("good", F.lit(None).cast("string"))
    docs = docs.unionByName(docs.where("doc_id = 0"))
    got = quality.score(docs, model).orderBy("doc_id").collect()
    score = {r.doc_id: r.score for r in got}
    assert len(got) == len(texts) + 1
    assert score[0] == score[1] > 0.9 > 0.1 > score[2]
    assert score[3] == score[4]
    assert all(0 <= s <= 1 for s in score.values())


def test_empty_tables_and_one_kind_of_label(spark):
    nothing = spark.createDataFrame([], "text string, good int")
    model = quality.fit(nothing)
    assert quality.score(rows(spark, []), model).count() == 0
    assert quality.score(rows(spark, GOOD), model).select("score").distinct().collect()[0][0] == 0.5
    only_good = quality.fit(spark.createDataFrame([(t, 1) for t in GOOD], "text string, good int"))
    assert quality.score(rows(spark, GOOD), only_good).first().score > 0.8


def test_texts_kept_from_training(spark):
    base = os.path.join(data_root(), "sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    kept = quality.documents_scored(spark, base).where("held_out").join(labels, "doc_id").toPandas()
    assert (kept.predicted == kept.quality).mean() > 0.95
    poor, good = (kept.score[kept.quality == y] for y in (0, 1))
    assert poor.max() < good.quantile(0.05)
