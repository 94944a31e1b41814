"""From raw documents to packed training sequences, in four stages.

Each stage takes what the one before it kept. Its result is written as Parquet
under ``spark.checkpoint.dir`` and read again, so a lost executor costs no more
than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import byte_pairs, jaccard_join, packing, repeated_passages, toxicity
from tideline.llm.storage import stored
from tideline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model fitted on the labelled ones."""
    model = toxicity.fit(toxicity.training_rows(docs, read_table(spark, base_dir, "labels")))
    return toxicity.clean(docs, model)


def one_of_each_class(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents with alike word 5-grams, the one with the smallest id; rows repeated whole stay once.

    Null texts, and texts without words, are like no other.
    """
    classes = jaccard_join.jaccard_classes(docs, k=5, percent=80)
    # Rows may share an id and differ in text.
    key = max(docs.columns, key=len) + "_hash"  # a name that no column has
    later = classes.where("component_id < doc_id").select("doc_id", F.col("text_hash").alias(key)).distinct()
    kept = docs.withColumn(key, F.xxhash64("text")).join(later, ["doc_id", key], "left_anti")
    return kept.dropDuplicates(["doc_id", key]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has; characters cut in half go as well. A null text becomes empty."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = repeated_passages.without_repeats(docs, carry=others, whole_characters=True)
    text = F.col("kept").cast("string")
    columns = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.select([columns.get(c, F.col(f"carried.{c}")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of several lengths that hold all documents."""
    return packing.packed(docs, byte_pairs.given_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
