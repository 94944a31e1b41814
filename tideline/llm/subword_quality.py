"""Quality of texts by averaged vectors of hashed words, word pairs and character n-grams.

Each feature is hashed to one of a fixed number of learned vectors. A text is the
average of its features' vectors, and a softmax over that average tells good from
poor texts. Vectors and softmax are learned together by stochastic gradient
descent: in each round, every shard of the labelled texts starts from the same
weights, and the weights that the shards end with are averaged. The weights have
a fixed size, so nothing that passes the Spark driver grows with the corpus.

Two equal words in a row are one feature whatever the word. Case and punctuation count, since they tell much about quality. The texts are the
only input of a score. Null and empty texts have no features and get the share of
good texts among the labelled ones. Equal texts score alike; a repeated label
counts each time. Without labels of both kinds, every text gets that share.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.tables import read_table

from . import tokens
from .storage import Scratch
from .toxicity import held_out

TRAINING_ROWS = 20_000
"""Labelled texts that the model is fitted on, at most; chosen by a hash of their ids."""
SHARD_ROWS = 2_500
ROUNDS = 20
"""At most; training ends once the mean loss of a round is below ``LOSS``."""
LOSS = 0.01
FEATURES = 1 << 16
WIDTH = 8
NGRAMS = (3, 4)
"""Lengths of the character n-grams, in bytes."""
STEP_BYTES = 16_000
"""Text that one step of the descent takes."""
RATE = 1.0
VECTOR_RATE = 300.0
"""Larger, since each vector gets only its share of a text's average."""

_WORDS = tokens.EXACT.copy()
_WORDS[tokens.SPACED == 0] = 0
_PAIR = np.uint64(0x9FB21C651E98DF25)


class Model(NamedTuple):
    """``vectors`` of the features, and the softmax: ``output`` weights and ``bias`` of the two classes."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class Features(NamedTuple):
    """The features of some texts, with those of each different word listed once.

    ``part`` holds the features of word ``part_of``; ``word`` is the word at each
    place of the texts and ``row`` its text; ``pair`` and ``pair_row`` are the word
    pairs; ``count`` is the number of features of each text.
    """

    part: np.ndarray
    part_of: np.ndarray
    word: np.ndarray
    row: np.ndarray
    pair: np.ndarray
    pair_row: np.ndarray
    count: np.ndarray


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (tokens.mix(hashes) % np.uint64(FEATURES)).astype(np.int64)


def features(data: np.ndarray, offsets: np.ndarray) -> Features:
    found = tokens.words(data, offsets, _WORDS)
    kinds, first, word = np.unique(found.hash, return_index=True, return_inverse=True)
    start, size = found.start[first], (found.end - found.start)[first]
    parts, owners = [_slot(kinds)], [np.arange(len(kinds))]
    for n in NGRAMS:
        count = np.maximum(size - n + 1, 0)
        owner = np.repeat(np.arange(len(kinds)), count)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + start[owner]
        parts.append(_slot(tokens.spans(data, at, at + n)))
        owners.append(owner)
    part, part_of = np.concatenate(parts), np.concatenate(owners)
    texts = len(offsets) - 1
    row = np.repeat(np.arange(texts), np.diff(found.bounds))
    follows = np.flatnonzero(row[1:] == row[:-1])
    before, after = found.hash[follows], found.hash[follows + 1]
    pair = _slot(np.where(before == after, _PAIR, before * _PAIR + after))
    each = np.bincount(part_of, minlength=len(kinds))
    count = np.bincount(row, each[word], texts) + np.bincount(row[follows], minlength=texts)
    return Features(part, part_of, word, row, pair, row[follows], count)


def _sums(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``values`` summed by ``at``."""
    return np.stack([np.bincount(at, column, size) for column in values.T], axis=1)


def _chances(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _descend(model: Model, f: Features, good: np.ndarray) -> float:
    """One step on some texts, in place. Returns the summed loss before it."""
    texts, kinds = len(good), int(f.part_of.max(initial=-1)) + 1
    n = np.maximum(f.count, 1)[:, None]
    words = _sums(model.vectors[f.part], f.part_of, kinds)
    mean = (_sums(words[f.word], f.row, texts) + _sums(model.vectors[f.pair], f.pair_row, texts)) / n
    off = _chances(mean @ model.output + model.bias)
    loss = -np.log(np.maximum(off[np.arange(texts), good], 1e-12)).sum()
    off[np.arange(texts), good] -= 1
    off /= texts
    pull = off @ model.output.T / n
    np.subtract.at(model.vectors, f.part, VECTOR_RATE * _sums(pull[f.row], f.word, kinds)[f.part_of])
    np.subtract.at(model.vectors, f.pair, VECTOR_RATE * pull[f.pair_row])
    model.output[:] -= RATE * mean.T @ off
    model.bias[:] -= RATE * off.sum(axis=0)
    return float(loss)


def _train(model: Model):
    """The weights after one pass over a shard, as one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*(w.astype(np.float64) for w in model))
        seen, loss = 0, 0.0
        for batch in batches:
            for rows, data, offsets in tokens.chunks(batch, "text", STEP_BYTES):
                loss += _descend(own, features(data, offsets), rows.column("good").to_numpy())
                seen += rows.num_rows
        if seen:
            weights = np.concatenate([w.ravel() for w in own]).astype(np.float32)
            yield pa.record_batch([pa.array([seen]), pa.array([loss]), pa.array([weights.tobytes()])], ["seen", "loss", "weights"])

    return run


def _unpacked(flat: np.ndarray) -> Model:
    vectors, output, bias = np.split(flat, [FEATURES * WIDTH, FEATURES * WIDTH + WIDTH * 2])
    return Model(vectors.reshape(FEATURES, WIDTH), output.reshape(WIDTH, 2), bias)


def fit(labelled: DataFrame) -> Model:
    """The model from ``text`` and ``good`` (0 or 1) of a bounded table."""
    scratch = Scratch(labelled.sparkSession, "quality-training")
    try:
        shard = F.xxhash64("text", "good")
        held = scratch.stored(labelled.select("text", F.col("good").cast("long").alias("good"), shard.alias("order")))
        rows, good = held.agg(F.count("good"), F.sum("good")).first()
        share = ((good or 0) + 0.5) / (rows + 1)
        start = np.random.default_rng(0).uniform(-1 / WIDTH, 1 / WIDTH, (FEATURES, WIDTH)).astype(np.float32)
        model = Model(start, np.zeros((WIDTH, 2), np.float32), np.log(np.array([1 - share, share], np.float32)))
        if not rows or good in (0, rows):
            return model
        shards = -(-rows // SHARD_ROWS)
        dealt = held.withColumn("shard", F.pmod("order", F.lit(shards)))
        for turn in range(ROUNDS):
            # Another order in every round, the same after a lost executor.
            mixed = dealt.repartition(shards, "shard").sortWithinPartitions(F.xxhash64("order", F.lit(turn)), "text")
            ends = mixed.select("text", "good").mapInArrow(_train(model), "seen long, loss double, weights binary").collect()
            total = sum(r.seen for r in ends)
            model = _unpacked(sum(np.frombuffer(r.weights, np.float32) * np.float32(r.seen / total) for r in ends))
            if sum(r.loss for r in ends) < LOSS * total:
                break
        return model._replace(bias=model.bias - model.bias.mean())
    finally:
        scratch.discard()


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the chance (0 to 1) that the text is good, for every row."""
    # A softmax of two classes needs only their difference, which each feature adds to by itself.
    lean = model.vectors.astype(np.float64) @ (model.output[:, 1] - model.output[:, 0])
    base = float(model.bias[1] - model.bias[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in tokens.chunks(batch, "text"):
                f = features(data, offsets)
                words = np.bincount(f.part_of, lean[f.part])
                total = np.bincount(f.row, words[f.word], rows.num_rows) + np.bincount(f.pair_row, lean[f.pair], rows.num_rows)
                chance = 1 / (1 + np.exp(-(total / np.maximum(f.count, 1) + base)))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(chance)], ["doc_id", "score"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def training_rows(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``good`` of at most ``rows`` labelled documents among those that ``usable`` marks."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & usable)
    chosen = known.select("doc_id", F.col("quality").alias("good")).orderBy(F.xxhash64("doc_id"), "good").limit(rows)
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "good")


def documents_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, with a model of the labelled ones outside the held-out fold."""
    docs = read_table(spark, base_dir, "documents")
    kept_back = held_out(F.col("doc_id"), 5)
    model = fit(training_rows(docs, read_table(spark, base_dir, "labels"), ~kept_back))
    return score(docs, model).select(
        "doc_id", kept_back.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
