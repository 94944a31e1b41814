"""Log-probability of whole texts under a recurrent language model and a word-frequency model.

Words are counted over all training texts. The most frequent ones are symbols of
the recurrent model; the others form classes by their last two bytes, which
tell languages and kinds of text apart. Within such a class a word has its share
of the class's occurrences, less what the words seen once suggest is left for
words never seen.

The recurrent model is trained on all training texts. In each round every task
goes once over its own texts, from the same weights; the next round starts from
the average of what the tasks reached, weighted by their words.

The counts of frequent words go to every task. A text's other words are joined
with the table of all counts, which grows with the texts and never leaves it.

Null and empty texts consist of the end mark alone. Every row is scored by
itself, repeated ones alike. A row without an id is used for training.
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
from .recurrent_model import CLASS_WORDS, RecurrentModel
from .storage import stored

FREQUENT = 32 * CLASS_WORDS
"""Symbols for words of their own, the end mark included."""
RARE_CLASSES = 32
HELD = 1 << 18
"""Counts that every task holds; all others are joined."""
ROUNDS = 4
"""How often the recurrent model is trained on every text."""
RATE = 0.01
BULK = 4_000_000
"""Words that are scored, or trained on, together."""
SMOOTHING = 0.1

END = np.int64(0)
_LOW = np.uint64(RARE_CLASSES - 1)


def _ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text's words and its end mark, and the bounds of each text's own.

    A word's lowest bits are its class: a hash of its last two bytes.
    """
    word = tokens.words(data, offsets)
    tail = np.maximum(word.end - 2, word.start)
    last = tokens.SPACED[data[tail]] * np.uint64(3) + tokens.SPACED[data[word.end - 1]]
    ids = (word.hash & ~_LOW) | (tokens.mix(last) & _LOW)
    ids[ids == 0] = np.uint64(RARE_CLASSES)
    at = word.bounds[1:]
    return np.insert(ids.view(np.int64), at, END), word.bounds + np.arange(len(word.bounds))


def word_counts(docs: DataFrame) -> DataFrame:
    """``id`` and ``n`` of every word and of the end mark, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

        def merged() -> tuple[np.ndarray, np.ndarray]:
            own, at = np.unique(np.concatenate(ids), return_inverse=True)
            return own, np.bincount(at, np.concatenate(n), len(own)).astype(np.int64)

        for batch in batches:
            for _, data, offsets in tokens.chunks(batch, "text"):
                own, count = np.unique(_ids(data, offsets)[0], return_counts=True)
                ids.append(own)
                n.append(count)
                if sum(map(len, ids)) > 3_000_000:
                    own, count = merged()
                    ids, n = [own], [count]
                    if len(own) > 1_500_000:
                        yield pa.record_batch([pa.array(own), pa.array(count)], ["id", "n"])
                        ids, n = [own[:0]], [count[:0]]
        own, count = merged()
        yield pa.record_batch([pa.array(own), pa.array(count)], ["id", "n"])

    return docs.select("text").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


class Model(NamedTuple):
    network: RecurrentModel
    id: np.ndarray
    count: np.ndarray
    symbol: np.ndarray
    total: int
    distinct: int
    mass: np.ndarray
    """Occurrences of the words in each class of rare words."""
    unseen: np.ndarray
    """Share of each such class that is left for words never seen."""

    def symbols(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's symbol, and its count or -1 where it has to be joined."""
        at = np.minimum(np.searchsorted(self.id, ids), max(len(self.id) - 1, 0))
        known = self.id[at] == ids if len(self.id) else np.zeros(len(ids), bool)
        rare = FREQUENT + (ids & (RARE_CLASSES - 1))
        if not len(self.id):
            return np.where(ids == END, 0, rare), np.full(len(ids), -1)
        return np.where(known & (self.symbol[at] >= 0), self.symbol[at], rare), np.where(known, self.count[at], -1)


def fit(docs: DataFrame, counts: DataFrame) -> Model:
    """The model from training ``docs`` and their ``counts``."""
    top = counts.orderBy(F.col("id") != int(END), F.desc("n"), "id").limit(HELD).toPandas()
    ids, n = top.id.to_numpy(np.int64), top.n.to_numpy(np.int64)
    symbol = np.where(np.arange(len(ids)) < FREQUENT, np.arange(len(ids)), -1)
    if len(ids) and ids[0] != END:
        symbol = np.where(symbol >= 0, symbol + 1, -1) % FREQUENT
    sums = counts.groupBy(F.col("id").bitwiseAND(RARE_CLASSES - 1).alias("kind")).agg(
        F.sum("n").alias("n"), F.sum((F.col("n") == 1).cast("long")).alias("once"), F.count(F.lit(1)).alias("words")
    ).toPandas()
    mass, once = np.zeros(RARE_CLASSES), np.zeros(RARE_CLASSES)
    mass[sums.kind], once[sums.kind] = sums.n, sums.once
    own = symbol >= 0
    mass -= np.bincount(ids[own] & (RARE_CLASSES - 1), n[own], RARE_CLASSES)
    once -= np.bincount(ids[own & (n == 1)] & (RARE_CLASSES - 1), minlength=RARE_CLASSES)
    order = np.argsort(ids)
    network = RecurrentModel(FREQUENT, RARE_CLASSES)
    model = Model(network, ids[order], n[order], symbol[order], int(sums.n.sum()), int(sums.words.sum()), mass, (once + 0.5) / (mass + 1))
    _train(stored(_symbols(docs, model), "text-symbols"), network)
    return model


def _symbols(docs: DataFrame, model: Model) -> DataFrame:
    """The symbols of every text, as 16-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in tokens.chunks(batch, "text"):
                ids, bounds = _ids(data, offsets)
                ends, symbols = (2 * bounds).astype(np.int32), model.symbols(ids)[0].astype(np.int16)
                yield pa.record_batch([pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(symbols)])], ["symbols"])

    return docs.select("text").mapInArrow(run, "symbols binary")


def _train(symbols: DataFrame, network: RecurrentModel) -> None:
    """Fit ``network`` to all texts, in rounds."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(np.frombuffer(text.as_buffer(), np.int16))
                size += len(held[-1])
                if size >= BULK:
                    yield np.concatenate(held).astype(np.int64)
                    held, size = [], 0
        if held:
            yield np.concatenate(held).astype(np.int64)

    for turn in range(ROUNDS):

        def run(batches: Iterator[pa.RecordBatch], rate: float = RATE / (1 + turn)) -> Iterator[pa.RecordBatch]:
            n = network.train(blocks(batches), rate)
            if n:
                weights = np.concatenate([w.ravel() for w in network.weights.values()]).astype(np.float64)
                yield pa.record_batch([pa.array(np.arange(len(weights))), pa.array(weights * n), pa.array(np.full(len(weights), n))], ["at", "weight", "n"])

        reached = symbols.mapInArrow(run, "at long, weight double, n long").groupBy("at").agg((F.sum("weight") / F.sum("n")).alias("weight"))
        reached = reached.toArrow()
        if not reached.num_rows:
            return
        weights = np.empty(reached.num_rows, np.float32)
        weights[reached.column("at").to_numpy()] = reached.column("weight").to_numpy()
        for name, old in network.weights.items():
            network.weights[name], weights = weights[: old.size].reshape(old.shape), weights[old.size :]


def _within_class(count: Column, kind: Column, model: Model) -> Column:
    """Log-probability, to base 10, of a rare word within its class."""
    seen = F.array(*(F.lit(float(x)) for x in np.log10(np.maximum(1 - model.unseen, 1e-9)) - np.log10(np.maximum(model.mass, 1))))
    unseen = F.array(*(F.lit(float(x)) for x in np.log10(model.unseen)))
    return F.when(count > 0, F.log10(count) + F.get(seen, kind)).otherwise(F.get(unseen, kind))


def score(docs: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for ``text``."""
    whole = np.log10(model.total + SMOOTHING * (model.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, size = [], [], 0
        for batch in batches:
            for own, data, offsets in tokens.chunks(batch, "text"):
                ids, bounds = _ids(data, offsets)
                rows.append(own.select(["row", "doc_id"]))
                held.append((ids, np.diff(bounds)))
                size += len(ids)
                if size >= BULK:
                    yield scored(rows, held)
                    rows, held, size = [], [], 0
        if rows:
            yield scored(rows, held)

    def scored(rows: list[pa.RecordBatch], held: list) -> pa.RecordBatch:
        ids, size = (np.concatenate(c) for c in zip(*held))
        bounds = np.concatenate([[0], np.cumsum(size)])
        symbol, count = model.symbols(ids)
        found = model.network.score(symbol, bounds) / np.log(10)
        text = np.repeat(np.arange(len(size)), size)
        known = count >= 0
        base = np.where(known, np.log10(np.maximum(count, 0) + SMOOTHING) - whole, 0.0)
        kind = ids & (RARE_CLASSES - 1)
        share = np.log10((1 - model.unseen)[kind] * np.maximum(count, 1) / np.maximum(model.mass[kind], 1))
        found += np.bincount(text, np.where(known & (symbol >= FREQUENT), share, 0.0), len(size))
        other = np.flatnonzero(~known)
        table = pa.Table.from_batches(rows).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [table.column(0).chunk(0), table.column(1).chunk(0), pa.array(size), pa.array(np.bincount(text, known, len(size)).astype(np.int64)),
             pa.array(np.bincount(text, base, len(size))), pa.array(found), tokens.lists(ids[other], np.searchsorted(text[other], np.arange(len(size) + 1)))],
            ["row", "doc_id", "n_tokens", "known", "base", "found", "others"],
        )

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    part = stored(
        numbered.mapInArrow(run, "row long, doc_id long, n_tokens long, known long, base double, found double, others array<long>"),
        "text-likelihood",
    )
    n = F.coalesce("n", F.lit(0))
    kind = F.col("id").bitwiseAND(RARE_CLASSES - 1).cast("int")
    rest = (
        part.select("row", F.explode("others").alias("id")).join(counts, "id", "left").groupBy("row")
        .agg(
            F.sum((n > 0).cast("long")).alias("more_known"),
            F.sum(F.log10(n + SMOOTHING) - float(whole)).alias("more_base"),
            F.sum(_within_class(n, kind, model)).alias("more_found"),
        )
    )
    return part.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("found") + F.coalesce("more_found", F.lit(0.0))).alias("score"),
    )


def documents_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probabilities of every document; one in ten is kept from training."""
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    training = docs.where(~held_out)
    counts = stored(word_counts(training), "word-counts")
    scores = score(docs, counts, fit(training, counts))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
