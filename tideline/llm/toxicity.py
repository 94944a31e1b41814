"""Toxic passages by maximum-scoring segments over the log-odds of words.

Words, and their first four to six bytes for languages that inflect them, get
the log-odds of standing in a toxic text, smoothed by a Dirichlet prior that
follows their frequency in all labelled texts. Words without such evidence
count slightly against it. One pass over a text finds every maximal segment of
positive sum. How high a segment scores by chance in a clean text of that
length follows an extreme-value law; the excess over it, summed over the
significant segments, is turned into a probability with the labelled texts.

A word in many copies of one text is no evidence about the word, so words are
counted by the different words that precede them.

The texts are the only input of a score. Null and empty texts have no passages
and the lowest score. Repeated rows are scored alike; a repeated label counts
each time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.tables import read_table

from . import tokens

TRAINING_ROWS = 20_000
"""Labelled texts that the model is fitted on, at most; chosen by a hash of their ids."""
UNITS = 50_000
"""Words and stems that the model keeps, those of the strongest evidence."""
STEMS = (4, 5, 6)
PRIOR = 10.0
"""Weight of the Dirichlet prior for a word of average frequency, in occurrences."""
LEAST_Z = 4.0
FAVOUR_CLEAN = 0.05
"""What a word without evidence takes from a segment."""


class Model(NamedTuple):
    unit: np.ndarray
    score: np.ndarray
    decay: float
    slope: float
    offset: float


def _units(data: np.ndarray, word: tokens.Words) -> np.ndarray:
    """Hashes of each word and its stems, one row per word."""
    size = word.end - word.start
    stems = [tokens.spans(data, word.start, word.start + np.minimum(size, k), tokens.LETTERS) + np.uint64(k) for k in STEMS]
    return np.stack([word.hash, *stems], axis=1)


def _texts(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for rows, data, offsets in tokens.chunks(batch, "text"):
            yield rows, data, offsets, tokens.words(data, offsets, tokens.LETTERS)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each unit in clean and in toxic texts."""
    for rows, data, _, word in _texts(batches):
        toxic = np.repeat(rows.column(1).to_numpy(), np.diff(word.bounds))
        unit, at = np.unique(_units(data, word), return_inverse=True)
        at = at.reshape(len(toxic), -1)
        n = [np.bincount(at[toxic == y].ravel(), minlength=len(unit)) for y in (0, 1)]
        yield pa.record_batch([pa.array(unit.view(np.int64)), *map(pa.array, n)], ["unit", "clean", "toxic"])


def _contexts(known: np.ndarray):
    """The different words before each known unit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, _, word in _texts(batches):
            toxic = np.repeat(rows.column(1).to_numpy(), np.diff(word.bounds))
            before = np.concatenate([np.zeros(1, np.uint64), word.hash[:-1]])[: len(word.hash)]
            before[word.bounds[:-1][np.diff(word.bounds) > 0]] = 0
            unit = _units(data, word)
            at, level = np.nonzero(np.isin(unit, known))
            found = np.unique(np.stack([unit[at, level], before[at], toxic[at].astype(np.uint64)]), axis=1).view(np.int64)
            yield pa.record_batch([pa.array(x) for x in found], ["unit", "before", "toxic"])

    return run


def _log_odds(clean: Column, toxic: Column, all_clean: float, all_toxic: float) -> tuple[Column, Column]:
    """Log-odds ratio with a prior in proportion to the unit's overall frequency, and its standard score."""
    share = (clean + toxic) / (all_clean + all_toxic)
    prior = PRIOR * (share / (share + 1e-5)) + 0.05
    in_toxic = toxic + prior * all_toxic / (all_clean + all_toxic)
    in_clean = clean + prior * all_clean / (all_clean + all_toxic)
    odds = F.log(in_toxic / all_toxic) - F.log(in_clean / all_clean)
    return odds, odds / F.sqrt(1 / in_toxic + 1 / in_clean)


def _decay(score: np.ndarray, chance: np.ndarray) -> float:
    """How fast the chance of a segment in a clean text falls with its score: the root of E[exp(decay * score)] = 1."""
    low, high = 1e-6, 20.0
    rest = max(0.0, 1 - chance.sum())
    for _ in range(60):
        middle = (low + high) / 2
        total = float(np.sum(chance * np.exp(np.minimum(middle * score, 500)))) + rest * math.exp(-middle * FAVOUR_CLEAN)
        low, high = (middle, high) if total < 1 else (low, middle)
    return low


def segments(at: np.ndarray, score: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as first and last word and sum.

    ``at`` and ``score`` are the words that speak for toxicity; every other
    word between them takes ``FAVOUR_CLEAN``. Each candidate joins the last one
    before it that began lower and ended lower. Each keeps the place of the last
    one that began lower, so no candidate is passed over twice and the pass is linear.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, None
    for i, s in zip(at.tolist(), score.tolist()):
        total -= FAVOUR_CLEAN * (i - last - 1) if last is not None else 0.0
        first, low, high, lower = i, total, total + s, len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                break
            joined = lower
            first, _, low, _, lower = found[joined]
            del found[joined:]
        found.append((first, i, low, high, lower))
        total, last = total + s, i
    return [(first, end, high - low) for first, end, low, high, _ in found]


def _evidence(model: Model, data: np.ndarray, offsets: np.ndarray, word: tokens.Words) -> tuple[np.ndarray, list]:
    """Per text: the summed excess of its segments over chance, and the segments as byte ranges."""
    best = np.zeros(len(word.hash))
    if len(model.unit) and len(word.hash):
        unit = _units(data, word)
        at = np.minimum(np.searchsorted(model.unit, unit), len(model.unit) - 1)
        best = np.where(model.unit[at] == unit, model.score[at], 0.0).max(axis=1)
    hits = np.flatnonzero(best)
    bounds = np.searchsorted(hits, word.bounds)
    excess, passages = np.zeros(len(offsets) - 1), [[] for _ in offsets[1:]]
    for i in np.flatnonzero(np.diff(bounds)):
        own = hits[bounds[i] : bounds[i + 1]]
        chance = math.log(word.bounds[i + 1] - word.bounds[i]) / model.decay
        found = [x for x in segments(own, best[own]) if x[2] > chance]
        excess[i] = model.decay * sum(s - chance for _, _, s in found)
        passages[i] = [{"start": int(word.start[x] - offsets[i]), "end": int(word.end[y] - offsets[i]), "score": s} for x, y, s in found]
    return excess, passages


def _seen(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets, word in _texts(batches):
            excess, passages = _evidence(model, data, offsets, word)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(excess), pa.array(passages, pa.list_(_PASSAGE))], ["row", "excess", "passages"]
            )

    return run


_PASSAGE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from excess to label, lightly held to zero."""
    design = np.stack([np.log1p(x), np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), design.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def fit(labelled: DataFrame) -> Model:
    """The model from ``text`` and ``toxic`` (0 or 1) of a bounded table."""
    counts = labelled.select("text", "toxic").mapInArrow(_counts, "unit long, clean long, toxic long").groupBy("unit")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    words = labelled.groupBy("toxic").agg(F.sum(F.size(F.split("text", r"\s+"))).alias("n")).collect()
    n = {0: 1.0, 1: 1.0} | {r.toxic: float(r.n or 1) for r in words}
    odds, z = _log_odds(F.col("clean"), F.col("toxic"), n[0], n[1])
    top = counts.where((odds > 0.7) & (z > LEAST_Z)).orderBy(z.desc(), "unit").limit(UNITS).select("unit").toPandas()
    known = np.sort(top.unit.to_numpy(np.int64).view(np.uint64))
    pairs = labelled.select("text", "toxic").mapInArrow(_contexts(known), "unit long, before long, toxic long").distinct()
    pairs = pairs.groupBy("unit").agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic"))
    odds, z = _log_odds(F.col("clean"), F.col("toxic"), n[0], n[1])
    units = pairs.where((odds > 0.7) & (z > LEAST_Z)).select("unit", "clean", odds.alias("odds")).toPandas()
    unit = units.unit.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(unit)
    score = units.odds.to_numpy(float)
    decay = _decay(score, (units.clean.to_numpy(float) + 0.5) / n[0])
    model = Model(unit[order], score[order], decay, 1.0, 0.0)
    seen = labelled.select(F.col("toxic").cast("long").alias("row"), "text").mapInArrow(_seen(model), _EVIDENCE).select("row", "excess").toPandas()
    slope, offset = _calibrated(seen.excess.to_numpy(float), seen.row.to_numpy(float)) if len(seen) else (1.0, -3.0)
    return model._replace(slope=slope, offset=offset)


_EVIDENCE = "row long, excess double, passages array<struct<start: long, end: long, score: double>>"


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``passages`` (byte ranges with their scores) for every row."""
    rows = docs.select(F.col(doc_id).cast("long").alias("row"), F.col(text).cast("string").alias("text"))
    chance = 1 / (1 + F.exp(-(model.slope * F.log1p("excess") + model.offset)))
    return rows.mapInArrow(_seen(model), _EVIDENCE).select(F.col("row").alias("doc_id"), chance.alias("score"), "passages")


def clean(docs: DataFrame, model: Model, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in tokens.chunks(batch, text):
                excess, _ = _evidence(model, data, offsets, tokens.words(data, offsets, tokens.LETTERS))
                chance = 1 / (1 + np.exp(-(model.slope * np.log1p(excess) + model.offset)))
                yield rows.filter(pa.array(chance < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a row is kept from training: one row in ``folds``, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``rows`` labelled documents outside the held-out fold."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), 5))
    chosen = usable.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def documents_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with a model of the labelled ones outside the held-out fold."""
    docs = read_table(spark, base_dir, "documents")
    model = fit(training_rows(docs, read_table(spark, base_dir, "labels")))
    return score(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id"), 5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )
