"""Hard negatives: for an anchor and a positive, the nearest vectors of another label that score no higher.

Anchors are clustered by direction. By the triangle inequality for angles, the
angle of a candidate to a cluster's centre and the widest angle of the cluster's
members bound what the candidate can score with any of them. So each cluster sorts
its candidates by that bound once, and every member walks the same list until the
bound falls below what it still needs; the rest cannot matter.

Candidates are dealt into slices and the asking anchors into blocks of neighbouring
clusters. Each block meets each slice in a task of its own, and what the slices
give is merged. Both have a fixed size, however many vectors are alike.

Components are rounded down to steps of ``1 / STEPS``, so scores are whole numbers,
exact while they stay below 2^53, and ties are the same on any machine. Ties go to
the smaller id. Rows take no part if their id, label or vector is null, if a
component is null or not finite, or if the vector is of another length than most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import Scratch, stored

STEPS = 256
SAMPLE = 4_096
"""Anchors that the clusters are formed from, at most; chosen by a hash of their ids. All anchors are then assigned."""
CLUSTERS = 32
ASKS = 4_096
SLICE = 16_384
FIRST_STRIDE, LAST_STRIDE = 256, 1_024

_FOUND = "anchor_id long, positive_id long, found_id long, score long"
_EMPTY = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(STEPS * flat.astype(np.float64)).reshape(-1, width)


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def cluster_centres(vectors: np.ndarray, count: int = CLUSTERS, rounds: int = 10) -> np.ndarray:
    """Directions that the vectors gather around (spherical k-means)."""
    unit = _directions(vectors)
    centres = unit[np.random.default_rng(0).choice(len(unit), min(count, len(unit)), replace=False)]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.stack([unit[nearest == c].sum(axis=0) for c in range(len(centres))])
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _directions(sums), centres)
    return centres


def _angles(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_directions(vectors) @ centre, -1, 1))


class Asks:
    """What some anchors look for: the ``k`` highest scores from ``low`` to ``high`` of their own or of another label."""

    def __init__(self, vectors, ids, labels, own, low, high, k: int):
        self.vectors, self.ids, self.labels, self.own, self.low, self.high, self.k = vectors, ids, labels, own, low, high, k
        self.norms = np.linalg.norm(vectors, axis=1)


def walk(asks: Asks, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, centre: np.ndarray) -> tuple[list, int]:
    """What each ask finds among the candidates, as positions and scores, and how many products that took."""
    reach = np.maximum(_angles(vectors, centre) - _angles(asks.vectors, centre).max(), 0)
    bound = np.linalg.norm(vectors, axis=1) * np.cos(reach)
    order = np.argsort(-bound, kind="stable")
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asks.ids]
    need, active = asks.low.astype(np.float64), np.arange(len(asks.ids))
    start, stride, products = 0, FIRST_STRIDE, 0
    while start < len(order) and len(active):
        part = order[start : start + stride]
        # A little more than the bound, for what rounding may take from it.
        active = active[asks.norms[active] * bound[part[0]] * (1 + 1e-9) + 1 >= need[active]]
        scores = asks.vectors[active] @ vectors[part].T
        products += scores.size
        fits = ((labels[part] == asks.labels[active, None]) == asks.own[active, None]) & (ids[part] != asks.ids[active, None])
        fits &= (scores >= need[active, None]) & (scores <= asks.high[active, None])
        for i in np.flatnonzero(fits.any(axis=1)):
            new = np.flatnonzero(fits[i])
            at = np.concatenate([found[active[i]][0], part[new]])
            score = np.concatenate([found[active[i]][1], scores[i, new].astype(np.int64)])
            top = np.lexsort((ids[at], -score))[: asks.k]
            found[active[i]] = at[top], score[top]
            if len(top) == asks.k:
                need[active[i]] = score[top[-1]]
        start, stride = start + stride, min(stride * 2, LAST_STRIDE)
    return found, products


def _best(asks: DataFrame, rows: DataFrame, centres: np.ndarray, total: int, k: int) -> DataFrame:
    """For each ask, its ``k`` best rows of all."""
    width = centres.shape[1]

    def nearest(batches):
        for batch in batches:
            at = (_directions(_matrix(pa.chunked_array([batch.column("v")]), width)) @ centres.T).argmax(axis=1)
            yield batch.append_column("cluster", pa.array(at.astype(np.int32)))

    names = asks.columns
    schema = ", ".join(f"{n} {t}" for n, t in asks.dtypes)
    clustered = asks.mapInArrow(nearest, f"{schema}, cluster int")
    sizes = sorted((r.cluster, r["count"]) for r in clustered.groupBy("cluster").count().collect())
    if not sizes:
        return asks.sparkSession.createDataFrame([], f"{_FOUND}, rank int")
    before = np.concatenate([[0], np.cumsum([n for _, n in sizes])])
    place = F.create_map(*[F.lit(x) for (c, n), b in zip(sizes, before) for x in (c, f"{b} {n}")])[F.col("cluster")]
    low, size = (F.split_part(place, F.lit(" "), F.lit(i)).cast("long") for i in (1, 2))
    # Neighbouring clusters share a block, and a cluster that is too large for one is dealt over several.
    block = F.floor((low + F.pmod(F.xxhash64("id", "positive_id"), size)) / ASKS)
    blocks, slices = int(before[-1] - 1) // ASKS + 1, total // SLICE + 1

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    dealt_asks = clustered.select(*names, "cluster", block.alias("block"), each(slices).alias("slice"))
    dealt_rows = rows.select("id", "label", "v", each(blocks).alias("block"), F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] for _ in range(4)]
        positive = left.column("positive_id")
        if left.num_rows and right.num_rows:
            vectors, ids, labels = _matrix(right.column("v"), width), right.column("id").to_numpy(), right.column("label").to_numpy()
            asking, cluster = _matrix(left.column("v"), width), left.column("cluster").to_numpy()
            plain = {c: left.column(c).to_numpy() for c in ("id", "label", "own", "low", "high")}
            picks = []
            for c in np.unique(cluster):
                own = np.flatnonzero(cluster == c)
                found, _ = walk(Asks(asking[own], *(plain[n][own] for n in ("id", "label", "own", "low", "high")), k), vectors, ids, labels, centres[c])
                for i, (at, score) in zip(own, found):
                    picks.append(np.full(len(at), i))
                    out[2].append(ids[at])
                    out[3].append(score)
            asked = np.concatenate(picks)
            out[0].append(plain["id"][asked])
            positive = positive.take(pa.array(asked))
        else:
            positive = positive.slice(0, 0)
        a, _, found_id, score = (np.concatenate(x) for x in out)
        return pa.table([pa.array(a), positive, pa.array(found_id), pa.array(score)], ["anchor_id", "positive_id", "found_id", "score"])

    met = dealt_asks.groupBy("block", "slice").cogroup(dealt_rows.groupBy("block", "slice")).applyInArrow(meet, _FOUND)
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return met.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Each row that ``anchors`` marks gets as positives the ``positives`` other rows of
    its label with the highest scores. For each, the ``negatives`` highest rows of
    another label follow that score no more than the positive, and at least
    ``least_percent`` of it; a positive that scores below zero has none. The ids
    must be unique. Without rows or anchors, the result is empty.
    """
    spark = vectors.sparkSession
    finite = F.forall(F.col(vector), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("v"),
        F.coalesce(anchors, F.lit(False)).alias("asks"), F.coalesce(finite, F.lit(False)).alias("finite"),
    ).where("id is not null and label is not null and finite and size(v) > 0").drop("finite")
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], _EMPTY)
    rows = rows.where(F.size("v") == lengths.n)
    asking = rows.where("asks")
    sample = asking.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow().column("v")
    if not len(sample):
        return spark.createDataFrame([], _EMPTY)
    centres = cluster_centres(_matrix(sample, lengths.n))
    limit = F.lit(1 << 62).cast("long")
    scratch = Scratch(spark, "hard-negatives")
    try:
        first = asking.select("id", "label", "v", F.lit(None).cast("long").alias("positive_id"), F.lit(True).alias("own"), (-limit).alias("low"), limit.alias("high"))
        near = _best(first, rows, centres, lengths["count"], positives)
        near = scratch.stored(near.select(F.col("anchor_id").alias("id"), F.col("found_id").alias("positive_id"), F.col("score").alias("high")))
        least = F.expr(f"({least_percent} * high + 99) div 100").alias("low")
        then = near.where("high >= 0").join(asking.select("id", "label", "v"), "id")
        then = then.select("id", "label", "v", "positive_id", F.lit(False).alias("own"), least, "high")
        found = _best(then, rows, centres, lengths["count"], negatives)
        scores = near.select(F.col("id").alias("anchor_id"), "positive_id", F.col("high").alias("positive_score"))
        result = found.join(scores, ["anchor_id", "positive_id"]).select(
            "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        return stored(result, "hard-negatives")
    finally:
        scratch.discard()
