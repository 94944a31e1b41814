"""Nearest vectors by cosine, through multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns each vector into a binary code
whose Hamming distance follows the angle. Codes are split into substrings, and
each substring is an index of its own. If two codes differ in at most ``r``
bits, one of their ``m`` substrings differs in at most ``r / m``; so probing all
substrings at a growing distance finds every code within a growing radius. What
is found is ranked by the cosine of the original vectors. A query stops when a
vector as near as its last result would, but for a small chance, have been found.

The index is cut into blocks, as are the queries, and every query block meets
every index block. Of equal vectors only as many as can be results are indexed.

Vectors that are null, zero, or hold null or non-finite components take no part,
nor do those of another length than most. Ties go to the smaller id.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.sources.tables import read_table

NEIGHBOURS = 5
SAMPLE = 20_000
"""Vectors that the rotation is learned from, at most; chosen by a hash of their ids."""
SUBSTRING = 16
INDEX_ROWS = 8_192
QUERY_ROWS = 2_048
MARGIN = 2.0
"""Standard deviations of the code distance that the search goes beyond its last result."""
ROUNDING = 1e-9
"""More than two ways to sum up a cosine can differ by."""


class Rotation(NamedTuple):
    mean: np.ndarray
    turn: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings per vector."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        bits = (unit - self.mean) @ self.turn > 0
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING)))
        return np.packbits(bits, axis=1).view(np.uint16)


def learn_rotation(vectors: np.ndarray, rounds: int = 30) -> Rotation:
    """Principal axes turned so that rounding to signs loses the least (iterative quantization)."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    mean = unit.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov(unit - mean, rowvar=False) + 1e-12 * np.eye(unit.shape[1]))
    flat = (unit - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=axes.shape))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (left @ right).T
    return Rotation(mean, axes @ turn)


def usable(vector: Column) -> Column:
    """Whether a vector has an angle to others."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class _Index:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray):
        self.ids, self.vectors, self.norms = ids, vectors, np.sqrt((vectors * vectors).sum(axis=1))
        self.tables = [np.unique(part, return_inverse=True) for part in codes.T]
        self.bits = codes.shape[1] * SUBSTRING

    def reached(self, code: np.ndarray) -> np.ndarray:
        """For each vector, the distance at which probing the substrings of ``code`` first finds it."""
        found = np.full(len(self.ids), SUBSTRING, dtype=np.uint8)
        for (value, row), part in zip(self.tables, code):
            np.minimum(found, np.bitwise_count(value ^ part)[row], out=found)
        return found

    def closest(self, rows: np.ndarray, vector: np.ndarray, norm: float, k: int, bound: float) -> np.ndarray:
        """Those of ``rows`` that can be among the ``k`` nearest and reach the cosine ``bound``.

        A matrix product is quick, but may round equal vectors apart; so whatever is near the limit stays.
        """
        if len(rows) <= k:
            return rows
        rough = self.vectors.take(rows, axis=0) @ vector / (self.norms[rows] * norm)
        least = max(np.partition(rough, -k)[-k], bound)
        return rows[~(rough < least - ROUNDING)]

    def search(self, own: int, vector: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and cosines of the nearest found."""
        reached = self.reached(code)
        order = np.argsort(reached, kind="stable")
        ends = np.cumsum(np.bincount(reached, minlength=SUBSTRING + 1))
        norm = np.sqrt((vector * vector).sum())
        best, near = np.zeros(0, np.int64), np.zeros(0)
        for reach, (start, end) in enumerate(zip([0, *ends], ends)):
            new = order[start:end]
            new = self.closest(new[self.ids[new] != own], vector, norm, k, near[-1] if len(near) == k else -np.inf)
            cosine = (self.vectors[new] * vector).sum(axis=1) / (self.norms[new] * norm)
            best, near = np.concatenate([best, new]), np.concatenate([near, cosine])
            top = np.lexsort((self.ids[best], -near))[:k]
            best, near = best[top], near[top]
            radius = len(self.tables) * (reach + 1) - 1
            if len(near) == k:
                turned = np.arccos(np.clip(near[-1], -1, 1)) / np.pi
                if radius >= self.bits * turned + MARGIN * np.sqrt(self.bits * turned * (1 - turned)):
                    break
        return self.ids[best], near


def nearest(vectors: DataFrame, queries: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest vectors to each row that ``queries`` marks."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("v")))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    out = "query_id long, vec_id long, score double"
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == lengths.n)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow().column("v").combine_chunks()
    rotation = learn_rotation(sample.flatten().to_numpy().reshape(-1, lengths.n))

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table.column("id").to_numpy(), table.column("asks").to_numpy(zero_copy_only=False)
        matrix = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        codes = rotation.codes(matrix)
        found = []
        if (~asks).any():
            index = _Index(ids[~asks], matrix[~asks], codes[~asks])
            for i in np.flatnonzero(asks):
                near, score = index.search(ids[i], matrix[i], codes[i], k)
                found.append((np.full(len(near), ids[i]), near, score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    asked = F.coalesce(F.col("asks"), F.lit(False))
    index_blocks, query_blocks = (lengths["count"] // size + 1 for size in (INDEX_ROWS, QUERY_ROWS * 50))
    copies = Window.partitionBy("v").orderBy("id")
    held = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    block = F.xxhash64("id")

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    index = held.select("id", "v", F.lit(False).alias("asks"), F.pmod(block, F.lit(index_blocks)).alias("i"), each(query_blocks).alias("j"))
    wanted = rows.where(asked).select("id", "v", F.lit(True).alias("asks"), each(index_blocks).alias("i"), F.pmod(block, F.lit(query_blocks)).alias("j"))
    found = index.union(wanted).groupBy("i", "j").applyInArrow(search, out)
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embeddings_searched(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest vectors to every fiftieth id of the whole ``embeddings`` table."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
