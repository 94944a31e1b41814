"""Inner join of two streams over their whole history, with the work of known hot keys shared.

Rows of a listed key meet in a grid of cells: a left row is hashed to a row of the
grid and copied to its cells, a right row likewise to a column, so each pair meets
in one cell and each cell is a key of its own in the join state.

The list may change whenever the job restarts, while rows of earlier runs stay in
the state where they were put. So a key, once listed, stays spread, and for a key
that is listed only later, new rows also go where its old ones wait:

- ``plain``: left rows from before the key was listed, and all its right rows;
- ``early``: right rows from before, and the left rows that came later;
- ``grid``: rows of both sides since the key was listed.

Each pair then meets in exactly one place, whatever the lists were. The price is
that right rows of keys not listed are kept twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.combine import sent_to_all
from tideline.session import path_exists

SPLITS = 8
"""Rows and columns of the grid of a hot key: its pairs are shared by up to 64 tasks, its rows kept eight times."""

_PLACE = ["lane", "across", "down"]


def spread_keys(spark: SparkSession, listed: DataFrame, key: str, run: str, splits: int = SPLITS) -> DataFrame:
    """All keys listed at this or an earlier start of ``run``: ``key``, ``splits``, and whether they came ``late``.

    Null and repeated keys in ``listed`` count for nothing. A key keeps the grid
    it was first given.
    """
    path = f"{run}/spread_keys"
    schema = f"{key} {listed.schema[key].dataType.simpleString()}, splits INT, late BOOLEAN"
    wanted = listed.select(key).where(F.col(key).isNotNull()).distinct()
    late = path_exists(spark, path)
    if late:
        wanted = wanted.join(spark.read.schema(schema).parquet(path), key, "left_anti")
    wanted.select(key, F.lit(splits).alias("splits"), F.lit(late).alias("late")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _place(lane: str, across: Column | int = 0, down: Column | int = 0) -> Column:
    whole = [(x if isinstance(x, Column) else F.lit(x)).cast("int") for x in (across, down)]
    return F.struct(F.lit(lane).alias("lane"), whole[0].alias("across"), whole[1].alias("down"))


def _placed(rows: DataFrame, spread: DataFrame, key: str, salt: str, left: bool) -> DataFrame:
    """A copy of each row for every place where partners may wait or come."""
    own = F.pmod(F.xxhash64(salt), F.col("splits"))
    cells = F.transform(
        F.sequence(F.lit(0), F.col("splits") - 1), lambda i: _place("grid", own, i) if left else _place("grid", i, own)
    )
    alone = F.array(_place("plain")) if left else F.array(_place("plain"), _place("early"))
    old = F.array(_place("early") if left else _place("plain"))
    places = F.when(F.col("splits").isNull(), alone).when(F.col("late"), F.concat(cells, old)).otherwise(cells)
    known = rows.where(F.col(key).isNotNull()).join(spread, key, "left")
    return known.select(*rows.columns, F.inline(places))


def history_join(left: DataFrame, right: DataFrame, spread: DataFrame, key: str, left_id: str, right_id: str) -> DataFrame:
    """Every pair with equal, non-null ``key``, once, as soon as both rows have come. Nothing expires.

    ``left_id`` and ``right_id`` name columns that tell a side's rows apart, by
    which hot keys are spread; ``spread`` comes from :func:`spread_keys`.
    """
    spread = sent_to_all(spread)
    sides = _placed(left, spread, key, left_id, left=True), _placed(right, spread, key, right_id, left=False)
    return sides[0].join(sides[1], [key, *_PLACE]).drop(*_PLACE)
