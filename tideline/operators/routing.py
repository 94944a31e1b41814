"""Routing rows to named outputs in one pass.

A route is a column; the named outputs are filters of one DataFrame on it. To
fan out to several sinks without reading the input once per output, write the
routed DataFrame once with one folder per route
(``tideline.streaming.sinks.file_sink(df, checkpoint, partition_by=["route"])``),
or persist the micro-batch inside ``foreachBatch`` before writing each output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_match_route(rules: Sequence[tuple[str, Column]], default: str = "main") -> Column:
    """Name of the first rule whose predicate holds, else ``default``.

    A null predicate counts as false, so rows with null fields fall through to
    the default output.
    """
    expr = None
    for name, pred in rules:
        expr = F.when(pred, F.lit(name)) if expr is None else expr.when(pred, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# Sensors with outputs of their own; every other reading goes to ``main``.
SENSOR_OUTPUTS = ("s1", "s2")


def sensor_route(sensor_id: Column) -> Column:
    """``s1`` or ``s2`` when the id is exactly that, else ``main`` (null ids included)."""
    return first_match_route([(name, sensor_id == F.lit(name)) for name in SENSOR_OUTPUTS])


def split_routes(df: DataFrame, names: Sequence[str], route: str = "route") -> dict[str, DataFrame]:
    """Named outputs of a routed DataFrame: one filtered view per route name.

    Each view is lazy; writing several of them reads ``df`` once per view
    unless ``df`` is persisted (batch) or written once partitioned by route.
    """
    return {name: df.where(F.col(route) == F.lit(name)).drop(route) for name in names}


def write_routes(df: DataFrame, folder: str, route: str = "route") -> DataFrame:
    """Write every row to the folder of its route, reading the input once; returns what was written.

    A filter of the result on ``route`` reads only that output's folder.
    """
    df.write.partitionBy(route).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def independent_branches(df: DataFrame, branches: Sequence[tuple[str, Column]], name: str = "branch") -> DataFrame:
    """One row per input row and branch whose predicate holds.

    Predicates are independent: a row may reach several branches or none.
    All branches come from one read of ``df``.
    """
    hits = F.filter(
        F.array(*[F.when(pred, F.lit(b)) for b, pred in branches]), lambda x: x.isNotNull()
    )
    return df.withColumn(name, F.explode(hits))
