"""Keyed running aggregates: one output row per input row, in a per-key order.

For every row, the aggregate covers the rows of its key whose order value is
at most its own. This is what a keyed ``sum``/``max``/``min``/``maxBy``/
``minBy``/``reduce`` on a stream emits, restated for tables.

The plan is a prefix scan over fixed blocks of the order column:

1. Rows fall into blocks of ``rows_per_block`` consecutive order values. These
   are whole and unique, so a block holds at most that many rows of any key, however
   often or in what bursts the key occurs.
2. A window partitioned by ``(key, block)`` computes the running aggregate
   inside each block.
3. The last row of a block holds its totals. They are combined over the
   earlier blocks of each key and joined back, so each row adds what came before.

All aggregates used here are associative, so the blocks give exactly the result
of one scan per key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.blocks import ROWS_PER_BLOCK, group_key

ALL_STATS = ("sum", "max", "min", "first", "max_by", "min_by", "max_before")

_GK = "__group"
_BLK = "__block"

# How totals of different stretches of a key combine, whatever their number.
TOTALS = {"__sum": F.sum, "__high": F.max, "__low": F.min, "__first": F.min}


def _add_nullable(prev: Column, cur: Column) -> Column:
    return F.coalesce(prev + cur, prev, cur)


def _totals_needed(stats: Iterable[str]) -> list[str]:
    of = {"sum": "__sum", "max": "__high", "max_by": "__high", "max_before": "__high", "min": "__low", "min_by": "__low", "first": "__first"}
    return [t for t in TOTALS if t in {of[s] for s in stats}]


def _within_blocks(df: DataFrame, key: str, order: str, value: str, time: str, stats: list[str], rows_per_block: int) -> DataFrame:
    """``df`` with its group, block, running values inside the block, and whether the row is the block's last."""
    v, t = F.col(value), F.col(time)
    rows = df.withColumn(_GK, group_key(df, key)).withColumn(_BLK, F.floor(F.col(order) / F.lit(rows_per_block)))
    along = Window.partitionBy(_GK, _BLK).orderBy(order)
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    needed = _totals_needed(stats)

    # The time of an extreme comes from the last row that raised it, so no row compares structs.
    marks, own = [], [F.lead(order).over(along).isNull().alias("__last")]
    if "__sum" in needed:
        own.append(F.sum(v.cast("bigint")).over(so_far).alias("__own_sum"))
    if "__first" in needed:
        own.append(F.first(t).over(so_far).alias("__own_first"))
    for total, name, extreme, better in (("__high", "max", F.max, v.__gt__), ("__low", "min", F.min, v.__lt__)):
        if total in needed:
            marks.append(extreme(v).over(before).alias(f"__before_{name}"))
            own.append(F.col(f"__before_{name}"))
            raised = v.isNotNull() & (F.col(f"__before_{name}").isNull() | better(F.col(f"__before_{name}")))
            own.append(extreme(v).over(so_far).alias(f"__own_{name}"))
            own.append(F.last(F.when(raised, F.struct(t.alias("t"))), ignorenulls=True).over(so_far)["t"].alias(f"__own_{name}_t"))
    return rows.select("*", *marks).select(*df.columns, _GK, _BLK, *own)


def _block_totals(local: DataFrame, order: str, stats: list[str]) -> DataFrame:
    """One row per group and block. Ties between blocks go to the earlier, by the order value of their last row."""
    o, c = F.col(order).cast("bigint"), F.col

    def extreme(name: str, rank: Column) -> Column:
        held = F.struct(c(f"__own_{name}").alias("v"), rank.alias("o"), c(f"__own_{name}_t").alias("t"))
        return F.when(c(f"__own_{name}").isNotNull(), held)

    totals = {
        "__sum": lambda: c("__own_sum"),
        "__high": lambda: extreme("max", -o),
        "__low": lambda: extreme("min", o),
        "__first": lambda: F.struct(o.alias("o"), c("__own_first").alias("t")),
    }
    return local.where("__last").select(_GK, _BLK, *[totals[n]().alias(n) for n in _totals_needed(stats)])


def key_totals(
    df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc", time: str = "ts", rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """What ``df`` adds to each key: ``__group`` and the columns of ``TOTALS``, one row per block.

    Rows of one key combine by the functions in ``TOTALS``; the result can be
    given to :func:`running_stats` as ``carry`` when later rows are scanned.
    """
    local = _within_blocks(df, key, order, value, time, list(ALL_STATS), rows_per_block)
    return _block_totals(local, order, list(ALL_STATS)).drop(_BLK)


def running_stats(
    df: DataFrame,
    key: str = "id",
    order: str = "seq",
    value: str = "vc",
    time: str = "ts",
    stats: Iterable[str] = ALL_STATS,
    rows_per_block: int = ROWS_PER_BLOCK,
    carry: DataFrame | None = None,
) -> DataFrame:
    """``df`` plus running aggregate columns per ``key`` in ``order``.

    ``order`` holds whole numbers that are unique. ``carry`` holds totals of
    rows that came before ``df`` (see :func:`key_totals`); they enter as each
    key's earliest block, so a stream can be scanned batch by batch.

    Output columns, for the requested ``stats``: ``run_sum`` (BIGINT),
    ``run_max``, ``run_min``, ``max_before`` (the maximum without the row itself),
    ``first_time`` (``time`` of the key's first row),
    ``max_by_value``/``max_by_time`` and ``min_by_value``/``min_by_time`` (the
    winning row's fields; the earliest row wins ties and rows without a value
    never win). All null keys form one group.
    """
    stats = list(stats)
    unknown = sorted(set(stats) - set(ALL_STATS))
    if unknown:
        raise ValueError(f"unknown running statistics {unknown}; choose from {list(ALL_STATS)}")
    local = _within_blocks(df, key, order, value, time, stats, rows_per_block)
    totals, needed = _block_totals(local, order, stats), _totals_needed(stats)
    if carry is not None:
        totals = totals.unionByName(carry.select(_GK, F.lit(None).cast("bigint").alias(_BLK), *needed))
    earlier = Window.partitionBy(_GK).orderBy(F.asc_nulls_first(_BLK)).rowsBetween(Window.unboundedPreceding, -1)
    sums = totals.select(_GK, _BLK, *[TOTALS[n](n).over(earlier).alias(f"__pre{n}") for n in needed])
    joined = local.join(sums.where(F.col(_BLK).isNotNull()), [_GK, _BLK], "left")

    c = F.col
    out = [c(x) for x in df.columns]
    if "sum" in stats:
        out.append(_add_nullable(c("__pre__sum"), c("__own_sum")).alias("run_sum"))
    if "max" in stats:
        out.append(F.greatest(c("__pre__high.v"), c("__own_max")).alias("run_max"))
    if "max_before" in stats:
        out.append(F.greatest(c("__pre__high.v"), c("__before_max")).alias("max_before"))
    if "min" in stats:
        out.append(F.least(c("__pre__low.v"), c("__own_min")).alias("run_min"))
    if "first" in stats:
        out.append(F.when(c("__pre__first").isNotNull(), c("__pre__first.t")).otherwise(c("__own_first")).alias("first_time"))
    for stat, name, pre, pick, better in (
        ("max_by", "max", "__pre__high", F.greatest, c("__own_max") > c("__pre__high.v") if "max_by" in stats else None),
        ("min_by", "min", "__pre__low", F.least, c("__own_min") < c("__pre__low.v") if "min_by" in stats else None),
    ):
        if stat in stats:
            own_wins = c(f"__own_{name}").isNotNull() & (c(f"{pre}.v").isNull() | better)
            out.append(pick(c(f"{pre}.v"), c(f"__own_{name}")).alias(f"{stat}_value"))
            out.append(F.when(own_wins, c(f"__own_{name}_t")).otherwise(c(f"{pre}.t")).alias(f"{stat}_time"))
    return joined.select(*out)
