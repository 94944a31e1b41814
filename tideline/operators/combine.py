"""Merging and joining inputs: union of same-typed inputs, connect, keyed join.

The keyed join is an inner equi-join over the full history of both inputs.
Repeated keys give every combination, so the output of a key is the product
of its row counts on both sides; that output is the result itself and is
never cut. What is avoided is doing a hot key's product in one task: hot keys
are joined in a grid of cells salted on both sides.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one join side per grid cell: a cell then yields at most about 4 M pairs.
# Copying a hot key's rows to their cells costs little next to the pairs it gives.
JOIN_ROWS_PER_CELL = 1 << 11
# Rows of a table of hot keys that is broadcast; a longer one is joined by a shuffle.
BROADCAST_ROWS = 10_000


def union_all(*inputs: DataFrame) -> DataFrame:
    """Bag union of inputs with identical column names and types; duplicates kept.

    Types are checked rather than coerced, so a mistyped input fails early
    instead of being silently widened.
    """
    first = inputs[0]
    for other in inputs[1:]:
        a = [(f.name, f.dataType) for f in first.schema.fields]
        b = [(f.name, f.dataType) for f in other.schema.fields]
        if sorted(a) != sorted(b):
            raise TypeError(f"union inputs differ in schema: {a} vs {b}")
    return reduce(lambda x, y: x.unionByName(y), inputs)


def connect_map(
    left: DataFrame,
    right: DataFrame,
    left_fn: Callable[[DataFrame], DataFrame],
    right_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge two differently typed inputs, each mapped to a common schema by its own function."""
    return union_all(left_fn(left), right_fn(right))


def connect_flat_map(
    left: DataFrame,
    right: DataFrame,
    left_fn: Callable[[DataFrame], Column],
    right_fn: Callable[[DataFrame], Column],
    name: str = "value",
) -> DataFrame:
    """Like :func:`connect_map`, but each side's function gives an array: zero or more rows per input row."""
    return union_all(
        left.select(F.explode(left_fn(left)).alias(name)),
        right.select(F.explode(right_fn(right)).alias(name)),
    )


def join_hot_keys(left: DataFrame, right: DataFrame, key: str, rows_per_cell: int = JOIN_ROWS_PER_CELL) -> DataFrame:
    """Keys too large for one task of a join, with a salt grid: ``(key, left_splits, right_splits)``.

    A key counts if it gives more pairs than two cells of ``rows_per_cell`` by
    ``rows_per_cell`` rows, or if one side alone has 128 times as many rows. So
    there are at most a few for each task's worth of work, and every one is listed.
    Row counts of both sides come from one map-side combined aggregate.
    """
    sides = left.select(key, F.lit(1).alias("__l"), F.lit(0).alias("__r")).unionByName(
        right.select(key, F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    )
    counts = sides.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("__l").alias("left_rows"), F.sum("__r").alias("right_rows")
    )
    pairs = F.col("left_rows").cast("double") * F.col("right_rows")
    hot = counts.where((pairs >= 2 * rows_per_cell**2) | (F.greatest("left_rows", "right_rows") >= 128 * rows_per_cell))

    def splits(rows: str) -> Column:
        return F.greatest(F.lit(1).cast("long"), F.ceil(F.col(rows) / F.lit(rows_per_cell)).cast("long"))

    return hot.select(key, splits("left_rows").alias("left_splits"), splits("right_rows").alias("right_splits"))


def sent_to_all(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` to be broadcast if it has at most ``rows`` rows, otherwise as it is, for Spark to join by a shuffle."""
    held = df.limit(rows + 1).collect()
    return df if len(held) > rows else F.broadcast(df.sparkSession.createDataFrame(held, df.schema))


def _place(df: DataFrame, hot: DataFrame, key: str, own: str, other: str, salt_by: Column) -> DataFrame:
    """Salt rows of hot keys by a stable hash into ``own`` cells; copy them to every ``other`` cell."""
    placed = df.join(hot, key, "left")
    own_salt = F.when(F.col(f"{own}_splits").isNull(), F.lit(0).cast("long")).otherwise(
        F.pmod(F.xxhash64(salt_by), F.col(f"{own}_splits"))
    )
    copies = F.explode(
        F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(f"{other}_splits"), F.lit(1).cast("long")) - 1)
    )
    return (
        placed.withColumn(f"__{own}_cell", own_salt)
        .withColumn(f"__{other}_cell", copies)
        .drop("left_splits", "right_splits")
    )


def keyed_inner_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    rows_per_cell: int = JOIN_ROWS_PER_CELL,
    left_salt: str | None = None,
    right_salt: str | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner equi-join on ``key``; null keys match nothing; every matching pair once.

    A hot key with ``p`` left and ``q`` right splits is joined in a ``p x q``
    grid of cells: a left row is hashed to one row of the grid (from
    ``left_salt``, a stable per-row column, so retries place rows identically)
    and copied to its ``q`` cells, a right row likewise to the ``p`` cells of
    its column, so each pair meets in exactly one cell and the key's product is
    spread over ``p * q`` tasks. Other keys join in one cell. ``hot`` may be
    given (for example on streams, where it cannot be counted); by default it
    is :func:`join_hot_keys`.
    """
    lk = left.where(F.col(key).isNotNull())
    rk = right.where(F.col(key).isNotNull())
    if hot is None:
        hot = join_hot_keys(lk, rk, key, rows_per_cell)
    hot = sent_to_all(hot)
    lsalt = F.col(left_salt) if left_salt else F.monotonically_increasing_id()
    rsalt = F.col(right_salt) if right_salt else F.monotonically_increasing_id()
    lp = _place(lk, hot, key, "left", "right", lsalt)
    rp = _place(rk, hot, key, "right", "left", rsalt)
    return lp.join(rp, [key, "__left_cell", "__right_cell"], "inner").drop("__left_cell", "__right_cell")
