"""Layout steps: where rows sit after a redistribution.

Each function returns the redistributed DataFrame with ``part``, the index of
the partition holding the row (``spark_partition_id()`` read after the step),
so placement can be checked on real data. All but :func:`broadcast_copies`
keep the bag of rows unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "part"


def _tag(df: DataFrame, name: str = PART) -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of rows as one compressed value."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, batch.schema, options=options) as stream:
            stream.write_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array([out.getvalue().to_pybytes()], pa.binary())], ["rows"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch.column(0):
            yield from pa.ipc.open_stream(rows.as_buffer())


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash placement: all rows with equal keys (nulls together) share one partition."""
    return _tag(df.repartition(n, *keys))


def random(df: DataFrame, n: int, stable_col: str, seed: int = 42) -> DataFrame:
    """Pseudo-random placement from a hash of a per-row column.

    Independent of the values carried, and the same on every run and retry, so
    a recomputed task sends each row where it went the first time.
    """
    target = F.pmod(F.xxhash64(F.col(stable_col), F.lit(seed)), F.lit(n)).cast("int")
    return _tag(df.repartitionById(n, target))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin placement: each input partition deals its rows in turn over ``n``."""
    return _tag(df.repartition(n))


def rescale(df: DataFrame, n: int) -> DataFrame:
    """Change the partition count moving rows only between neighbouring partitions.

    Adds ``src_part`` (partition before the step) and ``part``. Shrinking merges
    whole partitions without a shuffle (``coalesce``). Growing gives source
    partition ``s`` the targets ``s, s+m, s+2m, ...`` and deals its rows over
    them, so no target mixes rows of two sources.
    """
    m = df.rdd.getNumPartitions()
    src = df.withColumn("src_part", F.spark_partition_id())
    if n <= m:
        return _tag(src.coalesce(n))
    # position of the row within its source partition
    pos = F.monotonically_increasing_id() - (F.col("src_part").cast("long") * F.lit(1 << 33))
    targets = F.floor((F.lit(n - 1) - F.col("src_part")) / F.lit(m)).cast("long") + 1
    part = (F.col("src_part") + F.lit(m) * F.pmod(pos, targets)).cast("int")
    return _tag(src.repartitionById(n, part))


def broadcast_copies(df: DataFrame, n: int) -> DataFrame:
    """``n`` copies of every row, the copy with ``part = p`` placed in partition ``p``.

    Every partition gets all rows, so they travel column by column and compressed.
    """
    packed = df.mapInArrow(_pack, "rows binary")
    copies = packed.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return _tag(copies.repartitionById(n, F.col("__copy")).select("rows").mapInArrow(_unpack, df.schema))


def global_(df: DataFrame) -> DataFrame:
    """All rows in partition 0; work before the step stays parallel.

    One partition gets all rows, so they travel column by column and compressed.
    """
    return _tag(df.mapInArrow(_pack, "rows binary").repartition(1).mapInArrow(_unpack, df.schema))


def custom(df: DataFrame, n: int, rule: Column) -> DataFrame:
    """Place each row in the partition an integer rule picks, taken modulo ``n`` into range."""
    return _tag(df.repartitionById(n, F.pmod(rule, F.lit(n)).cast("int")))
