"""A table with one row per key that a stream keeps up to date, and that readers always see whole.

Each micro-batch adds a file set of partial rows for its own keys only; rows of
one key combine by functions such as sum, minimum or maximum, in any order. From
time to time all partial rows are combined into a new base, dealt into buckets
by key, so that looking up the keys of a batch reads only their buckets.

A version of the table is an empty file whose name tells which base and which
batches belong to it. It is created in one step once they are complete, so a
reader sees a version wholly or not at all, and a batch that Spark replays after
a failure counts once. What this writer has made and later versions no longer need
is deleted, apart from the last two bases, which readers may still be using.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACT_EVERY = 20
BUCKETS = 64
_BUCKET = "__bucket"


class KeyedTable:
    """``keys`` name a row; ``combine`` tells for each other column how partial rows of a key are combined.

    Null keys are keys like any other. ``schema`` is that of the partial rows.
    ``compact_every`` is the number of batches between two bases, ``buckets`` the
    number of parts of a base; the latter must not change for an existing folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, Callable[[str], Column]],
        compact_every: int = COMPACT_EVERY,
        buckets: int = BUCKETS,
    ):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.keys, self.combine = list(keys), dict(combine)
        self.compact_every, self.buckets = compact_every, buckets
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: list[tuple[int, str]] = []

    # A version is its last batch and the number of batches that its base covers, 0 without a base.

    def _version(self, before: int | None = None) -> tuple[int, int]:
        """The latest version, or the latest one that ends before a batch."""
        folder = self._path(f"{self.folder}/versions")
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        known = [tuple(int(x) for x in n[1:].split("_")) for n in names if n.startswith("v")]
        return max([v for v in known if before is None or v[0] < before], default=(-1, 0))

    def _publish(self, batch: int, covered: int) -> None:
        name = f"{self.folder}/versions/v{batch}_{covered}"
        self._fs.mkdirs(self._path(f"{self.folder}/versions"))
        self._fs.createNewFile(self._path(name))
        self._made.append((batch, name))

    def _parts(self, version: tuple[int, int]) -> tuple[DataFrame | None, DataFrame | None]:
        """The base and the partial rows since, of one version."""
        last, covered = version
        since = [f"{self.folder}/batches/{n}" for n in range(covered, last + 1)]
        recent = self.spark.read.schema(self.schema).parquet(*since) if since else None
        bucketed = self.spark.read.schema(f"{self.schema}, {_BUCKET} INT")
        return bucketed.parquet(f"{self.folder}/bases/{covered}") if covered else None, recent

    def _combined(self, *parts: DataFrame | None) -> DataFrame:
        columns = [*self.keys, *self.combine]
        known = [p.select(*columns) for p in parts if p is not None]
        rows = reduce(DataFrame.union, known or [self.spark.createDataFrame([], self.schema).select(*columns)])
        return rows.groupBy(*self.keys).agg(*[f(c).alias(c) for c, f in self.combine.items()])

    def read(self) -> DataFrame:
        """The table as of the last complete batch, one row per key."""
        return self._combined(*self._parts(self._version()))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def lookup(self, rows: DataFrame, before: int) -> DataFrame:
        """The table's rows for the keys in ``rows``, as they were before batch ``before``."""
        base, recent = self._parts(self._version(before))
        wanted = rows.select(*self.keys).distinct()
        if base is not None:
            # At most as many numbers as there are buckets.
            hit = [r[0] for r in wanted.select(self._bucket()).distinct().collect()]
            base = base.where(F.col(_BUCKET).isin(hit))
        same = reduce(Column.__and__, [F.col(f"t.{k}").eqNullSafe(F.col(f"w.{k}")) for k in self.keys])
        parts = [p.alias("t").join(wanted.alias("w"), same, "left_semi") for p in (base, recent) if p is not None]
        return self._combined(*parts)

    def add(self, changes: DataFrame, batch: int) -> None:
        """Add the partial rows of a micro-batch. Batches are numbered from 0; one that the table has is left out."""
        last, covered = self._version()
        if batch <= last:
            return
        path = f"{self.folder}/batches/{batch}"
        changes.select(*self.keys, *self.combine).write.mode("overwrite").parquet(path)
        self._made.append((batch, path))
        self._publish(batch, covered)
        if batch + 1 - covered >= self.compact_every:
            self._compact(batch)

    def _compact(self, batch: int) -> None:
        path = f"{self.folder}/bases/{batch + 1}"
        rows = self.read().withColumn(_BUCKET, self._bucket())
        rows.repartition(_BUCKET).write.mode("overwrite").partitionBy(_BUCKET).parquet(path)
        self._made.append((batch, path))
        self._publish(batch, batch + 1)
        # The last two bases stay, with all that versions since then need.
        oldest = batch - self.compact_every
        for made, old in self._made:
            if made < oldest:
                self._fs.delete(self._path(old), True)
        self._made = [m for m in self._made if m[0] >= oldest]
