"""A user function that turns one value into zero, one or many rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.conversion import ArrowTableToRowsConversion, LocalDataToArrowConversion
from pyspark.sql.types import StructType

BATCH_ROWS = 1_000
"""Result rows that are converted and handed on together, whichever input rows they come from."""


def flat_map(df: DataFrame, fn: Callable[[object], Iterable[tuple]], columns: str, value: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row that ``fn`` gives for ``value``, after the ``keep`` columns of its input row.

    ``columns`` names and types what ``fn`` gives, as in ``"pos INT, word STRING"``.
    ``fn`` sees a Python value, None for null, and may yield its rows one by one; an
    input row for which it gives nothing leaves no row. Works on tables and streams.
    """
    read = df.select(*keep, value)
    kept, taken, given = StructType(read.schema.fields[:-1]), StructType(read.schema.fields[-1:]), StructType.fromDDL(columns)

    def apply(values: list[tuple]) -> Iterator[tuple[int, tuple]]:
        for i, (x,) in enumerate(values):
            for row in fn(x):
                yield i, row if isinstance(row, tuple) or len(given) > 1 else (row,)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, last = batch.columns
            results = apply(ArrowTableToRowsConversion.convert(pa.table([last], names=[value]), taken, return_as_tuples=True))
            while some := list(islice(results, BATCH_ROWS)):
                source, rows = zip(*some)
                new = LocalDataToArrowConversion.convert(list(rows), given, use_large_var_types=False)
                old = [column.take(pa.array(source)) for column in others]
                yield from pa.table([*old, *new.columns], names=[*kept.names, *given.names]).to_batches()

    return read.mapInArrow(run, StructType(kept.fields + given.fields))
