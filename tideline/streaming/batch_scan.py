"""Keyed running aggregates on a stream, micro-batch by micro-batch.

Each micro-batch is scanned with the table plan of
:func:`tideline.operators.scan.running_stats`, so a hot key's rows in a batch
are spread over many tasks. What the keys of a batch accumulated earlier comes
from a :class:`tideline.streaming.keyed_table.KeyedTable`, to which the batch
adds the totals of its own keys and no others. Nothing expires.

Exactly-once: batch ``n`` writes its rows to ``out/batch=n``, overwritten if
Spark replays the batch after a failure, and looks totals up as they were before
batch ``n``. Micro-batch ids are consecutive and a replayed batch reads the same
input, so a replay writes the same rows and its totals count once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators import scan
from tideline.operators.aggregate import occurrence_numbers, word_count
from tideline.operators.blocks import ROWS_PER_BLOCK, group_key
from tideline.session import path_exists
from tideline.streaming import sinks
from tideline.streaming.keyed_table import COMPACT_EVERY, KeyedTable

_TOTALS = (
    "__group STRUCT<is_null: BOOLEAN, value: STRING>, __sum BIGINT, __high STRUCT<v: INT, o: BIGINT, t: BIGINT>, "
    "__low STRUCT<v: INT, o: BIGINT, t: BIGINT>, __first STRUCT<o: BIGINT, t: BIGINT>"
)


def by_batch(stream: DataFrame, run: str, step: Callable[[DataFrame, int], None], keep_running: bool = False) -> None:
    """Hand each micro-batch and its number to ``step``; resumes from ``run``.

    Ends with the input that is available, or, with ``keep_running``, when the query is stopped.
    """

    def persisted(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        try:
            step(batch, number)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(persisted).option("checkpointLocation", f"{run}/checkpoint")
    if keep_running:
        sinks.feed(writer, keep_running=True)
    else:
        sinks.drain(writer)


def _rows_written(spark: SparkSession, schema: T.StructType, folder: str) -> DataFrame:
    """The rows of all batches so far; none before the first."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(schema.names)


def running_stats_by_batch(
    spark: SparkSession,
    readings: DataFrame,
    run: str,
    stats: Sequence[str] = scan.ALL_STATS,
    where: str | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
    compact_every: int = COMPACT_EVERY,
    keep_running: bool = False,
) -> DataFrame:
    """Running aggregates of a stream of ``(seq, id, ts, vc)`` readings; every row read back.

    Output columns are those of :func:`scan.running_stats`; ``where`` may keep
    only some of the rows. Calling it again with the same ``run`` resumes from the
    checkpoint and the totals.
    """
    out = f"{run}/out"
    totals = KeyedTable(spark, f"{run}/totals", _TOTALS, ["__group"], scan.TOTALS, compact_every)

    def scanned(batch: DataFrame, carry: DataFrame | None) -> DataFrame:
        rows = scan.running_stats(batch, stats=stats, rows_per_block=rows_per_block, carry=carry)
        return rows.where(where) if where else rows

    def step(batch: DataFrame, number: int) -> None:
        carry = totals.lookup(batch.select(group_key(batch, "id").alias("__group")), before=number)
        scanned(batch, carry).write.mode("overwrite").parquet(f"{out}/batch={number}")
        totals.add(scan.key_totals(batch, rows_per_block=rows_per_block), number)

    columns = readings.select("seq", "id", "ts", "vc")
    by_batch(columns, run, step, keep_running)
    schema = scanned(spark.createDataFrame([], columns.schema), None).schema
    return _rows_written(spark, schema, out)


def running_word_count_by_batch(spark: SparkSession, lines: DataFrame, run: str, keep_running: bool = False) -> DataFrame:
    """Running word count of a stream of text lines; every row read back.

    Each micro-batch counts its words (combined map-side), continues each
    word's numbering from its count in earlier batches, and expands
    ``(word, n + 1) .. (word, n + k)`` in chunks spread over tasks, so a hot
    word is never handled by one task.
    """
    out = f"{run}/out"
    counts = KeyedTable(spark, f"{run}/counts", "word STRING, cnt BIGINT", ["word"], {"cnt": F.sum})

    def step(batch: DataFrame, number: int) -> None:
        new = word_count(batch)
        seen = counts.lookup(new, before=number).withColumnRenamed("cnt", "seen")
        numbered = new.join(seen, "word", "left").fillna(0, ["seen"])
        occurrence_numbers(numbered, start="seen").write.mode("overwrite").parquet(f"{out}/batch={number}")
        counts.add(new, number)

    by_batch(lines, run, step, keep_running)
    return _rows_written(spark, T.StructType.fromDDL("word STRING, cnt BIGINT"), out)
