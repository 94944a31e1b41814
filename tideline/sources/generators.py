"""Literal and generated inputs: list elements, index sequences and a rate stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def from_elements(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Literal rows in list order, with their list index as ``seq``."""
    return spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], f"seq BIGINT, {schema}"
    )


def sequence(
    spark: SparkSession, count: int, fn: Column | None = None, partitions: int = 2
) -> DataFrame:
    """Indexes ``0..count-1`` split evenly over ``partitions`` tasks, mapped by ``fn``.

    ``fn`` is an expression over the column ``id``; the default gives
    ``Number:<index>``.
    """
    fn = fn if fn is not None else F.concat(F.lit("Number:"), F.col("id").cast("string"))
    return spark.range(0, count, 1, partitions).select(F.col("id").alias("index"), fn.alias("value"))


def rate_stream(spark: SparkSession, rows_per_second: int, fn: Column | None = None) -> DataFrame:
    """An endless throttled sequence; ``fn`` maps the index column ``value``."""
    df = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    fn = fn if fn is not None else F.concat(F.lit("Number:"), F.col("value").cast("string"))
    return df.select(F.col("value").alias("index"), fn.alias("value"))
