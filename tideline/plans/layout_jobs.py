"""Redistribution jobs over sensor readings, each tagging rows with the partition holding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import distribution
from tideline.sources.tables import read_table

# Default partition count of the layout jobs.
PARTS = 8


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def partition_by_key(spark: SparkSession, base_dir: str, n: int = PARTS) -> DataFrame:
    return distribution.by_key(_readings(spark, base_dir), n, "id")


def partition_random(spark: SparkSession, base_dir: str, n: int = PARTS) -> DataFrame:
    return distribution.random(_readings(spark, base_dir), n, "seq")


def partition_rebalance(spark: SparkSession, base_dir: str, n: int = PARTS) -> DataFrame:
    return distribution.rebalance(_readings(spark, base_dir), n)


def partition_rescale(spark: SparkSession, base_dir: str, n: int = PARTS) -> DataFrame:
    return distribution.rescale(_readings(spark, base_dir), n).select(
        "seq", "id", "ts", "vc", "src_part", "part"
    )


def partition_broadcast(spark: SparkSession, base_dir: str, n: int = PARTS) -> DataFrame:
    return distribution.broadcast_copies(_readings(spark, base_dir), n)


def partition_global(spark: SparkSession, base_dir: str) -> DataFrame:
    return distribution.global_(_readings(spark, base_dir))


PARTITION_BROADCAST_SQL = f"""
SELECT seq, id, ts, vc, CAST(unnest(range({PARTS})) AS INTEGER) AS part FROM sensor_readings
"""

PARTITION_GLOBAL_SQL = "SELECT seq, id, ts, vc, 0 AS part FROM sensor_readings"
