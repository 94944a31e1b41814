"""Readers for the Parquet tables the jobs consume, batch or as file streams.

Schemas are stated, never inferred, so a stream over a landing folder and a
batch read of the same folder agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "sensor_readings": "seq BIGINT, id STRING, ts BIGINT, vc INT",
    "sensor_topic": (
        "topic STRING, `partition` INT, `offset` BIGINT, `timestamp` TIMESTAMP, "
        "timestamp_type INT, key BINARY, value BINARY"
    ),
    "text_lines": "file_name STRING, line_no BIGINT, value STRING, landed_at TIMESTAMP",
    "number_lines": "seq BIGINT, value STRING, arrived_at TIMESTAMP",
    "pair_feed": "seq BIGINT, k BIGINT, a STRING, arrived_at TIMESTAMP",
    "triple_feed": "seq BIGINT, k BIGINT, b STRING, n INT, arrived_at TIMESTAMP",
    "hot_keys": "seq BIGINT, k BIGINT",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of ``<base_dir>/<name>.parquet``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Table ``name`` under ``folder`` read as a stream of its Parquet files.

    By default the table is ``<folder>/<name>.parquet``, either one file (one
    micro-batch) or a folder of files written by Spark, which are taken in
    modification-time order, at most ``max_files_per_trigger`` per
    micro-batch. Pass ``file_glob`` (for example ``"*.parquet"``) to read
    every matching file under ``folder`` and its subfolders instead, as for a
    landing folder that files keep arriving in.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true").parquet(folder)
    # A one-name glob: the stream source expands it, so a single file and a folder both work.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")
